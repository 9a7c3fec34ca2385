import hashlib
import random
import re

from ligandry.llm import queries
from ligandry.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpus import make_documents_df, read_sample_rows, with_edge_case_rows

# All addresses and numbers here are synthetic or published test values.
TEXTS = [
    "é\U0001f600 a.b@example.org, a@b.c_d@e.f a@b a@@b.c x@y.z.",
    "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 999.1.2.3.4 0000000000000001.2.3.004 99999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 0000, 4111  111111111111",
    "+1 (555) 010-0199. +12345 +1234567890123456 ++49.30.1234567-",
    "version 1.2.3.4 and dummy order +1 555 010 0199",
    "a" * 200_000
    + " "
    + "1" * 200_000
    + " x@"
    + "a." * 100_000
    + " +1"
    + "." * 100_000,
    "a@example.org " * 10_000,
]


def extract_digits(text):
    return [int(c) for c in text if c.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_core_spans(spark, rows):
    result = find_personal_data(make_documents_df(spark, rows), CORE_RECOGNIZERS)
    spans_expr = "transform(personal_data, s -> concat_ws(':', s.kind, s.start, s.end))"
    return result.selectExpr("doc_id", spans_expr)


def test_core_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "4111",
        "1111",
        "0",
        "25",
        ".",
        ".1",
        "-",
        " ",
        "+",
        "@",
        "a",
        "_",
        "(",
        "é",
    ]
    random_texts = [
        "".join(rng.choices(fragments, [9, 30, *[5] * 12], k=300)) for _ in range(300)
    ]
    rows = with_edge_case_rows(TEXTS[:5] + random_texts)
    assert_same_rows(
        find_core_spans(spark, rows),
        [(n, find_reference_spans(text)) for n, text in rows],
    )


def test_handles_long_character_runs_and_many_matches(spark):
    expected = [(0, ["email:400002:600003"]), (1, find_reference_spans(TEXTS[6]))]
    assert_same_rows(find_core_spans(spark, enumerate(TEXTS[5:])), expected)


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "DE89 3704 0044 0532 0130 00": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN: GB82WEST12345698765433": [],
        "3782 822463 10005": [("short_card", 0.6)],
        "tracking 3782 822463 10005": [],
        "3782 822463 10006": [],
        "123-45-6789": [],
        "123-45-6789 is the SSN": [("us_ssn", 0.7)],
        "SSN 666-45-6789": [],
        "SSN" + " and so on" * 5 + " 123-45-6789": [],
        "DNI 12345678Z, not 12345678A": [("spanish_id", 0.9)],
        "Call (555) 010-0199": [("local_phone", 0.7)],
        "recall (555) 010-0199": [],
        "Call +1 (555) 010-0199": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    rows = find_personal_data(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [(s.kind, s.score) for s in row.personal_data] for row in rows
    } == cases


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_corpus(spark, medium_dir):
    expected = []
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        spans = ",".join(find_reference_spans(text))
        counts = [spans.count(kind) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    report = queries.personal_data_spans(spark, medium_dir)
    assert_same_rows(report.drop("scores"), expected)
    assert "hashpartitioning" not in get_query_plan(report)
