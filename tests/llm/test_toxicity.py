import math
import zlib
from collections import Counter

import pytest

from ligandry.llm import queries, toxicity
from ligandry.llm.lexicon import Lexicon, fold, readings
from ligandry.sources.storage import create_small_dataframe
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

# The insults here are made up for the test.
LEXICON = Lexicon(
    {"blargost": 1.0, "zorp*": 0.5, "zorpling": 0.75, "go away": 2}, ("zorp tree",)
)


def weight(text):
    return sum(hit_weight for hit_weight, _ in LEXICON.hits(*readings(text)))


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    "text",
    [
        "BLARGOST!!",
        "b14rg0$7",
        "Вlаrgοst",
        "bl\u200barg\xadost",
        "ｂｌａｒｇｏｓｔ",
        "blargost$$$ 5",
    ],
)
def test_matches_obfuscated_spellings(text):
    assert weight(f"you, {text}.") == 1


def test_handles_stems_phrases_word_boundaries_and_exceptions():
    assert [weight(text) for text in ("zorps", "zorpling", "Go\n away!")] == [
        0.5,
        0.75,
        2,
    ]
    assert weight("unzorp blargosts go awayward") == 0
    assert weight("a zorp tree, a zorp trees, zorp zorp") == 1.5
    assert fold("In 1957, 455 cats!") == fold("in cats")


@pytest.mark.parametrize("hidden", ["\U000e0020", "\U000e0101", "\ufe0f", "\U0001d173"])
def test_ignores_invisible_characters_across_unicode_planes(hidden):
    assert weight(f"blar{hidden}gost") == weight("\U000f0000blargost\U0010ffff") == 1


def test_symbol_at_word_boundary_matches_as_letter_or_punctuation():
    assert weight("@blargost and blargost$, @zorp$ go @way") == 4.5
    assert weight("@zorp tree") == 0


def test_only_digits_and_symbols_match_both_i_and_l():
    lexicon = Lexicon({"fail": 1.0, "fill": 2.0, "fall": 4.0})
    texts = ["fail", "fall", "fa!l", "f111", "faii", "flll"]
    assert [sum(w for w, _ in lexicon.hits(fold(text))) for text in texts] == [
        1,
        4,
        4,
        2,
        0,
        0,
    ]


def test_fit_selects_lowest_threshold_on_ties(spark):
    rows = [(" ".join(["blargost"] * n + ["x"] * (100 - n)), n % 2) for n in range(4)]
    examples = create_small_dataframe(spark, rows, "text string, label int")
    assert toxicity._fit_threshold(examples, LEXICON) == pytest.approx(0.5 / 200)


def test_learns_all_significant_terms_or_raises_at_size_limit(spark, monkeypatch):
    toxic_text = " ".join(f"w{n:x}" for n in range(60_000))
    rows = [(toxic_text, 1), (toxic_text.replace("w", "c"), 0)] * 10
    examples = create_small_dataframe(spark, rows, "text string, label int")
    assert set(toxic_text.split()) <= toxicity._learn_term_weights(examples).keys()
    monkeypatch.setattr(toxicity, "MAX_LEXICON_BYTES", 100)
    with pytest.raises(ValueError, match="max_per_class"):
        toxicity._collect_entries(spark.range(100))


def test_scores_decrease_with_length_and_cover_edge_case_rows(spark):
    rows = with_edge_case_rows(
        ["blargost" + " x" * 99, "blargost" + " x" * 299, "blargost " * 99_900]
    )
    odds = {rows[0][1]: 1, rows[1][1]: 0.25, rows[2][1]: (0.999 / 0.005) ** 2}
    model = toxicity.ToxicityModel(LEXICON, threshold=0.005)
    assert_same_rows(
        model.scored(make_documents_df(spark, rows)).select("doc_id", "score"),
        [(n, 1 - 1 / (1 + odds.get(text, 0))) for n, text in rows],
    )
    assert model.scored(make_documents_df(spark, [])).collect() == []


def test_learns_terms_and_exceptions_excluding_duplicates_and_held_out_rows(spark):
    texts = [
        generate_text(n, 80) + ("" if n % 10 else " Blargost " + generate_text(-n, 5))
        for n in range(900)
    ]
    texts += [f"{generate_text(n, 80)} blargost tree" for n in range(900, 908)]
    texts += [
        f"{generate_text(1000, 80)} harmless blargost {generate_text(n, 1)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 10 == 0 and n < 900 or n > 907)) for n in range(len(texts))]
    for n, is_toxic in labels:
        texts[n] += " leaked" * (is_toxic and zlib.crc32(str(n).encode()) % 5 == 0)
    documents = make_documents_df(spark, [*enumerate(texts), (None, "x"), (5000, None)])
    labels += [(None, 1), (5000, 1), (5001, None), labels[1], (2, 1)]
    model = toxicity.fit(documents, make_labels_df(spark, labels))
    # A few rare words get a small weight by chance. Duplicates or data leakage would make it large.
    assert {term[:4] for term, w in model.lexicon.weights.items() if w > 0.4} == {
        fold("blar")
    }
    cases = ["you blargost", "a blargost tree", "harmless", "leaked"]
    flagged = model.scored(make_documents_df(spark, enumerate(cases))).where(
        "score >= 0.5"
    )
    assert rows_of(flagged.select("text")) == [("you blargost",)]


def test_score_is_zero_without_labels(spark):
    documents = make_documents_df(spark, [(1, "any text")])
    assert (
        toxicity.fit(documents, make_labels_df(spark, []))
        .scored(documents)
        .first()
        .score
        == 0
    )


def test_held_out_f1_on_sample_corpus(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.85


def get_lookup_terms(word):
    return [word, *[f"{word[:n]}*" for n in range(4, min(len(word), 12) + 1)]]


def test_term_weights_match_python_reference(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "toxic"))
    texts = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    rows = [(fold(text), labels[doc_id]) for doc_id, text in texts if doc_id in labels]
    term_counts = Counter()
    totals = Counter()
    expected = {}
    for text, label in rows:
        totals[label] += len(words := set(text.split()))
        term_counts.update(
            (term, label) for word in words for term in get_lookup_terms(word)
        )
    for term, _ in term_counts:
        n_clean, n_toxic = n = term_counts[term, 0], term_counts[term, 1]
        rates = [
            n[label] / totals[label] / (sum(n) / totals.total()) for label in (0, 1)
        ]
        log_likelihood_ratio = sum(
            count * math.log(rate) for count, rate in zip(n, rates) if count
        )
        if (
            log_likelihood_ratio >= 6
            and n_toxic / totals[1] >= 10 * (n_clean + 0.5) / totals[0]
        ):
            expected[term] = (n_toxic / (n_toxic + n_clean + 3)) ** 2
    actual = toxicity._learn_term_weights(
        create_small_dataframe(spark, rows, "text string, label int")
    )
    assert actual == pytest.approx(expected) and expected


def test_report_matches_per_word_lookup_reference(spark, medium_dir, monkeypatch):
    original_fit, models = toxicity.fit, []
    monkeypatch.setattr(
        toxicity, "fit", lambda *args: models.append(original_fit(*args)) or models[0]
    )
    scores = queries.toxicity_scores(spark, medium_dir).select("doc_id", "score")
    weights = models[0].lexicon.weights
    exceptions = set(models[0].lexicon.exceptions)

    def iter_word_weights(variant):
        words = ["", *variant.split(), ""]
        for before, word, after in zip(words, words[1:], words[2:]):
            is_exception = exceptions & {f"{before} {word}", f"{word} {after}"}
            yield (
                0
                if is_exception
                else max(weights.get(term, 0) for term in get_lookup_terms(word))
            )

    def compute_score(text):
        max_weights = list(map(max, zip(*map(iter_word_weights, readings(text)))))
        odds = (sum(max_weights) / (len(max_weights) + 100) / models[0].threshold) ** 2
        return odds / (1 + odds)

    texts = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(scores, [(doc_id, compute_score(text)) for doc_id, text in texts])
