"""Detect personal data (PII) using regex matching, validation and context-word scoring.

Detection is a single projection of built-in functions, with no shuffle. The patterns are written to
run in linear time, even on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.llm import spans

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "serial",
    "isbn",
    "invoice",
    "order",
    "tracking",
    "dummy",
)

_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def _extract_characters(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(
        min_digits, max_digits
    )


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in ``value`` pass the Luhn (mod 10) checksum."""
    reversed_digits = F.reverse(_extract_characters(value, "[0-9]")).cast("array<int>")
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    digit_sums = F.transform(weighted, lambda n: n - 9 * (n > 9).cast("int"))
    return F.aggregate(digit_sums, F.lit(0), lambda total, n: total + n) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check whether ``value`` passes the ISO 13616 (IBAN) checksum.

    With the first four characters moved to the end and A-Z read as 10-35, it must equal 1 mod 97.
    """
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        _extract_characters(rotated, "[0-9A-Z]"), lambda c: F.conv(c, 36, 10)
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return F.concat(remainder.cast("string"), number).cast("int") % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


def _is_card_number(value: Column) -> Column:
    return F.when(_has_digit_count(value, 16, 19), passes_luhn(value))


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _has_valid_check_letter(value: Column) -> Column:
    letter = F.substr(
        F.lit(_CHECK_LETTERS), F.left(value, F.lit(8)).cast("int") % 23 + 1, F.lit(1)
    )
    return value.endswith(letter)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match of the Java regex ``pattern`` that passes ``validator`` gets the base ``score``.
    ``CONTEXT_BOOST`` is added if a ``context`` word is nearby, and ``NEGATIVE_CONTEXT_PENALTY`` is
    subtracted if one of the ``NEGATIVE_CONTEXT_WORDS`` is.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...] = ()
    validator: Callable[[Column], Column] | None = None


_CARD_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# These score high enough to meet the default threshold regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("email", "e-mail", "contact", "kontakt", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "server", "client", "adresse", "dirección"),
        _is_ip_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[\x20-]?[0-9]){15,}+", 0.8, _CARD_WORDS, _is_card_number
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        lambda value: _has_digit_count(value, 8, 15),
    ),
)

EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})\b",
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod_97,
    ),
    Recognizer(
        "short_card",
        r"3(?<![0-9][\x20-]?.)[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![\x20-]?[0-9])",
        0.6,
        _CARD_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "us_ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        _is_social_security_number,
    ),
    Recognizer(
        "spanish_id",
        r"[0-9](?<!\w.)[0-9]{7}-?[A-Z]\b",
        0.6,
        ("dni", "nif", "documento"),
        _has_valid_check_letter,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![\w+][.-]?|[0-9]\x20)(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[.-])"
        r"[0-9]{3}[.-][0-9]{4}(?![\w-])",
        0.4,
        _PHONE_WORDS,
    ),
)

DEFAULT_RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    alternation = "|".join(map(re.escape, words))
    return (
        context.rlike(rf"(?iu)(?<!\pL)(?:{alternation})(?!\pL)").cast("int")
        if words
        else F.lit(0)
    )


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def score_match(match: Column) -> Column:
        context_chars = F.lit(CONTEXT_CHARS)
        context = F.concat_ws(
            " ",
            F.right(match.before, context_chars),
            F.left(match.after, context_chars),
        )
        score = (
            recognizer.score
            + CONTEXT_BOOST * _contains_any_word(context, recognizer.context)
            - NEGATIVE_CONTEXT_PENALTY
            * _contains_any_word(context, NEGATIVE_CONTEXT_WORDS)
        )
        score = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 6)
        kind = F.lit(recognizer.kind)
        return F.struct(
            kind.alias("kind"), match.start, match.end, score.alias("score")
        )

    matches = spans.find_matches(text, recognizer.pattern)
    if recognizer.validator:
        matches = F.filter(matches, lambda match: recognizer.validator(match.value))
    return F.transform(matches, score_match)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``: (kind, start, end, score) spans, ordered by recognizer, then start.

    Matches are leftmost and non-overlapping within a kind. A match that fails validation is dropped,
    and its substrings are not retried. The context window is ``CONTEXT_CHARS`` characters on each
    side, truncated at the adjacent match of the same pattern.

    Returns one row per input row with the spans for its full text, even if its id is null or
    duplicated. Null or empty text has no spans. An existing ``personal_data`` column is overwritten,
    and all other columns pass through. Empty input produces empty output.
    """
    scored_spans = F.concat(
        *[_find_scored_spans(F.col("text"), recognizer) for recognizer in recognizers]
    )
    return documents.withColumn(
        "personal_data", F.filter(scored_spans, lambda span: span.score >= min_score)
    )
