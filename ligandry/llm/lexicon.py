"""Match a weighted lexicon using Aho-Corasick, after normalising leetspeak and homoglyphs."""

import re
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick
import numpy as np

STEM_WILDCARD = "*"

# Digits, symbols, and Cyrillic and Greek letters used in place of a Latin letter. 1 and ! can mean
# either i or l, so both are normalised to the placeholder 1.
_HOMOGLYPHS = {
    "1": "!",
    "a": "4@аАαΑ",
    "b": "8вВΒ",
    "c": "сС",
    "e": "3еЕεΕ",
    "g": "9",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "x": "хХχΧ",
    "y": "уУΥ",
}

# Standalone numbers, exclamation marks around words and runs of symbols are not leetspeak.
_NON_LEET_CHARS = re.compile(
    r"[0-9!@$](?:(?<=[0-9])(?<![\w@$].)[0-9]*+(?![\w@$])"
    r"|(?<=!)(?:(?<!\w.)|!++|(?!\w))"
    r"|(?<=[@$])[@$]{2,}+)"
)
_LEADING_SYMBOLS = re.compile(r"[@$](?<![\w@$].)[@$]*+(?=[^\W_])")
_TRAILING_SYMBOLS = re.compile(r"[@$](?<=[^\W_].)[@$]*+(?![\w@$])")

# Invisible combining marks: the grapheme joiner and the variation selectors.
_INVISIBLE_MARKS = re.compile("[\u034f\u180b-\u180f\ufe00-\ufe0f\U000e0100-\U000e01ef]")
_HOMOGLYPH_TO_LETTER = {
    c.casefold(): letter for letter, glyphs in _HOMOGLYPHS.items() for c in glyphs
}
_INVISIBLE = "\0"


def _fold_code_point(code: int) -> int:
    """Map a code point to its canonical character, a space, or the ``_INVISIBLE`` sentinel."""
    category = unicodedata.category(character := chr(code))
    if category == "Cf" or category == "Mn" and _INVISIBLE_MARKS.match(character):
        return ord(_INVISIBLE)
    return ord(
        _HOMOGLYPH_TO_LETTER.get(character, character if category[0] in "LMN" else " ")
    )


@cache
def _bmp_fold_table() -> np.ndarray:
    return np.fromiter(map(_fold_code_point, range(0x10000)), "<u4")


def _normalise(text: str) -> str:
    return _NON_LEET_CHARS.sub(" ", unicodedata.normalize("NFKC", text).casefold())


def _fold_words(normalised: str) -> str:
    codes = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    fold_table = _bmp_fold_table()
    folded = fold_table.take(codes, mode="clip")
    if len(non_bmp := np.flatnonzero(codes >= len(fold_table))):
        folded[non_bmp] = list(map(_fold_code_point, codes[non_bmp].tolist()))
    return " ".join(
        folded.tobytes().decode("utf-32-le").replace(_INVISIBLE, "").split()
    )


def fold(text: str) -> str:
    """Fold case and homoglyphs, remove invisible characters, and join words with single spaces.

    Accents are preserved because they distinguish words in many languages.
    """
    return _fold_words(_normalise(text))


def readings(text: str) -> list[str]:
    """Return the folded text, plus any variants with symbols stripped from word boundaries.

    These symbols are ambiguous: '@' replaces a letter in '@dmin', but not in '@admin'.
    """
    variants = [text := _normalise(text)]
    for pattern in (
        (_LEADING_SYMBOLS, _TRAILING_SYMBOLS) if "@" in text or "$" in text else ()
    ):
        variants += [pattern.sub("", variant) for variant in variants]
    return list(map(_fold_words, dict.fromkeys(variants)))


def _candidate_match_key(folded: str) -> str:
    """Collapse i and l to the placeholder 1. Matches on this key must be verified afterwards."""
    return folded.replace("l", "1").replace("i", "1")


@dataclass
class Lexicon:
    """Words and phrases with their ``weights``. A term that ends in ``*`` matches any suffix.

    A match inside one of the ``exceptions``, such as 'trash' in 'trash can', is ignored.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in [
            *self.weights.items(),
            *dict.fromkeys(self.exceptions).items(),
        ]:
            pattern = f" {fold(term)}{'' if term.endswith(STEM_WILDCARD) else ' '}"
            if pattern.strip():
                entries = automaton.get(_candidate_match_key(pattern), [])
                automaton.add_word(
                    _candidate_match_key(pattern), [*entries, (pattern, weight)]
                )
        automaton.make_automaton()
        return automaton

    def hits(self, *variants: str) -> list[tuple[float, list[str]]]:
        """Return the highest-weight match at each word position across a text's ``readings``.

        Each has a weight and two contexts: the match with the previous word, and with the next.
        """
        best_matches = {}
        for text in (f" {variant} " for variant in variants):
            word_index, prev_start = 0, 0
            for start, last, weight in sorted(self._matches(text)):
                word_index = word_index + text.count(" ", prev_start, start)
                prev_start = start
                if (
                    word_index not in best_matches
                    or weight >= best_matches[word_index][0]
                ):
                    best_matches[word_index] = weight, text, start, text.find(" ", last)
        return [
            (
                weight,
                [
                    text[text.rfind(" ", 0, start) + 1 : end],
                    _match_with_next_word(text, start, end),
                ],
            )
            for weight, text, start, end in best_matches.values()
        ]

    def _matches(self, text: str) -> list[tuple[int, int, float]]:
        """Return (start, inclusive end, weight) for each match not covered by an exception."""
        matches, exception_ends = [], {}
        for last, entries in (
            self._automaton.iter(_candidate_match_key(text))
            if len(self._automaton)
            else ()
        ):
            for pattern, weight in entries:
                start = last + 1 - len(pattern)
                if any(
                    {a, b} == {"i", "l"}
                    for a, b in zip(pattern, text[start : last + 1])
                ):
                    continue
                if weight is None:
                    exception_ends |= dict.fromkeys(range(start, last), last)
                else:
                    matches.append((start, last, weight))
        return [
            match for match in matches if exception_ends.get(match[0], -1) < match[1]
        ]


def _match_with_next_word(text: str, start: int, end: int) -> str:
    return text[start + 1 : max(end, text.find(" ", end + 1))]
