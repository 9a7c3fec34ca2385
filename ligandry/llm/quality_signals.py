"""Count-based text quality signals for any language with whitespace-separated words."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry import arrays
from ligandry.llm import words
from ligandry.llm.tables import text_or_empty

# RE2 pattern for each word category.
_WORD_PATTERNS = {
    "n_plain_words": r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$",
    "n_short_words": r"^\p{Ll}{1,3}[,.]?$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_letterless_words": r"^\PL*$",
    "n_mark_runs": r"[!?#*$%&|<>=_~^]{2}",
    "n_sentence_ends": r"\pL[.!?。]$",
}
_WORD_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_top_word",
    "n_echoes",
    "n_repeat_words",
    *_WORD_PATTERNS,
)


def per_word(count: str) -> str:
    return f"{count} / greatest(n_words, 1)"


def compute_signals(documents: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return ``passthrough_cols`` and the quality signals computed over each full ``text``.

    Null text is treated as empty. Words are split on ASCII whitespace and compared exactly.

    - ``n_words``, ``n_distinct_words``: word counts; ``word_chars``: total code points in words
    - ``n_top_word``: count of the most frequent word; ``n_echoes``: words equal to the previous one
    - ``n_repeat_words``: words in trigrams that occur more than once in the text
    - ``n_plain_words``, ``n_short_words``, ``n_capital_words``, ``n_letterless_words``,
      ``n_mark_runs`` and ``n_sentence_ends``: words matching each of the ``_WORD_PATTERNS``
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line
    """
    schema = ", ".join(f"{name} bigint" for name in _WORD_COUNT_FIELDS)
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return documents.select(
        F.struct(*passthrough_cols).alias("beside"),
        words.apply_text_udf(_count_words, F.col("text"), schema).alias("counts"),
        F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]")).alias("n_symbols"),
        lines.alias("lines"),
    ).selectExpr(
        "beside.*",
        "counts.*",
        "bigint(n_symbols) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
    )


def _count_words(texts: pa.StringArray) -> pa.StructArray:
    tokenized = words.split_words(texts)
    doc_indices = words.get_parent_indices(tokenized)
    encoded = tokenized.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, values.cumsum())[tokenized.offsets.to_numpy()])

    def lookup_and_sum(vocab_values: pa.Array) -> np.ndarray:
        return sum_per_text(vocab_values.to_numpy(zero_copy_only=False)[word_ids])

    # Two n-grams share an id only if they have the same words and start in the same text.
    unigram_ids = pd.factorize(doc_indices * len(vocabulary) + word_ids)[0]
    bigram_ids = pd.factorize(unigram_ids[:-1] * len(word_ids) + unigram_ids[1:])[0]
    trigram_ids = pd.factorize(bigram_ids[:-1] * len(word_ids) + unigram_ids[2:])[0]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)[:, None]
        + np.arange(3)
    ] = True
    counts = [
        np.diff(tokenized.offsets.to_numpy()),
        lookup_and_sum(pc.utf8_length(vocabulary)),
        sum_per_text(np.diff(np.maximum.accumulate(unigram_ids), prepend=-1)),
        -arrays.min_per_group(
            doc_indices, -np.bincount(unigram_ids)[unigram_ids], len(texts)
        ),
        sum_per_text(np.diff(unigram_ids, prepend=-1) == 0),
        sum_per_text(is_repeated),
        *[
            lookup_and_sum(pc.match_substring_regex(vocabulary, pattern))
            for pattern in _WORD_PATTERNS.values()
        ],
    ]
    return pa.StructArray.from_arrays(
        [n.astype(np.int64) for n in counts], _WORD_COUNT_FIELDS
    )
