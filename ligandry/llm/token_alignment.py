"""Align two tokenizers' output by byte offset and count aligned token id pairs across a corpus.

Documents are shuffled by their full text, so each distinct text is tokenized and aligned once. Its
id pairs are weighted by the number of documents with that text, and its metrics are joined back to
each of those documents.

The pair count table grows with the corpus. The most frequent pairs are broadcast, up to a
configurable limit. The rest go through a shuffle join, which is then free of hot keys.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry import arrays
from ligandry.llm import words
from ligandry.llm.subword_models import SubwordModel
from ligandry.llm.tables import text_or_empty
from ligandry.operators.skew import Lookup
from ligandry.session import materialize, resolve_output_dir
from ligandry.sources import storage

# 34 MB at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2_000_000

_ID_BITS = 32
_COUNT_FIELDS = ("n_a", "n_b", "n_groups", "n_links")
_PAIRS_SCHEMA = "pairs array<bigint>, uses array<int>"
_ALIGNMENT_SCHEMA = (
    f"{' bigint, '.join(_COUNT_FIELDS)} bigint, groups string, {_PAIRS_SCHEMA}"
)


@dataclass
class Aligner:
    """Aligns two tokenizers, A and B. Neither may have tokens that span a word boundary."""

    a: SubwordModel
    b: SubwordModel

    def alignment(self, text: Column) -> Column:
        """Tokenize the space-prefixed text with both models and return the alignment as a struct.

        Token boundaries shared by both tokenizers split the tokens into ``groups``, serialised as
        ``a1,a2|b1;a3|b2,b3``. A link is an A token and a B token whose byte ranges overlap.
        ``pairs`` lists the linked ids, packed as ``a_id << 32 | b_id``, and ``uses`` holds the link
        count for each pair. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts.

        A text has no tokens if it is null, empty, or does not round-trip through both tokenizers.
        """
        aligner_bc = SparkSession.active().sparkContext.broadcast(self)
        return words.apply_text_udf(
            lambda texts: aligner_bc.value.align(texts),
            text,
            _ALIGNMENT_SCHEMA,
            2 * words.BATCH_BYTES,
        )

    def align(self, texts: pa.StringArray) -> pa.StructArray:
        """Align a batch of texts. Tokens never span words, so each distinct word is aligned once."""
        word_lists = _split_space_prefixed_words(texts)
        encoded, text_idx = (
            word_lists.values.dictionary_encode(),
            words.get_parent_indices(word_lists),
        )
        (a_ids, b_ids), is_lossless = self._encode(encoded.dictionary)
        groups, links = self._groups_and_links(a_ids, b_ids)

        word_idx = encoded.indices.to_numpy()
        has_tokens = arrays.total(text_idx, ~is_lossless[word_idx], len(texts)) == 0
        word_idx, text_idx = (
            word_idx[has_tokens[text_idx]],
            text_idx[has_tokens[text_idx]],
        )
        counts = [
            arrays.total(
                text_idx, lists.value_lengths().to_numpy()[word_idx], len(texts)
            )
            for lists in (a_ids, b_ids, groups, links)
        ]
        group_strings = _to_list_array(
            text_idx, pc.binary_join(groups, ";").take(word_idx), len(texts)
        )
        pairs, link_counts = _count_pairs_per_text(
            links, word_idx, text_idx, len(texts)
        )
        columns = [*counts, pc.binary_join(group_strings, ";"), pairs, link_counts]
        return pa.StructArray.from_arrays(
            columns, [*_COUNT_FIELDS, "groups", "pairs", "uses"]
        )

    @cached_property
    def _models(self) -> tuple[SubwordModel, SubwordModel]:
        for model in self.a, self.b:
            if pc.any(pc.match_substring_regex(model.token_bytes, "[!-~] ")).as_py():
                raise ValueError(
                    "Cannot align a tokenizer whose tokens span several words"
                )
        return self.a, self.b

    def _encode(self, vocab: pa.StringArray) -> tuple[list[pa.ListArray], np.ndarray]:
        """Return each model's token ids per word, and a mask of words that round-trip in both.

        Words that fail to round-trip get empty id lists.
        """
        word_list, model_ids, is_lossless = (
            vocab.to_pylist(),
            [],
            np.ones(len(vocab), bool),
        )
        for model in self._models:
            ids = pa.array(model.encode(word_list), pa.list_(pa.int32()))
            tokens = pa.ListArray.from_arrays(
                ids.offsets, model.token_bytes.take(ids.values)
            )
            is_lossless &= np.asarray(
                pc.equal(pc.binary_join(tokens, b""), vocab.cast("binary"))
            )
            model_ids.append(ids)
        flattened = [(ids.values, words.get_parent_indices(ids)) for ids in model_ids]
        return [
            _to_list_array(
                word_idx[is_lossless[word_idx]],
                ids.filter(is_lossless[word_idx]),
                len(vocab),
            )
            for ids, word_idx in flattened
        ], is_lossless

    def _groups_and_links(
        self, a_ids: pa.ListArray, b_ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each word's serialised groups and the packed id pair of each of its links."""
        a = a_ids.values.to_numpy()
        b = b_ids.values.to_numpy()
        word_idx = words.get_parent_indices(a_ids)
        a_ends = pc.binary_length(self.a.token_bytes).to_numpy()[a].cumsum()
        b_ends = pc.binary_length(self.b.token_bytes).to_numpy()[b].cumsum()
        # Between consecutive boundaries from either tokenizer, exactly one A and one B token overlap.
        ends, end_counts = np.unique(
            np.concatenate([a_ends, b_ends]), return_counts=True
        )
        a_idx = a_ends.searchsorted(ends)
        b_idx = b_ends.searchsorted(ends)
        is_group_end = end_counts == 2

        def format_groups(ids: np.ndarray, last_idx: np.ndarray) -> pa.StringArray:
            offsets = np.append(0, last_idx + 1).astype(np.int32)
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, pc.cast(ids, "string")), ","
            )

        groups = format_groups(a, a_idx[is_group_end]), format_groups(
            b, b_idx[is_group_end]
        )
        pairs = a[a_idx].astype(np.int64) << _ID_BITS | b[b_idx]
        return (
            _to_list_array(
                word_idx[a_idx[is_group_end]],
                pc.binary_join_element_wise(*groups, "|"),
                len(a_ids),
            ),
            _to_list_array(word_idx[a_idx], pairs, len(a_ids)),
        )


def _to_list_array(parent_idx: np.ndarray, values, n_lists: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        arrays.offsets(parent_idx, n_lists).astype(np.int32), values
    )


def _split_space_prefixed_words(texts: pa.StringArray) -> pa.ListArray:
    """Prepend a space, then split before each inner space that follows a visible ASCII character."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = words.get_bytes_and_offsets(prefixed)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_word_start[offsets - 1] = False
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    text_offsets = starts.searchsorted(offsets).astype(np.int32)
    return pa.ListArray.from_arrays(text_offsets, words.from_bytes(data, starts))


def _count_pairs_per_text(
    links: pa.ListArray, word_idx: np.ndarray, parent_idx: np.ndarray, n_texts: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's distinct linked id pairs and their occurrence counts."""
    pairs, pair_idx = np.unique(links.values.to_numpy(), return_inverse=True)
    link_idx, word_pos = arrays.rows_of(links.offsets.to_numpy(), word_idx)
    keys, counts = np.unique(
        parent_idx[word_pos] << _ID_BITS | pair_idx[link_idx], return_counts=True
    )
    text_idx, pair_idx = np.divmod(keys, 1 << _ID_BITS)
    return _to_list_array(text_idx, pairs[pair_idx], n_texts), _to_list_array(
        text_idx, counts.astype(np.int32), n_texts
    )


@dataclass(frozen=True)
class CorpusAlignment:
    """Output tables of ``align_corpus``.

    ``pair_counts`` has ``a_id``, ``b_id``, ``n_documents`` (the number of documents in which they
    are linked) and ``is_best`` (whether that count is the highest for the A id, including ties).

    ``documents`` has ``doc_id``, the counts and ``groups`` from ``Aligner.alignment``, ``n_best``
    (the number of its ``is_best`` links) and ``count_sum`` (the sum of its links' corpus counts).
    """

    pair_counts: DataFrame
    documents: DataFrame


def align_corpus(
    documents: DataFrame,
    aligner: Aligner,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> CorpusAlignment:
    """Align each document's full text and compute corpus frequency metrics for its links.

    Serialised groups are several times larger than their text, so ``transform_groups`` can shrink
    them before they are written. ``max_broadcast_pairs`` affects the query plan but not the result.

    Each input row is returned once and counts as a document, even if it is a duplicate or its id is
    null or duplicated. Texts without tokens get zero counts and empty groups. Other columns are
    ignored. Empty input yields empty tables.
    """
    text_key = F.unhex(F.sha2(text_or_empty(), 256)).alias("text_key")
    aligned = (
        documents.groupBy(text_or_empty().alias("text"))
        .agg(F.count("*").alias("n_copies"))
        .select(
            text_key, "n_copies", aligner.alignment(F.col("text")).alias("alignment")
        )
        .select("text_key", "n_copies", "alignment.*")
        .withColumn("groups", transform_groups(F.col("groups")))
    )
    output_dir = resolve_output_dir(documents.sparkSession, None, "token_alignment")
    texts = storage.write_table(aligned, output_dir, "texts")
    counts = _pair_counts(texts)
    metrics = Lookup.store(_with_corpus_metrics(texts, counts, max_broadcast_pairs))
    ids = materialize(
        documents.select("doc_id", text_key, F.spark_partition_id().alias("part"))
    )
    return CorpusAlignment(
        counts.selectExpr(
            "a_id", f"int(pair % {1 << _ID_BITS}) AS b_id", "n_documents", "is_best"
        ),
        metrics.join_to(ids, ["text_key"], salt_by="doc_id, part").select(
            "doc_id", *_COUNT_FIELDS, "n_best", "count_sum", "groups"
        ),
    )


def _pair_counts(texts: DataFrame) -> DataFrame:
    """Compute each pair's document frequency and flag the most frequent pairs per A id.

    The window is partitioned by A id, so each partition has at most one row per B token.
    """
    return materialize(
        texts.selectExpr("explode(pairs) AS pair", "n_copies")
        .groupBy("pair")
        .agg(F.sum("n_copies").alias("n_documents"))
        .selectExpr("*", f"int(shiftright(pair, {_ID_BITS})) AS a_id")
        .selectExpr(
            "*", "n_documents = max(n_documents) OVER (PARTITION BY a_id) AS is_best"
        )
    )


def _frequent_pairs(counts: DataFrame, max_pairs: int) -> arrays.Columns:
    """Collect all pairs whose count meets a power-of-two threshold, sorted by ``pair``.

    The threshold is chosen so that at most ``max_pairs`` rows are returned.
    """
    log2_count = F.floor(F.log2("n_documents"))
    min_bucket, n_pairs = 0, 0
    for bucket, bucket_size in sorted(
        counts.groupBy(log2_count).count().collect(), reverse=True
    ):
        if (n_pairs := n_pairs + bucket_size) > max_pairs:
            min_bucket = bucket + 1
            break
    table = (
        counts.where(log2_count >= min_bucket).drop("a_id").toArrow().sort_by("pair")
    )
    return arrays.Columns(
        **{name: table[name].to_numpy() for name in table.column_names}
    )


def _with_corpus_metrics(
    texts: DataFrame, counts: DataFrame, max_pairs: int
) -> DataFrame:
    """Replace each text's pairs with its ``n_best`` and ``count_sum`` metrics."""
    frequent_pairs_bc = texts.sparkSession.sparkContext.broadcast(
        _frequent_pairs(counts, max_pairs)
    )

    @F.arrow_udf(f"n_best bigint, count_sum bigint, {_PAIRS_SCHEMA}")
    def aggregate_frequent(pairs: pa.Array, link_counts: pa.Array) -> pa.Array:
        return _settle(pairs, link_counts, frequent_pairs_bc.value)

    partial_metrics = materialize(
        texts.withColumn(
            "settled", aggregate_frequent.asNondeterministic()("pairs", "uses")
        ).select("text_key", *_COUNT_FIELDS, "groups", "settled.*")
    )
    rare_pair_metrics = (
        partial_metrics.selectExpr(
            "text_key", "inline(arrays_zip(pairs, uses)) AS (pair, n)"
        )
        .join(counts, "pair")
        .groupBy("text_key")
        .agg(
            F.expr("sum(IF(is_best, n, 0)) AS more_best"),
            F.expr("sum(n * n_documents) AS more"),
        )
    )
    return partial_metrics.join(rare_pair_metrics, "text_key", "left").selectExpr(
        "text_key",
        *_COUNT_FIELDS,
        "groups",
        "n_best + zeroifnull(more_best) AS n_best",
        "count_sum + zeroifnull(more) AS count_sum",
    )


def _settle(
    pairs: pa.ListArray, link_counts: pa.ListArray, lookup: arrays.Columns
) -> pa.StructArray:
    """Return each text's partial sums over the pairs in ``lookup``, and its unmatched pairs."""
    n_texts = len(pairs)
    text_idx = words.get_parent_indices(pairs)
    keys = pairs.flatten().to_numpy()
    counts = link_counts.flatten().to_numpy()
    lookup_idx = lookup.pair.searchsorted(keys)
    is_match = lookup_idx < len(lookup)
    is_match[is_match] = lookup.pair[lookup_idx[is_match]] == keys[is_match]
    matched = lookup[lookup_idx[is_match]]
    sums = np.zeros((2, n_texts), np.int64)
    for total, weight in zip(sums, (matched.is_best, matched.n_documents)):
        np.add.at(total, text_idx[is_match], weight * counts[is_match].astype(np.int64))
    unmatched = [
        _to_list_array(text_idx[~is_match], values[~is_match], n_texts)
        for values in (keys, counts)
    ]
    return pa.StructArray.from_arrays(
        [*sums, *unmatched], ["n_best", "count_sum", "pairs", "uses"]
    )
