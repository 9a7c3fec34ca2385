"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ligandry import arrays
from ligandry.llm import words
from ligandry.llm.gray_index import GrayIndex
from ligandry.llm.tables import (
    DOCUMENT_KEY,
    pack_document,
    document_key,
    unpack_document,
)
from ligandry.operators.graphs import connected_components
from ligandry.operators.skew import Lookup
from ligandry.session import materialize

SEED = 42

_BYTE_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words if there are fewer. A text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return words.apply_text_udf(
        partial(_fingerprints, length=shingle_words), text, "bigint"
    )


def _fingerprints(texts: pa.StringArray, length: int) -> pa.Array:
    hashes, text_idx = _shingle_hashes(words.split_words(pc.ascii_lower(texts)), length)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view(np.int64))


def _shingle_hashes(texts: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and the index of its source text."""
    data, offsets = words.get_bytes_and_offsets(texts.values)
    joined = np.insert(data, offsets[1:], ord(" ")).tobytes()
    starts = offsets + np.arange(len(offsets))
    text_offsets = texts.offsets.to_numpy()
    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - length + 1, n_words > 0)
    shingle_idx, text_idx = arrays.rows_of(
        np.append(0, n_shingles.cumsum()), np.arange(len(texts))
    )
    start = (
        shingle_idx + (text_offsets[:-1] - n_shingles.cumsum() + n_shingles)[text_idx]
    )
    end = np.minimum(start + length, text_offsets[text_idx + 1])
    shingles = map(
        joined.__getitem__, map(slice, starts[start].data, (starts[end] - 1).data)
    )
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(start)
        ),
        text_idx,
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    index: GrayIndex = GrayIndex(max_distance=2),
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    The result has ``doc_id``, the document key, ``fingerprint``, ``component_id`` (the lowest id in
    the component), ``component_size`` and ``is_first`` (true for the document with that id).
    Fingerprints are deduplicated before the search, so exact duplicates add no candidate pairs.

    Each input row is returned once, grouped by its full text. Null and empty texts have fingerprint
    0 and are matched like any other. Null ids sort last, so ``component_id`` is null only if every
    id in the component is null. Ties on id are broken by text hash. Other columns are ignored.
    Empty input yields an empty result.
    """
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_key)"
    simhash = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", *document_key(), simhash))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.expr(f"min({sort_key}) AS first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        index.links(distinct_fingerprints.select("fingerprint"))
    )
    duplicates = Lookup.store(
        components.select("node AS fingerprint", "component")
        .join_to(distinct_fingerprints, ["fingerprint"], "left")
        .where("component IS NOT NULL OR n > 1")
    ).rows
    totals = duplicates.where("component IS NOT NULL").groupBy("component")
    totals = totals.agg(
        F.min("first").alias("first_of_all"), F.sum("n").alias("n_in_all")
    )
    groups = (
        Lookup.store(totals)
        .join_to(duplicates, ["component"], "left", salt_by="fingerprint")
        .selectExpr(
            "fingerprint", "nvl(first_of_all, first) AS first", "nvl(n_in_all, n) AS n"
        )
    )
    return (
        Lookup.store(groups)
        .join_to(fingerprints, ["fingerprint"], "left", salt_by="id_key")
        .selectExpr(
            "doc_id",
            *DOCUMENT_KEY,
            "fingerprint",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(n, 1) AS component_size",
            f"first IS NULL OR first <=> {sort_key} AS is_first",
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    index: GrayIndex = GrayIndex(max_distance=2),
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group, even if its first row is duplicated."""
    duplicates = Lookup.store(
        near_duplicates(documents, shingle_words, index)
        .where("component_size > 1")
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .where("NOT is_first OR count > 1")
    )
    rows = pack_document(documents, *document_key())
    result = duplicates.join_to_few(rows, DOCUMENT_KEY, "anti")
    ties = duplicates.where("is_first")
    if not ties.rows.isEmpty():
        deduped = ties.join_to_few(rows, DOCUMENT_KEY, "semi").dropDuplicates(
            list(DOCUMENT_KEY)
        )
        result = result.unionByName(deduped)
    return unpack_document(result)
