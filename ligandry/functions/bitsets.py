"""Set operations on fingerprints stored as arrays of on-bit indices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ligandry.arrays import offsets

_MAX_SKETCH_WORDS = 32
_TILE_COLUMNS = 64
_TILE_CELLS = 1 << 22


def to_sorted_set(bits: str) -> str:
    """Build SQL that sorts and deduplicates bits, dropping nulls. A null array becomes empty."""
    return f"sort_array(array_except(coalesce({bits}, array()), array(NULL)))"


def fold_features(features: str, n_bits: int) -> str:
    """Build SQL that folds hashed features into the on bits of an ``n_bits`` fingerprint."""
    return f"sort_array(array_distinct(transform({features}, f -> int(pmod(f, {n_bits})))))"


def intersection_size(bits: str, other: str) -> str:
    """Build SQL for the intersection size, skipping ``array_intersect`` for identical sets."""
    return f"IF({bits} = {other}, size({bits}), size(array_intersect({bits}, {other})))"


def tanimoto(n_shared: str, bits: str, other: str) -> str:
    """Build SQL for Tanimoto similarity (intersection over union); 0 for two empty sets."""
    return f"{n_shared} / greatest(size({bits}) + size({other}) - {n_shared}, 1)"


def sketch_size(hamming_distance: float) -> int:
    """Return the sketch size in words to measure roughly this distance with few collisions."""
    return min(max(int(hamming_distance / 6.5), 2), _MAX_SKETCH_WORDS)


def build_xor_sketches(sets: pa.Array, n_words: int) -> pa.StructArray:
    """XOR-fold each set's bits into a sketch with fields ``word0``, ``word1`` and so on."""
    bit = pc.list_flatten(sets).to_numpy().astype(np.int64)
    row = np.arange(len(sets)).repeat(pc.list_value_length(sets).fill_null(0))
    words = np.zeros((n_words, len(sets)), np.int64)
    np.bitwise_xor.at(
        words.ravel(), bit % n_words * len(sets) + row, 1 << (bit // n_words & 63)
    )
    return pa.StructArray.from_arrays(list(words), [f"word{n}" for n in range(n_words)])


def sketch(bits: str, n_words: int) -> Column:
    """Apply ``build_xor_sketches`` as a UDF, since Spark has no scalar function to bit-pack an array."""

    @F.arrow_udf(", ".join(f"word{n} bigint" for n in range(n_words)))
    def fold(sets: pa.Array) -> pa.Array:
        return build_xor_sketches(sets, n_words)

    return fold(bits)


def hamming_lower_bound(sketch_col: str, other: str, n_words: int) -> str:
    """Build SQL for a lower bound on the Hamming distance between two sets from their sketches.

    A few popcounts prune most pairs with no false negatives (Sandes, Teodoro and Melo 2017).
    They are summed as doubles to avoid Spark's overflow checks.
    """
    popcounts = [
        f"double(bit_count({sketch_col}.word{n} ^ {other}.word{n}))"
        for n in range(n_words)
    ]
    return f"({' + '.join(popcounts)})"


def minhash_keys(bits: str, n_keys: int, hashes_per_key: int = 5) -> Column:
    """Compute ``n_keys`` LSH keys per non-empty set, each of ``hashes_per_key`` 12-bit MinHash values.

    Sets with similarity s agree on the first j values of a key with probability s ** j. With more
    than five values the bits wrap around, so only whole keys can be compared.
    """

    @F.arrow_udf("array<bigint>")
    def minhash(sets: pa.Array) -> pa.Array:
        unique_bits, inverse = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        keys = np.zeros((len(sets), n_keys), np.int64)
        for hash_idx in range(n_keys * hashes_per_key):
            hashes = unique_bits.astype(np.uint64) + np.uint64(hash_idx + 1 << 32)
            for multiplier in (
                0xBF58476D1CE4E5B9,
                0x94D049BB133111EB,
                0x9E3779B97F4A7C15,
            ):
                hashes = (hashes ^ hashes >> 29) * np.uint64(multiplier)
            min_hashes = np.minimum.reduceat(
                (hashes >> 32).astype(np.uint32)[inverse], starts
            )
            key = keys[:, hash_idx // hashes_per_key]
            key[:] = key << 12 ^ key >> 52 & 4095 ^ min_hashes & 4095
        return pa.ListArray.from_arrays(np.arange(len(sets) + 1) * n_keys, keys.ravel())

    return minhash(bits)


def similarity_matrix(rows: pa.Table, columns: pa.Table) -> np.ndarray:
    """Compute Tanimoto similarities between two bounded blocks of ``fp_spec`` and ``on_bits``."""

    def build_incidence_matrix(block: pa.Table) -> np.ndarray:
        indices = pc.index_in(pc.list_flatten(block["on_bits"]), vocabulary).fill_null(
            len(vocabulary)
        )
        matrix = np.zeros((len(block), len(vocabulary) + 1), np.float32)
        matrix[np.arange(len(block)).repeat(count_bits(block)), indices.to_numpy()] = 1
        return matrix

    def count_bits(block: pa.Table) -> np.ndarray:
        return pc.list_value_length(block["on_bits"]).to_numpy()

    def encode_specs(block: pa.Table) -> np.ndarray:
        return (
            pc.index_in(block["fp_spec"], pc.unique(columns["fp_spec"]))
            .fill_null(-1)
            .to_numpy()
        )

    vocabulary = pc.unique(pc.list_flatten(columns["on_bits"]))
    right = build_incidence_matrix(columns)
    n_shared = (
        (right if rows is columns else build_incidence_matrix(rows)) @ right.T
    ).astype(np.int32)
    n_shared *= encode_specs(rows)[:, None] == encode_specs(columns)
    return n_shared / np.maximum(
        count_bits(rows)[:, None] + count_bits(columns) - n_shared, 1
    )


def find_similar_sets(
    rows: pa.Table, columns: pa.Table, threshold: float
) -> pa.ListArray:
    """List the column indices meeting the threshold per row, computing ``similarity_matrix`` in tiles."""
    matches = [np.zeros((0, 2), np.int64)]
    for column_start in range(0, len(columns), _TILE_COLUMNS):
        column_tile = columns.slice(column_start, _TILE_COLUMNS)
        n_rows = 1 + _TILE_CELLS // (
            1 + len(pc.unique(pc.list_flatten(column_tile["on_bits"])))
        )
        for row_start in range(0, len(rows), n_rows):
            similarities = similarity_matrix(rows.slice(row_start, n_rows), column_tile)
            matches.append(
                np.argwhere(similarities >= threshold) + [row_start, column_start]
            )
    row, column = np.concatenate(matches).T
    starts = offsets(row, len(rows)).astype(np.int32)
    return pa.ListArray.from_arrays(starts, column[row.argsort(kind="stable")])
