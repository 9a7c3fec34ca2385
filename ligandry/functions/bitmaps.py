"""Exact similarity search between two bounded blocks of fingerprints, 64 pairs per machine word.

A bitmap index records which targets have each bit. Summing the bitmaps of a probe's bits with
bit-sliced arithmetic gives its intersection size with every target (Rinfret et al. 2001).
The rarest bits are counted first, and the rest only for pairs that can still match.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ligandry.arrays import Columns, rows_of

# Targets per chunk, target bits per chunk and words per addition, sized to fit in the CPU cache.
_CHUNK_ROWS = 4096
_CHUNK_BITS = 1 << 18
_BATCH_WORDS = 16000
# Counting one pair individually costs about as much as counting this many with bitmaps.
_PAIRS_PER_LOOKUP = 200


def find_block_matches(
    probes: pa.Table, targets: pa.Table, thresholds: np.ndarray
) -> Iterator[Columns]:
    """Yield ``probe``, ``target``, ``n_shared`` and ``similarity`` for pairs meeting the probe's threshold.

    Both blocks need ``fp_spec`` and non-empty ``on_bits`` sets. Pairs are yielded in bounded batches.
    """
    for spec in pc.unique(targets["fp_spec"]).drop_null():
        probe_rows, target_rows = (
            np.flatnonzero(pc.equal(block["fp_spec"], spec).fill_null(False))
            for block in (probes, targets)
        )
        sets = probes["on_bits"].take(probe_rows), targets["on_bits"].take(target_rows)
        for matches in (
            _find_set_matches(*sets, thresholds[probe_rows]) if len(probe_rows) else ()
        ):
            matches.probe, matches.target = (
                probe_rows[matches.probe],
                target_rows[matches.target],
            )
            yield matches


class _EncodedSets:
    """Flattened sets. Each bit is encoded as its 1-based index in ``vocabulary``, or 0 if absent."""

    def __init__(self, sets: pa.ChunkedArray, vocabulary: pa.Array):
        self.sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        self._starts = np.append(0, self.sizes.cumsum())
        self._codes = (
            pc.index_in(pc.list_flatten(sets), vocabulary).fill_null(-1).to_numpy() + 1
        )
        self._filler = len(vocabulary) + 1

    def runs(self, order: np.ndarray, max_rows: int) -> list[np.ndarray]:
        """Split the ordered rows into chunks with bounded row and bit counts."""
        weights = np.maximum(self.sizes[order] * max_rows, _CHUNK_BITS)
        splits = (
            np.flatnonzero(
                np.diff((weights.cumsum() - weights) // (_CHUNK_BITS * max_rows))
            )
            + 1
        )
        return [order[start:end] for start, end in pairwise([0, *splits, len(order)])]

    def by_position(self, rows: np.ndarray) -> np.ndarray:
        """Return a matrix with one column of sorted codes per set, padded with a sentinel code."""
        indices, column = rows_of(self._starts, rows)
        codes = np.full((self.sizes[rows].max(), len(rows)), self._filler, np.int32)
        codes[indices - self._starts[rows][column], column] = self._codes[indices]
        return np.sort(codes, axis=0)

    def bitmaps(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bitmaps over ``rows`` and each code's bitmap id. Absent codes share an empty bitmap."""
        indices, column = rows_of(self._starts, rows)
        codes = self._codes[indices]
        n_words = -(-len(rows) // 64)
        present = np.bincount(codes, minlength=self._filler + 1) > 0
        bitmap_ids = present.cumsum() * present
        words = np.zeros((present.sum() + 1, n_words), np.int64)
        np.add.at(
            words.ravel(),
            bitmap_ids[codes] * n_words + (column >> 6),
            1 << (column & 63),
        )
        return words, bitmap_ids


def _find_set_matches(
    probe_sets: pa.ChunkedArray, target_sets: pa.ChunkedArray, thresholds: np.ndarray
) -> Iterator[Columns]:
    # Batch sets by size and threshold so that one minimum overlap applies to all of their pairs.
    bits, counts = pc.value_counts(pc.list_flatten(target_sets)).flatten()
    vocabulary = bits.take(pc.sort_indices(counts))
    probes = _EncodedSets(probe_sets, vocabulary)
    targets = _EncodedSets(target_sets, vocabulary)
    chunks = targets.runs(targets.sizes.argsort(kind="stable"), _CHUNK_ROWS)
    batch_rows = _BATCH_WORDS * 64 // max(len(chunks[0]), 512)
    batches = [
        (rows, probes.by_position(rows), thresholds[rows].min() - 1e-9)
        for rows in probes.runs(np.lexsort([thresholds, probes.sizes]), batch_rows)
    ]
    for chunk in chunks:
        (words, bitmap_ids), (min_size, max_size) = (
            targets.bitmaps(chunk),
            targets.sizes[chunk[[0, -1]]],
        )
        for rows, codes, threshold in batches:
            min_overlap = max(
                int(
                    np.ceil(
                        threshold / (1 + threshold) * (probes.sizes[rows[0]] + min_size)
                    )
                ),
                1,
            )
            if min_overlap > min(len(codes), max_size):
                continue
            row, column, n_shared = _find_overlap_candidates(
                words, bitmap_ids.take(codes), min_overlap
            )
            probe, target = rows[row], chunk[column]
            similarity = n_shared / (
                probes.sizes[probe] + targets.sizes[target] - n_shared
            )
            pairs = Columns(
                probe=probe, target=target, n_shared=n_shared, similarity=similarity
            )
            if (is_match := similarity >= thresholds[probe]).any():
                yield pairs[is_match]


def _find_overlap_candidates(
    words: np.ndarray, bitmap_ids: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, ...]:
    """Return probe, target and exact overlap for a superset of the pairs meeting ``min_overlap``."""
    n_suffix = max(min_overlap - 4 - (len(bitmap_ids) - min_overlap) // 4, 0)
    prefix, suffix = np.split(bitmap_ids, [len(bitmap_ids) - n_suffix])
    row, column, counts = _filter_by_min_count(
        _bit_sliced_sum(words, prefix), min_overlap - n_suffix
    )
    if (
        n_suffix
        and len(row) * _PAIRS_PER_LOOKUP > bitmap_ids.shape[1] * words.shape[1] * 64
    ):
        return _filter_by_min_count(_bit_sliced_sum(words, bitmap_ids), min_overlap)
    suffix_words = words.take(
        (suffix * words.shape[1]).take(row, axis=1) + (column >> 6)
    )
    return row, column, counts + (suffix_words >> (column & 63) & 1).sum(axis=0)


def _bit_sliced_sum(words: np.ndarray, bitmap_ids: np.ndarray) -> list[np.ndarray]:
    """Sum the bitmaps in each column of ``bitmap_ids`` into bit slices, least significant first."""
    pending = [[] for _ in range(len(bitmap_ids).bit_length())]

    def carry_save_add(carry: np.ndarray, level: int) -> None:
        while len(operands := pending[level]) == 2:
            a, b = operands.pop(), operands[0]
            a ^= b
            b ^= carry
            carry ^= a
            a |= b
            a ^= carry
            operands[0], carry, level = carry, a, level + 1
        operands.append(carry)

    for ids in bitmap_ids:
        carry_save_add(words.take(ids, axis=0), 0)
    for level, operands in enumerate(pending):
        if len(operands) == 2:
            carry_save_add(np.zeros_like(operands[0]), level)
    return [operands[0] for operands in pending]


def _filter_by_min_count(
    bit_slices: list[np.ndarray], min_count: int
) -> tuple[np.ndarray, ...]:
    """Return the row, column and value of each count that is at least ``min_count``."""
    mask = np.full_like(bit_slices[0], -1)
    for level, bit_slice in enumerate(bit_slices):
        (np.bitwise_and if min_count >> level & 1 else np.bitwise_or)(
            mask, bit_slice, out=mask
        )
    if not len(nonzero_idx := np.flatnonzero(mask != 0)):
        return nonzero_idx, nonzero_idx, nonzero_idx
    mask_bits = np.unpackbits(mask.take(nonzero_idx).view(np.uint8), bitorder="little")
    positions = np.flatnonzero(mask_bits.view(bool))
    word, bit = nonzero_idx[positions >> 6], positions & 63
    counts = sum(
        (bit_slice.take(word) >> bit & 1) << level
        for level, bit_slice in enumerate(bit_slices)
    )
    row, word = np.divmod(word, mask.shape[1])
    return row, 64 * word + bit, counts
