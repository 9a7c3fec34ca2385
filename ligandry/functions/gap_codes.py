"""Compact binary encoding of sorted sets, for joins that shuffle each set many times.

A set is delta-encoded, and the gaps are stored as 7-bit varints (Williams and Zobel 1999). The least
significant group comes first, and the high bit marks every subsequent byte. A sparse fingerprint
thus takes just over one byte per set bit. Any list of integers round-trips losslessly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_VARINT_LIMITS = np.array([1 << n_bits for n_bits in range(7, 64, 7)], np.uint64)


def gap_encode(bits_col: str) -> Column:
    """Apply ``encode`` to a column of sets."""

    @F.arrow_udf("binary")
    def encode_sets(sets: pa.Array) -> pa.Array:
        return encode(sets)

    return encode_sets(bits_col)


def encode(sets: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(sets).fill_null(0).to_numpy()
    values = pc.list_flatten(sets).to_numpy().astype(np.int64)
    set_offsets = np.append(0, sizes.cumsum())
    gaps = np.diff(values, prepend=0)
    first_indices = set_offsets[:-1][sizes > 0]
    gaps[first_indices] = values[first_indices]
    byte_lengths = 1 + _VARINT_LIMITS.searchsorted(gaps.view(np.uint64), "right")
    byte_offsets = np.append(0, byte_lengths.cumsum())
    byte_indices = np.arange(byte_offsets[-1]) - byte_offsets[:-1].repeat(byte_lengths)
    data = (
        gaps.repeat(byte_lengths) >> 7 * byte_indices & 127 | (byte_indices > 0) << 7
    ).astype(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets[set_offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sets), buffers).cast(
        pa.binary()
    )


def decode(encoded: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    data = np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8)
    gaps = data[data < 128].astype(np.int64)
    continuation_offsets = np.flatnonzero(data >= 128)
    ordinals = np.arange(len(continuation_offsets))
    gap_indices = continuation_offsets - ordinals - 1
    byte_indices = (
        1
        + ordinals
        - np.maximum.accumulate(ordinals * (np.diff(gap_indices, prepend=-1) > 0))
    )
    np.add.at(gaps, gap_indices, (data[continuation_offsets] & 127) << 7 * byte_indices)
    byte_offsets = np.append(0, pc.binary_length(encoded).to_numpy().cumsum())
    set_offsets = byte_offsets - continuation_offsets.searchsorted(byte_offsets)
    prefix_sums = np.append(0, gaps.cumsum())
    values = prefix_sums[1:] - prefix_sums[set_offsets[:-1]].repeat(
        np.diff(set_offsets)
    )
    return pa.ListArray.from_arrays(set_offsets, values)
