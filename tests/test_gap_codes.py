"""Tests for delta encoding of integer sets as byte strings."""

import pyarrow as pa

from ligandry.functions import gap_codes


def test_integer_lists_round_trip():
    boundaries = [
        limit + offset for limit in (2**7, 2**14, 2**31, 2**56) for offset in (-1, 0)
    ]
    int_lists = [
        [],
        [0],
        *([value] for value in boundaries),
        boundaries,
        [],
        [-(2**63), -1, 2**63 - 1],
        [9, 3],
        [],
    ]
    encoded = gap_codes.encode(pa.array([[5], *int_lists])[1:])
    assert gap_codes.decode(encoded).to_pylist() == int_lists
    assert (
        gap_codes.decode(pa.chunked_array([encoded[3:7], encoded[7:]])).to_pylist()
        == int_lists[3:]
    )
    assert gap_codes.decode(encoded[:0]).to_pylist() == []


def test_sparse_fingerprint_uses_one_byte_per_set_bit():
    (encoded,) = gap_codes.encode(pa.array([list(range(0, 2000, 40))])).to_pylist()
    assert len(encoded) == 50
