"""Exact similarity join using prefix filtering: a fingerprint is shuffled once per prefix bit.

Under any global bit order, two sets with s bits in common share a bit within the first n - s + 1 of
each (Chaudhuri, Ganti and Kaushik 2006). Bits are ordered rarest first, and the whole set is
replicated to one cell (hash bucket) per prefix bit (Vernica, Carey and Li 2010). Within a cell, sets
of compatible sizes are joined on their next shared bit, filtered by sketch and verified exactly. A
pair is emitted only for its first two shared bits, which avoids duplicates. Neither signatures nor
pairs are shuffled, so shuffle size is linear in table size. Sets are compressed with ``gap_codes``
for the shuffle.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.arrays import Columns
from ligandry.functions import gap_codes
from ligandry.functions.sql import constant_array, double
from ligandry.operators.skew import Lookup
from ligandry.session import (
    materialize,
    distribute_package,
    get_compute_partition_count,
)

STRIPE_BITS = 1 << 23

_CELL_ROWS = 4096
_BITS_PER_TASK = 1 << 24
# Candidate pairs per batch for sketch filtering and for exact verification.
_FILTER_BATCH_SIZE = 1 << 13
_VERIFY_BATCH_SIZE = 1 << 16
_SKETCH_BITS = 256
_HASH_MULTIPLIER = 0x61C8864680B583EB
_MATCH_COLUMNS = ["probe_id", "target_id", "n_shared", "similarity"]


def with_prefixes(
    fingerprints: DataFrame,
    probe_overlap: float | None,
    target_overlap: float | None,
    *extra_cols: str,
) -> DataFrame:
    """Add the prefix lengths required by ``find_cell_matches``, dropping empty or incomplete rows.

    Each overlap is the minimum fraction of its bits that a set must share on that side of the join.
    """

    def prefix_length_sql(overlap: float | None) -> str:
        min_shared = (
            f"greatest(int(ceil({double(overlap or 0)} * size(on_bits) - 1e-6)), 1)"
        )
        return f"size(on_bits) - {min_shared} + 1" if overlap else "0"

    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ["fp_spec", *extra_cols]
    )
    return fingerprints.where(f"size(on_bits) > 0 AND {is_complete}").selectExpr(
        *["compound_id", "fp_spec", "on_bits"],
        f"{prefix_length_sql(probe_overlap)} AS n_asking",
        f"{prefix_length_sql(target_overlap)} AS n_answering",
        *[f"double({name}) AS {name}" for name in extra_cols],
    )


def replicate_to_tiles(
    placed: DataFrame,
    cell_keys: list[str],
    stripe_bits: int,
    n_bits: str = "size(on_bits)",
) -> DataFrame:
    """Hash each row of a cell to a ``stripe`` and replicate it to every tile with that stripe.

    A tile is a pair of stripes (``low``, ``high``). A cell of at most ``stripe_bits`` bits has a
    single stripe, and therefore a single tile.
    """
    stripe_count = F.expr(f"int(ceil(sum({n_bits}) / {stripe_bits})) AS n_stripes")
    skewed_cells = Lookup.store(
        placed.groupBy(cell_keys).agg(stripe_count).where("n_stripes > 1")
    )
    return (
        skewed_cells.join_to(placed, cell_keys, "left", salt_by="compound_id")
        .selectExpr(
            *placed.columns,
            "pmod(hash(compound_id), nvl(n_stripes, 1)) AS stripe",
            "explode(sequence(0, nvl(n_stripes, 1) - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(stripe, other) AS low",
            "greatest(stripe, other) AS high",
        )
    )


def find_cell_matches(
    sets: DataFrame,
    bit_frequencies: Sequence[int],
    threshold: float,
    larger_as_probe: bool,
    min_gaps: Mapping[str, float],
) -> DataFrame:
    """Return the pairs of sets with a similarity of at least ``threshold``.

    The result has ``probe_id``, ``target_id``, ``n_shared`` and ``similarity``.

    Bits are ordered by ``bit_frequencies``, indexed by the low-order bits of their position. A set's
    probe prefix is its first ``n_asking`` bits and its target prefix its first ``n_answering``. If
    ``larger_as_probe``, a probe is compared only with targets that precede it by size and id. Pairs
    must differ by at least ``min_gaps`` in the named columns.
    """

    def join_tile(
        tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows, (_, low, high) = pa.Table.from_batches(batches), (n.as_py() for n in tile)
        rows = rows.append_column(
            "spec", pc.index_in(rows["fp_spec"], pc.unique(rows["fp_spec"]))
        )
        for probe_stripe, target_stripe in {(low, high), (high, low)}:
            sides = _JoinSide(rows, probe_stripe, "n_asking"), _JoinSide(
                rows, target_stripe, "n_answering"
            )
            for probe, target in _iter_candidate_pairs(
                *sides, threshold, larger_as_probe
            ):
                yield _verify_candidates(
                    *sides, probe, target, threshold, larger_as_probe, min_gaps
                )

    distribute_package(sets.sparkSession)
    encoded_cols = {
        "coded": gap_codes.gap_encode("tokens"),
        "n_bits": F.size("tokens"),
        "rarest": F.expr("slice(tokens, 1, greatest(n_asking, n_answering))"),
    }
    sets = materialize(
        _tokenise_bits(sets, bit_frequencies).withColumns(encoded_cols).drop("tokens")
    )
    n_rows, n_bits = sets.selectExpr(
        "sum(size(rarest))", "sum(1D * size(rarest) * n_bits)"
    ).first()
    n_cells = 1 + (n_rows or 0) // _CELL_ROWS
    cell_rows = sets.selectExpr("*", "posexplode(rarest) AS (place, token)").selectExpr(
        "* EXCEPT (rarest, token)", f"pmod(xxhash64(fp_spec, token), {n_cells}) AS cell"
    )
    tile_keys = ["cell", "low", "high"]
    n_tasks = max(
        get_compute_partition_count(sets.sparkSession),
        math.ceil((n_bits or 0) / _BITS_PER_TASK),
    )
    tiles = replicate_to_tiles(cell_rows, ["cell"], STRIPE_BITS, "n_bits").drop(
        "n_bits"
    )
    schema = "{} bigint, {} bigint, {} int, {} double".format(*_MATCH_COLUMNS)
    return (
        tiles.repartition(n_tasks, *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(join_tile, schema)
    )


def _tokenise_bits(sets: DataFrame, bit_frequencies: Sequence[int]) -> DataFrame:
    """Replace ``on_bits`` with sorted ``tokens``: one small integer per bit, lower for rarer bits."""
    n_low_bits = (len(bit_frequencies) - 1).bit_length()
    bounds = sets.selectExpr(
        "min(array_min(on_bits))", "max(array_max(on_bits))"
    ).first()
    lowest, highest = ((bound or 0) >> n_low_bits for bound in bounds)
    ranks = constant_array(
        np.argsort(bit_frequencies, kind="stable").argsort().tolist()
    )
    rank = f"shiftleft({ranks}[int(bit & {len(bit_frequencies) - 1})], {(highest - lowest).bit_length()})"
    token = f"{rank} | (shiftright(bigint(bit), {n_low_bits}) - ({lowest}L))"
    tokens = f"sort_array(transform(on_bits, bit -> {token})) AS tokens"
    return sets.selectExpr("* EXCEPT (on_bits)", tokens)


class _JoinSide:
    """The probes or targets of a stripe, with one row in ``entries`` per possible second shared bit.

    ``start``, ``first`` and ``second`` are indices into ``tokens``, which encode the bits in
    ascending order within each set. A set that can match on a single shared bit also has an entry
    with ``second == first``.
    """

    def __init__(self, rows: pa.Table, stripe: int, prefix: str):
        in_prefix = rows["place"].to_numpy() < rows[prefix].to_numpy()
        self.rows = rows = rows.filter(
            in_prefix & (rows["stripe"].to_numpy() == stripe)
        )
        sets = gap_codes.decode(rows["coded"])
        self.tokens = tokens = sets.flatten().to_numpy()
        size = sets.value_lengths().to_numpy()
        start = size.cumsum() - size
        prefix_length = rows[prefix].to_numpy()
        first = start + rows["place"].to_numpy()
        needs_two_bits = prefix_length < size
        second, row = _expand_ranges(
            first + needs_two_bits, start + prefix_length - first
        )
        signature = tokens[first][row] * 0x2545F4914F6CDD1D + tokens[second]
        key = signature * _HASH_MULTIPLIER >> 32 << 32 | size[row]
        self.entries = Columns(key=key, row=row, second=second)[key.argsort()]
        ids = rows["compound_id"].to_numpy().astype(np.int64)
        spec = rows["spec"].to_numpy()
        self.sets = Columns(id=ids, spec=spec, size=size, start=start, first=first)
        folded = np.zeros((len(size), _SKETCH_BITS), np.uint8)
        set_idx = np.arange(len(size))
        slots = (set_idx * _SKETCH_BITS).repeat(size) + (
            tokens * _HASH_MULTIPLIER >> 56 & _SKETCH_BITS - 1
        )
        np.add.at(folded.ravel(), slots, np.uint8(1))
        self.sketches = (
            np.packbits(folded & 1, axis=1).view(np.uint64).take(self.entries.row, 0)
        )

    def at(self, entries: np.ndarray) -> Columns:
        selected = self.entries[entries]
        return Columns(
            **vars(self.sets[selected.row]), row=selected.row, second=selected.second
        )


def _iter_candidate_pairs(
    probes: _JoinSide, targets: _JoinSide, threshold: float, larger_as_probe: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of entry pairs that match on signature and pass size and sketch filters."""
    probe_entries = probes.entries
    target_keys = targets.entries.key
    size = probe_entries.key & 0xFFFFFFFF
    max_distance_ratio = (1 - threshold) / (1 + threshold)
    max_shared = (
        (probes.sets.start + probes.sets.size)[probe_entries.row]
        - probe_entries.second
        + 1
    )
    max_size = max_shared * (1 + threshold) / threshold - size + 1e-6
    max_size = max_size.clip(0, size if larger_as_probe else 2**31 - 1).astype(np.int64)
    starts = target_keys.searchsorted(
        probe_entries.key - size + np.ceil(threshold * size - 1e-6).astype(np.int64)
    )
    counts = np.maximum(
        target_keys.searchsorted(probe_entries.key - size + max_size, "right") - starts,
        0,
    )
    max_distance = (max_distance_ratio * (size + max_size) + 1e-6).astype(np.uint32)
    buffer = []
    n_buffered = 0
    for batch in _iter_batch_slices(counts):
        target, probe = _expand_ranges(starts[batch], counts[batch])
        words = targets.sketches.take(target, axis=0)
        words ^= probes.sketches[batch].take(probe, axis=0)
        # The multiplication sums the four words' popcounts into the most significant byte.
        distance = np.bitwise_count(words).view(np.uint32).ravel() * 0x01010101 >> 24
        candidate_idx = np.flatnonzero(distance <= max_distance[batch].take(probe))
        probe = probe[candidate_idx] + batch.start
        target = target[candidate_idx]
        in_range = (
            distance[candidate_idx]
            <= max_distance_ratio * (size[probe] + (target_keys[target] & 0xFFFFFFFF))
            + 1e-6
        )
        buffer.append(np.stack([probe[in_range], target[in_range]]))
        if (n_buffered := n_buffered + in_range.sum()) > _VERIFY_BATCH_SIZE:
            yield tuple(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(np.hstack(buffer))


def _verify_candidates(
    probes: _JoinSide,
    targets: _JoinSide,
    probe: np.ndarray,
    target: np.ndarray,
    threshold: float,
    larger_as_probe: bool,
    min_gaps: Mapping[str, float],
) -> pa.RecordBatch:
    """Compute exact similarities and return the candidates that match.

    To avoid duplicates, a pair is kept only if it was joined on its first two shared bits.
    """

    def count_shared(
        probe_ends: np.ndarray, target_ends: np.ndarray, limit: float
    ) -> np.ndarray:
        counts, pair, i, j = (
            np.zeros(len(p), np.int32),
            np.arange(len(p)),
            p.start,
            t.start,
        )
        while len(pair):
            pending = (
                (i < probe_ends[pair])
                & (j < target_ends[pair])
                & (counts[pair] < limit)
            )
            pair, i, j = (column.compress(pending) for column in (pair, i, j))
            probe_token = probes.tokens[i]
            target_token = targets.tokens[j]
            counts[pair] += probe_token == target_token
            i, j = i + (probe_token <= target_token), j + (probe_token >= target_token)
        return counts

    p, t = probes.at(probe), targets.at(target)
    is_eligible = (p.spec == t.spec) & (
        probes.tokens[p.first] == targets.tokens[t.first]
    )
    is_eligible &= probes.tokens[p.second] == targets.tokens[t.second]
    is_eligible &= count_shared(p.second, t.second, 2) == (p.second > p.first)
    if larger_as_probe:
        is_eligible &= (p.size > t.size) | (p.id > t.id)
    for name, min_gap in min_gaps.items():
        difference = (
            probes.rows[name].to_numpy()[p.row] - targets.rows[name].to_numpy()[t.row]
        )
        is_eligible &= ~(np.abs(difference) < min_gap)
    p, t = p[is_eligible], t[is_eligible]
    n_shared = count_shared(p.start + p.size, t.start + t.size, math.inf)
    similarity = n_shared / (p.size + t.size - n_shared)
    is_match = (similarity >= threshold) & ((p.second > p.first) | (n_shared == 1))
    return pa.record_batch(
        [column[is_match] for column in (p.id, t.id, n_shared, similarity)],
        _MATCH_COLUMNS,
    )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the ranges, and the range index of each value."""
    range_idx = np.arange(len(starts)).repeat(lengths)
    return (
        np.arange(len(range_idx))
        + (starts + lengths - lengths.cumsum()).take(range_idx),
        range_idx,
    )


def _iter_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to about ``_FILTER_BATCH_SIZE``."""
    boundaries = np.flatnonzero(np.diff(sizes.cumsum() // _FILTER_BATCH_SIZE)) + 1
    return (slice(start, end) for start, end in pairwise([0, *boundaries, len(sizes)]))
