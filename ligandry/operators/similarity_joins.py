"""Tanimoto similarity joins between large fingerprint tables.

The exact self-join uses a filter-and-verify approach:

1. Generate a few signatures per fingerprint, such that any two similar fingerprints share one.
2. Equi-join on the signature to generate candidate pairs. Hot signatures are extended with more
   bits for as long as that lowers the join cost. Those that remain skewed, such as a large family
   of analogues, are split into bounded tiles, which spreads them across tasks without losing pairs.
3. Prune nearly all dissimilar pairs in the join condition, using set size and bit sketch bounds.
4. Join the remaining candidates to their fingerprints and compute the exact similarity.

When there would be too many signatures to shuffle, a block nested loop join is used instead, with
``functions.bitmaps`` scoring all pairs of two bounded blocks at once. Signature collisions increase
with table size, so large tables of sparse fingerprints are joined by ``prefix_cells``, which does
not shuffle signatures.

Inputs are materialized tables with a unique ``compound_id``, ``fp_spec``, and ``on_bits`` as a set.
Signatures work best for sparse fingerprints such as circular ones. Dense ones, such as path
fingerprints, share many signatures by chance, so the join is still exact but slow.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.arrays import Columns, serialize_table, deserialize_tables
from ligandry.functions import bitsets
from ligandry.functions.bitmaps import find_block_matches
from ligandry.functions.sql import constant_array, double
from ligandry.operators.prefix_cells import (
    find_cell_matches,
    replicate_to_tiles,
    with_prefixes,
)
from ligandry.operators.skew import Lookup, salted_join
from ligandry.session import (
    materialize,
    repartition_for_compute,
    distribute_package,
    get_compute_partition_count,
    union_all,
)

TILE_ROWS = 4096
BLOCK_BITS = 1 << 21
# Above this total number of on bits, sparse fingerprints are joined by cell instead of signature.
MAX_SIGNED_BITS = 1 << 19

# Shuffling and sorting one join row costs about as much as comparing this many pairs.
_PAIRS_PER_ROW = 16
# Unrelated fingerprints are rarely more similar than this.
_CHANCE_SIMILARITY = 0.2
# Widen MinHash bands only when a row would collide with many times this number of dissimilar rows.
_DISSIMILAR_ROWS = 1 << 15
_MIN_BAND_WIDTH = 3
_CELL_ROWS = 1024
_PAIR_COLUMNS = ["compound_a", "compound_b", "similarity"]
_HIGH_THRESHOLD = 0.6
_MAX_BUFFERED_MATCHES = 1 << 20
_SIZE_BAND_RATIO = 1.2
_FREQUENCY_BUCKETS = 4096
_BIT_CLASSES = 8
_MAX_DIFFERING_FOR_PAIRS = 28
_ROUNDING_TOLERANCE = double(1e-12)

# A signature ends with the token at index ``place``. A pair that first collides there has at most
# ``n_before`` of its ``needed`` shared tokens before it. Whole-set signatures have a null ``place``.
_WHOLE_SET_SIGNATURE_FIELDS = ("int(NULL) AS place", "0 AS n_before", "0 AS needed")
_MAX_OVERLAP_SQL = "least(n_bits, n_bits - place + n_before)"
_MAX_NEXT_POSITION_SQL = "least(size(tokens) - needed + n_before + 1, size(tokens) - 1)"


def find_similar_pairs(
    fingerprints: DataFrame,
    threshold: float,
    tile_rows: int = TILE_ROWS,
    differing_by: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return all pairs at or above ``threshold``: ``compound_a`` < ``compound_b``, ``similarity``.

    ``differing_by`` maps column names to the minimum absolute difference required of a pair. The
    filter is part of the join condition, so rejected pairs are never shuffled.
    """
    (n_words, use_bit_pairs), min_diffs = (
        _choose_join_params(fingerprints, threshold),
        differing_by or {},
    )
    if use_bit_pairs and _count_on_bits(fingerprints) > MAX_SIGNED_BITS:
        prefixed = with_prefixes(
            fingerprints, threshold, 2 * threshold / (1 + threshold), *min_diffs
        )
        return _to_ordered_pairs(
            materialize(
                find_cell_matches(
                    prefixed,
                    _rank_bits_by_frequency(fingerprints),
                    threshold,
                    True,
                    min_diffs,
                )
            )
        )
    sketched = _with_sketch(fingerprints, n_words, threshold, *min_diffs)
    tokenised = materialize(
        _tokenise_by_frequency(sketched, _rank_bits_by_frequency(fingerprints))
    )
    # The larger set of a pair is the probe. The overlap must cover a greater fraction of the smaller
    # set, so the target side needs fewer signatures.
    probes = _prefix_signatures(tokenised, "bar * n_bits", use_bit_pairs)
    targets = _prefix_signatures(
        tokenised, "2 * bar / (1 + bar) * n_bits", use_bit_pairs
    )
    probe_is_larger = (
        "p.n_bits > t.n_bits OR p.n_bits = t.n_bits AND p.compound_id > t.compound_id"
    )
    predicates = [
        f"({probe_is_larger})",
        *[
            f"abs(p.{name} - t.{name}) >= {double(min_diff)}"
            for name, min_diff in min_diffs.items()
        ],
    ]
    candidates = _candidates(
        probes, targets, n_words, tile_rows, " AND ".join(predicates), *min_diffs
    )
    return _to_ordered_pairs(
        _verify_candidates(candidates, fingerprints, fingerprints, threshold)
    )


def find_approx_similar_pairs(
    fingerprints: DataFrame,
    threshold: float,
    recall: float = 0.99,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Approximate ``find_similar_pairs`` with MinHash LSH, comparing only rows in the same cell.

    A pair exactly at the threshold is found with probability at least ``recall``, and identical
    fingerprints are always found. The hashes are fixed, so results are deterministic. Each row is
    shuffled once per band and comparisons within a cell are cheap, so a few narrow bands are used.
    Cells larger than ``block_bits`` are split into stripes, with one tile per pair of stripes.
    """
    _check_threshold(threshold)
    distribute_package(fingerprints.sparkSession)
    non_empty = fingerprints.where("size(on_bits) > 0").select(
        "compound_id", "fp_spec", "on_bits"
    )
    n_rows = non_empty.count() + 1
    band_width = max(
        int(math.log(n_rows / _DISSIMILAR_ROWS, 1 / _CHANCE_SIMILARITY)),
        _MIN_BAND_WIDTH,
    )
    n_bands = math.ceil(
        math.log1p(-recall) / math.log1p(-min(threshold**band_width, recall))
    )
    cells_sql = f"transform(bands, b -> int(pmod(xxhash64(fp_spec, b), {1 + n_rows // _CELL_ROWS})))"
    banded = non_empty.withColumn(
        "bands", bitsets.minhash_keys("on_bits", n_bands, band_width)
    )
    bucketed = materialize(
        banded.selectExpr(*non_empty.columns, f"{cells_sql} AS cells")
    )
    bucketed = bucketed.selectExpr("*", "posexplode(cells) AS (band_no, cell)")
    tiles = replicate_to_tiles(bucketed, ["band_no", "cell"], block_bits)

    def find_pairs_in_tile(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows, (band_no, _, low, high) = pa.Table.from_batches(batches), (
            n.as_py() for n in tile_key
        )
        sides = [
            rows.filter(rows["stripe"].to_numpy() == stripe) for stripe in (low, high)
        ]
        ids = [side["compound_id"].to_numpy().astype(np.int64) for side in sides]
        band_cells = [
            pc.list_flatten(side["cells"]).to_numpy().reshape(-1, n_bands)
            for side in sides
        ]
        for matches in find_block_matches(
            *sides, np.full(len(sides[0]), float(threshold))
        ):
            a = ids[0][matches.probe]
            b = ids[1][matches.target]
            # Emit a pair only from the first band it collides in, to deduplicate without a shuffle.
            earlier_collisions = (
                band_cells[0][matches.probe, :band_no]
                == band_cells[1][matches.target, :band_no]
            )
            pairs = [np.minimum(a, b), np.maximum(a, b), matches.similarity]
            if (
                is_new := ~earlier_collisions.any(axis=1) & ((a < b) | (low < high))
            ).any():
                yield pa.record_batch(
                    [column[is_new] for column in pairs], _PAIR_COLUMNS
                )

    keys = ["band_no", "cell", "low", "high"]
    schema = "{} bigint, {} bigint, {} double".format(*_PAIR_COLUMNS)
    return (
        repartition_for_compute(tiles, *keys)
        .groupBy(keys)
        .applyInArrow(find_pairs_in_tile, schema)
    )


def similarity_join(
    probes: DataFrame,
    targets: DataFrame,
    threshold: float,
    tile_rows: int = TILE_ROWS,
    wanted: int | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return ``probe_id``, ``target_id``, ``n_shared``, ``similarity`` at or above ``threshold``.

    Probes may have a higher per-row threshold in ``bar`` and a tie-breaking ``last_id``. Targets
    below ``bar``, or exactly at it with a higher id, may then be omitted, which makes the search
    much cheaper. So may targets outside a probe's top ``wanted`` matches, with ties broken by the
    lower id.
    """
    _check_threshold(threshold)
    if threshold < _HIGH_THRESHOLD:
        return _block_nested_loop_join(probes, targets, threshold, wanted, block_bits)
    (n_words, use_bit_pairs), bit_ranks = _choose_join_params(
        targets, threshold
    ), _rank_bits_by_frequency(targets)
    if (
        use_bit_pairs
        and _count_on_bits(probes) + _count_on_bits(targets) > MAX_SIGNED_BITS
    ):
        prefixed = with_prefixes(probes, threshold, None).union(
            with_prefixes(targets, None, threshold)
        )
        return materialize(find_cell_matches(prefixed, bit_ranks, threshold, False, {}))
    tokenised = (
        materialize(
            _tokenise_by_frequency(
                _with_sketch(fingerprints, n_words, threshold), bit_ranks
            )
        )
        for fingerprints in (probes, targets)
    )
    sides = [
        _prefix_signatures(side, "bar * n_bits", use_bit_pairs) for side in tokenised
    ]
    candidates = _candidates(*_with_size_bands(*sides), n_words, tile_rows, "true")
    return _verify_candidates(candidates, probes, targets, threshold)


def _block_nested_loop_join(
    probes: DataFrame,
    targets: DataFrame,
    threshold: float,
    wanted: int | None,
    block_bits: int,
) -> DataFrame:
    """Compare every probe block with every target block.

    At a low threshold each set has hundreds of signatures and most pairs share one. Blocks are
    materialized once and read by many tasks, so compute grows with the pair count but disk usage
    does not.
    """

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in zip(*batch.columns)):
            matches = _iter_tile_matches(
                *(deserialize_tables([block]) for block in tile)
            )
            for chunk in _keep_top_matches(matches, wanted) if wanted else matches:
                yield pa.record_batch(vars(chunk))

    distribute_package(probes.sparkSession)
    probe_blocks = _pack_blocks(
        probes, block_bits, *_probe_bounds_sql(probes, threshold)
    ).toDF("probes")
    target_blocks = _pack_blocks(targets, block_bits).toDF("targets")
    schema = "probe_id bigint, target_id bigint, n_shared int, similarity double"
    return probe_blocks.crossJoin(
        target_blocks.hint("shuffle_replicate_nl")
    ).mapInArrow(compare_blocks, schema)


def _pack_blocks(
    fingerprints: DataFrame, block_bits: int, *extra_exprs: str
) -> DataFrame:
    """Materialize serialized blocks of about ``block_bits`` on bits, grouping sets by size."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            _split_batches_by_bits(batches, block_bits), key=itemgetter(0)
        ):
            block = pa.Table.from_batches([chunk for _, chunk in chunks])
            yield pa.record_batch({"block": [serialize_table(block)]})

    non_empty = fingerprints.where("size(on_bits) > 0").selectExpr(
        "fp_spec", "on_bits", *extra_exprs, "bigint(compound_id) AS compound_id"
    )
    n_bits = _count_on_bits(non_empty)
    n_partitions = max(
        math.ceil(n_bits / block_bits),
        math.isqrt(get_compute_partition_count(fingerprints.sparkSession)) + 1,
    )
    by_size = non_empty.repartitionByRange(
        n_partitions, "fp_spec", F.size("on_bits"), *non_empty.columns[2:]
    )
    return materialize(by_size.mapInArrow(serialize_blocks, "block binary"))


def _split_batches_by_bits(
    batches: Iterator[pa.RecordBatch], block_bits: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at block boundaries, yielding each slice with its block id."""
    bit_offset = 0
    for batch in filter(len, batches):
        end_offsets = (
            bit_offset + pc.list_value_length(batch["on_bits"]).to_numpy().cumsum()
        )
        block_ids, starts = np.unique(end_offsets // block_bits, return_index=True)
        yield from zip(
            block_ids, (batch[a:b] for a, b in pairwise([*starts, len(batch)]))
        )
        bit_offset = end_offsets[-1]


def _iter_tile_matches(probes: pa.Table, targets: pa.Table) -> Iterator[Columns]:
    probe_ids, thresholds, last_ids = (
        probes[name].to_numpy() for name in ("compound_id", "bar", "last_id")
    )
    target_ids = targets["compound_id"].to_numpy()
    for matches in find_block_matches(probes, targets, thresholds):
        pairs = Columns(
            probe_id=probe_ids[matches.probe],
            target_id=target_ids[matches.target],
            n_shared=matches.n_shared.astype(np.int32),
            similarity=matches.similarity,
        )
        passes_cutoff = (matches.similarity > thresholds[matches.probe]) | (
            pairs.target_id <= last_ids[matches.probe]
        )
        if passes_cutoff.any():
            yield pairs[passes_cutoff]


def _keep_top_matches(chunks: Iterator[Columns], wanted: int) -> Iterator[Columns]:
    """Yield the top ``wanted`` matches per probe, pruning the buffer whenever it fills up."""

    def select_top_matches() -> Columns:
        matches = Columns(
            **{
                name: np.concatenate([vars(c)[name] for c in buffer])
                for name in vars(buffer[0])
            }
        )
        matches = matches[
            np.lexsort([matches.target_id, -matches.similarity, matches.probe_id])
        ]
        return matches[
            np.arange(len(matches)) - matches.probe_id.searchsorted(matches.probe_id)
            < wanted
        ]

    buffer, n_new = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (n_new := n_new + len(chunk)) > _MAX_BUFFERED_MATCHES:
            buffer, n_new = [select_top_matches()], 0
    if buffer:
        yield select_top_matches()


def with_similarity(
    pairs: DataFrame, one: str, other: str, threshold: float
) -> DataFrame:
    """Add ``n_shared`` and ``similarity`` for two set columns, and filter by ``threshold``."""
    # Wrap the intersection in a generator so it is computed once, not again in the filter.
    return (
        pairs.selectExpr(
            "*", f"explode(array({bitsets.intersection_size(one, other)})) AS n_shared"
        )
        .selectExpr("*", f"{bitsets.tanimoto('n_shared', one, other)} AS similarity")
        .where(f"similarity >= {double(threshold)}")
    )


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("A similarity join needs a threshold above 0 and at most 1")


def _choose_join_params(fingerprints: DataFrame, threshold: float) -> tuple[int, bool]:
    """Choose the words per sketch and whether to use bit-pair signatures. Both affect only speed.

    The larger the Hamming distance allowed between matching sets, the wider the sketch needed to
    measure it, and the more bit pairs each prefix contains.
    """
    _check_threshold(threshold)
    mean_size = fingerprints.selectExpr("avg(size(on_bits))").first()[0] or 0
    max_distance = 2 * mean_size * (1 - threshold) / (1 + threshold)
    return bitsets.sketch_size(max_distance), max_distance <= _MAX_DIFFERING_FOR_PAIRS


def _count_on_bits(fingerprints: DataFrame) -> int:
    return fingerprints.selectExpr("sum(array_size(on_bits))").first()[0] or 0


def _rank_bits_by_frequency(fingerprints: DataFrame) -> Sequence[int]:
    """Rank a fixed number of bit buckets by frequency. The order does not affect correctness."""
    bits = fingerprints.selectExpr("explode(on_bits) AS bit")
    counts = bits.groupBy(F.expr(f"bit & {_FREQUENCY_BUCKETS - 1}")).count().collect()
    ranks = [0] * _FREQUENCY_BUCKETS
    for rank, (bucket, _) in enumerate(sorted(counts, key=lambda row: row[::-1])):
        ranks[bucket] = rank
    return ranks


def _probe_bounds_sql(fingerprints: DataFrame, threshold: float) -> list[str]:
    probe_threshold, last_id = (
        ("bar", "last_id") if "bar" in fingerprints.columns else ("NULL", "NULL")
    )
    return [
        f"greatest({probe_threshold}, {double(threshold)}) AS bar",
        f"coalesce({last_id}, {(1 << 63) - 1}) AS last_id",
    ]


def _with_sketch(
    fingerprints: DataFrame, n_words: int, threshold: float, *extra_columns: str
) -> DataFrame:
    distribute_package(fingerprints.sparkSession)
    non_empty = fingerprints.where("size(on_bits) > 0")
    return non_empty.withColumn(
        "sketch", bitsets.sketch("on_bits", n_words)
    ).selectExpr(
        "compound_id",
        "on_bits",
        *extra_columns,
        "xxhash64(fp_spec) AS spec",
        "xxhash64(fp_spec, on_bits) AS whole",
        "double(size(on_bits)) AS n_bits",
        *_probe_bounds_sql(fingerprints, threshold),
        *[f"coalesce(sketch.word{i}, 0) AS word{i}" for i in range(n_words)],
    )


def _tokenise_by_frequency(sketched: DataFrame, bit_ranks: Sequence[int]) -> DataFrame:
    token = f"shiftleft({constant_array(bit_ranks)}[int(bit & {_FREQUENCY_BUCKETS - 1})], 48) ^ bit"
    tokens = f"sort_array(transform(on_bits, bit -> {token})) AS tokens"
    return sketched.selectExpr("* EXCEPT (on_bits)", tokens)


def _prefix_signatures(
    tokenised: DataFrame, min_overlap_sql: str, use_bit_pairs: bool
) -> DataFrame:
    """Return one row per signature of each set, given the minimum overlap required for a match.

    Prefix filtering: under any global order, two sets that share s bits share one of the first
    n - s + 1 bits of each (Chaudhuri, Ganti and Kaushik 2006). Single bits of a folded fingerprint
    are not very selective, so ``use_bit_pairs`` builds signatures from two bits of one class: with
    c classes, two of the first c + 1 shared bits fall in the same class (Wang et al. 2016).
    """
    n_extra_tokens = _BIT_CLASSES if use_bit_pairs else 0
    required_overlap = f"int(ceil({min_overlap_sql} - 1e-6))"
    prefix = (
        f"slice(tokens, 1, size(tokens) - {required_overlap} + 1 + {n_extra_tokens})"
    )
    rows = tokenised.selectExpr(
        "*",
        f"{required_overlap} <= {n_extra_tokens} AS tiny",
        f"posexplode({prefix}) AS (place, token)",
    )
    paired_token = "token"
    if (
        use_bit_pairs
    ):  # Sets whose overlap may be too small for a pair also get single-bit signatures.
        preceding_tokens = "slice(tokens, 1, IF(tiny, place + 1, place))"
        rows = rows.selectExpr("*", f"explode({preceding_tokens}) AS partner")
        rows = rows.where(f"(token ^ partner) & {_BIT_CLASSES - 1} = 0")
        paired_token = "partner"
    return rows.selectExpr(
        *tokenised.columns,
        f"xxhash64(spec, token, {paired_token}) AS signature",
        "place",
        f"{n_extra_tokens} AS n_before",
        f"{required_overlap} AS needed",
    ).union(tokenised.selectExpr("*", "whole", *_WHOLE_SET_SIGNATURE_FIELDS))


def _with_size_bands(probes: DataFrame, targets: DataFrame) -> list[DataFrame]:
    """Hash the target's size band into each signature, replicating probes to all feasible bands.

    A pair that first collides late in a probe's prefix has little overlap, so its target must be
    small. Signatures of frequent bits sort last, and therefore join only a fraction of the targets.
    """

    def size_band_sql(size: str) -> str:
        return f"IF(place IS NULL, 0, floor(log({double(_SIZE_BAND_RATIO)}, greatest({size}, 1))))"

    max_target_size = f"floor({_MAX_OVERLAP_SQL} * (1 + bar) / bar - n_bits + 1e-6)"
    probe_bands = f"explode(sequence({size_band_sql('ceil(bar * n_bits - 1e-6)')}, {size_band_sql(max_target_size)}))"
    signature = F.expr("IF(place IS NULL, signature, xxhash64(signature, band))")
    return [
        side.withColumn("band", F.expr(band_sql))
        .withColumn("signature", signature)
        .drop("band")
        for side, band_sql in (
            (probes, probe_bands),
            (targets, size_band_sql("n_bits")),
        )
    ]


def _lengthened(rows: DataFrame) -> DataFrame:
    """Extend each signature with every possible next shared token, saving it as ``parent``.

    A set that may have no further shared token also keeps a signature of the original length.
    """
    start_position = "IF(needed <= n_before + 1, place, place + 1)"
    extended_columns = {
        "signature": F.expr("xxhash64(parent, tokens[next])"),
        "place": F.col("next"),
        "n_before": F.expr("n_before + 1"),
    }
    next_positions = (
        f"explode(sequence({start_position}, {_MAX_NEXT_POSITION_SQL})) AS next"
    )
    return (
        rows.selectExpr("*", "signature AS parent", next_positions)
        .withColumns(extended_columns)
        .drop("next")
    )


def _compute_signature_stats(
    probes: DataFrame, targets: DataFrame, *keys: str
) -> DataFrame:
    """Compute per-signature row counts, join cost (``work``) and rows if extended (``n_longer``)."""
    n_next = f"{_MAX_NEXT_POSITION_SQL} - place AS n_next"
    join_cost = f"n_probes * n_targets + {double(_PAIRS_PER_ROW)} * (n_probes + n_targets) AS work"
    tagged_probes = probes.selectExpr(*keys, n_next, "1D AS probe", "0D AS target")
    return (
        tagged_probes.union(targets.selectExpr(*keys, n_next, "0D", "1D"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(probe) AS n_probes"),
            F.expr("sum(target) AS n_targets"),
            F.expr("sum(n_next) AS n_longer"),
        )
        .selectExpr("*", join_cost)
    )


def _refine_signatures(
    probes: DataFrame, targets: DataFrame, tile_rows: int
) -> list[DataFrame]:
    """Extend signatures while that lowers the join cost; return both sides with a ``tile`` key."""
    may_reduce_cost = f"n_probes * n_targets > {double(2 * _PAIRS_PER_ROW)} * n_longer"
    is_oversized = f"greatest(n_probes, n_targets) > {tile_rows}"
    sides, tiled_sides = [probes, targets], []

    def filter_sides(signatures: Lookup, how: str) -> list[DataFrame]:
        return [
            signatures.join_to(side, ["signature"], how, "compound_id")
            for side in sides
        ]

    while True:
        hot_signatures = Lookup.store(
            _compute_signature_stats(*sides, "signature").where(
                f"{may_reduce_cost} OR {is_oversized}"
            )
        )
        to_extend = to_evaluate = hot_signatures.where(may_reduce_cost)
        if should_extend := hot_signatures.n_rows and not to_evaluate.rows.isEmpty():
            extended_stats = _compute_signature_stats(
                *map(_lengthened, filter_sides(to_evaluate, "semi")),
                "parent",
                "signature",
            )
            extended_stats = extended_stats.groupBy(F.expr("parent AS signature")).agg(
                F.expr("sum(work) AS after")
            )
            to_extend = Lookup.store(
                to_evaluate.join_to(extended_stats, ["signature"]).where("after < work")
            )
            should_extend = to_extend.n_rows
        unchanged_sides = filter_sides(to_extend, "anti") if should_extend else sides
        tiled_sides.append(
            _with_tile_keys(
                *unchanged_sides, hot_signatures.where(is_oversized), tile_rows
            )
        )
        if not should_extend:
            return list(map(union_all, zip(*tiled_sides)))
        sides = [
            _lengthened(materialize(side)).drop("parent")
            for side in filter_sides(to_extend, "semi")
        ]


def _candidates(
    probes: DataFrame,
    targets: DataFrame,
    n_words: int,
    tile_rows: int,
    test: str,
    *extra_columns: str,
) -> DataFrame:
    """Return the distinct pairs that share a signature and pass the overlap and sketch bounds.

    Identical sets share all signatures, so they are paired only on the whole-set hash, ``whole``.
    ``test`` is an extra join predicate on probe ``p`` and target ``t``, and may reference
    ``extra_columns``.
    """
    word_columns = [f"word{i}" for i in range(n_words)]
    max_overlap = f"{_MAX_OVERLAP_SQL} AS most_shared"
    projection = [
        "tile",
        "compound_id",
        "whole",
        "n_bits",
        max_overlap,
        *word_columns,
        *extra_columns,
    ]
    probes, targets = _refine_signatures(probes, targets, tile_rows)
    # Minimum overlap as a fraction of the summed set sizes; slightly higher for ids above last_id.
    min_overlap_ratio = f"bar / (1 + bar) - {_ROUNDING_TOLERANCE} AS share"
    probes = probes.selectExpr(
        *projection, min_overlap_ratio, "last_id", "signature = whole AS by_whole"
    )
    probes = repartition_for_compute(probes, "tile")
    targets = repartition_for_compute(targets.selectExpr(*projection), "tile")
    total_bits = "(p.n_bits + t.n_bits)"
    required_overlap = f"IF(t.compound_id > p.last_id, p.share + 2 * {_ROUNDING_TOLERANCE}, p.share) * {total_bits}"
    join_condition = f"""p.tile = t.tile
        AND least(p.most_shared, t.most_shared) >= p.share * {total_bits}
        AND {total_bits} - {bitsets.hamming_lower_bound("p", "t", n_words)} >= 2 * {required_overlap}
        AND (p.whole != t.whole OR p.by_whole)
        AND ({test})"""
    pairs = probes.alias("p").join(
        targets.alias("t").hint("merge"), F.expr(join_condition)
    )
    pairs = pairs.selectExpr("p.compound_id AS probe_id", "t.compound_id AS target_id")
    return repartition_for_compute(pairs, "probe_id", "target_id").distinct()


def _with_tile_keys(
    probes: DataFrame, targets: DataFrame, oversized: Lookup, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` join key to both sides, splitting oversized signatures into a grid of tiles."""
    grids = oversized.select(
        "signature",
        f"greatest(int(ceil(n_probes / {tile_rows})), 1) AS n_rows",
        f"greatest(int(ceil(n_targets / {tile_rows})), 1) AS n_columns",
    )

    def assign_tiles(side: DataFrame, hash_axis: str, other: str) -> DataFrame:
        replicated = grids.join_to(
            side, ["signature"], "left", salt_by="compound_id"
        ).selectExpr(
            "*",
            f"pmod(hash(compound_id), nvl(n_{hash_axis}s, 1)) AS {hash_axis}_no",
            f"explode(nvl(sequence(0, n_{other}s - 1), array(0))) AS {other}_no",
        )
        return replicated.selectExpr(
            *side.columns, "xxhash64(signature, row_no, column_no) AS tile"
        )

    return assign_tiles(probes, "row", "column"), assign_tiles(targets, "column", "row")


def _verify_candidates(
    candidates: DataFrame, probes: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidates by exact similarity, salting the fingerprint joins to handle hot ids."""
    pairs = materialized = materialize(candidates)
    for fingerprints, side, other_side in (
        (targets, "target", "probe"),
        (probes, "probe", "target"),
    ):
        aliased = fingerprints.selectExpr(
            f"compound_id AS {side}_id",
            f"fp_spec AS {side}_spec",
            f"on_bits AS {side}_bits",
        )
        pairs = salted_join(
            pairs, aliased, [f"{side}_id"], f"{other_side}_id", like=materialized
        )
    return (
        pairs.where("probe_spec = target_spec")
        .transform(with_similarity, "probe_bits", "target_bits", threshold)
        .select("probe_id", "target_id", "n_shared", "similarity")
    )


def _to_ordered_pairs(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "least(probe_id, target_id) AS compound_a",
        "greatest(probe_id, target_id) AS compound_b",
        "similarity",
    )
