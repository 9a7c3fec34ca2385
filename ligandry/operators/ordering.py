"""Global row numbers and order statistics, computed without a single-partition sort."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ligandry.functions.sql import constant_array
from ligandry.session import materialize, get_compute_partition_count

_QUANTILE_GRID_SIZE = 1000
_MAX_LISTED = 10_000


def sort_with_partition_offsets(rows: DataFrame, order: Sequence) -> DataFrame:
    """Range-partition and sort, adding the partition id ``part`` and a consecutive ``slot`` within it."""
    return (
        rows.repartitionByRange(get_compute_partition_count(rows.sparkSession), *order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS slot"
        )
    )


def global_position_sql(
    slot: str, partition_stats: Iterable[tuple[int, int, int]]
) -> str:
    """Return SQL for a slot's 0-based global position, given each partition's (id, count, first slot)."""
    partition_stats = sorted(partition_stats)
    starts = accumulate([n_rows for _, n_rows, _ in partition_stats], initial=0)
    offsets = {
        part: start - (first_slot or 0)
        for (part, _, first_slot), start in zip(partition_stats, starts)
    }
    return f"{slot} + {constant_array(map(offsets.get, range(max(offsets, default=0) + 1)))}[part]"


def number_rows(rows: DataFrame, order: Sequence, output_col: str) -> DataFrame:
    """Number all rows from 1 in ``order``, which must have no ties."""
    sorted_rows = materialize(sort_with_partition_offsets(rows, order))
    partition_stats = (
        sorted_rows.groupBy("part")
        .agg(F.expr("count(*)"), F.expr("min(slot)"))
        .collect()
    )
    row_number = F.expr(f"1 + {global_position_sql('slot', partition_stats)}")
    return sorted_rows.withColumn(output_col, row_number).drop("part", "slot")


class _RankSearch(NamedTuple):
    """The search interval, ``low`` to ``high``, for the value at a rank. None means unbounded."""

    name: str
    rank: int
    low: float | None
    high: float | None
    few_between: bool


def quantile_sketch_aggregates(value: str = "value") -> list:
    """Return the aggregates for ``compute_order_statistics``: ``n_values`` and quantiles ``marks``."""
    grid = constant_array(
        [i / _QUANTILE_GRID_SIZE for i in range(_QUANTILE_GRID_SIZE + 1)], "DOUBLE"
    )
    return [
        F.expr(f"count({value}) AS n_values"),
        F.expr(
            f"percentile_approx({value}, {grid}, {10 * _QUANTILE_GRID_SIZE}) AS marks"
        ),
    ]


def compute_order_statistics(
    values: DataFrame, sketches: Mapping[str, Row], ranks: Iterable[tuple[str, int]]
) -> dict[tuple[str, int], float]:
    """Return the exact ``value`` at each (``name``, 0-based rank) of a table without null values.

    A quantile sketch gives an interval for each rank. Each scan counts the values below the interval
    and sketches those inside, which narrows it about 300-fold, until few enough remain to collect.
    No input row is shuffled, and a trillion values take five scans.
    """
    results, searches = {}, []
    for name, rank in sorted(set(ranks)):
        searches.append(
            _narrow_search(
                _RankSearch(name, rank, None, None, False), rank, sketches[name]
            )
        )
    kind = values.schema["value"].dataType.simpleString()
    within_bounds = "coalesce(value > low, true) AND coalesce(value < high, true)"
    while searches:
        interval_stats = (
            values.selectExpr("*", f"inline({_search_bounds_sql(searches, kind)})")
            .where("coalesce(value <= high, true)")
            .groupBy(*_RankSearch._fields)
            .agg(
                F.expr("count_if(value <= low) AS n_below"),
                F.expr(
                    f"collect_list(value) FILTER (WHERE few_between AND {within_bounds}) AS listed"
                ),
                *quantile_sketch_aggregates(
                    f"IF(NOT few_between AND {within_bounds}, value, NULL)"
                ),
            )
        )
        searches = []
        for row in interval_stats.collect():
            local_rank = row.rank - row.n_below
            if local_rank < 0:
                results[row.name, row.rank] = row.low
            elif local_rank < len(row.listed):
                results[row.name, row.rank] = sorted(row.listed)[local_rank]
            elif local_rank < row.n_values:
                searches.append(_narrow_search(_RankSearch(*row[:5]), local_rank, row))
            else:
                results[row.name, row.rank] = row.high
    return results


def _search_bounds_sql(searches: list[_RankSearch], kind: str) -> str:
    """Return SQL for the search intervals of a row's ``name``, as an array of structs."""
    intervals = defaultdict(list)
    for name, rank, low, high, can_collect in searches:
        bounds = (
            f"try_cast('{low}' AS {kind}) AS low, try_cast('{high}' AS {kind}) AS high"
        )
        intervals[name].append(
            f"struct({rank}L AS rank, {bounds}, {can_collect} AS few_between)"
        )
    cases = [
        f"WHEN '{name}' THEN array({', '.join(intervals[name])})" for name in intervals
    ]
    return f"CASE name {' '.join(cases)} END"


def _narrow_search(search: _RankSearch, place: int, sketch: Row) -> _RankSearch:
    """Narrow the interval around rank ``place`` of a sketch, with a margin of ten times its error."""
    low_idx = math.floor((place - 2) / sketch.n_values * _QUANTILE_GRID_SIZE) - 1
    high_idx = math.ceil((place + 3) / sketch.n_values * _QUANTILE_GRID_SIZE) + 1
    return search._replace(
        low=sketch.marks[low_idx] if low_idx > 0 else search.low,
        high=sketch.marks[high_idx] if high_idx < _QUANTILE_GRID_SIZE else search.high,
        few_between=(high_idx - low_idx + 1) / _QUANTILE_GRID_SIZE * sketch.n_values
        <= _MAX_LISTED,
    )


class RankedValues:
    """The values of one expression over a table, with a count and exact lookup by rank."""

    def __init__(self, rows: DataFrame, value: str):
        self._values = rows.selectExpr("'' AS name", f"{value} AS value")
        self._sketch = self._values.agg(*quantile_sketch_aggregates()).first()
        self.count = self._sketch.n_values

    def at(self, *ranks: int) -> list:
        results = compute_order_statistics(
            self._values, {"": self._sketch}, [("", rank) for rank in ranks]
        )
        return [results["", rank] for rank in ranks]
