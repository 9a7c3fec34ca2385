"""Find regex matches and their offsets using only built-in Spark functions.

A span is a struct of ``kind``, ``start`` and exclusive ``end``, with zero-based code point offsets.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array.

    Uses recursive doubling, which is O(n log n), whereas a fold would be O(n^2).
    """

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - stride))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 0.5).cast("int"))
        return F.aggregate(steps, values, add_shifted)

    return let(numbers.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Each match has ``start``, ``end``, ``value``, and
    the text ``before`` and ``after`` it, up to the neighbouring matches. Spark does not expose the
    match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_sums(lengths),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ).otherwise(F.array()),
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
