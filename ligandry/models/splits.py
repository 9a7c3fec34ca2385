"""Exact-size random splits that are independent of row order and partitioning.

Rows are ranked by a hash of their key. Only the hashes at the split boundaries are looked up, so
assigning rows is a simple comparison and the table is never shuffled.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.operators.ordering import RankedValues

SEED = 42
TEST_FRACTION = 0.2


def held_out(n_rows: int, fraction: float = TEST_FRACTION) -> int:
    """Return the holdout size: ``fraction`` of the rows, rounded up."""
    if not 0 < fraction < 1:
        raise ValueError("The held-out share must lie between 0 and 1")
    return math.ceil(n_rows * Fraction(str(fraction)))


class RandomOrder:
    """A reproducible random ordering of a materialized table with a unique integer ``key``."""

    def __init__(self, rows: DataFrame, key: str, seed: int = SEED):
        self._rows = rows
        self._ticket = f"xxhash64({seed}, bigint({key}))"
        self._ranked = RankedValues(rows, self._ticket)
        self.n_rows = self._ranked.count

    def deal(
        self, sizes: Mapping[str | int, int], output_col: str = "split_name"
    ) -> DataFrame:
        """Assign split labels to rows in hash order. The sizes must sum to ``n_rows``."""
        *labels, last_label = [label for label, size in sizes.items() if size] or list(
            sizes
        )[-1:]
        cutoffs = self._ranked.at(
            *[end - 1 for end in accumulate(sizes[label] for label in labels)]
        )
        label_sql = repr(last_label)
        for split_label, cutoff in reversed(list(zip(labels, cutoffs))):
            label_sql = f"IF({self._ticket} <= {cutoff}L, {split_label!r}, {label_sql})"
        return self._rows.withColumn(output_col, F.expr(label_sql))

    def train_and_test(self, test_fraction: float = TEST_FRACTION) -> DataFrame:
        n_test = held_out(self.n_rows, test_fraction)
        return self.deal({"test": n_test, "train": self.n_rows - n_test})

    def three_way_sizes(self, test_fraction: float = TEST_FRACTION) -> dict[str, int]:
        """Return split sizes with the same test set and ``test_fraction`` of the rest for validation."""
        n_test = held_out(self.n_rows, test_fraction)
        n_validation = held_out(self.n_rows - n_test, test_fraction)
        return {
            "test": n_test,
            "validation": n_validation,
            "fit": self.n_rows - n_test - n_validation,
        }

    def folds(self, n_folds: int) -> DataFrame:
        sizes = {
            fold: len(range(fold - 1, self.n_rows, n_folds))
            for fold in range(1, n_folds + 1)
        }
        return self.deal(sizes, "fold_no")


def split_by_group(
    rows: DataFrame,
    group_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame | None:
    """Assign whole groups to the test set until it reaches ``test_fraction`` of the rows.

    Groups larger than a quarter of the target size would make the test set overshoot, so they are
    ordered last. There are at most ``4 / test_fraction`` of them.

    Return None if there are fewer than two groups.
    """
    if not (n_rows := rows.count()):
        return None
    large_groups = (
        rows.groupBy(group_col).count().where(f"count > {n_rows * test_fraction / 4}")
    )
    large_groups = [
        row[0] for row in large_groups.orderBy("count", group_col).collect()
    ]
    sort_key = f"shiftright(xxhash64({seed}, bigint({group_col})), 12)"
    for rank, group_id in enumerate(large_groups):
        sort_key = f"IF({group_col} = {group_id}, {(1 << 52) + rank}, {sort_key})"
    cutoff, max_key = RankedValues(rows, sort_key).at(
        held_out(n_rows, test_fraction) - 1, n_rows - 1
    )
    if cutoff == max_key:
        cutoff -= 1
        if rows.where(f"{sort_key} <= {cutoff}L").isEmpty():
            return None
    return rows.withColumn(
        "split_name", F.expr(f"IF({sort_key} <= {cutoff}L, 'test', 'train')")
    )
