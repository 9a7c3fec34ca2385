"""Harmonise measurements across labs by fitting per-lab offsets with least squares.

Each activity is modelled as its structure's consensus plus its lab's offset. Given the offsets, a
consensus is a plain mean, so only one unknown per lab is left. That system is solved by matrix-free
conjugate gradients: each iteration is one aggregation over the structures, and no pairs of labs
are formed. The driver holds only a few numbers per lab.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import constant_array, array_sum
from ligandry.operators.graphs import connected_components
from ligandry.operators.skew import Lookup
from ligandry.session import materialize

MAX_LABS = 100_000

_TOLERANCE = 1e-12


@dataclass(frozen=True)
class HarmonisationResult:
    """The fitted lab offsets and consensus labels.

    ``labs`` has one row per ``lab``: ``n_measurements``, ``offset``, and a ``group_no`` that labs
    share if a chain of common structures connects them.

    ``labels`` has one row per ``smiles``: ``first_id``, ``n_measurements``, ``n_labs``,
    ``plain_mean`` and ``consensus``.
    """

    labs: DataFrame
    labels: DataFrame


def harmonise(measurements: DataFrame) -> HarmonisationResult:
    """Fit distinct rows of ``measurement_id``, canonical ``smiles``, ``lab`` and ``activity``.

    In each group of labs the offsets average 0, weighted by measurement count, so an isolated lab
    has offset 0. A null lab is treated as a separate lab.
    """
    spark = measurements.sparkSession
    structure_lab_stats = materialize(
        measurements.groupBy("smiles", "lab").agg(
            F.count("*").alias("n"),
            F.sum("activity").alias("total"),
            F.min("measurement_id").alias("first_id"),
        )
    )
    labs = _index_labs(structure_lab_stats)
    structures = _group_by_structure(
        structure_lab_stats, spark.createDataFrame(labs.select(["lab", "lab_no"]))
    )
    shared_structures = structures.where("n_labs > 1")
    group = _find_lab_components(shared_structures, len(labs))
    offsets = _solve_least_squares(shared_structures, group)
    offsets = _centre_by_group(offsets, group, labs["n_measurements"].to_numpy())

    offsets_sql = constant_array([*offsets.tolist(), 0.0], "DOUBLE")
    offset_sum_sql = array_sum(
        "cells", "cell", f"cell.n * {offsets_sql}[cell.lab_no]", "0D"
    )
    fitted_labs = labs.append_column("offset", [offsets]).append_column(
        "group_no", [group + 1]
    )
    return HarmonisationResult(
        spark.createDataFrame(fitted_labs.drop_columns("lab_no")),
        structures.selectExpr(
            *["first_id", "smiles", "n_measurements", "n_labs", "plain_mean"],
            f"plain_mean - {offset_sum_sql} / n_measurements AS consensus",
        ),
    )


def _index_labs(structure_lab_stats: DataFrame) -> pa.Table:
    lab_counts = structure_lab_stats.groupBy("lab").agg(
        F.sum("n").alias("n_measurements")
    )
    labs = lab_counts.limit(MAX_LABS + 1).toArrow().sort_by("lab")
    if len(labs) > MAX_LABS:
        raise ValueError(f"Offsets can be fitted for at most {MAX_LABS} labs")
    return labs.append_column("lab_no", [np.arange(len(labs), dtype=np.int32)])


def _group_by_structure(
    structure_lab_stats: DataFrame, lab_index: DataFrame
) -> DataFrame:
    """Return one row per structure, with one ``cells`` entry per lab regardless of replicates."""
    join_key = "array(lab) AS lab"  # wrapping in an array makes the join null-safe
    indexed = Lookup.store(lab_index.selectExpr(join_key, "lab_no")).join_to(
        structure_lab_stats.selectExpr(join_key, "* EXCEPT (lab)"),
        ["lab"],
        salt_by="first_id",
    )
    return materialize(
        indexed.groupBy("smiles").agg(
            F.expr("min(first_id) AS first_id"),
            F.expr("sum(n) AS n_measurements"),
            F.expr("count(*) AS n_labs"),
            F.expr("sum(total) / sum(n) AS plain_mean"),
            F.expr("sort_array(collect_list(struct(lab_no, n, total))) AS cells"),
        )
    )


def _find_lab_components(shared_structures: DataFrame, n_labs: int) -> np.ndarray:
    """Return each lab's connected component, numbered from 0 in order of lowest lab index."""
    edges = shared_structures.selectExpr(
        "cells[0].lab_no AS a", "explode(cells.lab_no) AS b"
    ).where("a != b")
    components = connected_components(
        edges.selectExpr("bigint(a)", "bigint(b)").distinct()
    )
    members = components.rows.toArrow().sort_by("node")
    lab_no = members["node"].to_numpy()
    min_lab_no = np.arange(n_labs)
    _, first_idx, component_idx = np.unique(
        members["component"], return_index=True, return_inverse=True
    )
    min_lab_no[lab_no] = lab_no[first_idx][component_idx]
    return np.unique(min_lab_no, return_inverse=True)[1]


def _centre_by_group(
    values: np.ndarray, group: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    weights = np.broadcast_to(weights, len(group))
    return (
        values
        - (np.bincount(group, values * weights) / np.bincount(group, weights))[group]
    )


def _sum_per_lab(structures: DataFrame, term_sql: str, n_labs: int) -> np.ndarray:
    """Sum ``term_sql`` over each lab's entries in ``cells``."""
    exploded = structures.selectExpr("*", "inline(cells)")
    sums = exploded.groupBy("lab_no").agg(F.expr(f"sum({term_sql}) AS sum")).toArrow()
    return np.bincount(
        sums["lab_no"].to_numpy(), sums["sum"].to_numpy(), n_labs
    ).astype(float)


def _solve_least_squares(shared_structures: DataFrame, group: np.ndarray) -> np.ndarray:
    """Fit offsets, up to a constant per group, to each lab's deviation from the unadjusted means."""
    offsets = np.zeros(n_labs := len(group))
    rhs = _sum_per_lab(shared_structures, "total - n * plain_mean", n_labs)
    if not np.isfinite(scale := np.abs(rhs).max(initial=0)):
        raise ValueError("The activities are too large to be added up")
    if not scale:
        return offsets
    # Structures with the same per-lab measurement counts contribute identically, so group them.
    lab_counts = F.expr(
        "transform(cells, cell -> struct(cell.lab_no, cell.n)) AS cells"
    )
    count_patterns = Lookup.store(
        shared_structures.groupBy(lab_counts, "n_measurements").count()
    ).rows

    def matvec(vector: np.ndarray) -> np.ndarray:
        vector_sql = constant_array(vector.tolist(), "DOUBLE")
        total_sql = array_sum(
            "cells", "cell", f"cell.n * {vector_sql}[cell.lab_no]", "0D"
        )
        with_mean = count_patterns.selectExpr(
            "*", f"{total_sql} / n_measurements AS mean"
        )
        return _sum_per_lab(
            with_mean, f"count * n * ({vector_sql}[lab_no] - mean)", n_labs
        )

    diagonal = _sum_per_lab(
        count_patterns, "count * n * (1 - n / n_measurements)", n_labs
    )
    preconditioner = np.divide(1, diagonal, out=np.zeros(n_labs), where=diagonal > 0)
    tolerance_sq = _TOLERANCE**2 * preconditioner @ (rhs / scale) ** 2
    residual = rhs / scale
    direction = np.zeros(n_labs)
    prev_norm_sq = 1.0
    for _ in range(10 * n_labs):
        residual = _centre_by_group(
            residual, group
        )  # remove rounding error that no offsets can fit
        if (norm_sq := preconditioner @ residual**2) <= tolerance_sq:
            return offsets * scale
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
        prev_norm_sq = norm_sq
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        offsets = offsets + step_size * direction
        residual = residual - step_size * product
    raise ArithmeticError("The offsets of the labs did not converge")
