"""Measured activities, joined to compounds on canonical SMILES rather than the input string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import is_present
from ligandry.operators.decoding import decode_smiles
from ligandry.session import repartition_for_compute

ACTIVITY_THRESHOLD = 7

_MEASUREMENT_COLUMNS = ("measurement_id", "smiles", "activity")


def is_active(activity: str = "activity") -> str:
    return f"({is_present(activity)} AND {activity} >= {ACTIVITY_THRESHOLD})"


def canonicalise_measurements(activities: DataFrame) -> DataFrame:
    """Deduplicate by ``measurement_id`` and canonicalise ``smiles``, which is null if invalid."""
    deduplicated = repartition_for_compute(
        activities.dropDuplicates(["measurement_id"])
    )
    with_input_smiles = deduplicated.withColumn("input_smiles", F.col("smiles"))
    return decode_smiles(with_input_smiles, "smiles").drop("input_smiles", "error")


def get_valid_measurements(activities: DataFrame) -> DataFrame:
    """Return the canonicalised measurements that have a valid structure and a finite activity."""
    return canonicalise_measurements(activities.where(is_present("activity"))).where(
        "smiles IS NOT NULL"
    )


def compute_mean_activities(activities: DataFrame) -> DataFrame:
    """Average the activity per structure. Aggregating first avoids join skew from control compounds."""
    return (
        get_valid_measurements(activities.select(*_MEASUREMENT_COLUMNS))
        .groupBy("smiles")
        .agg(F.expr("count(*) AS n_measurements"), F.expr("avg(activity) AS activity"))
    )


def deduplicate_structures(compounds: DataFrame, *derived_cols: str) -> DataFrame:
    """Return each structure's lowest ``source_pos``, with ``derived_cols`` determined by the structure."""
    return compounds.groupBy("smiles", *derived_cols).agg(
        F.expr("min(source_pos) AS source_pos")
    )


def attach_labels(
    compounds: DataFrame, activities: DataFrame, *derived_cols: str
) -> DataFrame:
    """Return the first entry of each measured structure, with its mean activity."""
    return deduplicate_structures(compounds, *derived_cols).join(
        compute_mean_activities(activities), "smiles"
    )


def audit_measurements(compounds: DataFrame, activities: DataFrame) -> DataFrame:
    """Count each lab's measurements by outcome: matched, or the reason they are dropped."""
    counts = (
        canonicalise_measurements(activities.select(*_MEASUREMENT_COLUMNS, "lab"))
        .groupBy("smiles", "lab", F.expr(f"{is_present('activity')} AS has_activity"))
        .agg(F.expr("count(*) AS n"))
    )
    outcome = """CASE WHEN smiles IS NULL THEN 'invalid_smiles'
        WHEN NOT has_activity THEN 'missing_activity'
        WHEN source_pos IS NULL THEN 'not_in_library'
        ELSE 'matched' END AS outcome"""
    return (
        counts.join(deduplicate_structures(compounds), "smiles", "left")
        .groupBy("lab", F.expr(outcome))
        .agg(F.expr("sum(n) AS n_measurements"))
    )


def compare_with_other_labs(activities: DataFrame) -> DataFrame:
    """Return each lab's mean ``activity`` per shared structure, and the others' as ``prediction``."""
    # Each window partition has one row per lab, however often a structure was measured.
    return (
        get_valid_measurements(
            activities.where("lab IS NOT NULL").select(*_MEASUREMENT_COLUMNS, "lab")
        )
        .groupBy("smiles", "lab")
        .agg(F.expr("sum(activity) AS total"), F.expr("count(*) AS n"))
        .selectExpr(
            "lab",
            "total / n AS activity",
            """try_divide(sum(total) OVER (PARTITION BY smiles) - total,
                sum(n) OVER (PARTITION BY smiles) - n) AS prediction""",
        )
        .where("prediction IS NOT NULL")
    )
