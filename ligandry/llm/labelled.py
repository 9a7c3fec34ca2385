"""Split labelled documents into training and holdout sets, and sample training examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.operators.skew import Lookup
from ligandry.session import union_all

N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the holdout set (20% of ids). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def get_training_labels(labels: DataFrame, target: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, excluding the holdout set.

    Null, non-binary and conflicting labels are ignored.
    """
    return (
        labels.where(
            ~is_held_out() & F.col("doc_id").isNotNull() & F.col(target).isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.avg(target).alias("label"))
        .where("label IN (0, 1)")
    )


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, target: str, max_per_class: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_per_class`` ids per class, sampled by hash."""
    classes = [
        get_training_labels(labels, target).where(f"label = {label}")
        for label in (0, 1)
    ]
    sampled = union_all(
        [ids.orderBy(F.xxhash64("doc_id")).limit(max_per_class) for ids in classes]
    )
    examples = Lookup.store(sampled).join_to(
        documents.select("doc_id", "text"), ["doc_id"]
    )
    return examples.selectExpr("text", "int(label) AS label")
