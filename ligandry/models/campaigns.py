"""Simulate an active learning campaign in which the model selects each batch and is then retrained."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.models.forest import ForestSettings, fit_model
from ligandry.models.splits import RandomOrder
from ligandry.operators.labels import is_active
from ligandry.operators.ordering import number_rows
from ligandry.session import materialize

MIN_ROWS = 100


def simulate_campaign(
    df: DataFrame,
    key: str,
    n_rounds: int = 3,
    n_batches: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Add the ``round_no`` in which each row was selected and its ``prediction`` in that round.

    ``df`` must be materialized. Round 0 randomly samples one of ``n_batches`` equal-sized batches.
    Each of the next ``n_rounds`` fits a forest to the rows selected so far and selects another batch
    with the highest predictions. Rows that are never selected keep their last prediction. The result
    is empty if there are fewer than ``MIN_ROWS`` rows.
    """
    random_order = RandomOrder(df, key, settings.seed)
    if random_order.n_rows < MIN_ROWS:
        return df.limit(0).selectExpr(
            "*", "int(NULL) AS round_no", "double(NULL) AS prediction"
        )
    batch_size = math.ceil(random_order.n_rows / n_batches)
    state = random_order.deal(
        {"picked": batch_size, "waiting": random_order.n_rows - batch_size}
    ).selectExpr(
        *df.columns,
        "IF(split_name = 'picked', 0, NULL) AS round_no",
        "double(NULL) AS prediction",
    )
    for round_no in range(1, n_rounds + 1):
        tested = state.where("round_no IS NOT NULL")
        untested = state.where("round_no IS NULL")
        scored = materialize(
            fit_model(tested, key, settings=settings).predict(untested)
        )
        ranked = number_rows(scored, [F.desc("prediction"), key], "place")
        assigned = ranked.withColumn(
            "round_no", F.expr(f"IF(place <= {batch_size}, {round_no}, NULL)")
        )
        state = tested.unionByName(assigned.drop("place"))
    return state


def summarise_progress(campaign: DataFrame) -> DataFrame:
    """Return the cumulative number of rows tested and fraction of all actives found per round."""
    cumulative_window = "OVER (ORDER BY round_no NULLS LAST)"
    return (
        campaign.groupBy("round_no")
        .agg(
            F.expr("count(*) AS n_picked"),
            F.expr(f"count_if({is_active()}) AS n_active"),
        )
        .selectExpr(
            "*",
            f"sum(n_picked) {cumulative_window} AS n_tested",
            f"try_divide(sum(n_active) {cumulative_window}, sum(n_active) OVER ()) AS share_of_actives",
        )
        .where("round_no IS NOT NULL")
    )
