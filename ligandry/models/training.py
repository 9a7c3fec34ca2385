"""Train, evaluate and tune activity models.

Inputs are materialized tables with no missing values: a unique integer ``key``, ``activity`` and
the features. With fewer than ``MIN_ROWS`` rows, no model is fitted and results are empty.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandry.functions.sql import double
from ligandry.models import forest
from ligandry.models.features import Features
from ligandry.models.forest import MIN_ROWS, ActivityModel, ForestSettings, fit_model
from ligandry.models.splits import TEST_FRACTION, RandomOrder, split_by_group
from ligandry.operators.ordering import RankedValues
from ligandry.session import materialize, union_all
from ligandry.sources import storage

_TUNING_SCHEMA = """max_depth int, min_leaf_rows int, n_fit bigint, n_validation bigint,
    n_test bigint, validation_rmse double, chosen boolean, test_rmse double"""


def regression_metrics(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``r2`` and ``rmse`` per group. r2 is null where activity is constant."""
    mse = "avg(pow(activity - prediction, 2))"
    unexplained_fraction = f"try_divide({mse}, var_pop(activity))"
    return predictions_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            f"IF(min(activity) < max(activity), 1 - {unexplained_fraction}, NULL) AS r2"
        ),
        F.expr(f"sqrt({mse}) AS rmse"),
    )


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, if any, and its input rows labelled with ``split_name``."""

    model: ActivityModel | None
    rows: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. The result is empty if there is no model."""
        return (
            self.model.predict(df)
            if self.model
            else _empty_with_columns(df, prediction="double")
        )

    def metrics(self) -> DataFrame:
        return regression_metrics(self.predict(self.rows), "split_name")

    def write(self, output_dir: str) -> DataFrame:
        """Write ``model``, ``importances`` and ``metrics``, and return the stored metrics."""
        spark = self.rows.sparkSession
        forest.save_model(spark, self.model, f"{output_dir}/model")
        storage.write_table(
            forest.importances(spark, self.model), output_dir, "importances"
        )
        return storage.write_table(self.metrics(), output_dir, "metrics")


def _empty_with_columns(df: DataFrame, **column_types: str) -> DataFrame:
    return df.limit(0).selectExpr(
        "*", *[f"{dtype}(NULL) AS {name}" for name, dtype in column_types.items()]
    )


def _empty_training_result(df: DataFrame) -> TrainingResult:
    return TrainingResult(None, _empty_with_columns(df, split_name="string"))


def _filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    return split_df.where(f"split_name = '{split_name}'")


def train(
    df: DataFrame,
    key: str,
    features: Features = Features(),
    settings: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
) -> TrainingResult:
    """Hold out a random test set and fit a model on the remaining rows."""
    splitter = RandomOrder(df, key, settings.seed)
    if splitter.n_rows < MIN_ROWS:
        return _empty_training_result(df)
    split_df = splitter.train_and_test(test_share)
    return TrainingResult(
        fit_model(_filter_split(split_df, "train"), key, features, settings), split_df
    )


def train_with_group_holdout(
    df: DataFrame, key: str, group_col: str, settings: ForestSettings = ForestSettings()
) -> TrainingResult:
    """Like ``train``, but hold out whole groups so that the model is tested on unseen chemistry."""
    split_df = (
        split_by_group(df, group_col, seed=settings.seed)
        if df.count() >= MIN_ROWS
        else None
    )
    if split_df is None:
        return _empty_training_result(df)
    return TrainingResult(
        fit_model(_filter_split(split_df, "train"), key, settings=settings), split_df
    )


def cross_validate(
    df: DataFrame,
    key: str,
    n_folds: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each row's ``fold_no`` and out-of-fold ``prediction``."""
    splitter = RandomOrder(df, key, settings.seed)
    output_cols = [key, "activity", "fold_no", "prediction"]
    if splitter.n_rows < max(MIN_ROWS, n_folds):
        return _empty_with_columns(df, fold_no="int", prediction="double").select(
            output_cols
        )
    folds_df = splitter.folds(n_folds)

    def score_fold(fold: int) -> DataFrame:
        model = fit_model(folds_df.where(f"fold_no != {fold}"), key, settings=settings)
        return materialize(
            model.predict(folds_df.where(f"fold_no = {fold}")).select(output_cols)
        )

    return union_all([score_fold(fold) for fold in range(1, n_folds + 1)])


def tune(
    df: DataFrame,
    key: str,
    depths: Sequence[int] = (4, 8, 12),
    leaf_sizes: Sequence[int] = (1, 5),
    settings: ForestSettings = ForestSettings(),
) -> tuple[ActivityModel | None, DataFrame]:
    """Run a grid search and return the model with the lowest validation RMSE, plus all trials.

    Ties go to the simpler model. Only the best model is evaluated on the test set.
    """
    spark = df.sparkSession
    splitter = RandomOrder(df, key, settings.seed)
    if splitter.n_rows < MIN_ROWS:
        return None, storage.create_small_dataframe(spark, [], _TUNING_SCHEMA)
    sizes = splitter.three_way_sizes()
    split_df = splitter.deal(sizes)

    def compute_rmse(model: ActivityModel, split_name: str) -> float:
        return (
            regression_metrics(model.predict(_filter_split(split_df, split_name)))
            .first()
            .rmse
        )

    def run_trial(trial_settings: ForestSettings) -> tuple[float, ActivityModel]:
        model = fit_model(_filter_split(split_df, "fit"), key, settings=trial_settings)
        return compute_rmse(model, "validation"), model

    grid = list(product(sorted(depths), sorted(leaf_sizes, reverse=True)))
    candidates = [
        replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        for depth, leaf_size in grid
    ]
    trials = list(map(run_trial, candidates))
    _, best_model = min(trials, key=lambda trial: trial[0])
    counts = (sizes["fit"], sizes["validation"], sizes["test"])
    test_rmse = compute_rmse(best_model, "test")
    trial_rows = [
        (
            *params,
            *counts,
            rmse,
            model is best_model,
            test_rmse if model is best_model else None,
        )
        for params, (rmse, model) in zip(grid, trials)
    ]
    return best_model, storage.create_small_dataframe(spark, trial_rows, _TUNING_SCHEMA)


def predict_with_intervals(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    key: str,
    coverage: float = 0.9,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score both tables, with ``activity_low`` and ``activity_high`` by split conformal prediction.

    Some training rows are held out for calibration. The interval is sized to cover the
    ``coverage`` fraction of their labels, so it covers new measurements at about the same rate.
    """
    splitter = RandomOrder(labelled_df, key, settings.seed)
    result = _empty_training_result(labelled_df)
    margin = 0.0
    if splitter.n_rows >= MIN_ROWS:
        split_df = splitter.deal(splitter.three_way_sizes())
        result = TrainingResult(
            fit_model(_filter_split(split_df, "fit"), key, settings=settings), split_df
        )
        calibration_df = result.predict(_filter_split(split_df, "validation")).select(
            "activity", "prediction"
        )
        residuals = RankedValues(
            materialize(calibration_df), "abs(activity - prediction)"
        )
        (margin,) = residuals.at(
            min(math.ceil((residuals.count + 1) * coverage), residuals.count) - 1
        )
    combined_df = result.rows.unionByName(unlabelled_df, allowMissingColumns=True)
    return result.predict(combined_df).withColumns(
        {
            "split_name": F.expr(
                "IF(split_name IN ('fit', 'validation'), 'train', split_name)"
            ),
            "activity_low": F.expr(f"prediction - {double(margin)}"),
            "activity_high": F.expr(f"prediction + {double(margin)}"),
        }
    )
