"""Evaluate predictions and log the metrics to a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import column
from residuum.operators.joins import lookup_join
from residuum.operators.shaping import unpivot_values
from residuum.sources.saved import Batch, SavedTable
from residuum.sources.scratch import literal_table, materialize_summary

SCORE_SCHEMA = (
    "model string, n bigint, rmse double, explained_variance double, r2 double"
)


def score_predictions(
    df: DataFrame, target: str, predictions: Mapping[str, Column]
) -> list[Row]:
    """Return one ``SCORE_SCHEMA`` row per named prediction, in input order, using a single scan.

    Each score skips rows where the target or that prediction is null. Explained variance ignores
    a constant bias, whereas ``r2`` penalizes it. Both are null if the target is constant.
    """
    actual = F.col("actual")
    residual = F.col("actual") - F.col("value")
    ss_tot = statistics.squared_deviations(actual)
    scores = (
        unpivot_values(
            df,
            list(predictions.values()),
            column(target).cast("double").alias("actual"),
        )
        .dropna()
        .groupBy("place")
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            (1 - F.try_divide(statistics.squared_deviations(residual), ss_tot)).alias(
                "explained"
            ),
            (1 - F.try_divide(F.sum(residual * residual), ss_tot)).alias("r2"),
        )
    )
    by_index = {index: metrics for index, *metrics in scores.collect()}
    score_row = Row("model", "n", "rmse", "explained_variance", "r2")
    return [
        score_row(name, *by_index.get(i, [0, None, None, None]))
        for i, name in enumerate(predictions)
    ]


def tweedie_deviance(actual: Column, predicted: Column, power: float) -> Column:
    """Return the per-row Tweedie deviance. The target must be positive."""
    if power == 1:
        return 2 * (actual * F.log(actual / predicted) - actual + predicted)
    if power == 2:
        return 2 * (F.log(predicted / actual) + actual / predicted - 1)
    return 2 * (
        F.pow(actual, 2 - power) / ((1 - power) * (2 - power))
        - actual * F.pow(predicted, 1 - power) / (1 - power)
        + F.pow(predicted, 2 - power) / (2 - power)
    )


def with_group_mean(
    df: DataFrame, train_df: DataFrame, group: str, target: str, output_col: str
) -> DataFrame:
    """Add a baseline prediction: the mean target of the row's group in ``train_df``.

    Null is treated as a separate group.
    """
    join_key = F.struct(column(group)).alias("_group")
    means = materialize_summary(
        train_df.groupBy(join_key).agg(
            statistics.mean(column(target)).alias(output_col)
        )
    )
    return lookup_join(df.select("*", join_key), means, "_group").drop("_group")


@dataclass(frozen=True)
class MetricsLog:
    """An append-only table of scores, numbered by ``entry_no`` in insertion order."""

    table: SavedTable

    def record(self, scores: Sequence[Row], batch: Batch | None = None) -> None:
        """Append scores unless ``batch`` was already written. Existing entries never change."""
        existing_count = self.read().count() if self.table.exists() else 0
        entries = [
            (i, *score) for i, score in enumerate(scores, start=existing_count + 1)
        ]
        entries_df = literal_table(
            self.table.spark, entries, f"entry_no int, {SCORE_SCHEMA}"
        )
        self.table.append(entries_df.coalesce(1), batch)

    def read(self) -> DataFrame:
        return self.table.read()
