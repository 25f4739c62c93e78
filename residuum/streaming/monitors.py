"""Streaming jobs that incrementally update valuation error summaries as sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.functions import statistics
from residuum.operators.joins import StaticJoinTable
from residuum.operators.regression import RegressionModel, linear_design
from residuum.plans import housing
from residuum.plans.homes import training_homes
from residuum.plans.housing import ERROR_COLUMN, MODEL_FEATURES
from residuum.plans.models import predicted
from residuum.plans.tables import SALES, SourceTables
from residuum.sources.saved import (
    Batch,
    KeyedTable,
    SavedTable,
    is_saved,
    load_model,
    save_model,
)
from residuum.sources.scratch import new_scratch_path
from residuum.streaming.feeds import read_table_stream, process_available_batches


def _read_dated_errors(tables: SourceTables) -> DataFrame:
    return read_table_stream(tables, SALES).dropna(
        subset=[ERROR_COLUMN, "transactiondate"]
    )


def _aggregate_and_join_listings(
    sales: DataFrame, lookup: StaticJoinTable
) -> DataFrame:
    """Pre-aggregate a batch by parcel and month to avoid key skew, then join it to ``lookup``."""
    error = F.col(ERROR_COLUMN)
    monthly = sales.groupBy("parcelid", housing.month_start().alias("month_start")).agg(
        statistics.summarize(error).alias("errors"),
        F.avg(F.abs(error)).alias("mean_abs"),
    )
    return lookup.join(monthly, batch_is_even=True).select("*", "errors.*")


def _merge_county_month_summaries(parts: DataFrame) -> DataFrame:
    """Merge partial summaries by county and month."""
    sum_squares = F.expr("coalesce(std * std, 0) * (n - 1) AS squares")
    pooled = statistics.pool_summaries(F.struct("n", "mean", sum_squares))
    return parts.groupBy("county", "month_start").agg(
        pooled["n"].alias("n"),
        pooled["mean"].alias("mean"),
        statistics.sample_stddev(pooled["squares"], pooled["n"]).alias("std"),
        F.expr("sum(n * mean_abs) / sum(n) AS mean_abs"),
    )


@job
def stream_monthly_county_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the error's mean and spread by county and month in the ``monthly_error`` table.

    Late-arriving sales count toward their transaction month. Only the current micro-batch is
    joined and aggregated; its summary is then merged with the stored one.
    """
    base_dir = output_dir or new_scratch_path(spark)
    tables = SourceTables(spark, data_dir)
    path = f"{base_dir}/monthly_error"
    key = ["county", "month_start"]
    summary = KeyedTable(
        spark, path, key=key, combine=_merge_county_month_summaries, max_pending=0
    )
    county_lookup = StaticJoinTable(
        tables.properties().select("parcelid", "fips"), "parcelid"
    )

    def upsert_batch(sales: DataFrame, batch: Batch) -> None:
        stddev = statistics.sample_stddev(F.col("squares"), F.col("n"))
        parts = _aggregate_and_join_listings(sales, county_lookup)
        parts = parts.withColumns({"county": housing.county(), "std": stddev})
        summary.upsert(_merge_county_month_summaries(parts), batch)

    process_available_batches(_read_dated_errors(tables), base_dir, upsert_batch)
    return summary.read()


@job
def stream_half_year_t_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_month: int = 6,
) -> DataFrame:
    """Maintain a Student's t-test comparing the mean error through and after ``last_month``.

    The streaming state holds only the moments of the two samples. The result is written to the
    ``half_year_test`` table after each micro-batch.
    """
    base_dir = output_dir or new_scratch_path(spark)
    in_first_half = housing.month_number() <= last_month
    a = F.col("a")
    b = F.col("b")
    sample_stats = _read_dated_errors(SourceTables(spark, data_dir)).agg(
        statistics.summarize(F.when(in_first_half, F.col(ERROR_COLUMN))).alias("a"),
        statistics.summarize(F.when(~in_first_half, F.col(ERROR_COLUMN))).alias("b"),
    )
    t_test = sample_stats.select(
        *statistics.sizes_and_means(a, b),
        *statistics.student(a, b).columns("t_statistic"),
    )
    output_table = SavedTable(spark, f"{base_dir}/half_year_test")
    process_available_batches(
        t_test, base_dir, output_table.replace, output_mode="complete"
    )
    return output_table.read()


def _load_or_fit_models(
    tables: SourceTables, base_dir: str
) -> dict[str, RegressionModel | None]:
    """Load the selected and baseline models, fitting them only once so restarts reuse them."""
    spark = tables.spark
    paths = {name: f"{base_dir}/{name}" for name in ("model", "baseline")}
    if not is_saved(spark, paths["model"]):
        train = training_homes(spark, tables.data_dir, [*MODEL_FEATURES, ERROR_COLUMN])
        design = linear_design(train, MODEL_FEATURES, ERROR_COLUMN)
        if design is None:
            return dict.fromkeys(paths)
        save_model(spark, paths["baseline"], design.baseline())
        save_model(spark, paths["model"], design.least_squares())
    return {
        name: load_model(spark, path, RegressionModel) for name, path in paths.items()
    }


def _merge_monthly_scores(parts: DataFrame) -> DataFrame:
    """Merge partial RMSE values by month, weighted by row count."""
    rmse_cols = [name for name in parts.columns if name.startswith("rmse_")]
    pooled = [
        F.expr(f"sqrt(sum(n * {rmse} * {rmse}) / sum(n)) AS {rmse}")
        for rmse in rmse_cols
    ]
    return parts.groupBy("month_start").agg(F.sum("n").alias("n"), *pooled)


@job
def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming sales to compare the monthly RMSE of the selected model and the baseline.

    Saves the ``model`` and the ``baseline``, and incrementally updates the ``monthly_rmse`` table.
    """
    base_dir = output_dir or new_scratch_path(spark)
    tables = SourceTables(spark, data_dir)
    models = _load_or_fit_models(tables, base_dir)
    path = f"{base_dir}/monthly_rmse"
    metrics = KeyedTable(
        spark, path, key=["month_start"], combine=_merge_monthly_scores, max_pending=0
    )
    properties = tables.properties().withColumnsRenamed(housing.COLUMN_RENAMES)
    predictions = [predicted(model).alias(name) for name, model in models.items()]
    scored = properties.dropna(subset=MODEL_FEATURES).select("parcelid", *predictions)
    lookup = StaticJoinTable(scored, "parcelid")

    def upsert_batch(sales: DataFrame, batch: Batch) -> None:
        rmse_exprs = [
            f"sqrt(squares / n + pow(mean - {name}, 2)) AS rmse_{name}"
            for name in models
        ]
        parts = _aggregate_and_join_listings(sales, lookup).selectExpr(
            "month_start", "n", *rmse_exprs
        )
        metrics.upsert(_merge_monthly_scores(parts), batch)

    process_available_batches(_read_dated_errors(tables), base_dir, upsert_batch)
    return metrics.read()
