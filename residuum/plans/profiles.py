"""Profile the source tables and the prepared homes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from residuum.catalog import job
from residuum.operators import profiling
from residuum.operators.histograms import equal_width_counts
from residuum.operators.ordering import head
from residuum.operators.quantiles import QUARTILES, grouped_quantiles
from residuum.operators.shaping import (
    columns_of_type,
    nan_to_null,
    numeric_columns,
    text_columns,
    union_labelled,
)
from residuum.operators.sketches import frequent_values
from residuum.plans import housing
from residuum.plans.homes import load_prepared_homes
from residuum.plans.preparation import PREPARED_COLUMNS
from residuum.plans.tables import PROPERTIES, SALES, SourceTables
from residuum.sources.saved import SavedTable
from residuum.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)


@job
def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first ``count`` rows of the properties table, ordered by id."""
    return head(SourceTables(spark, data_dir).properties(), ["id"], count)


@job
def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, stored column types and non-null counts of the properties and sales."""
    tables = SourceTables(spark, data_dir)
    raw_dfs = {
        name: spark.read.parquet(tables.path(name)) for name in (PROPERTIES, SALES)
    }
    info_by_table = {
        name: profiling.column_info(nan_to_null(df)) for name, df in raw_dfs.items()
    }
    return union_labelled("table_name", info_by_table)


@job
def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the properties table."""
    return profiling.missing_per_column(
        SourceTables(spark, data_dir).properties(), keys=["id"]
    )


@job
def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count property rows, grouped by their number of missing values."""
    return profiling.missing_per_row(
        SourceTables(spark, data_dir).properties(), keys=["id"]
    )


@job
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the numeric property columns."""
    return profiling.describe(SourceTables(spark, data_dir).properties(), keys=["id"])


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the distinct values of each string property column, without normalizing."""
    properties = SourceTables(spark, data_dir).properties()
    return profiling.rank_values(
        profiling.count_values(properties, text_columns(properties))
    )


@job
def binned_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each numeric property column with ten equal-width, right-closed bins."""
    properties = SourceTables(spark, data_dir).properties()
    return equal_width_counts(
        properties, numeric_columns(properties, exclude=["id"]), closed="right"
    )


@job
def column_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of every column in the properties and sales tables."""
    tables = SourceTables(spark, data_dir)
    min_max_by_table = {
        PROPERTIES: profiling.compute_min_max(tables.properties(), keys=["id"]),
        SALES: profiling.compute_min_max(tables.sales()),
    }
    return union_labelled("table_name", min_max_by_table)


@job
def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the valuation error per calendar month and over ``all`` sales."""
    periods = F.array(F.lit("all"), housing.month_name(F.col("transactiondate")))
    sales_by_period = (
        SourceTables(spark, data_dir).sales().withColumn("period", F.explode(periods))
    )
    return grouped_quantiles(sales_by_period, "period", housing.ERROR_COLUMN, QUARTILES)


@job
def approx_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles of the double columns in properties and sales, within ``rank_error``."""
    tables = SourceTables(spark, data_dir)

    def estimate_quartiles(df: DataFrame) -> DataFrame:
        double_columns = columns_of_type(df, DoubleType)
        return profiling.approximate_quantiles(
            df, double_columns, list(QUARTILES.values()), rank_error
        )

    return estimate_quartiles(tables.properties()).unionByName(
        estimate_quartiles(tables.sales())
    )


@job
def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the most frequent zoning descriptions and most sold parcels, with approximate counts."""
    tables = SourceTables(spark, data_dir)
    sources = {"propertyzoningdesc": tables.properties(), "parcelid": tables.sales()}
    string_value = F.col("value").cast("string")
    frequent_by_column = {
        name: frequent_values(df, name, min_share, error).withColumn(
            "value", string_value
        )
        for name, df in sources.items()
    }
    return union_labelled("column_name", frequent_by_column)


@job
def table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the prepared homes: shape, missing values, statistics, value counts and histograms.

    The first three rows by id and the schema are not metrics, so they are logged and saved
    separately as the tables ``head`` and ``columns``.
    """
    output_path = output_dir or new_scratch_path(spark)
    profile = profiling.profile_table(
        load_prepared_homes(spark, data_dir, PREPARED_COLUMNS), keys=["id"]
    )
    schema_df = profile.columns.select("position", "column_name", "data_type")
    for name, df in {"head": profile.head, "columns": schema_df}.items():
        SavedTable(spark, f"{output_path}/{name}").replace(df.coalesce(1))
        _log.info(
            "%s of the prepared homes:\n%s", name, "\n".join(map(str, df.collect()))
        )
    return profile.report()
