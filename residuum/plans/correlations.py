"""Correlate numeric features with the valuation error and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators import correlation
from residuum.operators.covariance import moment_matched_values
from residuum.operators.joins import skew_join
from residuum.operators.ordering import head
from residuum.operators.shaping import numeric_columns
from residuum.plans import housing
from residuum.plans.homes import EXPLORED_COLUMNS, training_homes
from residuum.plans.housing import ERROR_COLUMN
from residuum.plans.tables import SourceTables

HYPOTHESIS_FEATURES = (*housing.LOCATION, "sq_footage", "bedrooms")


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the error and raw numeric property columns over all sales.

    Before the join, each parcel's sales are reduced to at most three weighted rows with the same
    moments.
    """
    tables = SourceTables(spark, data_dir)
    properties = tables.properties()
    features = properties.select(numeric_columns(properties, ["id"]))
    parcel_errors = (
        tables.sales()
        .groupBy("parcelid")
        .agg(moment_matched_values(F.col(ERROR_COLUMN)).alias("errors"))
    )
    joined = skew_join(features, parcel_errors, "parcelid", right_is_even=True)
    weighted_sales = joined.select(
        "*", F.inline_outer("errors").alias(ERROR_COLUMN, "weight")
    )
    return correlation.correlate_all(
        weighted_sales, [ERROR_COLUMN, *features.drop("parcelid").columns], "weight"
    )


@job
def correlation_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower triangle of the training split's correlation matrix, for the heat map."""
    train = training_homes(spark, data_dir, EXPLORED_COLUMNS)
    return correlation.lower_triangle(
        train, sorted(numeric_columns(train, exclude=["id"]))
    )


@job
def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training split's numeric columns by their signed correlation with the error.

    Ties at nine decimal places are broken by column name. Undefined correlations sort last.
    """
    train = training_homes(spark, data_dir, EXPLORED_COLUMNS)
    columns = numeric_columns(train, exclude=["id"])
    sort_keys = [F.round("r", 9).desc_nulls_last(), "column_name"]
    ranked = head(
        correlation.correlate_with_target(train, columns, ERROR_COLUMN),
        sort_keys,
        len(columns),
    )
    return ranked.select("column_name", "r", "position")


def run_correlation_tests(train: DataFrame) -> DataFrame:
    """Build the :func:`correlation_test` result for the given homes."""
    alpha = housing.SIGNIFICANCE_LEVEL
    results = correlation.correlation_significance(
        train, HYPOTHESIS_FEATURES, ERROR_COLUMN, alpha
    )
    row_count = F.lit(train.count()).cast("bigint")
    return results.withColumn("n", row_count).withColumnRenamed(
        "column_name", "feature"
    )


@job
def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test latitude, longitude, area and bedrooms for correlation with the error in training data."""
    return run_correlation_tests(
        training_homes(spark, data_dir, [*HYPOTHESIS_FEATURES, ERROR_COLUMN])
    )
