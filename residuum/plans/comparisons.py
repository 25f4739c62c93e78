"""Test whether the valuation error differs by property attributes, location or sale date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators import group_tests
from residuum.operators.cohort_tests import Cohorts, compare_means, compare_variances
from residuum.operators.one_vs_rest import one_vs_rest_levene
from residuum.operators.sampling import TRAIN
from residuum.operators.shaping import union_labelled, exclude_column_names
from residuum.plans import housing
from residuum.plans.homes import load_prepared_homes, training_homes
from residuum.plans.housing import ERROR_COLUMN
from residuum.plans.tables import SourceTables
from residuum.sources.scratch import cached

COUNTY_PAIRS = (
    ("Los Angeles", "Orange"),
    ("Ventura", "Orange"),
    ("Los Angeles", "Ventura"),
)
GROUPINGS = (
    "fips",
    "regionidcity",
    "regionidzip",
    "propertylandusetypeid",
    "bedroomcnt",
)

_TESTED_COLUMNS = (ERROR_COLUMN, "sq_footage", "month", "bedrooms", "county", "split")
_FLAGGED_COHORTS = {"cohorts": Cohorts("in_a", "in_b")}
_SIZE_AND_MEAN_COLUMNS = ("n_a", "n_b", "mean_a", "mean_b")


@job
def county_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's mean error and its deviation from the mean over all prepared homes.

    This is the study's main analysis, run end to end from the source tables.
    """
    homes = load_prepared_homes(spark, data_dir, ["county", ERROR_COLUMN])
    return group_tests.mean_deviation(homes, "county", ERROR_COLUMN)


@job
def group_mean_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP code's mean error and its deviation from the mean over all sales."""
    summaries = SourceTables(spark, data_dir).error_summaries("regionidzip")
    regions = summaries.withColumnRenamed("regionidzip", "region")
    return group_tests.mean_deviation(regions, "region", "errors")


def _build_threshold_cohorts(column: str, *thresholds: int) -> dict[str, Cohorts]:
    return {
        f"{column}<={threshold}": Cohorts.at_threshold(column, threshold)
        for threshold in thresholds
    }


def compare_error_cohorts(homes: DataFrame) -> DataFrame:
    """Build the :func:`error_driver_report` result for homes with month and split columns."""
    by_area = _build_threshold_cohorts("sq_footage", *housing.AREA_THRESHOLDS)
    by_month = _build_threshold_cohorts("month", 6)
    counties = [*housing.COUNTIES.values(), housing.OTHER_COUNTY]
    by_county = {name: Cohorts.one_against_rest("county", name) for name in counties}
    by_county_pair = {
        f"{a}|{b}": Cohorts.one_against_another("county", a, b) for a, b in COUNTY_PAIRS
    }
    pooled_cohorts = by_month | _build_threshold_cohorts("bedrooms", 4)

    is_train = F.col("split") == TRAIN
    train_cohorts = {
        name: cohorts.among(is_train)
        for name, cohorts in (by_area | pooled_cohorts).items()
    }
    with cached(homes.select(*_TESTED_COLUMNS)) as cached_homes:
        variance_cohorts = (
            by_area | by_month | _build_threshold_cohorts("bedrooms", 5) | by_county
        )
        variance_tests = compare_variances(
            cached_homes.where(is_train), ERROR_COLUMN, variance_cohorts
        )
        mean_tests = compare_means(
            cached_homes, ERROR_COLUMN, train_cohorts | by_county_pair
        )

    is_pooled = F.col("comparison").isin(*pooled_cohorts)
    common_columns = ["comparison", "n_a", "n_b"]
    results = {
        "levene": variance_tests,
        "student": mean_tests.where(is_pooled).select(*common_columns, "student.*"),
        "welch": mean_tests.where(~is_pooled).select(*common_columns, "welch.*"),
    }
    report = union_labelled("test", results)
    return report.select(
        "comparison", "test", "n_a", "n_b", "statistic", "df", "p_value"
    )


@job
def error_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine variance tests and nine t-tests on the error, by area, county, month and bedrooms.

    Uses Student's t-test where the study found equal variances (month, bedrooms) and Welch's
    elsewhere. All tests use the training split, except the pairwise county comparisons.
    """
    return compare_error_cohorts(load_prepared_homes(spark, data_dir, _TESTED_COLUMNS))


def _load_cohort_sales(
    spark: SparkSession, data_dir: str, cohort_a: str, cohort_b: str
) -> DataFrame:
    """Load each sale's error with two cohort flags from SQL predicates on sale or property columns."""
    tables = SourceTables(spark, data_dir)
    sales = tables.scored_sales(
        *exclude_column_names(tables.properties().columns, ["parcelid"])
    )
    return sales.select(
        ERROR_COLUMN, F.expr(cohort_a).alias("in_a"), F.expr(cohort_b).alias("in_b")
    )


@job
def overlapping_cohort_levene(
    spark: SparkSession,
    data_dir: str,
    cohort_a: str = "bedroomcnt <= 5",
    cohort_b: str = "month(transactiondate) > 5",
) -> DataFrame:
    """Test two cohorts of sales, which may overlap, for equal error variance.

    The cohorts are SQL predicates on any sale or property columns.
    """
    with cached(_load_cohort_sales(spark, data_dir, cohort_a, cohort_b)) as sales:
        return compare_variances(sales, ERROR_COLUMN, _FLAGGED_COHORTS).drop(
            "comparison"
        )


@job
def welch_t_test(
    spark: SparkSession,
    data_dir: str,
    cohort_a: str = "fips = 6037",
    cohort_b: str = "fips = 6059",
) -> DataFrame:
    """Test any two cohorts of sales for equal mean error, allowing for unequal variances."""
    sales = _load_cohort_sales(spark, data_dir, cohort_a, cohort_b)
    return compare_means(sales, ERROR_COLUMN, _FLAGGED_COHORTS).select(
        *_SIZE_AND_MEAN_COLUMNS, "welch.*"
    )


@job
def student_t_test(
    spark: SparkSession,
    data_dir: str,
    cohort_a: str = "bedroomcnt <= 4",
    cohort_b: str = "bedroomcnt > 4",
) -> DataFrame:
    """Test any two cohorts of sales for equal mean error, assuming equal variances."""
    sales = _load_cohort_sales(spark, data_dir, cohort_a, cohort_b)
    return compare_means(sales, ERROR_COLUMN, _FLAGGED_COHORTS).select(
        *_SIZE_AND_MEAN_COLUMNS, "student.*"
    )


@job
def levene_test(
    spark: SparkSession, data_dir: str, factor: str = "county"
) -> DataFrame:
    """Test for equal error variance across the three counties or a property column's values."""
    source_column, group_expr = (
        ("fips", housing.county()) if factor == "county" else (factor, F.col(factor))
    )
    sales = SourceTables(spark, data_dir).scored_sales(source_column)
    with cached(sales.select(group_expr.alias(factor), ERROR_COLUMN)) as errors:
        return group_tests.levene(errors, factor, ERROR_COLUMN)


@job
def threshold_test_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = housing.AREA_THRESHOLDS,
) -> DataFrame:
    """Run Levene's test on the error at each area threshold, followed by the appropriate t-test.

    Student's t-test is used where equal variance is not rejected, and Welch's otherwise.
    """
    sales = (
        SourceTables(spark, data_dir)
        .scored_sales(housing.AREA_COLUMN)
        .select(ERROR_COLUMN, housing.AREA_COLUMN)
    )
    comparisons = {
        str(threshold): Cohorts.at_threshold(housing.AREA_COLUMN, threshold)
        for threshold in thresholds
    }
    with cached(sales):
        variance_tests = compare_variances(sales, ERROR_COLUMN, comparisons)
        mean_tests = compare_means(sales, ERROR_COLUMN, comparisons)
    equal_variance = F.col("p_value") >= housing.SIGNIFICANCE_LEVEL
    selected_test = F.when(equal_variance, F.col("student")).otherwise(F.col("welch"))
    return variance_tests.join(mean_tests.drop("n_a", "n_b"), "comparison").select(
        F.col("comparison").cast("int").alias("threshold"),
        "n_a",
        "n_b",
        F.col("statistic").alias("levene_f"),
        F.col("p_value").alias("levene_p"),
        F.when(equal_variance, "student").otherwise("welch").alias("test"),
        selected_test["statistic"].alias("t_statistic"),
        selected_test["df"].alias("df"),
        selected_test["p_value"].alias("p_value"),
    )


@job
def one_vs_rest_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each city's error variance differs from that of all other sales."""
    sales = SourceTables(spark, data_dir).scored_sales("regionidcity")
    return one_vs_rest_levene(sales, "regionidcity", ERROR_COLUMN)


@job
def pairwise_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the error for each city pair, without multiple-testing correction."""
    summaries = SourceTables(spark, data_dir).error_summaries("regionidcity")
    results = group_tests.pairwise_welch(summaries, "regionidcity", "errors")
    return results.withColumnsRenamed({"group_a": "city_a", "group_b": "city_b"})


@job
def county_tests_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean error between counties within each sale quarter, using the training split."""
    train = training_homes(spark, data_dir, ["month_bins", "county", ERROR_COLUMN])
    results = group_tests.pairwise_welch(
        train, "county", ERROR_COLUMN, within=["month_bins"]
    )
    return results.withColumnsRenamed({"group_a": "county_a", "group_b": "county_b"})


@job
def group_anova(
    spark: SparkSession, data_dir: str, factors: Sequence[str] = GROUPINGS
) -> DataFrame:
    """Test whether the mean error depends on county, city, ZIP code, land use or bedrooms."""
    summaries = SourceTables(spark, data_dir).error_summaries(*factors)
    return group_tests.anova(summaries, factors, "errors")
