"""Sort, rank and deduplicate sales records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.joins import lookup_join, drop_null_keys
from residuum.operators.ordering import head, sort_into_blocks
from residuum.operators.per_key import (
    first_per_key,
    last_per_key,
    latest_per_key,
    nulls_last,
)
from residuum.operators.shaping import union_labelled
from residuum.plans import housing
from residuum.plans.tables import SourceTables
from residuum.sources.scratch import literal_table

_CANDIDATE_MULTIPLIER = 20


def first_per_parcel(sales: DataFrame) -> DataFrame:
    """Return the earliest sale per parcel, breaking ties by smallest error. Nulls sort last."""
    sort_keys = [*nulls_last("transactiondate"), *nulls_last("logerror")]
    return first_per_key(drop_null_keys(sales, "parcelid"), "parcelid", sort_keys)


def last_per_parcel(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest sale per parcel, breaking ties by largest error. Null errors rank lowest."""
    valid_sales = sales.dropna(subset=["parcelid", "transactiondate"])
    sort_keys = ["transactiondate", "logerror"]
    return last_per_key(
        valid_sales.select("parcelid", *sort_keys), "parcelid", sort_keys, *aggregates
    )


@job
def first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to each parcel's earliest sale, keeping an undated one only if none is dated."""
    return first_per_parcel(SourceTables(spark, data_dir).sales())


@job
def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales on each parcel's latest sale date, including ties and duplicates."""
    return latest_per_key(
        SourceTables(spark, data_dir).sales(), "parcelid", "transactiondate"
    )


@job
def last_transaction_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 2017 sales to the latest per parcel, with a count of the rows dropped."""
    sales = (
        SourceTables(spark, data_dir)
        .sales()
        .where(housing.sold_within(housing.STUDY_YEAR))
    )
    return last_per_parcel(sales, (F.count("*") - 1).alias("num_dropped"))


@job
def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number all sales by date, parcel and descending error, with nulls last in each."""
    sort_keys = [
        F.asc_nulls_last("transactiondate"),
        F.asc_nulls_last("parcelid"),
        F.desc_nulls_last("logerror"),
    ]
    sorted_df = sort_into_blocks(SourceTables(spark, data_dir).sales(), sort_keys)
    return sorted_df.select("position", "transactiondate", "parcelid", "logerror")


@job
def extreme_error_head(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` overestimates and top ``count`` underestimates, with area and value."""
    tables = SourceTables(spark, data_dir)
    order_by_side = {"highest": F.desc("logerror"), "lowest": F.asc("logerror")}
    top_by_side = {
        side: _get_top_sales_by_error(tables, order, count)
        for side, order in order_by_side.items()
    }
    return union_labelled("side", top_by_side)


def _get_top_sales_by_error(
    tables: SourceTables, error_order: Column, count: int
) -> DataFrame:
    """Join only the top-ranked sales to properties, falling back to all sales if too few match."""
    property_columns = [housing.AREA_COLUMN, "taxvaluedollarcnt"]

    def select_top_rows(joined_df: DataFrame) -> DataFrame:
        projected_df = joined_df.select(
            "id", "parcelid", "transactiondate", "logerror", *property_columns
        )
        return head(
            projected_df,
            [error_order, "id", F.asc_nulls_last("transactiondate")],
            count,
        )

    sales = tables.sales().dropna(subset=["parcelid", "logerror"])
    top_sales = (
        head(sales, [error_order], _CANDIDATE_MULTIPLIER * count)
        .drop("position")
        .collect()
    )
    sales_before_cutoff = [
        sale for sale in top_sales if sale.logerror != top_sales[-1].logerror
    ]
    candidates_df = literal_table(tables.spark, sales_before_cutoff, sales.schema)
    result_df = select_top_rows(
        lookup_join(tables.properties(), candidates_df, "parcelid", "inner")
    )
    return (
        result_df
        if result_df.count() == count
        else select_top_rows(tables.scored_sales("id", *property_columns))
    )
