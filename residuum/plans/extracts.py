"""Join the source tables to build the study's input extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.joins import SaltingPlan, find_hot_keys_per_table, skew_join
from residuum.operators.per_key import join_latest
from residuum.plans import housing
from residuum.plans.sales import first_per_parcel
from residuum.plans.tables import PARCEL_REGISTRY, SourceTables
from residuum.sources.csv_files import CSV
from residuum.sources.saved import SavedTable
from residuum.sources.scratch import new_scratch_path

SALE_FACT_COLUMNS = ("logerror", "transactiondate")


def join_latest_sales(tables: SourceTables, properties: DataFrame) -> DataFrame:
    """Join properties to all sales on their parcel's latest sale date, dropping unsold ones."""
    sales = tables.sales()
    property_keys = tables.properties().select("parcelid")
    salting = SaltingPlan(
        "parcelid", *find_hot_keys_per_table([sales, property_keys], "parcelid")
    )
    return join_latest(sales, properties, "transactiondate", salting)


def build_first_sales_extract(
    tables: SourceTables, geocoded: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build the :func:`extract_year` result from the given geocoded properties and sales.

    Each task deduplicates to one property or sale per parcel before the shuffle, avoiding hot keys.
    The join reuses the partitioning of both sides.
    """
    row_number = F.row_number().over(Window.partitionBy("parcelid").orderBy("id"))
    deduplicated = geocoded.withColumn("_place", row_number).where("_place = 1")
    first_sales = first_per_parcel(sales.where(housing.sold_within(housing.STUDY_YEAR)))
    joined = deduplicated.join(first_sales, "parcelid").selectExpr(
        *geocoded.columns, *SALE_FACT_COLUMNS
    )
    return tables.describe_codes(joined)


@job
def extract_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one wide row per geocoded parcel sold in 2017, with its first sale of that year.

    Parcels are deduplicated by keeping the row with the smallest ID. The extract is saved, and
    later calls return the saved copy without reading the source tables.
    """
    tables = SourceTables(spark, data_dir)
    extract_table = SavedTable(
        spark, f"{output_dir or tables.extract_folder()}/extract_year"
    )
    if not extract_table.exists():
        geocoded = tables.properties(housing.has_coordinates())
        extract_table.replace(
            build_first_sales_extract(tables, geocoded, tables.sales())
        )
    return extract_table.read()


@job
def extract_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geocoded properties with their latest sales and all code descriptions.

    All sales tied on the latest date are kept, so an ID may appear more than once.
    """
    tables = SourceTables(spark, data_dir)
    geocoded = tables.properties(housing.has_coordinates())
    return tables.describe_codes(join_latest_sales(tables, geocoded))


def load_csv_extract(
    spark: SparkSession, data_dir: str, path: str, refresh: bool = False
) -> DataFrame:
    """Load the :func:`extract_latest` result from its CSV cache at ``path``.

    The source tables are read only if the cache is missing or incomplete, or ``refresh`` is set.
    """
    csv_cache = SavedTable(spark, path, CSV)
    if refresh or not csv_cache.exists():
        csv_cache.replace(extract_latest(spark, data_dir))
    return csv_cache.read()


@job
def cached_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Cache the latest-sales extract as CSV and read it back.

    The round trip preserves values, except that empty strings become null. The result comes from a
    second load, so it matches what later runs will read.
    """
    path = f"{output_dir or SourceTables(spark, data_dir).extract_folder()}/extract_latest_csv"
    load_csv_extract(spark, data_dir, path, refresh)
    return load_csv_extract(spark, data_dir, path)


@job
def date_window_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: tuple[str, str] = housing.PEAK_SEASON,
) -> DataFrame:
    """Write all sales partitioned by month, and extract the single-unit homes sold in ``period``.

    Only the partitions for the period (default: May to August 2017) are read back. Sales with a
    null date get their own partition, and a rerun overwrites the table.
    """
    tables = SourceTables(spark, data_dir)
    sales_with_month = tables.sales().withColumn(
        "sale_month", housing.month_name(F.col("transactiondate"))
    )
    sales_table = SavedTable(
        spark, f"{output_dir or new_scratch_path(spark)}/sales_by_month"
    )
    # Rebalance to write few files per month while still splitting months too large for one task.
    sales_table.replace(
        sales_with_month.hint("rebalance", "sale_month"), partition_by=["sale_month"]
    )

    partition_filter = F.col("sale_month").between(
        *(housing.month_name(F.lit(day)) for day in period)
    )
    sales = sales_table.read().where(partition_filter & housing.sold_within(period))
    homes = tables.properties(housing.has_single_unit_use() & housing.has_coordinates())
    homes = homes.select("id", "parcelid", "propertylandusetypeid", *housing.LOCATION)
    return skew_join(sales, homes, "parcelid").select(
        *homes.columns, *SALE_FACT_COLUMNS, "sale_month"
    )


@job
def described_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all properties, sold or not, with descriptions for the seven code columns."""
    tables = SourceTables(spark, data_dir)
    return tables.describe_codes(tables.properties())


@job
def sold_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold properties with their sale count and latest sale date."""
    tables = SourceTables(spark, data_dir)
    aggregations = [
        F.count("*").alias("num_sales"),
        F.max("transactiondate").alias("last_sold"),
    ]
    sale_stats = tables.sales().groupBy("parcelid").agg(*aggregations)
    properties = tables.properties().select("id", "parcelid")
    return skew_join(properties, sale_stats, "parcelid", right_is_even=True).select(
        "id", *sale_stats.columns
    )


@job
def entity_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join properties to their sales and the parcel registry, flagging matches in each."""
    tables = SourceTables(spark, data_dir)
    registry = tables.read(PARCEL_REGISTRY).withColumn("is_registered", F.lit(True))
    sales = tables.sales().withColumn("has_transaction", F.lit(True))
    properties = tables.properties().select("id", "parcelid")
    flagged_properties = skew_join(
        properties, registry, "parcelid", "left", right_is_even=True
    )
    salting = SaltingPlan(
        "parcelid", *find_hot_keys_per_table([properties, sales], "parcelid"), "left"
    )
    return (
        salting.join(salting.salt_left(flagged_properties), sales)
        .fillna(False)
        .select(
            "id", "parcelid", *SALE_FACT_COLUMNS, "has_transaction", "is_registered"
        )
    )
