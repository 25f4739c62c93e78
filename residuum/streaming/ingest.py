"""Incrementally update row-level tables: delivered lines, enriched sales and per-parcel records.

Per-parcel state lives in the output table and is not duplicated in a state store. Each micro-batch
is reduced to one row per parcel with a batch aggregation and then upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.joins import StaticJoinTable, prefilter
from residuum.plans import housing
from residuum.plans.deliveries import (
    get_accepted_sales,
    validate_deliveries,
    get_rejected_lines,
)
from residuum.plans.extracts import build_first_sales_extract
from residuum.plans.roll_cleaning import single_unit_homes
from residuum.plans.sales import first_per_parcel
from residuum.plans.tables import CSV_LINES, SALES, SourceTables
from residuum.sources.csv_files import ACCEPTED, REJECTED, SKIPPED
from residuum.sources.saved import Batch, KeyedTable, SavedTable
from residuum.sources.scratch import cached, new_scratch_path
from residuum.streaming.feeds import read_table_stream, process_available_batches

_STATUSES = (ACCEPTED, REJECTED, SKIPPED)


def _aggregate_file_stats(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("file_name").agg(
        *(F.sum(f"num_{status}").alias(f"num_{status}") for status in _STATUSES),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


@job
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest delivered CSV lines as they arrive, tracking line counts by status for each file.

    Appends to the ``accepted`` and ``quarantine`` tables, and returns the ``tally`` table.
    """
    base_dir = output_dir or new_scratch_path(spark)
    path = f"{base_dir}/tally"
    stats = KeyedTable(
        spark, path, key=["file_name"], combine=_aggregate_file_stats, max_pending=0
    )

    def write_batch(lines: DataFrame, batch: Batch) -> None:
        flags = {
            f"num_{status}": (F.col("status") == status).cast("int")
            for status in _STATUSES
        }
        date_cols = dict.fromkeys(["first_day", "last_day"], F.col("transactiondate"))
        with cached(validate_deliveries(lines)) as parsed_df:
            SavedTable(spark, f"{base_dir}/accepted").append(
                get_accepted_sales(parsed_df), batch
            )
            SavedTable(spark, f"{base_dir}/quarantine").append(
                get_rejected_lines(parsed_df), batch
            )
            stats.upsert(
                _aggregate_file_stats(parsed_df.withColumns(flags | date_cols)), batch
            )

    process_available_batches(
        read_table_stream(SourceTables(spark, data_dir), CSV_LINES),
        base_dir,
        write_batch,
    )
    return stats.read()


def _keep_latest_day(days: DataFrame) -> DataFrame:
    """Merge daily summaries into one row per parcel. Even hot keys have few input rows."""
    latest_date = F.max("transactiondate").over(Window.partitionBy("parcelid"))
    return (
        days.withColumn("is_latest", F.col("transactiondate") == latest_date)
        .groupBy("parcelid")
        .agg(
            F.max("transactiondate").alias("transactiondate"),
            F.expr("sum(num_tied) FILTER (WHERE is_latest) AS num_tied"),
            F.sum("num_transactions").alias("num_transactions"),
            F.expr("min(min_logerror) FILTER (WHERE is_latest) AS min_logerror"),
            F.expr("max(max_logerror) FILTER (WHERE is_latest) AS max_logerror"),
        )
    )


def latest_sales_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_latest_transactions`."""
    path = f"{output_dir}/latest_sales"
    return KeyedTable(spark, path, key=["parcelid"], combine=_keep_latest_day)


@job
def stream_latest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each parcel's latest sale date and that date's error range into ``latest_sales``.

    A late-arriving older sale is counted, but never replaces a more recent date.
    """
    base_dir = output_dir or new_scratch_path(spark)
    table = latest_sales_table(spark, base_dir)

    def write_batch(sales: DataFrame, batch: Batch) -> None:
        daily_stats = sales.groupBy("parcelid", "transactiondate").agg(
            F.count("*").alias("num_tied"),
            F.count("*").alias("num_transactions"),
            F.min("logerror").alias("min_logerror"),
            F.max("logerror").alias("max_logerror"),
        )
        table.upsert(_keep_latest_day(daily_stats), batch)

    sales = read_table_stream(SourceTables(spark, data_dir), SALES)
    process_available_batches(
        sales.dropna(subset=["parcelid", "transactiondate"]), base_dir, write_batch
    )
    return table.read()


def first_sales_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_year_extract`."""
    path = f"{output_dir}/first_sales"
    return KeyedTable(
        spark, path, key=["parcelid"], combine=first_per_parcel, picks=True
    )


@job
def stream_year_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the 2017 extract in ``first_sales``, with one wide row per parcel.

    A late-arriving sale with an earlier date replaces its parcel's existing row.
    """
    base_dir = output_dir or new_scratch_path(spark)
    tables = SourceTables(spark, data_dir)
    extract = first_sales_table(spark, base_dir)

    def write_batch(sales: DataFrame, batch: Batch) -> None:
        properties = prefilter(
            tables.properties(housing.has_coordinates()), sales, "parcelid"
        )
        extract.upsert(build_first_sales_extract(tables, properties, sales), batch)

    process_available_batches(
        read_table_stream(tables, SALES).where(housing.sold_within(housing.STUDY_YEAR)),
        base_dir,
        write_batch,
    )
    return extract.read()


@job
def stream_single_unit_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join new single-unit home sales to their property attributes and append to ``enriched``.

    The join runs per micro-batch so that it can salt the hot keys in each batch.
    """
    base_dir = output_dir or new_scratch_path(spark)
    tables = SourceTables(spark, data_dir)
    homes = single_unit_homes(spark, data_dir)
    enriched = SavedTable(spark, f"{base_dir}/enriched")
    columns = dict.fromkeys(
        ["id", "parcelid", "transactiondate", "logerror", *homes.columns]
    )
    static_homes = StaticJoinTable(homes, "parcelid")

    def write_batch(sales: DataFrame, batch: Batch) -> None:
        with cached(sales):
            enriched.append(static_homes.join(sales).select(*columns), batch)

    process_available_batches(read_table_stream(tables, SALES), base_dir, write_batch)
    return enriched.read()
