"""Ingest incremental sales delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.functions import parsing
from residuum.plans.sales import last_per_parcel
from residuum.plans.tables import CSV_LINES, SourceTables
from residuum.sources.csv_files import (
    ACCEPTED,
    REJECTED,
    Field,
    check_lines,
    infer_types,
)
from residuum.sources.saved import KeyedTable, SavedTable
from residuum.sources.scratch import cached, new_scratch_path

SALE_FIELDS = (
    Field("parcelid", parsing.parse_identifier),
    Field("logerror", parsing.parse_decimal, null_words=(parsing.NOT_A_NUMBER,)),
    Field("transactiondate", parsing.parse_day),
)
_SALE_COLUMNS = [field.name for field in SALE_FIELDS]


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Add a validation status and typed fields to CSV lines. Keep raw text only if rejected."""
    raw_text = F.when(F.col("status") == REJECTED, F.col("line_text"))
    return check_lines(lines, SALE_FIELDS).withColumn("line_text", raw_text)


def get_accepted_sales(validated_lines: DataFrame) -> DataFrame:
    """Return accepted lines as typed sales, with their source line ID and file name."""
    return validated_lines.where(F.col("status") == ACCEPTED).select(
        "line_id", "file_name", *_SALE_COLUMNS
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return rejected lines with the file name, line number and raw text needed to fix them."""
    rejected = validated_lines.where(F.col("status") == REJECTED)
    return rejected.select("line_id", "file_name", "line_no", "line_text")


@job
def csv_transactions_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate delivered CSV lines against the sales schema and quarantine invalid ones.

    Saves the ``accepted`` and ``quarantine`` tables, and returns a row for each line in either.
    Headers and blank lines are excluded from both.
    """
    base_dir = output_dir or new_scratch_path(spark)
    with cached(
        validate_deliveries(SourceTables(spark, data_dir).read(CSV_LINES))
    ) as validated_lines:
        accepted_table = SavedTable(spark, f"{base_dir}/accepted").replace(
            get_accepted_sales(validated_lines)
        )
        quarantine_table = SavedTable(spark, f"{base_dir}/quarantine").replace(
            get_rejected_lines(validated_lines)
        )
    accepted = accepted_table.read().withColumn("accepted", F.lit(True))
    rejected = quarantine_table.read().withColumn("accepted", F.lit(False))
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("line_id", "file_name", "accepted", *_SALE_COLUMNS)


@job
def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types to find files that would load with a wrong schema."""
    return infer_types(SourceTables(spark, data_dir).read(CSV_LINES), len(SALE_FIELDS))


def last_sales_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the target table of :func:`latest_transaction_upsert`."""
    path = f"{output_dir}/last_sales"
    return KeyedTable(
        spark, path, key=["parcelid"], combine=last_per_parcel, picks=True
    )


@job
def latest_transaction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered sales into the saved table of each parcel's latest sale.

    A missing table is initialised from the source sales. A stored sale is replaced only by a later
    one, or by one with a greater error on the same day, so the upsert is idempotent and ignores
    stale or duplicate lines. ``outcome`` compares each row with the stored initial load.
    """
    tables = SourceTables(spark, data_dir)
    target_table = last_sales_table(spark, output_dir or new_scratch_path(spark))
    if not target_table.exists():
        target_table.replace(last_per_parcel(tables.sales()))
    initial_load = target_table.read_first()
    validated_lines = validate_deliveries(tables.read(CSV_LINES))
    target_table.upsert(last_per_parcel(get_accepted_sales(validated_lines)))

    sale = F.struct("transactiondate", "logerror")
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == sale, "kept")
        .otherwise("updated")
    )
    return (
        target_table.read()
        .join(initial_load.select("parcelid", sale.alias("before")), "parcelid", "left")
        .select("parcelid", "transactiondate", "logerror", outcome.alias("outcome"))
    )
