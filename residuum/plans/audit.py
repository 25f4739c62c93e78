"""Data quality checks for the join keys used by the extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.joins import lookup_join
from residuum.operators.shaping import aggregate_each, union_all
from residuum.plans.tables import LOOKUPS, PARCEL_REGISTRY, SourceTables

# Check name -> (num_found, num_checked) SQL expressions over the per-parcel counts. A null
# parcelid is counted like any other key, but never matches in a join.
_PARCEL_CHECKS = {
    "repeated_parcel": (
        "if(parcelid IS NOT NULL AND listings > 1, listings, 0)",
        "listings",
    ),
    "unsold": ("if(parcelid IS NULL OR sales IS NULL, listings, 0)", "listings"),
    "unregistered": (
        "if(parcelid IS NULL OR entries IS NULL, listings, 0)",
        "listings",
    ),
    "orphan": ("if(parcelid IS NULL OR listings IS NULL, sales, 0)", "sales"),
    "undated": ("undated", "sales"),
    "tied_latest": (
        "int(parcelid IS NOT NULL AND on_latest_day > 1)",
        "int(parcelid IS NOT NULL AND on_latest_day > 0)",
    ),
}


@job
def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the extract's joins would drop, duplicate or leave unmatched.

    Returns one row per check with ``num_found`` and ``num_checked``. The three large tables are
    aggregated by parcel instead of joined, so sales for a hot key are combined before the shuffle.
    """
    tables = SourceTables(spark, data_dir)
    return _run_checks(_count_rows_per_parcel(tables), _PARCEL_CHECKS).unionByName(
        _run_property_checks(tables)
    )


def _run_checks(df: DataFrame, checks: Mapping[str, tuple[str, str]]) -> DataFrame:
    aggregates = {
        name: [
            F.expr(f"coalesce(sum({found_sql}), 0) AS num_found"),
            F.expr(f"coalesce(sum({checked_sql}), 0) AS num_checked"),
        ]
        for name, (found_sql, checked_sql) in checks.items()
    }
    return aggregate_each(df, "check_name", aggregates)


def _count_rows_per_parcel(tables: SourceTables) -> DataFrame:
    source_counts = [
        tables.sales()
        .groupBy("parcelid", "transactiondate")
        .agg(F.count("*").alias("sales")),
        tables.properties().selectExpr("parcelid", "1 AS listings"),
        tables.read(PARCEL_REGISTRY).selectExpr("parcelid", "1 AS entries"),
    ]
    return (
        union_all(source_counts)
        .groupBy("parcelid")
        .agg(
            *(F.sum(name).alias(name) for name in ("sales", "listings", "entries")),
            F.expr("sum(sales) FILTER (WHERE transactiondate IS NULL) AS undated"),
            F.max_by("sales", "transactiondate").alias("on_latest_day"),
        )
    )


def _run_property_checks(tables: SourceTables) -> DataFrame:
    properties = tables.properties()
    checks = {"unlocated": ("int(latitude IS NULL OR longitude IS NULL)", "1")}
    for table in LOOKUPS:
        lookup_df = tables.read(table).selectExpr(f"{table}id", f"true AS in_{table}")
        properties = lookup_join(properties, lookup_df, f"{table}id")
        checks[table] = (f"int({table}id IS NOT NULL AND in_{table} IS NULL)", "1")
    return _run_checks(properties, checks)
