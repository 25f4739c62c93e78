"""Schemas and readers for the source tables: properties, sales and code lookups."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import has_number
from residuum.operators.joins import lookup_join, skew_join
from residuum.operators.shaping import nan_to_null
from residuum.sources import filesystem
from residuum.sources.scratch import application_folder

PROPERTIES = "properties_2017"
SALES = "predictions_2017"
PARCEL_REGISTRY = "unique_properties"
CSV_LINES = "prediction_csv_lines"

# Maps each lookup table to its description column. The join key is the table name plus "id".
LOOKUPS = {
    "airconditioningtype": "airconditioningdesc",
    "architecturalstyletype": "architecturalstyledesc",
    "buildingclasstype": "buildingclassdesc",
    "heatingorsystemtype": "heatingorsystemdesc",
    "propertylandusetype": "propertylandusedesc",
    "storytype": "storydesc",
    "typeconstructiontype": "typeconstructiondesc",
}

SCHEMAS = {
    PROPERTIES: """
        id bigint, parcelid bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint,
        bathroomcnt double, bedroomcnt double, buildingclasstypeid bigint,
        buildingqualitytypeid double, calculatedbathnbr double, calculatedfinishedsquarefeet double,
        finishedsquarefeet12 double, fips double, fullbathcnt double, heatingorsystemtypeid bigint,
        latitude double, longitude double, lotsizesquarefeet double,
        propertycountylandusecode string, propertylandusetypeid bigint, propertyzoningdesc string,
        rawcensustractandblock double, regionidcity double, regionidcounty double,
        regionidneighborhood double, regionidzip double, roomcnt double, storytypeid bigint,
        typeconstructiontypeid bigint, unitcnt double, yearbuilt double,
        structuretaxvaluedollarcnt double, taxvaluedollarcnt double, assessmentyear double,
        landtaxvaluedollarcnt double, taxamount double, censustractandblock double
    """,
    SALES: "parcelid bigint, logerror double, transactiondate date",
    PARCEL_REGISTRY: "parcelid bigint",
    CSV_LINES: "line_id bigint, file_name string, line_no bigint, line_text string",
    **{
        table: f"{table}id bigint, {description} string"
        for table, description in LOOKUPS.items()
    },
}


@dataclass(frozen=True)
class SourceTables:
    """The tables under ``data_dir``, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def stored(self, table: str) -> DataFrame:
        """Read a table with its declared schema, preserving NaNs to allow predicate pushdown."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read(self, table: str, where: Column | None = None) -> DataFrame:
        """Read a table, converting NaN to null. ``where`` runs first, so it must handle NaN."""
        df = self.stored(table)
        return nan_to_null(df if where is None else df.where(where))

    def properties(self, where: Column | None = None) -> DataFrame:
        """Read the properties table. ``id`` is unique, but a parcel may have multiple listings."""
        return self.read(PROPERTIES, where)

    def sales(self) -> DataFrame:
        """Read the sales table. It has no primary key and may be skewed on ``parcelid``."""
        return self.read(SALES)

    def scored_sales(self, *property_cols: str) -> DataFrame:
        """Join sales that have a ``logerror`` to ``property_cols`` of every matching listing."""
        sales = self.read(SALES, has_number("logerror"))
        return skew_join(
            sales, self.properties().select("parcelid", *property_cols), "parcelid"
        )

    def error_summaries(self, *property_cols: str) -> DataFrame:
        """Like :meth:`scored_sales`, but return one row per listing with an ``errors`` summary.

        Sales are partially aggregated by parcel before the shuffle, so hot keys do not cause skew.
        """
        sales = self.read(SALES, F.col("parcelid").isNotNull() & has_number("logerror"))
        error_stats = statistics.summarize(F.col("logerror")).alias("errors")
        parcel_stats = sales.groupBy("parcelid").agg(error_stats)
        properties = self.properties().select("parcelid", *property_cols)
        return skew_join(properties, parcel_stats, "parcelid", right_is_even=True)

    def describe_codes(
        self, df: DataFrame, lookups: Iterable[str] = LOOKUPS
    ) -> DataFrame:
        """Left join each lookup's description. Null or unknown codes get a null description."""
        joined_df = df
        for table in lookups:
            joined_df = lookup_join(joined_df, self.read(table), f"{table}id")
        return joined_df.selectExpr(*df.columns, *(LOOKUPS[table] for table in lookups))

    def extract_folder(self) -> str:
        """Return this application's extract cache directory, keyed by the source fingerprint."""
        return f"{application_folder(self.spark)}/extracts-{self._fingerprint()}"

    def claim(self, study_dir: str) -> None:
        """Record the source fingerprint in ``study_dir``, raising if it has a different one.

        The fingerprint uses only file metadata, such as sizes and modification times. The check is
        skipped if the properties table is missing, so a study can resume without its sources.
        """
        if not filesystem.exists(self.spark, self.path(PROPERTIES)):
            return
        marker_path = f"{study_dir}/_source-{self._fingerprint()}"
        if filesystem.exists(self.spark, marker_path):
            return
        if any(filesystem.glob(self.spark, f"{study_dir}/_source-*")):
            raise ValueError(f"{study_dir} was built from other data; use a new folder")
        filesystem.write_text(self.spark, marker_path, "")

    def _fingerprint(self) -> str:
        return filesystem.fingerprint(
            self.spark, map(self.path, [PROPERTIES, SALES, *LOOKUPS])
        )
