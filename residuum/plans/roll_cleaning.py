"""Run individual cleaning steps on the raw properties table to tune their parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.functions.columns import count_non_null
from residuum.operators import outliers
from residuum.operators.missing import drop_sparse, fill_missing, fit_medians
from residuum.operators.shaping import nan_to_null, exclude_column_names
from residuum.plans import housing
from residuum.plans.tables import PROPERTIES, SourceTables
from residuum.sources.saved import SavedTable
from residuum.sources.scratch import new_scratch_path


@job
def single_unit_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-unit homes that have coordinates, adding the county and filling defaults."""
    tables = SourceTables(spark, data_dir)
    homes = tables.properties(housing.has_coordinates() & housing.is_single_unit_home())
    enriched_df = tables.describe_codes(
        homes, ["propertylandusetype", "heatingorsystemtype"]
    )
    filled_df = fill_missing(enriched_df, housing.FILL_DEFAULTS).withColumnsRenamed(
        housing.COLUMN_RENAMES
    )
    return filled_df.select(
        "id",
        "parcelid",
        "bedrooms",
        "bathrooms",
        "sq_footage",
        housing.county().alias("county"),
        "propertylandusedesc",
        "heatingorsystemdesc",
        "unitcnt",
        "lotsizesquarefeet",
        "buildingqualitytypeid",
    )


@job
def handle_missing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column_share: float = 0.5,
    row_share: float = 0.75,
) -> DataFrame:
    """Drop sparse columns, then sparse rows, from the properties table.

    Saves the table ``dense_properties`` with only the retained columns. The result keeps the source
    schema, with dropped columns set to null, and adds a per-row non-null count of retained columns.
    """
    properties = SourceTables(spark, data_dir).properties()
    table = SavedTable(
        spark, f"{output_dir or new_scratch_path(spark)}/dense_properties"
    )
    dense_df = table.replace(
        drop_sparse(properties, column_share, row_share, keys=["id"])
    ).read()
    retained_columns = exclude_column_names(dense_df.columns, ["id"])
    return dense_df.to(properties.schema).withColumns(
        {
            "num_values": count_non_null(retained_columns),
            "num_columns": F.lit(len(retained_columns)),
        }
    )


@job
def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lot sizes and building grades with exact medians, flagging imputed values."""
    indicator_columns = {
        "lotsizesquarefeet": "lotsize_was_missing",
        "buildingqualitytypeid": "quality_was_missing",
    }
    properties = (
        SourceTables(spark, data_dir).properties().select("id", *indicator_columns)
    )
    flagged_df = properties.withColumns(
        {
            indicator: F.col(name).isNull()
            for name, indicator in indicator_columns.items()
        }
    )
    return fill_missing(flagged_df, fit_medians(properties, list(indicator_columns)))


@job
def iqr_filter(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = housing.OUTLIER_COLUMNS,
    factor: float = housing.OUTLIER_FACTOR,
) -> DataFrame:
    """Remove IQR outliers column by column (by default area, value, bedrooms, then bathrooms)."""
    properties = SourceTables(spark, data_dir).stored(PROPERTIES).select("id", *columns)
    return outliers.remove_outliers(properties, columns, factor)


@job
def iqr_filter_anchored(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Keep properties whose building and land values lie within the total value's IQR bounds."""
    anchor_column = "taxvaluedollarcnt"
    component_columns = ["structuretaxvaluedollarcnt", "landtaxvaluedollarcnt"]
    properties = (
        SourceTables(spark, data_dir)
        .stored(PROPERTIES)
        .select("id", anchor_column, *component_columns)
    )
    return nan_to_null(
        outliers.remove_outliers(properties, component_columns, factor, anchor_column)
    )


@job
def iqr_factor_sweep(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[float] = (1.5, 2.0, housing.OUTLIER_FACTOR),
) -> DataFrame:
    """Compare IQR factors by reporting the bounds and rows removed at each outlier step."""
    properties = (
        SourceTables(spark, data_dir).properties().select(*housing.OUTLIER_COLUMNS)
    )
    return outliers.fence_report(
        properties, outliers.sweep_fences(properties, properties.columns, factors)
    )


@job
def approx_iqr_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_error: float = 0.001,
) -> DataFrame:
    """Remove outliers using approximate quartiles, which take fewer passes, and report the bounds.

    Saves the remaining rows as the table ``inliers``. The reported counts are exact.
    """
    properties = SourceTables(spark, data_dir).stored(PROPERTIES)
    fences = outliers.fit_fences(
        properties,
        housing.OUTLIER_COLUMNS,
        housing.OUTLIER_FACTOR,
        rank_error=rank_error,
    )
    inliers_table = SavedTable(
        spark, f"{output_dir or new_scratch_path(spark)}/inliers"
    )
    inliers_table.replace(nan_to_null(properties.where(outliers.inside(fences))))
    return outliers.fence_report(properties, [fences]).drop("k")
