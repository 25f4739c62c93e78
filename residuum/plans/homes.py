"""Load prepared homes with their bins and train/validate/test split.

Each analysis requests only the columns it needs. By default they are read directly from the source
tables, so the wide extract is never shuffled or materialized. To prepare the homes once and reuse
them across analyses, set ``spark.residuum.studyDir`` to a directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.missing import PresenceFlags
from residuum.operators.sampling import SPLITS, TRAIN, hash_split, only
from residuum.operators.shaping import union_all, exclude_column_names
from residuum.plans import housing
from residuum.plans.extracts import SALE_FACT_COLUMNS, join_latest_sales
from residuum.plans.preparation import (
    PREPARED_COLUMNS,
    STUDY_CLEANING_CONFIG,
    FittedCleaner,
)
from residuum.plans.tables import SourceTables
from residuum.sources.saved import SavedTable
from residuum.sources.scratch import new_scratch_path

STUDY_FOLDER_SETTING = "spark.residuum.studyDir"

# Maps each derived exploration column (bins and month) to its source column.
_DERIVED_FROM = {
    "sq_footage_bins": "sq_footage",
    "month": "transactiondate",
    "month_bins": "transactiondate",
}
EXPLORED_COLUMNS = (*PREPARED_COLUMNS, *_DERIVED_FROM, "split")

_SOURCE_COLUMN = {new: old for old, new in housing.COLUMN_RENAMES.items()} | {
    "county": "fips"
}


def load_prepared_homes(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load a subset of ``EXPLORED_COLUMNS`` for all prepared homes. The result is cheap to reread."""
    tables = SourceTables(spark, data_dir)
    study_dir = spark.conf.get(STUDY_FOLDER_SETTING, None)
    if not study_dir:
        return _prepare_from_sources(tables, columns)
    tables.claim(study_dir)
    splits_table = SavedTable(spark, f"{study_dir}/exploration_splits")
    return splits_table.read_or_build(
        lambda: _prepare_from_sources(tables, EXPLORED_COLUMNS)
    ).selectExpr(*columns)


def training_homes(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the given columns of the train split, the only split that exploration may use."""
    homes = load_prepared_homes(
        spark, data_dir, list(dict.fromkeys([*columns, "split"]))
    )
    return only(homes, TRAIN).drop("split")


def add_bands_and_split(homes: DataFrame) -> DataFrame:
    """Add the area bin, month, month bin and split columns to prepared homes."""
    return _with_bands(homes.withColumn("split", _split_column()), EXPLORED_COLUMNS)


def materialize_extract_columns(
    tables: SourceTables, columns: Sequence[str], homes_only: bool = True
) -> tuple[DataFrame, list[int], PresenceFlags]:
    """Write selected extract columns to scratch storage, with a presence bitmask for all columns.

    Returns the materialized DataFrame, the presence counts of its single-unit homes and the
    bitmask. Include ``split`` in ``columns`` to avoid rehashing the ids in every later pass.
    """
    is_home = housing.is_single_unit_home()
    predicate = (
        housing.has_coordinates() & is_home if homes_only else housing.has_coordinates()
    )
    properties = tables.describe_codes(tables.properties(predicate))
    bitmask = PresenceFlags(
        (*exclude_column_names(properties.columns, ["id"]), *SALE_FACT_COLUMNS)
    )
    columns = list(dict.fromkeys([*bitmask.columns, *columns]))
    pre_join_columns = [
        name for name in columns if name not in (*SALE_FACT_COLUMNS, "parcelid")
    ]
    flagged_df = bitmask.add_to(properties).withColumn("split", _split_column())
    joined_df = join_latest_sales(
        tables, flagged_df.selectExpr("parcelid", *pre_join_columns)
    )
    projected_df = bitmask.add_to(joined_df).selectExpr(*columns)
    return *bitmask.store(projected_df, None if homes_only else is_home), bitmask


def clean_sources(
    tables: SourceTables, columns: Sequence[str]
) -> tuple[FittedCleaner, DataFrame]:
    """Fit the study's cleaner to the source tables; return it and the cleaned homes' ``columns``."""
    required_columns = [
        *(_SOURCE_COLUMN.get(name, name) for name in columns),
        *STUDY_CLEANING_CONFIG.outlier_columns,
    ]
    candidates, presence_counts, bitmask = materialize_extract_columns(
        tables, required_columns
    )
    cleaner = FittedCleaner.fit(
        candidates, presence_counts, bitmask, STUDY_CLEANING_CONFIG
    )
    return cleaner, cleaner.apply(candidates, columns)


def _prepare_from_sources(tables: SourceTables, columns: Sequence[str]) -> DataFrame:
    base_columns = list(
        dict.fromkeys(_DERIVED_FROM.get(name, name) for name in columns)
    )
    return _with_bands(clean_sources(tables, base_columns)[1], columns)


def _split_column() -> Column:
    return hash_split(F.col("id"), housing.SPLIT_SEED)


def _with_bands(homes: DataFrame, columns: Sequence[str]) -> DataFrame:
    derived_columns = {
        "sq_footage_bins": housing.AREA_BANDS.label(F.col("sq_footage")),
        "month": housing.month_number().cast("bigint"),
        "month_bins": housing.MONTH_BANDS.label(housing.month_number()),
    }
    requested_columns = {
        name: expr for name, expr in derived_columns.items() if name in columns
    }
    return homes.withColumns(requested_columns).selectExpr(*columns)


@job
def exploration_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the prepared homes, with area and month bins, about 60/20/20 by a hash of their id.

    Saves the tables ``train``, ``validate`` and ``test`` and returns their union.
    """
    output_path = output_dir or new_scratch_path(spark)
    homes = load_prepared_homes(spark, data_dir, EXPLORED_COLUMNS)
    split_tables = [
        SavedTable(spark, f"{output_path}/{split}").replace(only(homes, split))
        for split in SPLITS
    ]
    return union_all(table.read() for table in split_tables)
