"""Report how much data remains after each cleaning step."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.shaping import aggregate_each, union_all
from residuum.plans import housing
from residuum.plans.homes import materialize_extract_columns
from residuum.plans.preparation import STUDY_CLEANING_CONFIG, FittedCleaner, Recipe
from residuum.plans.tables import SourceTables


class _Stage(NamedTuple):
    name: str
    keeps: Column
    num_columns: int


def _build_stages(cleaner: FittedCleaner) -> list[_Stage]:
    keep_all = F.lit(True)
    num_extract_columns = len(cleaner.flags.names)
    num_dense_columns = len(cleaner.dense_columns)
    num_columns_with_county = len(cleaner.kept_columns) + 1
    outlier_filters = {fence.column: fence.admits() for fence in cleaner.fences}
    short_names = housing.COLUMN_RENAMES | {housing.AREA_COLUMN: "area"}
    return [
        _Stage("extract", keep_all, num_extract_columns),
        _Stage("land_use", housing.has_single_unit_use(), num_extract_columns),
        _Stage("rooms_units_area", housing.is_single_dwelling(), num_extract_columns),
        _Stage("sparse_columns", keep_all, num_dense_columns),
        _Stage("sparse_rows", cleaner.is_filled_enough(), num_dense_columns),
        *(
            _Stage(
                f"iqr_{short_names.get(name, name)}",
                outlier_filters.get(name, keep_all),
                num_columns_with_county,
            )
            for name in cleaner.recipe.outlier_columns
        ),
        _Stage("null_rows", cleaner.is_complete(), num_columns_with_county),
    ]


@job
def cleaning_funnel(
    spark: SparkSession, data_dir: str, recipe: Recipe = STUDY_CLEANING_CONFIG
) -> DataFrame:
    """Return the row, property and column counts and the mean error after each cleaning step.

    Each row is tagged with the last stage it passes, so a single scan covers all stages.
    """
    filter_columns = [
        "propertylandusetypeid",
        "unitcnt",
        "bedroomcnt",
        "bathroomcnt",
        housing.AREA_COLUMN,
    ]
    columns = ["id", housing.ERROR_COLUMN, *filter_columns, *recipe.outlier_columns]
    extract, profile, flags = materialize_extract_columns(
        SourceTables(spark, data_dir), columns, homes_only=False
    )
    stages = _build_stages(
        FittedCleaner.fit(
            extract.where(housing.is_single_unit_home()), profile, flags, recipe
        )
    )

    failure_indices = [
        F.when(stage.keeps, None).otherwise(index) for index, stage in enumerate(stages)
    ]
    last_passed_stage = F.coalesce(*failure_indices, F.lit(len(stages)))
    tagged = extract.select("id", housing.ERROR_COLUMN, last_passed_stage.alias("last"))
    row_stats = tagged.groupBy("last").agg(
        F.count("*").alias("rows"),
        F.count(housing.ERROR_COLUMN).alias("errors"),
        F.sum(housing.ERROR_COLUMN).alias("total"),
    )
    id_stats = (
        tagged.groupBy("id")
        .agg(F.max("last").alias("last"))
        .selectExpr("last", "1 AS ids")
    )

    def build_stage_metrics(position: int, stage: _Stage) -> list[Column]:
        def sum_remaining(column: str) -> Column:
            return F.expr(
                f"coalesce(sum({column}) FILTER (WHERE last >= {position}), 0)"
            )

        return [
            F.lit(position).alias("position"),
            sum_remaining("rows").alias("num_rows"),
            sum_remaining("ids").alias("num_ids"),
            F.lit(stage.num_columns).alias("num_columns"),
            F.try_divide(sum_remaining("total"), sum_remaining("errors")).alias(
                "mean_logerror"
            ),
        ]

    metrics_by_stage = {
        stage.name: build_stage_metrics(position, stage)
        for position, stage in enumerate(stages, 1)
    }
    return aggregate_each(union_all([row_stats, id_stats]), "stage", metrics_by_stage)
