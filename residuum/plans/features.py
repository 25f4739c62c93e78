"""Split data and scale features for clustering and regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.sampling import TRAIN, exact_split, hash_split, only
from residuum.operators.scaling import Scaler, fit_min_max, fit_standard
from residuum.operators.shaping import numeric_columns
from residuum.plans import housing
from residuum.plans.homes import EXPLORED_COLUMNS, load_prepared_homes
from residuum.plans.tables import SourceTables
from residuum.sources.saved import load_model, save_model
from residuum.sources.scratch import new_scratch_path


@job
def three_way_split(
    spark: SparkSession, data_dir: str, seed: int = housing.SPLIT_SEED
) -> DataFrame:
    """Split property IDs roughly 60/20/20 by hash. Assignments are stable as rows are added."""
    properties = SourceTables(spark, data_dir).properties()
    return properties.select("id", hash_split(F.col("id"), seed).alias("split"))


@job
def split_exact_sizes(
    spark: SparkSession, data_dir: str, seed: int = housing.SPLIT_SEED
) -> DataFrame:
    """Randomly split properties into exactly 60/20/20 train/validation/test, using a fixed seed."""
    return exact_split(
        SourceTables(spark, data_dir).properties().select("id"), "id", seed
    )


@job
def min_max_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a min-max ``scaler`` on training data, and scale numeric columns in all splits."""
    homes = load_prepared_homes(spark, data_dir, EXPLORED_COLUMNS)
    scaler = fit_min_max(only(homes, TRAIN), numeric_columns(homes, exclude=["id"]))
    save_model(spark, f"{output_dir or new_scratch_path(spark)}/scaler", scaler)
    return scaler.transform(homes).select("id", "split", *scaler.columns)


@job
def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a z-score ``scaler`` on training data, and scale model features in all splits."""
    homes = load_prepared_homes(
        spark, data_dir, ["id", "split", *housing.MODEL_FEATURES]
    )
    scaler = fit_standard(only(homes, TRAIN), housing.MODEL_FEATURES)
    save_model(spark, f"{output_dir or new_scratch_path(spark)}/scaler", scaler)
    return scaler.transform(homes)


@job
def inverse_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale property location and area, then invert the transform using only the saved ``scaler``."""
    properties = SourceTables(spark, data_dir).properties()
    properties = properties.select(
        "id", *housing.LOCATION, F.col(housing.AREA_COLUMN).alias("area")
    )
    features = properties.columns[1:]
    path = f"{output_dir or new_scratch_path(spark)}/scaler"
    scaler = fit_min_max(properties, features)
    save_model(spark, path, scaler)

    scaled_columns = {f"{name}_scaled": F.col(name) for name in features}
    scaled = scaler.transform(properties).withColumns(scaled_columns)
    restored = load_model(spark, path, Scaler).inverse_transform(scaled)
    return restored.select(
        "id",
        *scaled_columns,
        *(F.col(name).alias(f"{name}_restored") for name in features),
    )
