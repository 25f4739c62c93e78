"""Score new sales with the study's fitted cleaner and regression model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.joins import skew_join
from residuum.operators.outliers import inside
from residuum.operators.regression import RegressionModel, linear_design
from residuum.operators.sampling import TRAIN, only
from residuum.plans import housing
from residuum.plans.deliveries import get_accepted_sales, validate_deliveries
from residuum.plans.homes import clean_sources
from residuum.plans.housing import ERROR_COLUMN, MODEL_FEATURES
from residuum.plans.models import predicted
from residuum.plans.preparation import FittedCleaner
from residuum.plans.tables import CSV_LINES, SourceTables
from residuum.sources.saved import load_model, save_model
from residuum.sources.scratch import materialize, new_scratch_path


@dataclass(frozen=True)
class SaleScorer:
    """A fitted cleaner and model. ``model`` is ``None`` if there is no labeled training data."""

    cleaning: FittedCleaner
    model: RegressionModel | None

    @classmethod
    def from_dict(cls, data: Mapping) -> SaleScorer:
        model = data["model"] and RegressionModel.from_dict(data["model"])
        return cls(FittedCleaner.from_dict(data["cleaning"]), model)

    @classmethod
    def fit(cls, tables: SourceTables) -> SaleScorer:
        """Fit the cleaner on the reported sales and a least-squares model on their train split."""
        cleaner, homes = clean_sources(tables, [*MODEL_FEATURES, ERROR_COLUMN, "split"])
        design = linear_design(only(homes, TRAIN), MODEL_FEATURES, ERROR_COLUMN)
        return cls(cleaner, design and design.least_squares())

    def score(self, tables: SourceTables, sales: DataFrame) -> DataFrame:
        """Left join sales to geocoded listings, adding ``id``, ``outcome`` and the prediction.

        Property-level checks and predictions are computed before the join to keep its rows narrow.
        """
        flags = self.cleaning.flags
        geocoded_df = tables.properties(housing.has_coordinates())
        properties = flags.add_to(
            self.cleaning.drop_unused(tables.describe_codes(geocoded_df))
        )
        listings = (
            self.cleaning.fill(
                properties.withColumn("is_home", housing.is_single_unit_home())
            )
            .withColumn("is_inside", inside(self.cleaning.fences))
            .withColumnsRenamed(housing.COLUMN_RENAMES)
            .withColumn("value", predicted(self.model))
            .select("id", "parcelid", "is_home", "is_inside", "value", *flags.columns)
        )
        checks = {
            "unmatched": F.col("id").isNotNull(),
            "not_single_unit": F.col("is_home"),
            "sparse_row": self.cleaning.is_filled_enough(),
            "outlier": F.col("is_inside"),
            "incomplete": self.cleaning.is_complete(),
        }
        failures = [
            F.when(passed, None).otherwise(reason) for reason, passed in checks.items()
        ]
        return (
            flags.add_to(
                skew_join(sales, listings, "parcelid", "left", right_keys=geocoded_df)
            )
            .withColumn("outcome", F.coalesce(*failures, F.lit("scored")))
            .withColumn(
                "predicted_logerror", F.expr("if(outcome = 'scored', value, NULL)")
            )
            .select("id", *sales.columns, "outcome", "predicted_logerror")
        )


@job
def score_new_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and score the delivered CSV sales, recording the reason for each unscored sale.

    Saves the selected columns, outlier bounds and model as ``scorer``, then scores with the saved
    copy. New sales do not affect the fitted parameters, and each is scored independently.
    """
    tables = SourceTables(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark)}/scorer"
    save_model(spark, path, SaleScorer.fit(tables))
    accepted_df = get_accepted_sales(validate_deliveries(tables.read(CSV_LINES)))
    sales = materialize(
        accepted_df.select("line_id", "parcelid", "transactiondate", ERROR_COLUMN)
    )
    scored_df = load_model(spark, path, SaleScorer).score(tables, sales)
    return scored_df.select("line_id", *scored_df.drop("line_id").columns)
