"""Clean the extract into the null-free table of single-unit homes.

The steps, in order:

1. filter to habitable single-unit homes;
2. drop sparse columns, then sparse rows;
3. add the county name, drop redundant columns and fill defaults;
4. remove outliers column by column;
5. drop rows that still contain a null.

Steps 2 and 4 are data-dependent. They are fitted first, in a few passes over a materialized subset
of the columns, and then all steps are applied together as one filter and projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.operators.missing import PresenceFlags, fill_missing, required_count
from residuum.operators.outliers import Fence, fit_count_fences, fit_fences, inside
from residuum.operators.shaping import drop_columns, exclude_column_names
from residuum.plans import housing
from residuum.plans.extracts import extract_latest
from residuum.plans.tables import SourceTables
from residuum.sources.saved import SavedTable

PREPARED_COLUMNS = (
    "id",
    "bathrooms",
    "bedrooms",
    "buildingqualitytypeid",
    "sq_footage",
    "fips",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "propertylandusetypeid",
    "rawcensustractandblock",
    "regionidcity",
    "regionidcounty",
    "regionidzip",
    "roomcnt",
    "unitcnt",
    "yr_built",
    "structuretaxvaluedollarcnt",
    "tax_value",
    "assessmentyear",
    "landtaxvaluedollarcnt",
    "taxamount",
    "logerror",
    "transactiondate",
    "heatingorsystemdesc",
    "propertylandusedesc",
    "county",
)


@dataclass(frozen=True)
class Recipe:
    """Parameters for the cleaning steps, defaulting to the values used in the study."""

    column_share: float = housing.MIN_COLUMN_SHARE
    row_share: float = housing.MIN_ROW_SHARE
    drop: Sequence[str] = housing.REDUNDANT_COLUMNS
    fills: Mapping[str, object] = field(default_factory=housing.FILL_DEFAULTS.copy)
    outlier_columns: Sequence[str] = housing.OUTLIER_COLUMNS
    outlier_factor: float = housing.OUTLIER_FACTOR


STUDY_CLEANING_CONFIG = Recipe()


@dataclass(frozen=True)
class FittedCleaner:
    """Cleaning steps fitted to an extract's candidate homes, which carry the ``flags`` bitmask."""

    recipe: Recipe
    flags: PresenceFlags
    dense_columns: Sequence[str]
    kept_columns: Sequence[str]
    fences: Sequence[Fence] = ()

    @classmethod
    def from_dict(cls, data: Mapping) -> FittedCleaner:
        recipe = Recipe(**data["recipe"])
        bitmask = PresenceFlags(tuple(data["flags"]["names"]))
        fences = [Fence(**fence) for fence in data["fences"]]
        return cls(recipe, bitmask, data["dense_columns"], data["kept_columns"], fences)

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        presence_counts: Sequence[int],
        bitmask: PresenceFlags,
        recipe: Recipe,
    ) -> FittedCleaner:
        """Compute the dense columns and outlier bounds from the output of ``bitmask.store``."""
        eligible_columns = exclude_column_names(bitmask.names, recipe.drop)
        dense_columns = bitmask.dense_columns(presence_counts, recipe.column_share)
        cleaner = cls(
            recipe,
            bitmask,
            dense_columns,
            [name for name in dense_columns if name in eligible_columns],
        )
        outlier_columns = [
            name for name in recipe.outlier_columns if name in cleaner.kept_columns
        ]
        filled_df = cleaner._dense_and_filled(candidates)

        measure_columns = list(
            dropwhile(
                housing.ROOM_COUNT_COLUMNS.__contains__, reversed(outlier_columns)
            )
        )[::-1]
        measure_fences = fit_fences(filled_df, measure_columns, recipe.outlier_factor)
        count_columns = outlier_columns[len(measure_columns) :]
        inliers_df = filled_df.where(inside(measure_fences))
        count_fences = fit_count_fences(
            inliers_df, count_columns, recipe.outlier_factor
        )
        return replace(cleaner, fences=measure_fences + count_fences)

    def is_filled_enough(self) -> Column:
        """Check whether a row meets the non-null threshold across the dense columns."""
        min_non_null = required_count(self.recipe.row_share, len(self.dense_columns))
        return self.flags.count(self.dense_columns) >= min_non_null

    def is_complete(self) -> Column:
        """Check whether a row has no nulls in the retained columns once defaults are filled."""
        required_columns = [
            name for name in self.kept_columns if name not in self.recipe.fills
        ]
        return self.flags.count(required_columns) == len(required_columns)

    def apply(self, candidates: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Clean the rows and select the given prepared columns. Dropped columns are set to null."""
        homes = self._dense_and_filled(candidates).where(
            inside(self.fences) & self.is_complete()
        )
        dropped_columns = set(self.flags.names) - set(self.kept_columns)
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in homes.dtypes
            if name in dropped_columns
        }
        homes = homes.withColumns(null_columns)
        if "county" in columns:
            homes = homes.withColumn("county", housing.county())
        return homes.withColumnsRenamed(housing.COLUMN_RENAMES).selectExpr(*columns)

    def drop_unused(self, df: DataFrame) -> DataFrame:
        """Drop the extract's sparse columns that no cleaning rule or output uses.

        Computing a column's presence bit reads it, so after fitting, prune before adding the bitmask.
        """
        used_columns = {*self.dense_columns, *PREPARED_COLUMNS, *housing.COLUMN_RENAMES}
        return drop_columns(
            df, [name for name in df.columns if name not in used_columns]
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the configured defaults."""
        return fill_missing(
            df, {n: v for n, v in self.recipe.fills.items() if n in df.columns}
        )

    def _dense_and_filled(self, candidates: DataFrame) -> DataFrame:
        return self.fill(candidates.where(self.is_filled_enough()))


def clean_extract(
    extract: DataFrame, recipe: Recipe = STUDY_CLEANING_CONFIG
) -> DataFrame:
    """Prepare homes from a saved extract. Fitting reads all columns; cleaning reads a subset."""
    bitmask = PresenceFlags(tuple(exclude_column_names(extract.columns, ["id"])))
    homes = extract.where(housing.is_single_unit_home())
    candidates = bitmask.add_to(homes)
    projected_df, presence_counts = bitmask.store(
        candidates.select(*bitmask.columns, *recipe.outlier_columns)
    )
    cleaner = FittedCleaner.fit(projected_df, presence_counts, bitmask, recipe)
    return cleaner.apply(bitmask.add_to(cleaner.drop_unused(homes)), PREPARED_COLUMNS)


@job
def prepare_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = STUDY_CLEANING_CONFIG,
) -> DataFrame:
    """Build the null-free table of single-unit homes used for all exploration and modelling.

    Reads the saved latest-sales extract, building and saving it first if it does not exist.
    Raises an error if ``recipe`` drops a column that is not in the extract.
    """
    extract_dir = output_dir or SourceTables(spark, data_dir).extract_folder()
    extract_table = SavedTable(spark, f"{extract_dir}/extract_latest")
    return clean_extract(
        extract_table.read_or_build(lambda: extract_latest(spark, data_dir)), recipe
    )
