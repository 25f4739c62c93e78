"""Chart data for the study. Each result is small enough to plot, regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.functions.binning import Bands
from residuum.operators import histograms
from residuum.operators.distributions import box_plot_summary, density_curves
from residuum.operators.ordering import sort_into_blocks
from residuum.operators.sampling import TRAIN, only, sample_per_group
from residuum.operators.shaping import stack, union_labelled
from residuum.plans import housing
from residuum.plans.homes import load_prepared_homes, training_homes
from residuum.plans.housing import AREA_COLUMN, ERROR_COLUMN
from residuum.plans.tables import SourceTables
from residuum.sources.scratch import materialize, materialize_summary

HISTOGRAM_COLUMNS = (
    "bathroomcnt",
    "bedroomcnt",
    "buildingqualitytypeid",
    AREA_COLUMN,
    "fips",
)

_VIOLIN_OPTIONS = {"points": 100, "overhang": 2.0, "by_share": False}

# (x-axis column, facet column) for each scatter plot of log error.
SCATTER_PLOTS = (
    ("sq_footage", "month_bins"),
    ("tax_value", "month_bins"),
    ("tax_value", "sq_footage_bins"),
)


@job
def histogram(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = HISTOGRAM_COLUMNS,
    bins: int = 10,
) -> DataFrame:
    """Compute equal-width histograms of numeric columns in the properties table."""
    return histograms.equal_width_counts(
        SourceTables(spark, data_dir).properties(), columns, bins
    )


@job
def date_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of sale dates."""
    return histograms.day_histogram(
        SourceTables(spark, data_dir).sales(), "transactiondate", bins
    )


@job
def cut_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties per area band and sales per three-month band for bar charts."""
    tables = SourceTables(spark, data_dir)
    area_counts = histograms.band_counts(
        tables.properties(), F.col(AREA_COLUMN), housing.AREA_BANDS
    )
    month_counts = histograms.band_counts(
        tables.sales(), housing.month_number(), housing.MONTH_BANDS
    )
    return union_labelled(
        "column_name", {"sq_footage_bins": area_counts, "month_bins": month_counts}
    )


@job
def grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate training-set log error densities by county, normalized to a combined area of 1."""
    train_df = training_homes(spark, data_dir, ["county", ERROR_COLUMN])
    return density_curves(train_df, "county", ERROR_COLUMN).drop("n")


@job
def approx_grouped_density(
    spark: SparkSession, data_dir: str, limits: tuple[float, float] = (-0.75, 0.75)
) -> DataFrame:
    """Estimate log error densities by county over all raw sales, with fixed axis limits."""
    sales = SourceTables(spark, data_dir).scored_sales("fips")
    errors_df = materialize(
        sales.select(housing.county().alias("county"), ERROR_COLUMN)
    )
    return density_curves(errors_df, "county", ERROR_COLUMN, limits=limits)


@job
def violin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log error quartiles and whiskers by bedroom count over all sales."""
    sales = SourceTables(spark, data_dir).scored_sales("bedroomcnt")
    return box_plot_summary(
        materialize(sales.select("bedroomcnt", ERROR_COLUMN)),
        "bedroomcnt",
        ERROR_COLUMN,
    )


@job
def training_box_plots(
    spark: SparkSession,
    data_dir: str,
    groupings: Sequence[str] = ("sq_footage_bins", "month_bins", "bedrooms", "county"),
) -> DataFrame:
    """Compute training-set log error box plots by area, month, bedrooms and county."""
    train_df = training_homes(spark, data_dir, [*groupings, ERROR_COLUMN])
    return _flatten_group_struct(
        box_plot_summary(_explode_groupings(train_df, groupings), "group", ERROR_COLUMN)
    )


def _explode_groupings(homes: DataFrame, groupings: Sequence[str]) -> DataFrame:
    """Unpivot to one row per home and non-null grouping, so all groupings share the same scans."""
    labels = [F.col(name).cast("string").alias(name) for name in groupings]
    unpivoted_df = homes.unpivot(ERROR_COLUMN, labels, "grouped_by", "label").where(
        "label IS NOT NULL"
    )
    return unpivoted_df.select(
        F.struct("grouped_by", "label").alias("group"), ERROR_COLUMN
    )


def _flatten_group_struct(df: DataFrame) -> DataFrame:
    return df.select("group.*", "*").drop("group")


@job
def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training-set log error violin densities by area band and by three-month band."""
    groupings = ("sq_footage_bins", "month_bins")
    errors_df = _explode_groupings(
        training_homes(spark, data_dir, [*groupings, ERROR_COLUMN]), groupings
    )
    return _flatten_group_struct(
        density_curves(errors_df, "group", ERROR_COLUMN, **_VIOLIN_OPTIONS)
    ).drop("n")


@job
def exploration_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms, bar counts and log error violins by bedroom count for prepared homes.

    Each chart is identified by ``kind``, ``scope`` (all or train) and ``column_name``.
    """
    histogram_cols = [
        housing.COLUMN_RENAMES.get(name, name) for name in HISTOGRAM_COLUMNS
    ]
    homes = load_prepared_homes(
        spark,
        data_dir,
        [*histogram_cols, "transactiondate", "month", ERROR_COLUMN, "split"],
    )
    train_df = only(homes, TRAIN)
    charts = {
        "histogram": {
            "all": histograms.equal_width_counts(homes, histogram_cols),
            TRAIN: histograms.equal_width_counts(
                train_df, ["bedrooms", "transactiondate"]
            ),
        },
        "bar": {
            "all": _build_bar_data(homes, "sq_footage", housing.AREA_BANDS),
            TRAIN: _build_bar_data(train_df, "month", housing.MONTH_BANDS),
        },
        "violin": {TRAIN: _build_violin_data(train_df, "bedrooms")},
    }
    dfs_by_kind = {
        kind: union_labelled("scope", dfs_by_scope)
        for kind, dfs_by_scope in charts.items()
    }
    return union_labelled("kind", dfs_by_kind).withColumnRenamed("bin", "position")


def _build_bar_data(homes: DataFrame, name: str, bands: Bands) -> DataFrame:
    edges = F.lit([float(edge) for edge in bands.edges])
    return histograms.band_counts(homes, F.col(name), bands).select(
        F.lit(name).alias("column_name"),
        "bin",
        edges[F.col("bin")].alias("lower_edge"),
        edges[F.col("bin") + 1].alias("upper_edge"),
        "num_rows",
    )


def _build_violin_data(homes: DataFrame, group_col: str) -> DataFrame:
    curves = materialize_summary(
        density_curves(homes, group_col, ERROR_COLUMN, **_VIOLIN_OPTIONS)
    )
    return sort_into_blocks(curves, [F.col(group_col), F.col("point")]).select(
        F.lit(group_col).alias("column_name"),
        F.expr("int(position - 1) AS bin"),
        F.col(group_col).alias("lower_edge"),
        F.col(group_col).alias("upper_edge"),
        F.col("n").alias("num_rows"),
        "x",
        "density",
    )


@job
def training_scatter_grids(
    spark: SparkSession,
    data_dir: str,
    axes: Sequence[str] = ("sq_footage", "transactiondate", "month", "bedrooms"),
) -> DataFrame:
    """Compute 2D histograms of training-set log error against area, date, month and bedrooms."""
    train_df = training_homes(spark, data_dir, [*axes, ERROR_COLUMN])
    grid = histograms.Grid.fit(train_df, [*axes, ERROR_COLUMN])
    return (
        grid.locate(train_df, y_bin=ERROR_COLUMN, **{axis: axis for axis in axes})
        .unpivot("y_bin", list(axes), "x_column", "x_bin")
        .dropna()
        .groupBy("x_column", "x_bin", "y_bin")
        .agg(F.count("*").alias("num_rows"))
    )


@job
def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three faceted 2D histograms of log error against area and tax value, by county.

    The axes span the full training set so that facets are comparable.
    """
    axes, facets = (list(dict.fromkeys(names)) for names in zip(*SCATTER_PLOTS))
    train_df = training_homes(spark, data_dir, [*axes, *facets, "county", ERROR_COLUMN])
    grid = histograms.Grid.fit(train_df, [*axes, ERROR_COLUMN])
    binned_df = grid.locate(
        train_df, y_bin=ERROR_COLUMN, **{f"{axis}_bin": axis for axis in axes}
    )
    charts = {
        chart_index: [
            F.lit(axis).alias("x_column"),
            F.lit(facet).alias("facet_column"),
            F.col(facet).alias("facet"),
            F.col(f"{axis}_bin").alias("x_bin"),
        ]
        for chart_index, (axis, facet) in enumerate(SCATTER_PLOTS)
    }
    return (
        binned_df.select(stack("chart", charts), "county", "y_bin")
        .dropna()
        .groupBy("x_column", "facet_column", "facet", "county", "x_bin", "y_bin")
        .agg(F.count("*").alias("num_rows"))
    )


@job
def date_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of log error against sale date."""
    aggregates = [
        F.min("transactiondate").alias("first_day"),
        F.avg(ERROR_COLUMN).alias("mean_logerror"),
    ]
    sales = SourceTables(spark, data_dir).sales()
    return histograms.grid_counts(
        sales, "transactiondate", ERROR_COLUMN, aggregates=aggregates
    )


@job
def category_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned log error counts by three-month band and county for a strip plot."""
    sales = SourceTables(spark, data_dir).scored_sales("fips")
    dated_sales = sales.where(F.col("transactiondate").isNotNull())
    month_band = housing.MONTH_BANDS.label(housing.month_number()).alias("month_bins")
    errors_df = materialize(
        dated_sales.select(month_band, housing.county().alias("county"), ERROR_COLUMN)
    )
    return histograms.grid_counts(
        errors_df, None, ERROR_COLUMN, by=["month_bins", "county"]
    )


@job
def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = housing.SPLIT_SEED
) -> DataFrame:
    """Return a reproducible random sample of up to ``size`` sales per county for scatter plots."""
    sales = SourceTables(spark, data_dir).scored_sales("id", "fips", AREA_COLUMN)
    points = sales.where(F.col(AREA_COLUMN).isNotNull()).select(
        housing.county().alias("county"),
        "id",
        "transactiondate",
        AREA_COLUMN,
        ERROR_COLUMN,
    )
    sample_df = sample_per_group(materialize(points), "county", size, seed)
    return sample_df.withColumnRenamed("group_rows", "county_rows")
