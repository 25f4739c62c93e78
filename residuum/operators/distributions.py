"""Per-group distribution summaries for density, box and violin plots."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import column, double
from residuum.operators.joins import lookup_join
from residuum.operators.quantiles import QUARTILES, grouped_quantiles
from residuum.operators.shaping import select_group_and_value
from residuum.sources.scratch import materialize_summary

_CELLS_PER_BANDWIDTH = 64

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39

# Taylor coefficients He_k(z) / k! of a Gaussian shifted by a small offset.
_HERMITE_SERIES = (
    "1",
    "z",
    "(z * z - 1) / 2",
    "(z * z - 3) * z / 6",
    "((z * z - 6) * z * z + 3) / 24",
    "((z * z - 10) * z * z + 15) * z / 120",
)


def box_plot_summary(
    df: DataFrame, group: str, value: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each non-null group.

    Each whisker ends at the most extreme value within ``iqr_factor`` IQRs of its quartile.
    """
    quartiles = materialize_summary(grouped_quantiles(df, group, value, QUARTILES))
    x = column(value)
    margin = iqr_factor * (F.col("q3") - F.col("q1"))
    in_bounds = x.between(F.col("q1") - margin, F.col("q3") + margin)
    return (
        lookup_join(df.select(column(group), x), quartiles, group, "inner")
        .groupBy(*map(column, quartiles.columns))
        .agg(
            F.min(F.when(in_bounds, x)).alias("lower_whisker"),
            F.max(F.when(in_bounds, x)).alias("upper_whisker"),
            F.count_if(~in_bounds).alias("num_outside"),
        )
    )


def density_curves(
    df: DataFrame,
    group: str,
    value: str,
    points: int = 200,
    overhang: float = 3.0,
    limits: tuple[float, float] | None = None,
    by_share: bool = True,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) per group, using Scott's bandwidth.

    Returns the group column, ``point``, ``x``, ``n`` and ``density``. Each curve extends
    ``overhang`` bandwidths past its group's range, or spans ``limits`` if given. With ``by_share``,
    it is weighted by the group's fraction of the rows. Groups with zero variance are omitted.

    To avoid a cross join of rows and grid points, rows are pre-aggregated into cells a small
    fraction of a bandwidth wide, each storing the moments of its rows' offsets. A series expansion
    in those moments gives the cell's kernel sum to within rounding error (the fast Gauss transform
    of Greengard and Strain, 1991), so the cost per row is independent of the number of points.
    """
    values = select_group_and_value(df, group, value).dropna()
    curve_params = _compute_curve_params(values, points, overhang, limits, by_share)
    kernel_sums = _sum_kernels(
        _aggregate_cell_moments(values, curve_params), curve_params, points
    )
    return (
        curve_params.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .join(kernel_sums, ["curve", "point"], "left")
        .select(
            F.col("group").alias(group),
            "point",
            F.expr("start + point * step AS x"),
            "n",
            F.expr("coalesce(kernels, 0) * height AS density"),
        )
    )


def _compute_curve_params(
    values: DataFrame,
    points: int,
    overhang: float,
    limits: tuple[float, float] | None,
    by_share: bool,
) -> DataFrame:
    """Compute the ``curve`` ID, bandwidth, grid and kernel height for each non-constant group."""
    value, n = F.col("value"), F.count("*")
    stddev = statistics.sample_stddev(statistics.squared_deviations(value), n)
    bandwidth = stddev * F.pow(n, -0.2)
    if limits:
        start, stop = map(double, limits)
    else:
        start = F.min(value) - overhang * bandwidth
        stop = F.max(value) + overhang * bandwidth
    group_stats = materialize_summary(
        values.groupBy("group")
        .agg(
            n.alias("n"),
            F.min(value).alias("origin"),
            bandwidth.alias("bandwidth"),
            start.alias("start"),
            ((stop - start) / (points - 1)).alias("step"),
        )
        .withColumn("curve", F.monotonically_increasing_id())
    )
    row_count = (
        double(group_stats.agg(F.sum("n")).collect()[0][0]) if by_share else F.col("n")
    )
    height = 1 / (row_count * F.col("bandwidth") * math.sqrt(2 * math.pi))
    return group_stats.where("bandwidth > 0").withColumn("height", height)


def _aggregate_cell_moments(values: DataFrame, curve_params: DataFrame) -> DataFrame:
    """Sum the powers of the offsets per curve and cell ``centre`` (in bandwidths from origin)."""
    power_exprs = [
        " * ".join(["1D", *["offset"] * k]) for k in range(len(_HERMITE_SERIES))
    ]
    return (
        lookup_join(values, curve_params, "group", "inner")
        .withColumn("place", F.expr("(value - origin) / bandwidth"))
        .withColumn(
            "centre",
            F.rint(F.col("place") * _CELLS_PER_BANDWIDTH) / _CELLS_PER_BANDWIDTH,
        )
        .withColumn("offset", F.col("place") - F.col("centre"))
        .groupBy("curve", "centre")
        .agg(
            *(F.expr(f"sum({expr}) AS power_{k}") for k, expr in enumerate(power_exprs))
        )
    )


def _sum_kernels(
    cell_moments: DataFrame, curve_params: DataFrame, points: int
) -> DataFrame:
    """Sum the unnormalized kernels (peak value 1) of all rows per curve and grid point."""

    def index_sql(distance: int) -> str:
        return f"(origin - start + (centre + {distance}) * bandwidth) / step"

    def clamp(point: str) -> str:
        return f"int(least(greatest({point}, 0), {points - 1}))"

    support = f"sequence({clamp(index_sql(-_KERNEL_CUTOFF))}, {clamp(index_sql(_KERNEL_CUTOFF))})"
    series = " + ".join(
        f"power_{k} * {coeff}" for k, coeff in enumerate(_HERMITE_SERIES)
    )
    return (
        lookup_join(cell_moments, curve_params, "curve", "inner")
        .withColumn("point", F.explode(F.expr(support)))
        .withColumn("z", F.expr("(start + point * step - origin) / bandwidth - centre"))
        .where(F.abs("z") <= _KERNEL_CUTOFF)
        .groupBy("curve", "point")
        .agg(F.expr(f"sum(exp(-z * z / 2) * ({series})) AS kernels"))
    )
