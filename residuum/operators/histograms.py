"""Row counts per bin and per grid cell for histograms, bar charts and scatter plots.

Each takes one pass to compute the ranges and one to count. The results have a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.functions.binning import Bands, grid_bin
from residuum.functions.columns import column
from residuum.operators.joins import lookup_join
from residuum.operators.shaping import cast_to_doubles, unpivot_values
from residuum.sources.scratch import literal_table

Range = tuple[float | None, float | None]


def value_ranges(df: DataFrame, names: Sequence[str]) -> dict[str, Range]:
    """Return the minimum and maximum of each numeric or date column as floats."""
    min_max = [
        F.array(F.min(value), F.max(value))
        for value in cast_to_doubles(df, names).values()
    ]
    [(ranges,)] = df.agg(F.array(*min_max)).collect()
    return {name: (low, high) for name, (low, high) in zip(names, ranges)}


def _with_bin_counts(bins: DataFrame, binned_df: DataFrame) -> DataFrame:
    """Add the count of ``binned_df`` rows to each row of ``bins``, using 0 for empty bins."""
    counts = binned_df.groupBy(binned_df.columns).agg(F.count("*").alias("num_rows"))
    return bins.join(counts, binned_df.columns, "left").fillna({"num_rows": 0})


def _compute_bin_edges(low: float, high: float, bins: int, closed: str) -> list[float]:
    """Compute equal-width bin edges, padded to include the minimum or widen a zero-width range."""
    padding = 0.001 * (high - low) if closed == "right" else 0.0
    if low == high:
        margin = 0.5 if closed == "left" else 0.001 * (abs(low) or 1.0)
        low, high = low - margin, high + margin
    return [
        low - padding,
        *(low + i * ((high - low) / bins) for i in range(1, bins)),
        high,
    ]


def equal_width_counts(
    df: DataFrame,
    names: Sequence[str],
    bins: int = 10,
    closed: Literal["left", "right"] = "left",
) -> DataFrame:
    """Count the values of numeric or date columns in equal-width bins, including empty bins.

    ``closed`` selects the inclusive edge. With ``"left"``, as in a histogram, the last bin also
    includes the maximum. With ``"right"``, as in binned value counts, the first edge is lowered by
    0.1% of the range. A constant column falls on the middle edge. All-null columns yield no rows.
    """
    ranges = {
        name: span
        for name, span in value_ranges(df, names).items()
        if span[0] is not None
    }
    edges = {
        name: _compute_bin_edges(*span, bins, closed) for name, span in ranges.items()
    }
    all_bins = literal_table(
        df.sparkSession,
        [
            (col_index, name, bin_index, *edges[name][bin_index : bin_index + 2])
            for col_index, name in enumerate(edges)
            for bin_index in range(bins)
        ],
        "place int, column_name string, bin int, lower_edge double, upper_edge double",
    )
    bin_params = literal_table(
        df.sparkSession,
        [
            (i, low, (high - low) / bins)
            for i, (low, high) in enumerate(ranges.values())
        ],
        "place int, low double, width double",
    )

    # Binary search the edges: dividing by the width could round a value into the wrong bin.
    def bisect_sql(first: int, last: int) -> str:
        if first == last:
            return str(first)
        mid = (first + last + 1) // 2
        condition = f"value {'>=' if closed == 'left' else '>'} low + {mid} * width"
        return f"if({condition}, {bisect_sql(mid, last)}, {bisect_sql(first, mid - 1)})"

    middle_bin = bins // 2 if closed == "left" else (bins - 1) // 2
    values = unpivot_values(df, list(cast_to_doubles(df, ranges).values()))
    binned_df = lookup_join(values, bin_params, "place", "inner").selectExpr(
        "place", f"if(width = 0, {middle_bin}, {bisect_sql(0, bins - 1)}) AS bin"
    )
    counts = _with_bin_counts(all_bins, binned_df)
    return counts.select("column_name", "bin", "lower_edge", "upper_edge", "num_rows")


def band_counts(df: DataFrame, value: Column, bands: Bands) -> DataFrame:
    """Count rows per band of ``value``, returning ``bin``, ``label`` and ``num_rows``."""
    all_bins = literal_table(
        df.sparkSession, enumerate(bands.labels), "bin int, label string"
    )
    return _with_bin_counts(all_bins, df.select(bands.number(value).alias("bin")))


def day_histogram(df: DataFrame, date_col: str, bins: int = 10) -> DataFrame:
    """Count dates in bins of whole days, reporting each bin's first and last calendar day."""
    day = column(date_col)
    [(min_date, max_date)] = df.agg(F.min(day), F.max(day)).collect()
    if min_date is None:
        day_ranges, bin_index = [], F.lit(0)
    elif min_date == max_date:
        day_ranges = [range(1 if i == bins // 2 else 0) for i in range(bins)]
        bin_index = F.lit(bins // 2)
    else:
        span = (max_date - min_date).days
        starts = [-(-i * span // bins) for i in range(bins)]
        day_ranges = [
            range(start, stop) for start, stop in zip(starts, [*starts[1:], span + 1])
        ]
        bin_index = grid_bin(F.datediff(day, F.lit(min_date)), 0, span, bins)

    def get_date_bounds(offsets: range) -> list:
        return [
            min_date + timedelta(offsets[end]) if offsets else None for end in (0, -1)
        ]

    all_bins = literal_table(
        df.sparkSession,
        [(i, *get_date_bounds(offsets)) for i, offsets in enumerate(day_ranges)],
        "bin int, first_day date, last_day date",
    )
    return _with_bin_counts(
        all_bins, df.where(day.isNotNull()).select(bin_index.alias("bin"))
    )


@dataclass(frozen=True)
class Grid:
    """A grid with ``bins`` equal-width bins per axis. Charts on the same grid share their axes."""

    ranges: dict[str, Range]
    bins: int

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str], bins: int = 50) -> Grid:
        """Fit a grid to the ranges of the given numeric or date columns."""
        return cls(value_ranges(df, names), bins)

    def locate(self, df: DataFrame, **axes: str) -> DataFrame:
        """Add a bin index column per axis, e.g. ``locate(df, x_bin="area", y_bin="error")``."""
        values = cast_to_doubles(df, axes.values())
        return df.withColumns(
            {
                axis: grid_bin(values[name], *self.ranges[name], self.bins)
                for axis, name in axes.items()
            }
        )


def grid_counts(
    df: DataFrame,
    x: str | None,
    y: str,
    by: Sequence[str] = (),
    bins: int = 50,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``num_rows`` per non-empty cell for a scatter plot (a strip plot if ``x`` is None).

    ``by`` names the hue and facet columns. Rows with a null coordinate are dropped.
    """
    axes = {"y_bin": y} if x is None else {"x_bin": x, "y_bin": y}
    points = df.dropna(subset=list(axes.values()))
    binned_df = Grid.fit(points, list(axes.values()), bins).locate(points, **axes)
    return binned_df.groupBy(*by, *axes).agg(
        F.count("*").alias("num_rows"), *aggregates
    )
