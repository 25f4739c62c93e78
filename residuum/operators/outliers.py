"""Remove outliers column by column with the interquartile range (IQR) rule.

Each column's bounds are fitted on the rows that passed the earlier filters, so column order
matters. Bounds are exclusive: nulls are dropped, and equal quartiles leave no rows. NaN is treated
as null, so the input can come straight from a scan and the bounds can be pushed down to it.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.functions.columns import all_of, any_of, column, double
from residuum.operators.quantiles import (
    estimate_quantiles,
    quantiles,
    weighted_quantiles,
)
from residuum.operators.shaping import aggregate_each

_OUTER_QUARTILES = (0.25, 0.75)
_MAX_COMBINATIONS = 2**15


@dataclass(frozen=True)
class Fence:
    """Fitted IQR bounds for one column. The bounds are ``None`` if there were no values to fit."""

    column: str
    factor: float
    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.factor * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.factor * (self.q3 - self.q1)

    def admits(self) -> Column:
        """Return a predicate for rows strictly within the bounds. Literal bounds allow pushdown."""
        value = column(self.column)
        return (value > double(self.lower)) & (value < double(self.upper))


def inside(fences: Sequence[Fence]) -> Column:
    """Return a predicate for rows within the bounds of every fence."""
    return all_of(fence.admits() for fence in fences)


def sweep_fences(
    df: DataFrame,
    names: Sequence[str],
    factors: Sequence[float],
    reference_col: str | None = None,
    rank_error: float | None = None,
) -> list[tuple[Fence, ...]]:
    """Fit one chain of fences per IQR factor. At each step, all factors share the same scans.

    If ``reference_col`` is set, every step uses that column's quartiles instead of its own. If
    ``rank_error`` is set, quartiles are approximated to within that fraction of the row count.
    """
    chains: list[tuple[Fence, ...]] = [() for _ in factors]
    for name in names:
        value = F.nanvl(column(reference_col or name), double(None))
        inlier_exprs = {chain: F.when(inside(chain), value) for chain in chains}
        inliers_df = df.where(any_of(map(inside, inlier_exprs)))
        quartiles = dict(
            zip(
                inlier_exprs,
                _estimate_quartiles(
                    inliers_df, list(inlier_exprs.values()), rank_error
                ),
            )
        )
        chains = [
            (*chain, Fence(name, k, *quartiles[chain]))
            for chain, k in zip(chains, factors)
        ]
    return chains


def fit_fences(
    df: DataFrame,
    names: Sequence[str],
    factor: float,
    reference_col: str | None = None,
    rank_error: float | None = None,
) -> tuple[Fence, ...]:
    """Fit fences for a single IQR factor. See :func:`sweep_fences`."""
    return sweep_fences(df, names, [factor], reference_col, rank_error)[0]


def fit_count_fences(
    df: DataFrame, names: Sequence[str], factor: float
) -> tuple[Fence, ...]:
    """Fit fences in a single pass for low-cardinality columns, such as room counts.

    Falls back to :func:`fit_fences`, with separate passes per column, if there are too many
    distinct value combinations.
    """
    if not names:
        return ()
    combinations = (
        df.groupBy(*map(column, names)).count().limit(_MAX_COMBINATIONS + 1).toArrow()
    )
    if len(combinations) > _MAX_COMBINATIONS:
        return fit_fences(df, names, factor)
    *columns, weights = (values.to_numpy() for values in combinations.columns)
    fences = []
    for name, values in zip(names, columns):
        fence = Fence(
            name, factor, *weighted_quantiles(values, weights, _OUTER_QUARTILES)
        )
        fences.append(fence)
        lower, upper = np.array([fence.lower, fence.upper], float)
        weights = weights * (values > lower) * (values < upper)
    return tuple(fences)


def remove_outliers(
    df: DataFrame, names: Sequence[str], factor: float, reference_col: str | None = None
) -> DataFrame:
    """Fit exact fences on ``df`` and keep the rows within their bounds."""
    return df.where(inside(fit_fences(df, names, factor, reference_col)))


def fence_report(df: DataFrame, chains: Sequence[Sequence[Fence]]) -> DataFrame:
    """Report the bounds and input/output row counts per factor ``k`` and step, in one scan."""
    rows = []
    for chain in chains:
        filters = list(
            accumulate((f.admits() for f in chain), operator.and_, initial=F.lit(True))
        )
        for step, fence in enumerate(chain, start=1):
            rows.append(
                [
                    double(fence.factor).alias("k"),
                    F.lit(step).alias("step"),
                    F.lit(fence.column).alias("column_name"),
                    F.count_if(filters[step - 1]).alias("rows_in"),
                    double(fence.q1).alias("q1"),
                    double(fence.q3).alias("q3"),
                    double(fence.lower).alias("lower_bound"),
                    double(fence.upper).alias("upper_bound"),
                    F.count_if(filters[step]).alias("rows_out"),
                ]
            )
    return aggregate_each(df, "entry", dict(enumerate(rows))).drop("entry")


def _estimate_quartiles(
    df: DataFrame, exprs: list[Column], rank_error: float | None
) -> list[Sequence]:
    if rank_error is None:
        return quantiles(df, exprs, _OUTER_QUARTILES)
    return [
        pair for _, pair in estimate_quantiles(df, exprs, _OUTER_QUARTILES, rank_error)
    ]
