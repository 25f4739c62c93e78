"""Compute quantiles by histogram refinement, without sorting or collecting the rows.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here, each pass
counts values in a bounded number of ordered buckets, and cumulative counts identify the bucket
containing each target rank. The next pass splits only those buckets. Small integers take one pass,
continuous values usually two, and billions of distinct values a few more.

:func:`quantiles` takes a fixed list of expressions and returns scalars for use as bounds and
centres. :func:`grouped_quantiles` handles any number of data-defined groups, so it keeps its
intermediate state in DataFrames. Both are exact. :func:`estimate_quantiles` stops as soon as a
bucket boundary is close enough to the target rank, usually after the first pass.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from residuum.functions.binning import round_to_significant_bits
from residuum.functions.columns import any_of
from residuum.operators.joins import lookup_join
from residuum.operators.shaping import select_group_and_value
from residuum.sources.scratch import materialize, materialize_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The first pass buckets values by this many significant bits.
FIRST_PASS_BITS = 8
_EXTRA_BITS_FOR_ESTIMATES = 2

# Approximate bucket count per refinement pass: in total for expressions, per rank for groups.
BUCKETS_PER_PASS = 2**15

# Materialize the remaining candidate rows once they fall below this fraction of the rows scanned.
_MATERIALIZE_MAX_FRACTION = 0.1


def _count_buckets(
    values: DataFrame, scope: Sequence[str], bucket_expr: Column
) -> DataFrame:
    return values.groupBy(*scope, bucket_expr.alias("bucket")).agg(
        F.expr("count(*) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )


class _Bucket(NamedTuple):
    """A contiguous range of one expression's sorted values, starting at rank ``below``."""

    series: int
    below: int = 0
    size: int = 0
    low: float = 0.0
    high: float = 0.0

    def value_near(self, rank: int, tolerance: int) -> float | None:
        """Return the bucket's min or max if within ``tolerance`` of ``rank``, else ``None``."""
        if rank - tolerance <= self.below or self.low == self.high:
            return self.low
        return self.high if rank + tolerance >= self.below + self.size - 1 else None


class OrderStatistics(NamedTuple):
    """An expression's non-null count and its values at the requested zero-based ranks."""

    n: int
    value_at: dict[int, float]

    def quantile(self, probability: float) -> float | None:
        """Return the quantile by linear interpolation between the two nearest ranks."""
        if not self.n:
            return None
        position = (self.n - 1) * probability
        lower = self.value_at[math.floor(position)]
        upper = self.value_at[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)


def order_statistics(
    df: DataFrame,
    exprs: Sequence[Column],
    get_ranks: Callable[[int], Iterable[int]],
    rank_error: float = 0.0,
) -> list[OrderStatistics]:
    """Select values by rank from numeric expressions of the same type, ignoring nulls.

    ``get_ranks`` maps an expression's non-null count to the zero-based target ranks. A value's
    true rank may differ from its target by up to ``rank_error`` times that count.
    """
    if not exprs:
        return []
    rows = df.select(*(expr.alias(f"s{index}") for index, expr in enumerate(exprs)))
    roots = [_Bucket(index) for index in range(len(exprs))]
    bits = FIRST_PASS_BITS + (_EXTRA_BITS_FOR_ESTIMATES if rank_error else 0)
    children = _split_buckets(
        _unpivot_bucket_values(rows, roots),
        roots,
        round_to_significant_bits(F.col("value"), bits),
    )
    sizes = [sum(child.size for child in children[root]) for root in roots]
    results = [OrderStatistics(n, {}) for n in sizes]
    num_scanned = max(sizes)

    def resolve_ranks(
        targets: Iterable[tuple[_Bucket, int]],
    ) -> Iterator[tuple[_Bucket, int]]:
        """Record ranks resolved by the latest split and yield the rest with their child bucket."""
        for bucket, rank in targets:
            child = children[bucket][
                bisect_right(children[bucket], rank, key=lambda b: b.below) - 1
            ]
            value = child.value_near(rank, int(rank_error * sizes[child.series]))
            if value is None:
                yield child, rank
            else:
                results[child.series].value_at[rank] = value

    pending = [
        (root, rank)
        for root, n in zip(roots, sizes)
        for rank in get_ranks(n)
        if 0 <= rank < n
    ]
    while pending := set(resolve_ranks(pending)):
        buckets = sorted({bucket for bucket, _ in pending})
        fan_out = max(BUCKETS_PER_PASS // len(buckets), 2)
        num_remaining = sum(bucket.size for bucket in buckets)
        needs_more_passes = not rank_error and any(
            bucket.size > fan_out for bucket in buckets
        )
        if (
            needs_more_passes
            and num_remaining < _MATERIALIZE_MAX_FRACTION * num_scanned
        ):
            is_candidate = any_of(
                F.col(f"s{b.series}").between(b.low, b.high) for b in buckets
            )
            pending_cols = sorted({f"s{bucket.series}" for bucket in buckets})
            rows = materialize(rows.where(is_candidate).select(pending_cols))
            num_scanned = num_remaining
        children = _split_buckets_equal_width(rows, buckets, fan_out)
    return results


def _unpivot_bucket_values(rows: DataFrame, buckets: Sequence[_Bucket]) -> DataFrame:
    columns_sql = ", ".join(f"s{bucket.series}" for bucket in buckets)
    return rows.selectExpr(
        f"posexplode(array({columns_sql})) AS (place, value)"
    ).dropna()


def _split_buckets(
    values: DataFrame, buckets: Sequence[_Bucket], bucket_expr: Column
) -> dict[_Bucket, list[_Bucket]]:
    """Return the non-empty child buckets of each bucket, in ascending order."""
    counts = (
        _count_buckets(values, ["place"], bucket_expr)
        .toArrow()
        .sort_by("low")
        .to_pydict()
    )
    children: dict[_Bucket, list[_Bucket]] = {bucket: [] for bucket in buckets}
    offsets = [bucket.below for bucket in buckets]
    for index, size, low, high in zip(
        *(counts[name] for name in ("place", "size", "low", "high"))
    ):
        children[buckets[index]].append(
            _Bucket(buckets[index].series, offsets[index], size, low, high)
        )
        offsets[index] += size
    return children


def _split_buckets_equal_width(
    rows: DataFrame, buckets: Sequence[_Bucket], fan_out: int
) -> dict[_Bucket, list[_Bucket]]:
    """Split large buckets into equal-width ranges, and small ones into their distinct values."""
    value, index = F.col("value"), F.col("place")
    low = F.lit([b.low for b in buckets])[index]
    high = F.lit([b.high for b in buckets])[index]
    width = F.lit(
        [float(b.high) - b.low if b.size > fan_out else 0.0 for b in buckets]
    )[index]
    bucket_expr = F.when(
        width > 0, F.floor((value.cast("double") - low) / width * fan_out)
    )
    candidates_df = _unpivot_bucket_values(rows, buckets).where(
        value.between(low, high)
    )
    return _split_buckets(candidates_df, buckets, bucket_expr.otherwise(value))


def quantiles(
    df: DataFrame, exprs: Sequence[Column], probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Compute linearly interpolated quantiles for several expressions in shared passes.

    An expression with no non-null values gets ``None`` for each probability.
    """
    get_ranks = partial(_interpolation_ranks, probabilities)
    results = order_statistics(df, [expr.cast("double") for expr in exprs], get_ranks)
    return [[stats.quantile(p) for p in probabilities] for stats in results]


def _interpolation_ranks(probabilities: Sequence[float], n: int) -> list[int]:
    return [
        round_fn((n - 1) * p)
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
        if n
    ]


def weighted_quantiles(
    values: np.ndarray, counts: np.ndarray, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute :func:`quantiles` from pre-aggregated value counts. NaN is treated as null."""
    order = np.argsort(values)[: np.count_nonzero(~np.isnan(values))]
    cumulative_counts = counts[order].cumsum()
    n = int(counts[order].sum())
    ranks = _interpolation_ranks(probabilities, n)
    rank_values = (
        values[order][cumulative_counts.searchsorted(ranks, side="right")]
        .astype(float)
        .tolist()
    )
    return [
        OrderStatistics(n, dict(zip(ranks, rank_values))).quantile(p)
        for p in probabilities
    ]


def estimate_quantiles(
    df: DataFrame,
    exprs: Sequence[Column],
    probabilities: Sequence[float],
    rank_error: float,
) -> list[tuple[int, list[float | None]]]:
    """Return each expression's exact non-null count and an approximate quantile per probability.

    Each estimate is an observed value, and the fraction of values below it is within ``rank_error``
    of its probability. Unlike with a quantile sketch, the estimates do not depend on row order.
    """

    def get_nearest_ranks(n: int) -> list[int]:
        return [round((n - 1) * p) for p in probabilities]

    results = order_statistics(
        df, [expr.cast("double") for expr in exprs], get_nearest_ranks, rank_error
    )
    return [
        (n, [value_at.get(rank) for rank in get_nearest_ranks(n)])
        for n, value_at in results
    ]


def medians(df: DataFrame, exprs: Sequence[Column]) -> list[float | None]:
    """Return the exact median of each expression."""
    return [median for (median,) in quantiles(df, exprs, [0.5])]


_BUCKET_CONTAINS_RANK = "rank >= below AND rank < below + size"
_RANK_IS_RESOLVED = "low = high OR rank = below OR rank = below + size - 1"


def grouped_order_statistics(
    df: DataFrame, group_col: str, value_col: str, ranks: Column
) -> DataFrame:
    """Return the non-null count ``n`` and the ``value`` at each zero-based ``rank`` per ``group``.

    Rows with a null group or value are ignored. ``ranks`` is an array expression that may
    reference the column ``n``.
    """
    initial_bucket = round_to_significant_bits(F.col("value"), FIRST_PASS_BITS)
    values_df = select_group_and_value(df, group_col, value_col).dropna()
    targets_df = materialize_summary(
        _count_buckets(values_df, ["group"], initial_bucket)
        .withColumn("below", _count_preceding_values(["group"]))
        .withColumn("n", F.sum("size").over(Window.partitionBy("group")))
        .withColumn("rank", F.explode(F.array_distinct(ranks)))
        .where(_BUCKET_CONTAINS_RANK)
        .withColumn("origin", F.struct("group", "bucket"))
        .drop("group", "bucket")
    )
    values_df = values_df.select(
        F.struct("group", initial_bucket.alias("bucket")).alias("origin"), "value"
    )
    while not (pending_df := targets_df.where(f"NOT ({_RANK_IS_RESOLVED})")).isEmpty():
        candidates_df = _filter_to_pending_buckets(values_df, pending_df)
        if not pending_df.where(F.col("size") > BUCKETS_PER_PASS).isEmpty():
            candidates_df = materialize(candidates_df)
            values_df = candidates_df.select("origin", "value")
        targets_df = materialize_summary(
            targets_df.where(_RANK_IS_RESOLVED).unionByName(
                _refine_pending_buckets(candidates_df, pending_df)
            )
        )
    return targets_df.selectExpr(
        "origin.group", "n", "rank", "if(rank = below, low, high) AS value"
    )


def grouped_quantiles(
    df: DataFrame, group_col: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null count ``n`` and an interpolated quantile per named probability.

    Rows with a null group or value are ignored.
    """
    positions = {name: (F.col("n") - 1) * p for name, p in probabilities.items()}
    ranks = F.array(
        *(round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil))
    )
    targets_df = grouped_order_statistics(df, group_col, value_col, ranks)

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col("value")))

    def interpolate(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position % 1)

    quantile_exprs = [interpolate(pos).alias(name) for name, pos in positions.items()]
    return targets_df.groupBy(F.col("group").alias(group_col), "n").agg(*quantile_exprs)


def _count_preceding_values(scope: Sequence[str]) -> Column:
    """Count the values in preceding buckets, partitioned by the ``scope`` columns."""
    return F.sum("size").over(Window.partitionBy(*scope).orderBy("low")) - F.col("size")


def _filter_to_pending_buckets(values: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Keep values in buckets with a pending rank, without duplication when ranks share a bucket.

    The join key ``origin`` identifies the first-pass bucket, so most values have no match.
    """
    buckets_df = pending_df.selectExpr(
        "origin", "below AS skipped", "size AS span", "low AS start", "high AS stop"
    )
    matched_df = lookup_join(values, buckets_df.distinct(), "origin", "inner")
    return matched_df.where("value BETWEEN start AND stop")


def _refine_pending_buckets(
    candidates_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Replace each pending rank's bucket with the child bucket that contains the rank."""
    equal_width_bucket = F.floor(
        F.expr("(value - start) / (stop - start)") * BUCKETS_PER_PASS
    )
    bucket_expr = F.when(
        F.col("span") > BUCKETS_PER_PASS, equal_width_bucket
    ).otherwise(F.col("value"))
    scope = ["origin", "skipped"]
    return (
        _count_buckets(candidates_df, scope, bucket_expr)
        .withColumn("below", F.col("skipped") + _count_preceding_values(scope))
        .join(pending_df.selectExpr("origin", "below AS skipped", "n", "rank"), scope)
        .where(_BUCKET_CONTAINS_RANK)
        .select(pending_df.columns)
    )
