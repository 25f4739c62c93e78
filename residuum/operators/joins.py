"""Equi-joins that handle key skew on either side.

Adaptive query execution splits skewed partitions only for some join types and plan shapes, and
never for windows, so this module salts hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from residuum.functions.columns import column, quoted
from residuum.operators.shaping import columns_of_type, union_all
from residuum.sources.scratch import literal_table

# Lookup tables up to this size are broadcast even when automatic broadcast joins are disabled.
SMALL_LOOKUP_BYTES = 4 * 2**20

# A key is hot once it fills a quarter of an average partition. It gets 8 salt buckets per quarter.
_HOT_KEYS_PER_PARTITION = 4
_SALT_BUCKETS_PER_HOT_KEY = 8

# Hot keys are detected on a sample just large enough to contain each about this many times.
# Sampling affects only the partition balance of a join, never its result.
_SAMPLES_PER_HOT_KEY = 50

# Resample if a sample based on an estimated row count is below this fraction of the target size.
_MIN_SAMPLE_RATIO = 0.9


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_row_count(df: DataFrame) -> int | None:
    """Estimate a simple scan's row count from its file sizes. Return ``None`` for other plans.

    Compression usually causes an underestimate, and a filter may cause an overestimate.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return None
    return max(int(plan.stats().sizeInBytes()) // plan.schema().defaultSize(), 1)


def _get_sql_conf(df: DataFrame):
    """Return the session's ``SQLConf``, which resolves units and fallback values."""
    return df.sparkSession._jsparkSession.sessionState().conf()


def _will_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null join key, since they can never match."""
    return df.where(column(key).isNotNull())


def hot_keys(df: DataFrame, key: str) -> dict[object, int]:
    """Map each hot value of ``key`` to its number of salt buckets.

    There can be only about four hot keys per shuffle partition, so the result is safe to broadcast.
    The result is empty if the table itself is small enough to broadcast.
    """
    return find_hot_keys_per_table([df], key)[0]


def find_hot_keys_per_table(
    dfs: Sequence[DataFrame], key: str
) -> list[dict[object, int]]:
    """Find the :func:`hot_keys` of several tables with a shared sampling query.

    Only tables whose size cannot be estimated from their files are counted first. Counts from an
    oversized sample are scaled down, and an undersized sample is redrawn.
    """
    results: list[dict[object, int]] = [{} for _ in dfs]
    key_dfs = {
        side: df.select(F.lit(side).alias("side"), column(key).alias("key"))
        for side, df in enumerate(dfs)
        if not _will_broadcast(df)
    }
    if not key_dfs:
        return results
    row_counts = estimates = {
        side: count
        for side, df in key_dfs.items()
        if (count := _estimate_row_count(df))
    }
    if dfs_to_count := [df for side, df in key_dfs.items() if side not in estimates]:
        row_counts = estimates | dict(
            union_all(dfs_to_count).groupBy("side").count().collect()
        )
    target_size = (
        _SAMPLES_PER_HOT_KEY
        * _HOT_KEYS_PER_PARTITION
        * _get_sql_conf(dfs[0]).numShufflePartitions()
    )
    fractions = {side: target_size / count for side, count in row_counts.items()}
    while fractions:
        sample_sizes, frequent_keys = _sample_key_counts(key_dfs, fractions)
        fractions = {
            side: frac * 2 * target_size / max(sample_sizes[side], 1)
            for side, frac in fractions.items()
            if side in estimates
            and frac < 1
            and sample_sizes[side] < _MIN_SAMPLE_RATIO * target_size
        }
        for side, value, n in frequent_keys:
            scaled_count = n * min(target_size / sample_sizes[side], 1)
            if side not in fractions and scaled_count >= _SAMPLES_PER_HOT_KEY:
                results[side][value] = math.ceil(
                    _SALT_BUCKETS_PER_HOT_KEY * scaled_count / _SAMPLES_PER_HOT_KEY
                )
    return results


def _sample_key_counts(
    keys: Mapping[int, DataFrame], fractions: Mapping[int, float]
) -> tuple[dict[int, int], list[Row]]:
    """Sample each side and return the non-null sample sizes and the counts of frequent keys."""
    sample_df = union_all(
        keys[side].sample(min(frac, 1.0), seed=0) for side, frac in fractions.items()
    )
    totals = [
        F.sum(F.when(F.col("side") == s, F.col("count"))).alias(str(s))
        for s in fractions
    ]
    observation = Observation()
    counts = (
        sample_df.dropna().groupBy("side", "key").count().observe(observation, *totals)
    )
    frequent_keys = counts.where(F.col("count") >= _SAMPLES_PER_HOT_KEY).collect()
    return {int(side): n or 0 for side, n in observation.get.items()}, frequent_keys


@dataclass(frozen=True)
class SaltingPlan:
    """A plan for salting the :func:`hot_keys` on both sides of a join.

    Each row with a hot key is assigned to one bucket on its own side and replicated for every
    bucket on the other side. The salt identifies a pair of buckets, so matching rows join exactly
    once. A ``left`` join also salts null keys, which would otherwise hash to a single partition.
    """

    COLUMN: ClassVar[str] = "_salt"

    key: str
    left_pieces: Mapping[object, int]
    right_pieces: Mapping[object, int]
    how: str = "inner"

    def __post_init__(self) -> None:
        if self.how not in ("inner", "left"):
            raise ValueError(f"Cannot salt a {self.how} join")

    @property
    def hot(self) -> list:
        """The key values that are hot on either side."""
        return list({**self.left_pieces, **self.right_pieces})

    @property
    def keys(self) -> list[str]:
        """The columns to join or partition on."""
        return [self.key, self.COLUMN] if self.hot or self.how == "left" else [self.key]

    def salt_left(self, left: DataFrame) -> DataFrame:
        """Salt the left side of the join."""
        first_salt = f"pmod({self._scatter_sql(left)}, _left) * _right"
        input_df = left if self.how == "left" else drop_null_keys(left, self.key)
        return self._salted(
            input_df, f"sequence({first_salt}, {first_salt} + _right - 1)"
        )

    def join(self, salted_left: DataFrame, right: DataFrame) -> DataFrame:
        """Salt the right side and join it to the result of :meth:`salt_left`."""
        salts = f"sequence(pmod({self._scatter_sql(right)}, _right), _left * _right - 1, _right)"
        salted_right = self._salted(drop_null_keys(right, self.key), salts).withColumn(
            "_found", F.lit(True)
        )
        joined_df = salted_left.join(salted_right, self.keys, self.how)
        return joined_df.where(F.col("_found") | ~self._is_repeated()).drop(
            self.COLUMN, "_found"
        )

    def _is_repeated(self) -> Column:
        """Flag replicated left rows. They are known to match, so unmatched replicas are dropped."""
        return column(self.key).isNotNull() & column(self.key).isin(
            list(self.right_pieces)
        )

    def _salted(self, df: DataFrame, hot_salts: str) -> DataFrame:
        if self.COLUMN not in self.keys:
            return df
        # A constant salt suffices for non-hot keys, but the planner would drop it as a join key.
        key = quoted(self.key)
        default_salt = f"if({key} IS NULL, {self._scatter_sql(df)}, hash({key}))"
        if not self.hot:
            return df.withColumn(self.COLUMN, F.expr(default_salt))
        bucket_counts = literal_table(
            df.sparkSession,
            [
                (k, self.left_pieces.get(k, 1), self.right_pieces.get(k, 1))
                for k in self.hot
            ],
            StructType([df.schema[self.key]])
            .add("_left", "long")
            .add("_right", "long"),
        )
        salt = f"explode_outer(if(_left IS NULL, array({default_salt}), {hot_salts}))"
        joined_df = df.join(F.broadcast(bucket_counts), self.key, "left")
        return joined_df.selectExpr(
            *map(quoted, df.columns), f"{salt} AS {self.COLUMN}"
        )

    def _scatter_sql(self, df: DataFrame) -> str:
        """Build a SQL hash that spreads rows with the same key and is stable across task retries.

        The partition ID separates even identical rows. Only one more column is hashed, improving
        the distribution while preserving column pruning. Floating-point columns are excluded
        because a recomputed sum may differ.
        """
        exact_cols = columns_of_type(df, (IntegralType, DateType), exclude=[self.key])
        return (
            f"hash({', '.join(['spark_partition_id()', *map(quoted, exact_cols[:1])])})"
        )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    right_is_even: bool = False,
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join, salting hot keys unless Spark will use a broadcast join.

    Hot key detection scans each side's join key. Set ``right_is_even`` to skip the right-side scan
    if that side has only a few rows per key. ``right_keys`` is a cheaper table to scan instead,
    such as the same rows before their lookup joins. All of its keys must exist in ``right``.
    """
    if _will_broadcast(right) or (how == "inner" and _will_broadcast(left)):
        return left.join(right, key, how)
    key_dfs = [left, right if right_keys is None else right_keys]
    buckets = (
        [hot_keys(left, key), {}]
        if right_is_even
        else find_hot_keys_per_table(key_dfs, key)
    )
    plan = SaltingPlan(key, *buckets, how)
    return plan.join(plan.salt_left(left), right)


@dataclass(frozen=True)
class StaticJoinTable:
    """A static table joined to successive batches. Its hot keys are detected once and cached."""

    rows: DataFrame
    key: str

    @cached_property
    def _pieces(self) -> dict[object, int]:
        return hot_keys(self.rows, self.key)

    def join(self, batch: DataFrame, batch_is_even: bool = False) -> DataFrame:
        """Inner join a batch to this table, handling skew as in :func:`skew_join`."""
        if _will_broadcast(batch) or _will_broadcast(self.rows):
            return batch.join(self.rows, self.key)
        batch_buckets = {} if batch_is_even else hot_keys(batch, self.key)
        plan = SaltingPlan(self.key, batch_buckets, self._pieces)
        return plan.join(plan.salt_left(batch), self.rows)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Broadcast join a lookup table, falling back to :func:`skew_join` if it is too large."""
    if estimate_size_bytes(lookup) <= SMALL_LOOKUP_BYTES:
        return df.join(F.broadcast(lookup), key, how)
    return skew_join(df, lookup, key, how, right_is_even=True)


def prefilter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to the keys of ``other`` if they are small enough to broadcast.

    This avoids shuffling all of a large table when it will only be joined to a small batch.
    """
    keys = other.select(column(key))
    if not _will_broadcast(keys):
        return df
    return df.join(keys, key, "left_semi").selectExpr(*map(quoted, df.columns))
