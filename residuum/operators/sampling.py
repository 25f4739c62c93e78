"""Deterministic random splits and samples based only on row content.

All randomness comes from seeded hashes, so results are independent of row order and partitioning,
and a retried task samples the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from residuum.functions.columns import column, unit_hash
from residuum.operators.joins import lookup_join, drop_null_keys
from residuum.operators.quantiles import order_statistics
from residuum.sources.scratch import materialize_summary

TRAIN, VALIDATE, TEST = SPLITS = ("train", "validate", "test")

# Each group starts with about OVERSAMPLING * size + SPARE_CANDIDATES candidate rows.
OVERSAMPLING = 1.5
SPARE_CANDIDATES = 30


def hash_split(
    key: Column, seed: int, cutoffs: tuple[float, float] = (0.6, 0.8)
) -> Column:
    """Assign each key to a split by hash. Assignments are stable as the table grows.

    ``cutoffs`` are the approximate cumulative fractions of the train and validate splits.
    """
    key_hash = unit_hash(key, seed)
    return (
        F.when(key_hash < cutoffs[0], TRAIN)
        .when(key_hash < cutoffs[1], VALIDATE)
        .otherwise(TEST)
    )


def exact_split(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add a ``split`` column with exact 60/20/20 proportions. ``key`` must be unique.

    Holds out 20% for test and 25% of the remainder for validate, both rounded up. A 64-bit hash of
    the key defines a random row order. Only the two hashes at the split boundaries are looked up,
    so the rows themselves are not shuffled.
    """

    def get_boundary_ranks(n: int) -> tuple[int, int]:
        train_validate_count = n * 4 // 5
        return train_validate_count * 3 // 4, train_validate_count

    key_hash = F.xxhash64(F.lit(seed), column(key))
    [hash_stats] = order_statistics(df, [key_hash], get_boundary_ranks)
    validate_start, test_start = (
        hash_stats.value_at.get(rank) for rank in get_boundary_ranks(hash_stats.n)
    )
    split = (
        F.when(key_hash < validate_start, TRAIN)
        .when(key_hash < test_start, VALIDATE)
        .otherwise(TEST)
    )
    return df.withColumn("split", split)


def only(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col("split") == split)


def sample_per_group(df: DataFrame, group_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per non-null group without replacement, keeping smaller groups whole.

    Adds ``group_rows``, the original group size. Each row gets an exponentially distributed sort
    key, and the rows with the smallest keys are selected. Only rows below a threshold are ranked.
    The threshold is raised if any group has too few candidates, so it never affects the result.
    """
    group_sizes = materialize_summary(
        drop_null_keys(df, group_col)
        .groupBy(column(group_col))
        .agg(F.count("*").alias("group_rows"))
    )
    [(expected_count,)] = group_sizes.agg(
        F.sum(F.least("group_rows", F.lit(size)))
    ).collect()
    distinct_df = df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    distinct_df = lookup_join(distinct_df, group_sizes, group_col, "inner")
    rank = F.row_number().over(Window.partitionBy(column(group_col)).orderBy("_time"))
    num_candidates = OVERSAMPLING * size + SPARE_CANDIDATES
    while True:
        fraction = num_candidates / F.col("group_rows")
        deadline = F.when(fraction < 1, -F.log1p(-fraction)).otherwise(float("inf"))
        candidates_df = _generate_sample_candidates(
            distinct_df, df.columns, size, seed, deadline
        )
        sample_df = materialize_summary(
            candidates_df.withColumn("_place", rank).where(F.col("_place") <= size)
        )
        if sample_df.count() >= (expected_count or 0):
            return sample_df.select(*map(column, df.columns), "group_rows")
        num_candidates *= 2


def _generate_sample_candidates(
    distinct_df: DataFrame, names: Sequence[str], size: int, seed: int, deadline: Column
) -> DataFrame:
    """Expand distinct rows into the copies whose sort key ``_time`` is below ``deadline``.

    Duplicate rows would get the same hash. Instead, their ``size`` smallest keys are generated
    directly as exponential order statistics (Renyi, 1953), so the cost per distinct row is bounded
    by ``size`` regardless of the number of duplicates.
    """
    cols = [column(name) for name in names]

    def exponential_spacing(copy_index: Column) -> Column:
        row_hash = F.xxhash64(
            F.lit(seed), *(col.isNull() for col in cols), *cols, copy_index
        )
        uniform = (F.shiftrightunsigned(row_hash, 11) + 1) / float(2**53)
        return -F.log(uniform) / (F.col("_copies") - copy_index)

    first_index = F.lit(0).cast("bigint")
    last_index = F.least("_copies", F.lit(size)) - 1
    cumulative_window = Window.partitionBy(*cols).orderBy("_copy")
    return (
        distinct_df.where(exponential_spacing(first_index) < deadline)
        .withColumn("_copy", F.explode(F.sequence(first_index, last_index)))
        .withColumn(
            "_time", F.sum(exponential_spacing(F.col("_copy"))).over(cumulative_window)
        )
        .where(F.col("_time") < deadline)
    )
