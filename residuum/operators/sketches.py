"""Estimate a column's most frequent values using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from residuum.functions.columns import column

# The frequent-items sketch has a maximum error of this factor * (rows / tracked items).
_FREQUENCY_ERROR_FACTOR = 3.5

# Pre-merge sketches into this many groups so no task receives a sketch from every partition.
_MERGE_GROUPS = 512


def frequent_values(
    df: DataFrame, name: str, min_support: float, error: float
) -> DataFrame:
    """Find values that account for at least ``min_support`` of a column's non-null rows.

    Returns ``value``, ``estimated_rows`` and the exact total ``n``. No value with support below
    ``min_support - error`` is reported, and estimates are accurate to within ``error * n / 2``.
    Only fixed-size sketches are shuffled, regardless of the column's cardinality.
    """
    if not 0 < error < min_support:
        raise ValueError(
            "The error must be positive and smaller than the share to report"
        )
    cutoff = min_support - error / 2
    num_candidates = math.ceil(1 / (min_support - error))
    max_tracked = max(num_candidates, math.ceil(_FREQUENCY_ERROR_FACTOR / (error / 2)))
    sketch = F.expr(f"approx_top_k_accumulate(value, {max_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {num_candidates})"
    )
    return (
        df.select(column(name).alias("value"))
        .where(F.col("value").isNotNull())
        .withColumn("part", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        .groupBy(F.lit(0).alias("whole"))
        .agg(top_k.alias("top"), F.sum("n").alias("n"))
        .select(F.inline("top").alias("value", "estimated_rows"), "n")
        .where(F.col("estimated_rows") >= cutoff * F.col("n"))
    )
