"""Global row numbers and running totals without a single-partition window.

Rows are sorted into range partitions, identified by the ``block`` column. Each block is numbered
independently, and only one total per block is needed to compute the global offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from residuum.operators.joins import lookup_join
from residuum.sources.scratch import literal_table, materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_COUNTER_MASK = 2**33 - 1


def head(df: DataFrame, order_by: Sequence[str | Column], count: int) -> DataFrame:
    """Return the first ``count`` rows in sort order, with a 1-based ``position`` column.

    Each task keeps only its own top rows, which avoids a global sort.
    """
    top_rows = df.orderBy(*order_by).limit(count).toArrow()
    numbered = top_rows.add_column(
        0, "position", pa.array(range(1, len(top_rows) + 1), pa.int32())
    )
    schema = StructType([StructField("position", IntegerType()), *df.schema])
    return df.sparkSession.createDataFrame(numbered, schema)


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a consecutive, 1-based global row number (``position``) and a partition ID (``block``).

    The source partition ID breaks ties, so even a heavily skewed sort key is spread across blocks.
    Range boundaries are sampled and may differ between runs, so the sorted rows are materialized
    before they are counted.
    """
    sorted_df = materialize(_range_partition_and_sort(df, order_by))
    return add_block_offsets(sorted_df, "position", sorted_df.groupBy("block").count())


def sort_with_groups(
    df: DataFrame, order_by: Sequence[Column], group_col: str
) -> DataFrame:
    """Materialize the rows with their ``block`` and two 1-based row numbers local to that block.

    ``position`` follows ``order_by``, and ``slot`` is ordered by group, then position. A row's
    index within its group and block is its offset from the group's first slot, which avoids a
    second shuffle.
    """
    sorted_df = _range_partition_and_sort(df, order_by).sortWithinPartitions(
        group_col, "position"
    )
    return materialize(sorted_df.withColumn("slot", _row_in_partition()))


def _row_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK) + 1


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("block", F.spark_partition_id())
        .withColumn("position", _row_in_partition())
    )


def running_sum(
    df: DataFrame, value_col: str, output_col: str, first: int, last: int
) -> DataFrame:
    """Return the rows at positions ``first`` to ``last`` with a running total of ``value_col``.

    Rows before ``first`` contribute to the totals but are not shuffled.
    """
    amount = F.coalesce(value_col, F.lit(0))
    position = F.col("position")
    block = F.when(position < first, -1).otherwise(F.col("block"))
    block_totals_df = df.groupBy(block).agg(F.sum(amount))
    block_window = Window.partitionBy("block").orderBy("position")
    local_sum = F.sum(amount).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = df.where(position.between(first, last)).withColumn(
        output_col, local_sum
    )
    return add_block_offsets(local_sums_df, output_col, block_totals_df)


def add_block_offsets(
    df: DataFrame, col_name: str, block_totals_df: DataFrame
) -> DataFrame:
    """Convert a per-block running total to a global one by adding the preceding blocks' totals."""
    totals = dict(sorted(block_totals_df.collect()))
    offsets_df = literal_table(
        df.sparkSession,
        zip(totals, accumulate(totals.values(), initial=0)),
        f"block int, _earlier {block_totals_df.dtypes[1][1]}",
    )
    joined_df = lookup_join(df, offsets_df, "block", "inner")
    return joined_df.withColumn(col_name, F.col(col_name) + F.col("_earlier")).drop(
        "_earlier"
    )
