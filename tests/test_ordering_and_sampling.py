"""Tests for global row numbering, running totals, dataset splits and sampling."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from residuum.definitions import get_sql_definition
from residuum.operators import sampling
from residuum.operators.ordering import (
    head,
    running_sum,
    sort_into_blocks,
    sort_with_groups,
)
from residuum.operators.sampling import exact_split, sample_per_group
from residuum.plans.charts import scatter_sample
from residuum.plans.features import split_exact_sizes
from residuum.plans.housing import AREA_COLUMN
from tests.support import create_df, collect_rows, run_sql, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_head_returns_top_rows_with_row_numbers(spark):
    df = create_df(spark, [[3], [None], [9], [9]], "x int")
    assert collect_rows(head(df, [F.desc_nulls_last("x")], 3)) == [
        (1, 9),
        (2, 9),
        (3, 3),
    ]


def test_skewed_sort_key_is_numbered_across_multiple_blocks(spark):
    df = spark.range(9000, numPartitions=12).selectExpr("if(id % 3 = 0, 4000, id) AS x")
    with settings(spark, NO_PARTITION_COALESCING):
        rows = sort_into_blocks(df, [F.desc("x")]).orderBy("position").collect()
    assert [row.position for row in rows] == list(range(1, 9001))
    assert [row.x for row in rows] == sorted((row.x for row in rows), reverse=True)
    assert max(Counter(row.block for row in rows).values()) < 2000


def test_running_totals_carry_over_between_blocks(spark):
    df = spark.range(300).selectExpr("id AS x", "nullif(id * id % 5, 0) AS g")
    with settings(spark, NO_PARTITION_COALESCING):
        blocks = sort_into_blocks(df, [F.col("x")])
    sums = (
        running_sum(blocks, "x", "total", 101, 250).orderBy("position").select("total")
    )
    assert [total for (total,) in collect_rows(sums)] == list(accumulate(range(300)))[
        100:250
    ]


def test_slots_are_ordered_by_group_within_each_block(spark):
    df = spark.range(300).selectExpr("id AS x", "nullif(id * id % 5, 0) AS g")
    with settings(spark, NO_PARTITION_COALESCING):
        sorted_df = sort_with_groups(df, [F.col("x")], "g")
    positions = collect_rows(sorted_df.orderBy("x").select("block", "position"))
    assert (
        collect_rows(sorted_df.orderBy("block", "g", "x").select("block", "slot"))
        == positions
    )
    sizes = sorted(Counter(block for block, _ in positions).items())
    assert len(sizes) > 1 and positions == [
        (b, n + 1) for b, size in sizes for n in range(size)
    ]


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(1, (0, 0, 1)), (2, (0, 1, 1)), (7, (3, 2, 2)), (10_001, (6000, 2000, 2001))],
)
def test_exact_split_has_exact_sizes(spark, rows, sizes):
    counts = Counter(
        split for _, split in collect_rows(exact_split(spark.range(rows), "id", seed=1))
    )
    assert tuple(counts[split] for split in sampling.SPLITS) == sizes


def test_exact_split_is_unbiased_and_depends_only_on_ids_and_seed(spark):
    ids = spark.range(10_000)
    assignments = sorted(collect_rows(exact_split(ids, "id", seed=1)))
    assert assignments == sorted(
        collect_rows(exact_split(ids.repartition(5), "id", seed=1))
    )
    assert assignments != sorted(collect_rows(exact_split(ids, "id", seed=2)))
    train_counts = (
        np.array([split == "train" for _, split in assignments])
        .reshape(10, -1)
        .sum(axis=1)
    )
    assert np.abs(train_counts - 600).max() < 4 * np.sqrt(1000 * 0.6 * 0.4)


def test_every_property_is_assigned_to_one_split(spark, odd_dir):
    assignments = collect_rows(split_exact_sizes(spark, odd_dir))
    assert len(dict(assignments)) == 612
    assert Counter(split for _, split in assignments) == {
        "train": 366,
        "validate": 123,
        "test": 123,
    }


@pytest.fixture
def population(spark):
    """Return a small group and a large group in which half the rows are identical."""
    large = spark.range(20_000).selectExpr(
        "'large' AS g", "if(id % 2 = 0, -1, id) AS x"
    )
    small = create_df(
        spark, [("small", 1), ("small", 1), ("small", None)], "g string, x long"
    )
    return large.union(small)


def test_duplicates_are_sampled_proportionally(population):
    sample_counts = Counter(
        collect_rows(sample_per_group(population, "g", 400, seed=3))
    )
    assert (
        sample_counts.pop(("small", 1, 3)) == 2
        and sample_counts.pop(("small", None, 3)) == 1
    )
    assert sample_counts.total() == 400
    assert sample_counts.pop(("large", -1, 20_000)) == pytest.approx(200, abs=40)
    assert set(sample_counts.values()) == {1}


def test_sample_is_independent_of_row_order_and_oversampling(population, monkeypatch):
    expected = Counter(collect_rows(sample_per_group(population, "g", 50, seed=3)))
    monkeypatch.setattr(sampling, "OVERSAMPLING", 0.3)
    monkeypatch.setattr(sampling, "SPARE_CANDIDATES", 0)
    assert (
        Counter(
            collect_rows(sample_per_group(population.repartition(5), "g", 50, seed=3))
        )
        == expected
    )


def test_sales_are_sampled_without_replacement(spark, odd_dir):
    columns = f"county, id, transactiondate, {AREA_COLUMN}, logerror, count(*) OVER (PARTITION BY county)"
    sql = f"SELECT {columns} FROM ({get_sql_definition('scored_sales')}) WHERE {AREA_COLUMN} IS NOT NULL"
    source_rows = collect_rows(run_sql(odd_dir, sql))
    sampled_rows = collect_rows(scatter_sample(spark, odd_dir, size=300))
    assert Counter(sampled_rows) <= Counter(source_rows)
    assert Counter(row[0] for row in sampled_rows) == {
        row[0]: min(row[-1], 300) for row in source_rows
    }
