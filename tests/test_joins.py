"""Tests for salted joins and per-key aggregations where one hot key has a third of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from residuum.operators import joins
from residuum.operators.joins import SaltingPlan, hot_keys, lookup_join, skew_join
from residuum.operators.one_vs_rest import one_vs_rest_levene
from residuum.operators.per_key import (
    first_per_key,
    join_latest,
    last_per_key,
    latest_per_key,
    nulls_last,
)
from residuum.operators.quantiles import grouped_quantiles
from residuum.sources.scratch import literal_table, materialize
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    create_df,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    settings,
)

HOT_KEY = 7
FACTS = [
    *[(HOT_KEY, 50, 0.5)] * 2000,
    *((HOT_KEY, n % 50, n / 10) for n in range(2000)),
    *((100 + n % 1500, n % 7, None) for n in range(7000)),
    *[(None, 1, 0.0)] * 1000,
    (8, None, 1.0),
]
ENTITIES = [(HOT_KEY, "a"), (HOT_KEY, "b"), (None, "c"), (8, "d"), (9, "e")]
ENTITIES += [(key, "f") for key in range(100, 1000)]


@pytest.fixture
def tables(spark):
    with settings(spark, NO_BROADCASTS):
        yield (
            literal_table(spark, FACTS, "key bigint, day int, amount double"),
            literal_table(spark, ENTITIES, "key bigint, name string"),
        )


def matches(facts):
    names_by_key = {
        key: [n for k, n in ENTITIES if k == key]
        for key, _ in ENTITIES
        if key is not None
    }
    return [(*fact, name) for fact in facts for name in names_by_key.get(fact[0], [])]


def expected_latest_facts():
    valid_facts = [fact for fact in FACTS if None not in fact[:2]]
    latest_day_by_key = {
        key: day for key, day, _ in sorted(valid_facts, key=lambda fact: fact[1])
    }
    return [fact for fact in valid_facts if fact[1] == latest_day_by_key[fact[0]]]


def test_detects_only_the_hot_key(tables):
    assert list(hot_keys(tables[0], "key")) == [HOT_KEY] and not hot_keys(
        tables[1], "key"
    )


def create_parquet_key_table(spark, key_sql):
    """Create a 100,000-row Parquet table with sequential IDs and a key computed by `key_sql`."""
    df = spark.range(100_000, numPartitions=2)
    return materialize(df.selectExpr("id", f"bigint({key_sql}) AS key"))


def test_hot_key_detection_scans_parquet_table_once(spark):
    """The key with 2% of the rows is frequent in the sample but below the hot-key threshold."""
    parquet_df = create_parquet_key_table(
        spark, f"if(id % 5 = 0, {HOT_KEY}, if(id % 50 = 1, 0, -id))"
    )
    with settings(spark, NO_BROADCASTS):
        with recorded_plans() as plans:
            actual = hot_keys(parquet_df, "key")
        expected = hot_keys(parquet_df.repartition(2), "key")
    assert len(plans) == 1 and list(actual) == [HOT_KEY]
    assert actual == pytest.approx(expected, rel=0.2)


def test_detects_hot_key_after_selective_filter(spark, tables):
    parquet_df = create_parquet_key_table(spark, f"if(id % 5 = 0, {HOT_KEY}, -id)")
    actual = joins.find_hot_keys_per_table(
        [parquet_df.where("id < 500"), parquet_df, tables[0]], "key"
    )
    assert [list(salt_counts) for salt_counts in actual] == [[HOT_KEY]] * 3 and actual[
        0
    ][HOT_KEY] == 16


@pytest.mark.parametrize(
    ("key_sql", "kept"), [("NULL", "true"), (HOT_KEY, "id < 0"), (HOT_KEY, "false")]
)
def test_no_hot_keys_for_empty_table_or_all_null_keys(spark, key_sql, kept):
    with settings(spark, NO_BROADCASTS):
        assert (
            hot_keys(create_parquet_key_table(spark, key_sql).where(kept), "key") == {}
        )


def test_hot_key_detection_skips_broadcastable_table(spark):
    assert not hot_keys(
        literal_table(spark, FACTS, "key long, day int, amount double"), "key"
    )


@pytest.mark.parametrize("sides", [tuple, reversed])
def test_inner_join_returns_all_matches_in_balanced_partitions(spark, tables, sides):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_join(*sides(tables), "key")
        rows = collect_rows(
            joined.select("key", "day", "amount", "name", F.spark_partition_id())
        )
    assert Counter(row[:-1] for row in rows) == Counter(matches(FACTS))
    duplicates_per_partition = Counter(
        row[-1] for row in rows if row[:3] == (HOT_KEY, 50, 0.5)
    )
    assert len(duplicates_per_partition) > 1
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_when_both_sides_are_skewed(tables, how):
    facts, entities = tables
    salting = SaltingPlan("key", {HOT_KEY: 5, 8: 2}, {HOT_KEY: 3, 100: 4}, how)
    joined = salting.join(salting.salt_left(facts), entities)
    assert Counter(collect_rows(joined)) == Counter(
        collect_rows(facts.join(entities, "key", how))
    )


def test_join_is_correct_after_shuffle_file_loss(spark, tables):
    sc = spark.sparkContext
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rdd = skew_join(tables[0].repartition(5), tables[1], "key").rdd
        before = sc.runJob(rdd, list, range(4))
        spark_env = sc._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        after = sc.runJob(rdd, list, range(4, 8))
    assert before and Counter(map(tuple, before + after)) == Counter(matches(FACTS))


def test_left_join_keeps_unmatched_and_null_key_facts(tables):
    entity_keys = {key for key, _ in ENTITIES if key is not None}
    expected = matches(FACTS) + [
        (*fact, None) for fact in FACTS if fact[0] not in entity_keys
    ]
    assert Counter(collect_rows(skew_join(*tables, "key", "left"))) == Counter(expected)


def test_left_join_spreads_null_keys_across_partitions_without_hot_keys(spark, tables):
    mostly_null_df = spark.range(4000).selectExpr(
        "if(id % 10 = 0, id, NULL) AS key", "id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_join(mostly_null_df, tables[1], "key", "left")
        partition_sizes = Counter(collect_rows(joined.select(F.spark_partition_id())))
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1000


def test_unsupported_join_type_raises(tables):
    with pytest.raises(ValueError, match="full"):
        skew_join(*tables, "key", "full")


def test_entities_without_facts_appear_once(tables):
    facts, entities = tables
    filtered_facts = facts.where((F.col("key") != HOT_KEY) | (F.col("day") == 50))
    expected = matches(fact for fact in FACTS if fact[0] != HOT_KEY or fact[1] == 50)
    expected += [(None, None, None, "c"), (9, None, None, "e")]
    joined = skew_join(entities, filtered_facts, "key", "left").select(
        "key", "day", "amount", "name"
    )
    assert Counter(collect_rows(joined)) == Counter(expected)


def test_lookup_is_broadcast_only_below_size_threshold(tables, monkeypatch):
    broadcast_df = lookup_join(*tables, "key")
    monkeypatch.setattr(joins, "SMALL_LOOKUP_BYTES", 100)
    shuffled_df = lookup_join(*tables, "key")
    assert "hashpartitioning" not in get_physical_plan(
        broadcast_df
    ) and "hashpartitioning" in get_physical_plan(shuffled_df)
    assert Counter(collect_rows(broadcast_df)) == Counter(collect_rows(shuffled_df))


def test_prefilter_applies_only_when_keys_are_broadcastable(spark, tables):
    facts = tables[0]
    batch = tables[1].where("name = 'd'")
    assert joins.prefilter(facts, batch, "key") is facts
    with settings(spark, dict.fromkeys(NO_BROADCASTS, "1m")):
        assert collect_rows(joins.prefilter(facts, batch, "key")) == [(8, None, 1.0)]


def test_latest_per_key_keeps_ties_and_duplicates(tables):
    assert Counter(collect_rows(latest_per_key(tables[0], "key", "day"))) == Counter(
        expected_latest_facts()
    )


def test_join_latest_shuffles_each_table_once(tables):
    facts, entities = tables
    joined = join_latest(
        facts, entities, "day", SaltingPlan("key", hot_keys(facts, "key"), {100: 3})
    )
    shuffles = [
        line
        for line in get_physical_plan(joined).splitlines()
        if "hashpartitioning" in line
    ]
    assert sum(SaltingPlan.COLUMN in line for line in shuffles) == 2
    actual = collect_rows(joined.select("key", "day", "amount", "name"))
    assert Counter(actual) == Counter(matches(expected_latest_facts()))


def test_first_and_last_per_key_respect_null_ordering(spark):
    rows = [("a", 1, 5), ("b", 1, None), ("c", 1, 9), ("d", 2, None)]
    df = create_df(spark, rows, "name string, key int, day int")
    assert sorted(collect_rows(first_per_key(df, "key", nulls_last("day")))) == [
        rows[0],
        rows[3],
    ]
    assert sorted(collect_rows(first_per_key(df, "key", ["day"]))) == [rows[1], rows[3]]
    last_with_count = last_per_key(df, "key", ["day"], F.count("*").alias("n"))
    assert sorted(collect_rows(last_with_count)) == [(*rows[2], 3), (*rows[3], 1)]


def test_group_statistics_are_unchanged_by_salted_lookups(spark, monkeypatch):
    def compute_group_stats():
        medians = grouped_quantiles(df, "g", "x", {"median": 0.5})
        return one_vs_rest_levene(df, "g", "x").join(medians, "g").toArrow()

    df = spark.range(4000).selectExpr(
        "least(id % 5, 2) AS g", "1000 + sqrt(id) / 100 AS x"
    )
    expected = collect_rows(compute_group_stats())
    monkeypatch.setattr("residuum.operators.joins.SMALL_LOOKUP_BYTES", -1)
    with settings(spark, NO_BROADCASTS):
        assert_same_rows(compute_group_stats(), expected)
