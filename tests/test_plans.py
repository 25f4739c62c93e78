"""Physical plan tests for large tables: column pruning, predicate pushdown and shuffles."""

from __future__ import annotations

import re

import pytest

from residuum.plans import extracts, housing, roll_cleaning, sales
from residuum.plans.tables import LOOKUPS, PROPERTIES, SourceTables
from residuum.sources.scratch import materialize
from tests.odd_tables import write_tables
from tests.support import (
    NO_BROADCASTS,
    get_physical_plan,
    recorded_plans,
    settings,
    find_unscalable_operators,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, NO_BROADCASTS):
        yield


def count_shuffles(plan):
    return len(re.findall(r"Arguments: hashpartitioning", plan))


def test_salted_join_prunes_unused_columns(spark, odd_dir):
    joined = SourceTables(spark, odd_dir).scored_sales(
        "fips", "taxamount", "propertyzoningdesc"
    )
    plan = get_physical_plan(joined.select("fips", "logerror"))
    assert "ReadSchema: struct<parcelid:bigint,fips:double>" in plan
    assert "_salt" in plan and count_shuffles(plan) == 2


def test_last_transaction_uses_date_pushdown_and_partial_aggregation(spark, odd_dir):
    plan = get_physical_plan(sales.last_transaction_of_year(spark, odd_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transactiondate,2017-01-01\)", plan
    )
    assert "partial_max_by" in plan and count_shuffles(plan) == 1


def get_pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: .*", get_physical_plan(df)))


def test_land_use_location_room_and_area_filters_are_pushed_down(spark, odd_dir):
    filters = get_pushed_filters(roll_cleaning.single_unit_homes(spark, odd_dir))
    assert "In(propertylandusetypeid" in filters
    assert all(f"IsNotNull({name})" in filters for name in housing.LOCATION)
    assert all(
        f"GreaterThan({name}," in filters
        for name in (*housing.ROOM_COUNT_COLUMNS, housing.AREA_COLUMN)
    )


def test_outlier_bounds_are_pushed_down(spark, odd_dir):
    filters = get_pushed_filters(roll_cleaning.iqr_filter(spark, odd_dir))
    for name in housing.OUTLIER_COLUMNS:
        assert f"GreaterThan({name}," in filters and f"LessThan({name}," in filters


def test_pushed_filters_treat_nan_as_missing(spark, tmp_path):
    columns = [*housing.LOCATION, *housing.OUTLIER_COLUMNS, "unitcnt"]
    homes = [
        dict.fromkeys(columns, 400.0 + n % 3)
        | {"id": n, "propertylandusetypeid": 261, "unitcnt": 1}
        for n in range(20)
    ]
    for home, name in zip(homes, columns):
        home[name] = float("nan")
    input_dir = write_tables(tmp_path, {PROPERTIES: homes})

    def get_nan_filtered_columns(job):
        return {
            columns[n]
            for n in set(range(20))
            - {row.id for row in job(spark, input_dir).collect()}
        }

    assert get_nan_filtered_columns(roll_cleaning.single_unit_homes) == set(columns) - {
        "taxvaluedollarcnt",
        "unitcnt",
    }
    assert get_nan_filtered_columns(roll_cleaning.iqr_filter) == set(
        housing.OUTLIER_COLUMNS
    )


def test_first_sales_extract_scans_and_shuffles_each_table_once(spark, odd_dir):
    tables = SourceTables(spark, odd_dir)
    plan = get_physical_plan(
        extracts.build_first_sales_extract(tables, tables.properties(), tables.sales())
    )
    assert plan.count(f"{PROPERTIES}.parquet") == 1 and count_shuffles(plan) == 2


def test_detects_cross_join_in_materialized_step(spark):
    with recorded_plans() as plans:
        result = materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))
    assert not find_unscalable_operators(get_physical_plan(result))
    assert any(find_unscalable_operators(plan) for _, plan in plans)


def test_lookup_joins_do_not_shuffle_properties(spark, odd_dir):
    plan = get_physical_plan(extracts.described_properties(spark, odd_dir))
    assert (
        plan.count(") BroadcastHashJoin") == len(LOOKUPS) and count_shuffles(plan) == 0
    )


def test_iqr_filter_does_not_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(roll_cleaning.iqr_filter(spark, odd_dir))
