"""Test scoring of new sales against a row-by-row reference of the fitted cleaning and model."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from residuum.definitions import get_sql_definition
from residuum.plans import housing
from residuum.plans.scoring import SaleScorer, score_new_sales
from residuum.plans.tables import PROPERTIES, SourceTables
from residuum.sources.saved import load_model
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    run_reference_query,
    create_df,
    get_physical_plan,
    recorded_plans,
    run_sql,
    settings,
)

FEATURES = list(housing.MODEL_FEATURES)
NEW_SALE_SCHEMA = "parcelid bigint, transactiondate date, logerror double"
DAY = date(2017, 5, 1)


def outcome(row, dense_cols, bounds):
    lower_bounds = {"bedroomcnt": 0, "bathroomcnt": 0, housing.AREA_COLUMN: 350}
    if (
        row["propertylandusetypeid"] not in housing.SINGLE_UNIT_LAND_USES
        or any((row[name] or 0) <= bound for name, bound in lower_bounds.items())
        or (row["unitcnt"] or 0) > 1
    ):
        return "not_single_unit"
    null_cols = {name for name in dense_cols if row[name] is None}
    if len(dense_cols) - len(null_cols) < round(0.7 * len(dense_cols)):
        return "sparse_row"
    if any(
        name in null_cols or not low < row[name] < high
        for name, (low, high) in bounds.items()
    ):
        return "outlier"
    return (
        "incomplete"
        if null_cols - {*housing.REDUNDANT_COLUMNS, *housing.FILL_DEFAULTS}
        else "scored"
    )


def learned(data_dir):
    """Compute the dense columns and outlier bounds from the reference SQL cleaning steps."""

    def query_cte(name):
        return run_sql(
            data_dir, f"WITH {get_sql_definition('cleaning_steps')} FROM {name}"
        ).to_pandas()

    pdf, bounds = query_cte("sparse_rows"), {}
    for name in housing.OUTLIER_COLUMNS:
        q1, q3 = pdf[name].quantile([0.25, 0.75])
        bounds[name] = q1 - 2.99 * (q3 - q1), q3 + 2.99 * (q3 - q1)
        pdf = pdf[pdf[name].between(*bounds[name], inclusive="neither")]
    return set(query_cte("dense").name), bounds


def test_each_new_sale_gets_prediction_or_rejection_reason(spark, tmp_path):
    tables = make_edge_case_tables()
    minimal_cols = [
        "id",
        "parcelid",
        "propertylandusetypeid",
        *housing.LOCATION,
        *housing.OUTLIER_COLUMNS,
    ]
    tables[PROPERTIES][60:70] = [
        {n: home[n] for n in minimal_cols} for home in tables[PROPERTIES][60:70]
    ]
    data_dir = write_tables(tmp_path, tables)
    dense_cols, bounds = learned(data_dir)

    train = run_reference_query(data_dir, "training_homes")
    mean = train[FEATURES].mean().to_numpy()
    std = train[FEATURES].std().to_numpy()
    weights = np.linalg.lstsq((train[FEATURES] - mean) / std, train.logerror)[0] / std
    homes_by_parcel = defaultdict(list)
    for home in run_sql(
        data_dir, get_sql_definition("described_properties")
    ).to_pylist():
        if None not in (home["parcelid"], home["latitude"], home["longitude"]):
            homes_by_parcel[home["parcelid"]].append(home)

    accepted_sql = (
        f"FROM ({get_sql_definition('csv_transactions_load')}) WHERE accepted"
    )
    expected = []
    for sale in run_sql(data_dir, accepted_sql).to_pylist():
        sale_fields = sale["parcelid"], sale["transactiondate"], sale["logerror"]
        for home in homes_by_parcel[sale["parcelid"]]:
            status = outcome(home | sale, dense_cols, bounds)
            prediction = None
            if status == "scored":
                renamed = {
                    housing.COLUMN_RENAMES.get(name, name): x
                    for name, x in home.items()
                }
                prediction = (
                    train.logerror.mean()
                    + ([renamed[n] for n in FEATURES] - mean) @ weights
                )
            expected.append(
                (sale["line_id"], home["id"], *sale_fields, status, prediction)
            )
        if not homes_by_parcel[sale["parcelid"]]:
            expected.append((sale["line_id"], None, *sale_fields, "unmatched", None))

    assert len({row[-2] for row in expected}) == 6
    assert_same_rows(score_new_sales(spark, data_dir, f"{tmp_path}/output"), expected)
    saved_scorer = load_model(spark, f"{tmp_path}/output/scorer", SaleScorer)
    assert set(saved_scorer.cleaning.dense_columns) == dense_cols


@pytest.fixture(scope="module")
def scorer(spark, odd_dir):
    return SaleScorer.fit(SourceTables(spark, odd_dir))


@pytest.fixture(scope="module")
def clean_home(odd_dir):
    """Return a property record that passes every cleaning step."""
    prepared_ids = set(run_reference_query(odd_dir, "prepare_properties").id)
    return next(
        home
        for home in make_edge_case_tables()[PROPERTIES]
        if home["id"] in prepared_ids
    )


def test_scoring_prunes_description_columns_found_sparse_during_fit(
    spark, odd_dir, scorer
):
    sales_df = create_df(spark, [(1, DAY, 0.1)], NEW_SALE_SCHEMA)
    plan = get_physical_plan(scorer.score(SourceTables(spark, odd_dir), sales_df))
    assert "propertylandusedesc" in plan and "storydesc" not in plan


def test_skewed_parcel_keys_are_detected_without_lookup_joins(
    spark, tmp_path, scorer, clean_home
):
    valid_rows = [clean_home | {"id": n, "parcelid": 1} for n in range(100)]
    null_lat_rows = [
        clean_home | {"id": n, "parcelid": 2, "latitude": None} for n in range(100, 200)
    ]
    null_key_rows = [clean_home | {"id": n, "parcelid": None} for n in range(200, 300)]
    data_dir = write_tables(
        tmp_path,
        make_edge_case_tables()
        | {PROPERTIES: valid_rows + null_lat_rows + null_key_rows},
    )
    sales_df = create_df(
        spark, [(parcel, DAY, 0.1) for parcel in (1, 1, 2, None)], NEW_SALE_SCHEMA
    )

    with settings(spark, NO_BROADCASTS):
        with recorded_plans() as probe_plans:
            result_df = scorer.score(SourceTables(spark, data_dir), sales_df).select(
                "id", "outcome"
            )
        expected = [*((n, "scored") for n in range(100)), (None, "unmatched")]
        assert_same_rows(result_df, expected * 2)
    assert probe_plans and not any("Join" in plan for _, plan in probe_plans)


def test_single_unit_filter_applies_when_unit_count_is_sparse(
    spark, tmp_path, clean_home
):
    tables = make_edge_case_tables()
    tables[PROPERTIES] = [home | {"unitcnt": None} for home in tables[PROPERTIES]]
    tables[PROPERTIES] += [
        clean_home | {"id": -n, "parcelid": -n, "unitcnt": n} for n in (1, 2, 2)
    ]
    sources = SourceTables(spark, write_tables(tmp_path, tables))
    scorer = SaleScorer.fit(sources)
    assert "unitcnt" not in scorer.cleaning.dense_columns

    sales = [(-1, DAY, 0.1), (-1, None, 0.1), (-2, DAY, 0.1), (None, DAY, 0.1)]
    result_df = scorer.score(sources, create_df(spark, sales, NEW_SALE_SCHEMA)).select(
        "id", "outcome"
    )
    expected = [(-1, "scored"), (-1, "incomplete"), (None, "unmatched")]
    assert_same_rows(result_df, expected + [(-2, "not_single_unit")] * 2)
    assert scorer.score(sources, create_df(spark, [], NEW_SALE_SCHEMA)).isEmpty()
