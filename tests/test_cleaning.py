"""Tests for column operations, missing values, outliers, scalers and the preparation pipeline."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from residuum.definitions import get_sql_definition
from residuum.operators import missing, outliers, shaping
from residuum.operators.scaling import Scaler, fit_min_max, fit_standard
from residuum.plans import features, funnel, homes, preparation
from residuum.plans.charts import scatter_grid
from residuum.plans.comparisons import county_error_summary
from residuum.plans.extracts import extract_latest
from residuum.plans.models import mean_baseline
from residuum.plans.sales import extreme_error_head
from residuum.plans.tables import PROPERTIES, SALES
from residuum.sources.saved import SavedTable, load_model
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)


def numbers(spark, values):
    return create_df(spark, [[value] for value in values], "x double")


def test_drop_columns_rejects_unknown_column(spark):
    df = create_df(spark, [], "a int, `b.c` int")
    assert shaping.drop_columns(df, ["a"]).columns == ["b.c"]
    with pytest.raises(ValueError, match="lacks: z"):
        shaping.drop_columns(df, ["a", "z"])


def test_nan_to_null_converts_floats_and_preserves_strings(spark):
    df = create_df(
        spark, [(float("nan"), float("nan"), "NaN")], "`a b` double, f float, s string"
    )
    cleaned_df = shaping.nan_to_null(df)
    assert (
        collect_rows(cleaned_df) == [(None, None, "NaN")]
        and cleaned_df.dtypes == df.dtypes
    )


def test_drop_sparse_thresholds_round_half_to_even_and_ignore_keys(spark):
    rows = [
        (1, 1, 1, ""),
        (2, 1, None, "x"),
        (3, None, None, "x"),
        (4, None, None, None),
    ]
    df = create_df(
        spark, [*rows, (5, None, None, None)], "id int, two int, one int, three string"
    )
    dense_df = missing.drop_sparse(df, column_share=0.5, row_share=0.7, keys=["id"])
    assert dense_df.columns == ["id", "two", "three"]
    assert sorted(row[0] for row in collect_rows(dense_df)) == [1, 2, 3]


def test_median_imputation_does_not_truncate(spark):
    df = create_df(spark, [(1, None), (2, None), (None, None)], "a int, b double")
    imputed_df = missing.fill_missing(df, missing.fit_medians(df, ["a", "b"]))
    assert_same_rows(imputed_df, [(1.0, None), (2.0, None), (1.5, None)])


def test_presence_bitmask_retains_flags_for_dropped_columns(spark):
    bitmask = missing.PresenceFlags(("a", "b", "c"))
    mask_df = bitmask.add_to(
        create_df(spark, [(1, None), (1, 2), (3, None)], "a int, b int")
    ).drop("a", "b")
    combined_df = bitmask.add_to(mask_df.withColumn("c", F.lit("")))
    assert sorted(collect_rows(combined_df.select(bitmask.count(["b", "c"])))) == [
        (1,),
        (1,),
        (2,),
    ]
    assert bitmask.dense_columns(bitmask.store(combined_df)[1], 0.5) == ["a", "c"]


def test_presence_bitmask_supports_wide_tables(spark):
    columns = tuple(f"c{i}" for i in range(130))
    bitmask = missing.PresenceFlags(columns)
    row = [None if i % 3 == 0 else i for i in range(130)]
    df = bitmask.add_to(
        create_df(spark, [row], ", ".join(f"{name} int" for name in columns))
    )
    _, presence_counts = bitmask.store(df.select(bitmask.columns))
    assert bitmask.dense_columns(presence_counts, 1) == [f"c{x}" for x in row if x]
    assert collect_rows(df.select(bitmask.count(columns[60:]))) == [(46,)]


@pytest.mark.parametrize(
    ("values", "kept"),
    [([1, 2, 3, 4, 7, None], [1, 2, 3, 4]), ([5, 5, 5, 5, 9], []), ([None], [])],
)
def test_outlier_bounds_are_exclusive(spark, values, kept):
    filtered_df = outliers.remove_outliers(numbers(spark, values), ["x"], 1.5)
    assert sorted(x for (x,) in collect_rows(filtered_df)) == kept


def test_each_iqr_fence_is_fitted_after_applying_previous_fence(spark):
    df = create_df(spark, [(1, 1), (2, 2), (3, 3), (4, 4), (100, 5)], "a int, b int")
    _, second_fence = outliers.fit_fences(df, ["a", "b"], 1.5)
    assert (second_fence.q1, second_fence.q3) == (1.75, 3.25)


def test_min_max_scaling_neither_clips_nor_divides_by_zero(spark):
    schema = "x int, constant double, void double"
    train_df = create_df(spark, [(0, 3, None), (10, 3, None)], schema)
    scaler = fit_min_max(train_df, train_df.columns)
    scaled_df = scaler.transform(create_df(spark, [(15, 3, 1), (None, 5, 1)], schema))
    assert_same_rows(scaled_df, [(1.5, 0.0, None), (None, 2.0, None)])
    assert_same_rows(
        scaler.inverse_transform(scaled_df), [(15.0, 3.0, None), (None, 5.0, None)]
    )


def test_standard_scaling_uses_population_stddev(spark):
    scaler = fit_standard(numbers(spark, [1, 2, 3, 4, 7]), ["x"])
    assert (scaler.offsets["x"], scaler.scales["x"]) == pytest.approx((3.4, 2.059126))
    assert fit_standard(numbers(spark, [0.1] * 147), ["x"]) == Scaler(
        {"x": 0.1}, {"x": 1.0}
    )


def test_scaling_job_saves_scaler(spark, odd_dir, tmp_path):
    features.inverse_scale(spark, odd_dir, str(tmp_path))
    scaler = load_model(spark, f"{tmp_path}/scaler", Scaler)
    assert (scaler.offsets["area"], scaler.scales["area"]) == (350, 40_000 - 350)


def test_clean_extract_rejects_unknown_drop_column(spark, odd_dir):
    config = preparation.Recipe(drop=["poolcnt"])
    with pytest.raises(ValueError, match="poolcnt"):
        preparation.clean_extract(extract_latest(spark, odd_dir), config)


def test_fitted_cleaning_prunes_unused_sparse_columns(spark, tmp_path):
    tables = make_edge_case_tables(homes=200)
    for home in tables[PROPERTIES][:150]:
        home.update(yearbuilt=None, fips=None, storytypeid=1)
    tables[PROPERTIES] += tables[PROPERTIES][100:120]
    tables[SALES].append(
        {"parcelid": None, "logerror": 0.1, "transactiondate": date(2017, 5, 1)}
    )
    input_dir = write_tables(tmp_path, tables)

    prepared_df = preparation.prepare_properties(spark, input_dir)
    assert "storytypeid" in get_physical_plan(
        prepared_df
    ) and "buildingclassdesc" not in get_physical_plan(prepared_df)
    assert_same_table(
        prepared_df.toArrow(),
        run_sql(input_dir, get_sql_definition("prepare_properties")),
    )


def test_splits_are_saved_as_three_tables(spark, odd_dir, tmp_path):
    splits_df = homes.exploration_splits(spark, odd_dir, str(tmp_path))
    for split, row_count in splits_df.groupBy("split").count().collect():
        saved_df = SavedTable(spark, f"{tmp_path}/{split}").read()
        assert collect_rows(saved_df.groupBy("split").count()) == [(split, row_count)]


@pytest.mark.parametrize(
    "job", [preparation.prepare_properties, funnel.cleaning_funnel]
)
def test_sparse_columns_are_inferred_from_data(spark, tmp_path, job):
    tables = make_edge_case_tables(homes=200)
    for home in tables[PROPERTIES][:150]:
        home.update(taxvaluedollarcnt=None, unitcnt=None, yearbuilt=None, storytypeid=1)
    input_dir = write_tables(tmp_path, tables)
    assert_same_table(
        job(spark, input_dir).toArrow(),
        run_sql(input_dir, get_sql_definition(job.__name__)),
    )


@pytest.mark.parametrize("job", [county_error_summary, mean_baseline, scatter_grid])
def test_homes_are_retained_when_logerror_is_sparse(spark, tmp_path, job):
    tables = make_edge_case_tables(homes=100)
    tables[SALES] = [sale | {"logerror": None} for sale in tables[SALES]]
    input_dir = write_tables(tmp_path, tables)
    assert_same_table(
        job(spark, input_dir).toArrow(),
        run_sql(input_dir, get_sql_definition(job.__name__)),
    )


def test_extreme_error_head_handles_unmatched_sales_and_ties(spark, tmp_path):
    def make_sale(parcel_id, log_error, sale_date):
        return {
            "parcelid": parcel_id,
            "logerror": log_error,
            "transactiondate": sale_date,
        }

    unmatched_sales = [make_sale(-1, 10.0 + n, None) for n in range(300)]
    tied_sales = [
        make_sale(n % 2, -9.0, date(2017, 1, 1 + n % 28) if n % 5 else None)
        for n in range(300)
    ]
    properties = [{"id": 1, "parcelid": 0}, {"id": 0, "parcelid": 1}]
    sales = [*unmatched_sales, *tied_sales, make_sale(0, 1.0, None)]
    input_dir = write_tables(tmp_path, {PROPERTIES: properties, SALES: sales})
    expected = run_sql(input_dir, get_sql_definition("extreme_error_head"))
    assert_same_table(extreme_error_head(spark, input_dir).toArrow(), expected)


@pytest.mark.parametrize("most_combinations", [1000, 3])
def test_count_based_fences_match_row_based_fences(
    spark, monkeypatch, most_combinations
):
    monkeypatch.setattr(outliers, "_MAX_COMBINATIONS", most_combinations)
    rows = [(n * n % 7, n % 4 + n // 30 * 9.5) for n in range(41)]
    df = create_df(spark, [*rows, (90, 1.0), (None, 2.0), (1, None)], "a int, b double")
    assert outliers.fit_count_fences(df, "ab", 0.7) == outliers.fit_fences(
        df, "ab", 0.7
    )


@pytest.mark.parametrize("job", [features.min_max_scale, features.standard_scale])
def test_saved_scaler_is_fitted_on_train_split(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    scaler = load_model(spark, f"{tmp_path}/scaler", Scaler)
    train_pdf = run_sql(odd_dir, get_sql_definition("training_homes")).to_pandas()[
        scaler.columns
    ]
    if job is features.min_max_scale:
        offsets = train_pdf.min()
        scales = train_pdf.max() - train_pdf.min()
    else:
        offsets = train_pdf.mean()
        scales = train_pdf.std(ddof=0)
    assert scaler.offsets == pytest.approx(offsets.to_dict())
    assert scaler.scales == pytest.approx(scales.replace(0, 1).to_dict())
