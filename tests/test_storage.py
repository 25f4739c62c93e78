"""Tests for saved tables, scratch storage, CSV I/O and jobs that resume from saved output."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from residuum.definitions import get_sql_definition
from residuum.operators.group_tests import mean_deviation
from residuum.plans import deliveries, extracts, models, preparation, study
from residuum.plans.comparisons import county_error_summary
from residuum.plans.homes import STUDY_FOLDER_SETTING
from residuum.plans.models import mean_baseline
from residuum.plans.tables import SALES
from residuum.sources import saved, scratch
from residuum.sources.csv_files import CSV, read_csv, write_csv
from residuum.sources.saved import Batch, CountedTable, KeyedTable, SavedTable
from tests.odd_tables import (
    EDGE_CASE_TEXTS,
    append_table_file,
    make_edge_case_tables,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_df,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    run_sql,
    settings,
)


def simulate_partial_write(table_dir):
    """Create an uncommitted version directory with dummy data to mimic an interrupted write."""
    version_dir = table_dir / "0000000000-full-stopped"
    version_dir.mkdir(parents=True)
    (version_dir / "part-00000").write_text("id,parcelid\n1,")
    return version_dir


def test_saved_table_replace_and_append(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2)).replace(spark.range(2, 4)).append(spark.range(4, 5))
    assert sorted(collect_rows(table.read())) == [(2,), (3,), (4,)]


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    for batch_id in (1, 2, 2, 0):
        table.append(spark.range(batch_id, batch_id + 1), Batch(batch_id))
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.append(spark.range(1, 2), Batch(1))
    assert sorted(collect_rows(table.read())) == [(1,), (2,)]


def test_failed_write_preserves_table_and_uncommitted_files(spark, tmp_path):
    uncommitted_dir = simulate_partial_write(tmp_path)
    table = SavedTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert table.read().count() == 3 and uncommitted_dir.exists()


@pytest.mark.parametrize("rows", [[], [(1, "a"), (1, "a"), (None, None)]])
def test_counted_table_returns_row_count_without_scan(spark, tmp_path, rows):
    df = create_df(spark, rows, "id int, name string")
    CountedTable(spark, str(tmp_path)).append(df).replace(df).append(df)
    with recorded_plans() as plans:
        assert CountedTable(spark, str(tmp_path)).count() == 2 * len(rows)
    assert not plans
    assert_same_rows(SavedTable(spark, str(tmp_path)).read(), rows * 2)


def test_counted_table_includes_rows_saved_without_count_metadata(spark, tmp_path):
    table = CountedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.count()
    SavedTable(spark, str(tmp_path)).replace(spark.range(3))
    assert table.append(spark.range(2)).count() == 5


def test_upserts_are_merged_on_read_and_periodically_compacted(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(
        spark, str(tmp_path), key=["key"], combine=sum_by_key, max_pending=2
    )
    dir_counts = []
    for batch_id, key in enumerate("aabac"):
        for _ in range(2):
            table.upsert(
                create_df(spark, [(key, 1)], "key string, n long"), Batch(batch_id)
            )
        dir_counts.append(
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        )
    assert sorted(collect_rows(table.read())) == [("a", 3), ("b", 1), ("c", 1)]
    assert dir_counts == [1, 2, 3, 1, 2]
    with pytest.raises(ValueError, match="KeyedTable"):
        SavedTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize("small_bytes", [saved.SMALL_CHANGES_BYTES, -1])
def test_upsert_stores_and_merges_only_changed_rows(
    spark, tmp_path, monkeypatch, small_bytes
):
    def max_by_key(df):
        combine_inputs.append(sorted(collect_rows(df)))
        return df.groupBy("key").agg(F.max("n").alias("n"))

    monkeypatch.setattr(saved, "SMALL_CHANGES_BYTES", small_bytes)
    combine_inputs, schema = [], "key string, n long"
    table = KeyedTable(
        spark, str(tmp_path), key=["key"], combine=max_by_key, picks=True
    )
    table.upsert(create_df(spark, [("a", 5), ("b", 5), ("c", 5)], schema))
    for _ in range(2):
        table.upsert(create_df(spark, [("a", 6), ("b", 4), ("d", 1)], schema))
    assert [spark.read.parquet(str(v)).count() for v in sorted(tmp_path.iterdir())] == [
        3,
        2,
        0,
    ]
    assert sorted(collect_rows(table.read())) == [
        ("a", 6),
        ("b", 5),
        ("c", 5),
        ("d", 1),
    ]
    assert small_bytes < 0 or combine_inputs[-1] == [("a", 5), ("a", 6), ("d", 1)]


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved, "APPENDS_PER_MERGE", 3)
    table = SavedTable(spark, str(tmp_path))
    dir_counts = []
    for i in range(10):
        table.append(spark.range(i, i + 1, numPartitions=1))
        dir_counts.append(
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(collect_rows(table.read())) == [(i,) for i in range(10)]


def test_high_cardinality_summary_scans_input_once(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    num_groups = scratch.SMALL_SUMMARY_ROWS + 5000
    sales_df = spark.range(2 * num_groups).selectExpr(
        "id div 2 AS region", "double(id) AS error"
    )
    summary_df = mean_deviation(
        sales_df.mapInArrow(count_scanned_rows, sales_df.schema), "region", "error"
    )
    assert summary_df.count() == num_groups
    assert rows_scanned.value == 2 * num_groups


def test_scratch_tables_are_written_to_checkpoint_dir(spark, monkeypatch):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in scratch.materialize(spark.range(5)).inputFiles()[0]
    assert not scratch.materialize_summary(spark.range(5)).inputFiles()
    monkeypatch.setattr(scratch, "SMALL_SUMMARY_ROWS", 4)
    large_df = scratch.materialize_summary(spark.range(5))
    assert large_df.count() == 5 and checkpoint_dir in large_df.inputFiles()[0]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(77)
    with scratch.cached(df):
        with scratch.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r",
        "\n",
        "end\r\n",
        "\ufeffmark",
        "nul\0",
        "text",
        None,
    ]
    rows = [(text, 0.1 + 0.2, 2**63 - 1, date(1, 1, 1), text) for text in texts]
    rows += [
        ("", 5e-324, None, date(1582, 10, 10), "x"),
        (None, None, None, None, None),
    ]
    df = create_df(spark, rows, "text string, x double, n long, day date, last string")
    reloaded_df = SavedTable(spark, str(tmp_path), CSV).replace(df).read()
    assert reloaded_df.dtypes == df.dtypes
    assert_same_rows(
        reloaded_df,
        [[None if v == "" else v for v in row] for row in rows],
        tolerance=0,
    )


def test_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    rows = [("1", "1", "2017-01-02", "1")] * 200 + [(str(2**40), "0.5", None, "None")]
    write_csv(
        create_df(spark, rows, "a string, b string, c string, d string"),
        f"{tmp_path}/csv",
    )
    inferred_df = read_csv(spark, f"{tmp_path}/csv")
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
    ]


def test_read_csv_supports_crlf_and_lf_line_endings(spark, tmp_path):
    (tmp_path / "dos.csv").write_bytes(b'name,n\r\n"a, b",1\r\n')
    assert collect_rows(read_csv(spark, f"{tmp_path}/dos.csv")) == [("a, b", 1)]
    (tmp_path / "notes.csv").write_bytes(b'name,n\n"a\nb",1\n')
    assert collect_rows(read_csv(spark, f"{tmp_path}/notes.csv", multi_line=True)) == [
        ("a\nb", 1)
    ]


@pytest.mark.parametrize(
    ("job", "saved_as"),
    [
        (extracts.extract_year, "extract_year"),
        (extracts.cached_extract, "extract_latest_csv"),
        (preparation.prepare_properties, "extract_latest"),
    ],
)
def test_only_committed_extract_is_reused(spark, odd_dir, tmp_path, job, saved_as):
    simulate_partial_write(tmp_path / saved_as)
    job(spark, odd_dir, str(tmp_path))
    reused_df = job(spark, f"{tmp_path}/no such folder", str(tmp_path))
    assert_same_table(
        reused_df.toArrow(), run_sql(odd_dir, get_sql_definition(job.__name__))
    )


def test_cached_extract_reflects_source_changes_by_default_or_on_refresh(
    spark, tmp_path
):
    tables = make_edge_case_tables(homes=200)
    input_dir = write_tables(tmp_path / "data", tables | {SALES: []})
    cache_dir = f"{tmp_path}/kept"
    assert extracts.cached_extract(spark, input_dir).isEmpty()
    assert extracts.cached_extract(spark, input_dir, cache_dir).isEmpty()
    append_table_file(tmp_path / "data", SALES, tables[SALES])
    assert not extracts.cached_extract(spark, input_dir).isEmpty()
    assert not extracts.cached_extract(
        spark, input_dir, cache_dir, refresh=True
    ).isEmpty()


def test_monthly_table_is_partition_pruned_and_overwritten_on_rerun(
    spark, odd_dir, tmp_path
):
    extracts.date_window_extract(spark, odd_dir, str(tmp_path))
    rerun_df = extracts.date_window_extract(spark, odd_dir, str(tmp_path))
    [partition_filters] = [
        line
        for line in get_physical_plan(rerun_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert ">= 2017-05" in partition_filters and "<= 2017-08" in partition_filters
    assert_same_table(
        rerun_df.toArrow(), run_sql(odd_dir, get_sql_definition("date_window_extract"))
    )
    stored_df = SavedTable(spark, f"{tmp_path}/sales_by_month").read()
    assert stored_df.count() == len(make_edge_case_tables()[SALES])


def test_malformed_lines_are_quarantined_verbatim(spark, odd_dir, tmp_path):
    deliveries.csv_transactions_load(spark, odd_dir, str(tmp_path))
    quarantined_rows = collect_rows(
        SavedTable(spark, f"{tmp_path}/quarantine").read().drop("line_id")
    )
    assert ("awkward.csv", 4, "\t") in quarantined_rows
    assert ("awkward.csv", 11, '"7,0.5,2017-03-01') in quarantined_rows


def test_latest_transaction_upsert_is_idempotent(spark, odd_dir, tmp_path):
    simulate_partial_write(tmp_path / "last_sales")
    deliveries.latest_transaction_upsert(spark, odd_dir, str(tmp_path))
    rerun_df = deliveries.latest_transaction_upsert(spark, odd_dir, str(tmp_path))
    assert_same_table(
        rerun_df.toArrow(),
        run_sql(odd_dir, get_sql_definition("latest_transaction_upsert")),
    )


def test_upsert_outcomes_ignore_sales_added_after_initial_load(spark, tmp_path):
    job_dirs = (
        write_tables(tmp_path, make_edge_case_tables(homes=200)),
        f"{tmp_path}/output",
    )
    initial_rows = deliveries.latest_transaction_upsert(spark, *job_dirs).collect()
    unchanged_row = next(row for row in initial_rows if row.outcome == "kept")
    append_table_file(
        tmp_path,
        SALES,
        [unchanged_row.asDict() | {"transactiondate": date(2030, 1, 1)}],
    )
    assert sorted(
        deliveries.latest_transaction_upsert(spark, *job_dirs).collect()
    ) == sorted(initial_rows)


def test_retry_of_failed_last_stage_does_not_duplicate_metrics(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(models, "save_model", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            study.study_run_resumable(spark, odd_dir, str(tmp_path))
    report = study.study_run_resumable(spark, odd_dir, str(tmp_path)).collect()
    assert [row.reused for row in report] == [True] * 6 + [False]
    assert [row.num_rows for row in report[3:]] == [18, 4, 5, 8]
    assert SavedTable(spark, f"{tmp_path}/validate_metrics").read().count() == 6


def test_study_reports_row_counts_without_scanning_stage_output(
    spark, odd_dir, tmp_path
):
    with recorded_plans() as initial_plans:
        initial_df = study.run_study(
            spark, odd_dir, str(tmp_path), stop_after="extract_latest"
        )
    with recorded_plans() as resumed_plans:
        resumed_df = study.run_study(
            spark, odd_dir, str(tmp_path), stop_after="extract_latest"
        )
    assert (
        not any(f"{tmp_path}/extract_latest" in plan for _, plan in initial_plans)
        and not resumed_plans
    )
    expected_count = run_sql(odd_dir, get_sql_definition("extract_latest")).num_rows
    assert initial_df.first().num_rows == resumed_df.first().num_rows == expected_count


def test_study_folder_rejects_different_source_data(spark, odd_dir, data_dir, tmp_path):
    study.run_study(spark, odd_dir, str(tmp_path), stop_after="extract_latest")
    study.run_study(spark, f"{odd_dir}/", str(tmp_path), stop_after="extract_latest")
    with pytest.raises(ValueError, match="other data"):
        study.run_study(spark, data_dir, str(tmp_path))
    with settings(spark, {STUDY_FOLDER_SETTING: str(tmp_path)}):
        with pytest.raises(ValueError, match="other data"):
            county_error_summary(spark, data_dir)


def test_study_resumes_from_saved_stages_without_source_data(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown stage"):
        study.run_study(spark, odd_dir, str(tmp_path), stop_after="lunch")
    study.run_study(spark, odd_dir, str(tmp_path), stop_after="prepare_properties")
    simulate_partial_write(tmp_path / "exploration_splits")
    report = study.run_study(
        spark, f"{tmp_path}/no such folder", str(tmp_path)
    ).collect()

    assert [(row.position, row.reused) for row in report] == [
        (n, n <= 2) for n in range(1, 8)
    ]
    assert [row.num_rows for row in report[3:]] == [18, 4, 5, 8]
    for row in report[:5]:
        stage_output = SavedTable(spark, f"{tmp_path}/{row.stage}").read().toArrow()
        assert_same_table(stage_output, run_sql(odd_dir, get_sql_definition(row.stage)))
        assert stage_output.num_rows == row.num_rows


def test_analyses_reuse_homes_saved_in_study_folder(spark, odd_dir, tmp_path):
    with settings(spark, {STUDY_FOLDER_SETTING: str(tmp_path)}):
        county_error_summary(spark, odd_dir)
        baseline_df = mean_baseline(spark, f"{tmp_path}/no such folder")
    assert_same_table(
        baseline_df.toArrow(), run_sql(odd_dir, get_sql_definition("mean_baseline"))
    )
