"""Streams give the batch result, whatever the batches, stops and restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from residuum.definitions import get_sql_definition
from residuum.operators import joins
from residuum.operators.regression import RegressionModel
from residuum.plans.housing import MODEL_FEATURES, COLUMN_RENAMES
from residuum.plans.tables import CSV_LINES, SALES
from residuum.sources import filesystem
from residuum.sources.saved import MARKER_FILE, SavedTable, load_model
from residuum.streaming import ingest, monitors
from residuum.streaming.feeds import BATCH_BYTES_SETTING
from tests.odd_tables import append_table_file, make_edge_case_tables, write_tables
from tests.support import NO_BROADCASTS, assert_same_table, run_sql, settings


def fail_after_next_write(patch):
    """Fail once a table has taken a batch, before the stream can record that it has."""
    write_text = filesystem.write_text

    def write_and_fail(spark, path, text):
        write_text(spark, path, text)
        if path.endswith(MARKER_FILE):
            raise RuntimeError("stopped on purpose")

    patch.setattr(filesystem, "write_text", write_and_fail)


def get_reference_definition(spark, job, folder, output):
    """The job's SQL definition. For the model monitor, it is made from the saved models."""
    if job is not monitors.stream_model_monitor:
        return run_sql(folder, get_sql_definition(job.__name__))
    stored_names = {new: old for old, new in COLUMN_RENAMES.items()}
    scores = []
    for name in ("model", "baseline"):
        model = load_model(
            spark, f"{output}/{name}", RegressionModel
        ).in_original_units()
        weights = (
            {"intercept": 0.0}
            | dict.fromkeys(MODEL_FEATURES, 0.0)
            | model.coefficients()
        )
        inputs = [
            "1",
            *(stored_names.get(feature, feature) for feature in MODEL_FEATURES),
        ]
        value = " + ".join(
            f"{weight:.17e} * {x}" for weight, x in zip(weights.values(), inputs)
        )
        scores.append(f"logerror - ({value}) AS {name}")
    return run_sql(
        folder,
        f"""
        SELECT date_trunc('month', transactiondate)::DATE AS month_start, count(*) AS n,
               sqrt(avg(model ** 2)) AS rmse_model, sqrt(avg(baseline ** 2)) AS rmse_baseline
        FROM (SELECT transactiondate, {", ".join(scores)} FROM ({get_sql_definition("scored_sales")}))
        WHERE model IS NOT NULL AND transactiondate IS NOT NULL GROUP BY ALL
        """,
    )


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (ingest.stream_csv_ingest, CSV_LINES),
        (ingest.stream_latest_transactions, SALES),
        (ingest.stream_year_extract, SALES),
        (ingest.stream_single_unit_enrich, SALES),
        (monitors.stream_monthly_county_error, SALES),
        (monitors.stream_half_year_t_test, SALES),
        (monitors.stream_model_monitor, SALES),
    ],
)
def test_no_row_is_lost_or_doubled_by_a_stop(spark, tmp_path, monkeypatch, job, source):
    tables = make_edge_case_tables(homes=200)
    output = f"{tmp_path}/output"
    first, *later = (tables[source][start::3] for start in range(3))
    folder = write_tables(tmp_path / "data", tables | {source: first})

    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        begun = job(spark, folder, output).toArrow()
        assert_same_table(begun, get_reference_definition(spark, job, folder, output))
        for rows in later:
            append_table_file(tmp_path / "data", source, rows)
        with monkeypatch.context() as patch:
            fail_after_next_write(patch)
            with pytest.raises(StreamingQueryException, match="on purpose"):
                job(spark, folder, output)
        resumed = job(spark, folder, output).toArrow()

    assert_same_table(resumed, get_reference_definition(spark, job, folder, output))
    assert len(list((tmp_path / "output/checkpoint/commits").glob("[0-9]"))) == 3
    if source == CSV_LINES:
        for table, tally in {
            "accepted": "num_accepted",
            "quarantine": "num_rejected",
        }.items():
            stored = SavedTable(spark, f"{output}/{table}").read()
            assert stored.count() == sum(resumed[tally].to_pylist())


def test_a_stream_may_start_before_its_first_file(spark, tmp_path):
    (tmp_path / f"{SALES}.parquet").mkdir()
    folders = str(tmp_path), f"{tmp_path}/output"
    assert ingest.stream_latest_transactions(spark, *folders).isEmpty()
    append_table_file(tmp_path, SALES, make_edge_case_tables(homes=200)[SALES])
    assert not ingest.stream_latest_transactions(spark, *folders).isEmpty()


def test_a_table_refuses_a_stream_that_has_lost_its_checkpoint(spark, tmp_path):
    sales = make_edge_case_tables(homes=200)[SALES]
    append_table_file(tmp_path, SALES, sales[:50])
    ingest.stream_latest_transactions(spark, str(tmp_path), f"{tmp_path}/output")
    shutil.copytree(
        tmp_path / "output/latest_sales", tmp_path / "restored/latest_sales"
    )
    append_table_file(tmp_path, SALES, sales[50:])
    with pytest.raises(StreamingQueryException, match="another stream"):
        ingest.stream_latest_transactions(spark, str(tmp_path), f"{tmp_path}/restored")


@pytest.mark.parametrize(
    "job", [monitors.stream_monthly_county_error, ingest.stream_single_unit_enrich]
)
def test_the_roll_is_probed_once_per_run(spark, odd_dir, monkeypatch, job):
    def probe(df, key):
        probed.append(df.columns)
        return hot_keys(df, key)

    probed, hot_keys = [], joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", probe)
    with settings(spark, NO_BROADCASTS | {BATCH_BYTES_SETTING: "1"}):
        assert_same_table(
            job(spark, odd_dir).toArrow(),
            run_sql(odd_dir, get_sql_definition(job.__name__)),
        )
    assert sum("logerror" not in columns for columns in probed) == 1
