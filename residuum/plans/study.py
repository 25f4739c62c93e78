"""Run the end-to-end study as a resumable pipeline that skips completed stages on restart."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from residuum.catalog import job
from residuum.operators.sampling import TRAIN, only
from residuum.plans.clusters import report_cluster_errors
from residuum.plans.comparisons import compare_error_cohorts
from residuum.plans.correlations import run_correlation_tests
from residuum.plans.extracts import extract_latest
from residuum.plans.homes import add_bands_and_split
from residuum.plans.models import select_model
from residuum.plans.preparation import clean_extract
from residuum.plans.tables import SourceTables
from residuum.sources.saved import Batch, CountedTable, SavedTable
from residuum.sources.scratch import literal_table, new_scratch_path

_log = logging.getLogger(__name__)


def _get_stage_builders(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return the stage builders in execution order. Only the first reads the source tables."""

    def read_stage(stage: str) -> DataFrame:
        return SavedTable(spark, f"{output_dir}/{stage}").read()

    def read_homes() -> DataFrame:
        return read_stage("exploration_splits")

    return {
        "extract_latest": lambda: extract_latest(spark, data_dir),
        "prepare_properties": lambda: clean_extract(read_stage("extract_latest")),
        "exploration_splits": lambda: add_bands_and_split(
            read_stage("prepare_properties")
        ),
        "error_driver_report": lambda: compare_error_cohorts(read_homes()),
        "correlation_test": lambda: run_correlation_tests(only(read_homes(), TRAIN)),
        "cluster_error_report": lambda: report_cluster_errors(
            only(read_homes(), TRAIN), output_dir
        ),
        "model_selection": lambda: select_model(read_homes(), output_dir, Batch(0)),
    }


def run_study(
    spark: SparkSession, data_dir: str, output_dir: str, stop_after: str | None = None
) -> DataFrame:
    """Save each stage as a table under ``output_dir``, skipping completed stages.

    Returns each stage's ``position``, its ``num_rows`` and whether it was ``reused``. Raises
    ``ValueError`` if ``output_dir`` was built from different source data.
    """
    stages = _get_stage_builders(spark, data_dir, output_dir)
    report_rows = []
    if stop_after not in (None, *stages):
        raise ValueError(
            f"Unknown stage {stop_after!r}; the stages are {', '.join(stages)}"
        )
    SourceTables(spark, data_dir).claim(output_dir)
    for position, (name, build) in enumerate(stages.items(), start=1):
        table = CountedTable(spark, f"{output_dir}/{name}")
        reused = table.exists()
        _log.info(
            "%s stage %d, %s", "Reusing" if reused else "Building", position, name
        )
        table.read_or_build(build)
        report_rows.append((name, position, table.count(), reused))
        if name == stop_after:
            break
    schema = "stage string, position int, num_rows bigint, reused boolean"
    return literal_table(spark, report_rows, schema)


@job
def study_run_resumable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: str = "prepare_properties",
) -> DataFrame:
    """Run the study through the ``pause_after`` stage, then resume it and run to completion.

    Returns the resumed run's report, which shows the stages that were reused.
    """
    study_dir = output_dir or new_scratch_path(spark)
    run_study(spark, data_dir, study_dir, stop_after=pause_after)
    return run_study(spark, data_dir, study_dir)
