"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from residuum.catalog import get_all_jobs
from residuum.cli import main
from residuum.sources.csv_files import CSV
from residuum.sources.saved import SavedTable


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(get_all_jobs())
    assert all(line.strip().endswith(".") for line in lines[1::2])


def test_run_applies_options_and_saves_result(spark, odd_dir, tmp_path):
    options = ["--set", "bins=4", "--set", 'columns=["yearbuilt"]', "--format", "csv"]
    main(["run", "histogram", "--data", odd_dir, "--output", str(tmp_path), *options])
    assert SavedTable(spark, f"{tmp_path}/histogram/result", CSV).read().count() == 4


def test_run_saves_job_tables_alongside_result(spark, odd_dir, tmp_path):
    main(["run", "handle_missing", "--data", odd_dir, "--output", str(tmp_path)])
    dense_df = SavedTable(spark, f"{tmp_path}/handle_missing/dense_properties").read()
    assert "latitude" in dense_df.columns and "storytypeid" not in dense_df.columns


def test_run_rejects_unknown_option(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "histogram",
                "--data",
                ".",
                "--output",
                str(tmp_path),
                "--set",
                "colour=red",
            ]
        )
    assert "no option 'colour'" in capsys.readouterr().err
