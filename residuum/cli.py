"""Command-line interface to import the source tables, run a single job, or run the full study."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from residuum.catalog import Job, get_all_jobs
from residuum.plans.acquisition import import_tables
from residuum.plans.homes import STUDY_FOLDER_SETTING
from residuum.plans.study import run_study
from residuum.session import create_session
from residuum.sources.csv_files import CSV
from residuum.sources.database import Database
from residuum.sources.saved import PARQUET, SavedTable

_FORMATS = {"parquet": PARQUET, "csv": CSV}
_RESERVED_PARAMS = ("spark", "data_dir", "output_dir")


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or create_session(master=arguments.master)


def _get_default_options(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.name not in _RESERVED_PARAMS}


def _parse_option(option: str, job: Job) -> tuple[str, object]:
    """Parse ``name=value``. A JSON object overrides individual fields of a dataclass default."""
    name, _, raw_value = option.partition("=")
    if name not in _get_default_options(job):
        raise argparse.ArgumentError(None, f"{job.__name__} has no option {name!r}")
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        value = raw_value
    default = _get_default_options(job)[name]
    if dataclasses.is_dataclass(default):
        return name, dataclasses.replace(default, **value)
    return name, raw_value if isinstance(default, str) else value


def _list(_: argparse.Namespace) -> None:
    lines = []
    for name, job in get_all_jobs().items():
        lines.append(
            " ".join([name, *(f"[{option}]" for option in _get_default_options(job))])
        )
        lines.append(f"    {inspect.getdoc(job).splitlines()[0]}")
    sys.stdout.write("\n".join(lines) + "\n")


def _import(arguments: argparse.Namespace) -> None:
    jdbc_config = json.loads(Path(arguments.database).read_text(encoding="utf-8"))
    url = jdbc_config.pop("url")
    database = Database(url, {name: str(value) for name, value in jdbc_config.items()})
    import_tables(
        _get_or_create_session(arguments),
        database,
        arguments.data,
        arguments.connections,
    )


def _run(arguments: argparse.Namespace) -> None:
    """Run a job, writing its ``result`` and any other outputs to a per-job directory."""
    job = get_all_jobs()[arguments.job]
    job_dir = f"{arguments.output}/{arguments.job}"
    options = dict(_parse_option(option, job) for option in arguments.set)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = job_dir
    spark = _get_or_create_session(arguments)
    if arguments.study:
        spark.conf.set(STUDY_FOLDER_SETTING, arguments.study)
    result_table = SavedTable(spark, f"{job_dir}/result", _FORMATS[arguments.format])
    result_table.replace(job(spark, arguments.data, **options)).read().show(truncate=30)


def _study(arguments: argparse.Namespace) -> None:
    run_study(
        _get_or_create_session(arguments),
        arguments.data,
        arguments.output,
        arguments.stop_after,
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the source tables")
    common.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser = argparse.ArgumentParser(prog="residuum", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs and their options").set_defaults(
        action=_list
    )

    import_parser = subparsers.add_parser(
        "import", parents=[common], help="copy the tables from a database"
    )
    import_parser.add_argument(
        "--database", required=True, help="JSON file with url and JDBC properties"
    )
    import_parser.add_argument(
        "--connections", type=int, default=8, help="parallel reads per table"
    )
    import_parser.set_defaults(action=_import)

    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run one job and save its result"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--output", required=True, help="folder for results, tables and models"
    )
    run_parser.add_argument(
        "--format", choices=_FORMATS, default="parquet", help="format of the result"
    )
    run_parser.add_argument(
        "--study", help="folder where the prepared homes are kept between jobs"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job; the value is JSON or plain text",
    )
    run_parser.set_defaults(action=_run)

    study_parser = subparsers.add_parser(
        "study", parents=[common], help="run or resume the whole study"
    )
    study_parser.add_argument(
        "--output", required=True, help="folder for the stages' tables and models"
    )
    study_parser.add_argument(
        "--stop-after", metavar="STAGE", help="the last stage to run"
    )
    study_parser.set_defaults(action=_study)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("residuum").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.action(arguments)
    except argparse.ArgumentError as error:
        parser.error(str(error))
