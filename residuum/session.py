"""Spark session factory and default settings for the CLI.

None of these settings affect correctness: every library function works with the caller's session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let AQE use a shuffled hash join instead of a sort-merge join for partitions up to this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs repeat many small plans, so cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    name: str = "residuum",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
