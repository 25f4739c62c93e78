"""Materialize and cache intermediate results so that they survive executor loss.

Data that is read more than once is either written to the shared directory configured in
``spark.checkpoint.dir``, or cached with its lineage intact so that Spark can recompute it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from residuum.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Summaries with up to this many rows are inlined in the query plan instead of written to storage.
SMALL_SUMMARY_ROWS = 20_000

_application_folders: dict[tuple[str, str], str] = {}


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage. It is deleted on exit."""
    shared_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = filesystem.create_temporary_folder(
            spark, shared_dir
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a row-based checkpoint, Parquet supports column pruning in later passes and gives the
    planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Eagerly compute a per-group summary for reuse in later plans.

    A small summary becomes a literal table, which later plans read without storage I/O. A summary
    with more than ``SMALL_SUMMARY_ROWS`` rows is written from the executor cache to a scratch
    table. In both cases it is computed only once.
    """
    with cached(summary):
        arrow_table = summary.limit(SMALL_SUMMARY_ROWS + 1).toArrow()
        if arrow_table.num_rows > SMALL_SUMMARY_ROWS:
            return materialize(summary)
    return summary.sparkSession.createDataFrame(arrow_table, summary.schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame inlined in the plan. Uses Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. No-op if it is already cached."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
