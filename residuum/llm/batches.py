"""Helpers for running Python functions on size-limited Arrow batches."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.sources import filesystem
from residuum.sources.scratch import new_scratch_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_app_ids: set[str] = set()
_worker_cache: dict[tuple, object] = {}

Built = TypeVar("Built")


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers and limit the Arrow batch size.

    A kernel's working memory is many times its batch size, so batches are limited to
    ``BATCH_BYTES`` unless the session sets its own limit. Rows over the limit are not split.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    # If the package is not a directory, it is a --py-files archive that workers already have.
    if sc.applicationId not in _prepared_app_ids and _PACKAGE_DIR.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark)}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _prepared_app_ids.add(sc.applicationId)


def get_or_build_cached(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return ``factory(*args)``, memoized in a single-entry, per-process cache.

    This lets a worker reuse its tokenizer or automaton across tasks without retaining objects from
    earlier stages.
    """
    if (instance := _worker_cache.get((factory, args))) is None:
        _worker_cache.clear()
        gc.collect()
        instance = _worker_cache[factory, args] = factory(*args)
    return instance


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_bytes``. Texts stay whole and count as at least 256 bytes."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), 256)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    schema: str,
    chunk_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of a non-null text column as an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_chunks(batch, chunk_bytes))

    prepare_workers(SparkSession.active())
    return F.arrow_udf(apply, schema)(text)


def map_columns(
    kernel: Callable[..., pa.Array], columns: list[Column | str], schema: str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF, passing one array per input column."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    prepare_workers(SparkSession.active())
    return F.arrow_udf(apply, schema)(*columns)


def map_partitions(
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    df: DataFrame,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the Arrow record batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(kernel, schema)
