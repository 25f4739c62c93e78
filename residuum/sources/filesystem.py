"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so paths resolve the same way as in ``spark.read``, whether on
HDFS, an object store or a shared mount.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str, reverse: bool = False) -> Iterator[str]:
    """Yield the names matching a glob pattern in sorted order, fetching each name lazily."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    for index in sorted(range(len(matches)), reverse=reverse):
        yield matches[index].getPath().getName()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory that is deleted on application exit, leaving ``parent`` intact."""
    temp_dir = f"{parent}/residuum-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash of the names, sizes, file counts and modification times of ``paths``."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        status = fs.getFileStatus(hadoop_path)
        name = status.getPath().toString()
        mtime = status.getModificationTime()
        digest.update(
            repr((name, summary.getLength(), summary.getFileCount(), mtime)).encode()
        )
    return digest.hexdigest()[:16]
