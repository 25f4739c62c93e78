"""Readers for corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, toxic (0 or 1), for a subset of the documents
``embeddings``  vec_id, embedding
``pages``       page_id, url
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from residuum.operators.joins import estimate_size_bytes

# Below this size a table may be a single row group, which only one task can read.
_SMALL_TABLE_BYTES = 2**24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a small table because text processing is CPU-intensive."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = estimate_size_bytes(docs)
    num_partitions = min(spark.sparkContext.defaultParallelism, size_bytes // 2**20)
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _SMALL_TABLE_BYTES
        else docs
    )
