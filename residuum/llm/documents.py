"""Shared helpers for document text, keys, joins and fold assignment."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.functions.columns import column
from residuum.operators.joins import estimate_size_bytes

# Broadcast materialized per-document results up to this size to avoid shuffling the text.
# Larger results use a regular join on the document key.
SMALL_FINDINGS_BYTES = 8 * 2**20


def sanitize_text(text_column: str = "text") -> Column:
    """Return the text with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text_column).cast("string")), F.lit(""))


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a key that identifies and sorts documents by id (nulls last), then by text hash.

    Rows with the same key are treated as duplicates of one document.
    """
    return F.struct(
        column(id_column).isNull().alias("unnamed"),
        column(id_column).alias("id"),
        F.xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``results`` on ``key = document`` as struct ``output_column``, null if no match."""
    join_key = temp_column_name()
    lookup_df = results.select(
        F.col("document").alias(join_key), F.struct("*").alias(output_column)
    )
    if estimate_size_bytes(results) <= SMALL_FINDINGS_BYTES:
        lookup_df = F.broadcast(lookup_df)
    return (
        docs.withColumn(join_key, key).join(lookup_df, join_key, "left").drop(join_key)
    )


def in_fold(num_folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Test whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    assigned_fold = F.crc32(column(id_column).cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)
