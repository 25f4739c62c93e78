"""Read a source table as a file stream and process it in micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from residuum.operators.shaping import nan_to_null
from residuum.plans.tables import SCHEMAS, SourceTables
from residuum.sources import filesystem
from residuum.sources.saved import Batch
from residuum.sources.scratch import literal_table

# Process a backlog in batches of about this size to limit the work lost if the job is interrupted.
BATCH_BYTES_SETTING = "spark.residuum.stream.batchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30


def read_table_stream(tables: SourceTables, table: str) -> DataFrame:
    """Read a table as a file stream with its declared schema, converting NaN to null."""
    options = {
        "maxBytesPerTrigger": tables.spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
        # By default, Spark ignores files more than a week older than the newest file.
        "maxFileAge": "36500d",
    }
    # The file source rejects single-file paths, so use a glob that matches only this path.
    parent_dir, _, name = tables.path(table).rpartition("/")
    reader = tables.spark.readStream.schema(SCHEMAS[table]).options(**options)
    return nan_to_null(reader.parquet(f"{parent_dir}/{{{name}}}"))


def process_available_batches(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, Batch], object],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each available micro-batch and its identifier, then stop.

    After a failure, Spark replays the last batch with the same number. Saved tables skip a batch
    they have already committed, giving exactly-once semantics. Batch numbers start at 1. If there
    is no new data, an empty batch 0 creates any missing tables. All other batches carry the
    checkpoint's query ID, so tables reject a stream that restarts after losing its checkpoint.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{output_dir}/checkpoint"
    processed_ids = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            filesystem.read_text(spark, f"{checkpoint_dir}/metadata")
        )["id"]
        write_batch(batch_df, Batch(batch_id + 1, stream_id))
        processed_ids.append(batch_id)

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not processed_ids:
        write_batch(literal_table(spark, [], stream.schema), Batch(0))
