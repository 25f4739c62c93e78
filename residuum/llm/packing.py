"""Pack documents into fixed-capacity training sequences without unnecessary splits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from residuum.functions.columns import column
from residuum.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
    to_binary_array,
    to_list_array,
    to_struct,
)
from residuum.llm.batches import map_texts, get_or_build_cached
from residuum.llm.cutting_stock import plan_bins
from residuum.llm.documents import temp_column_name, sanitize_text
from residuum.llm.subwords import BatchEncoder
from residuum.operators.joins import lookup_join
from residuum.sources.scratch import literal_table, materialize

SEQUENCE_TOKENS = 2048

_PIECE_FIELDS = {"piece": "int", "start": "long", "length": "long", "ids": "binary"}


def _load_encoder(tokenizer_path: str) -> BatchEncoder:
    return BatchEncoder(Tokenizer.from_file(tokenizer_path))


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    Returns one row per piece, with its zero-based index ``piece``, its token offset ``start`` in
    the document, its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. These
    replace the text column and any columns with the same names. A null or empty text yields one
    piece containing only ``eos_token_id``. Duplicate rows yield duplicate pieces, and empty input
    yields no rows.
    """

    def tokenize_batch(texts: pa.Array) -> pa.ListArray:
        ids, offsets = from_list_array(
            get_or_build_cached(_load_encoder, tokenizer_path).encode(texts)
        )
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        counts = -(-doc_lengths // capacity)
        piece_index = runs(0, counts)
        lengths = np.minimum(
            doc_lengths[lengths_to_row_indices(counts)] - piece_index * capacity,
            capacity,
        )
        pieces = to_struct(
            piece=piece_index.astype(np.int32),
            start=piece_index * capacity,
            length=lengths,
            ids=to_binary_array(
                ids_with_eos.view(np.uint8), 4 * lengths_to_offsets(lengths)
            ),
        )
        return to_list_array(pieces, lengths_to_offsets(counts))

    fields = ", ".join(f"{name} {dtype}" for name, dtype in _PIECE_FIELDS.items())
    piece_col = temp_column_name()
    pieces = docs.withColumn(
        piece_col,
        F.explode_outer(
            map_texts(tokenize_batch, sanitize_text(text), f"array<struct<{fields}>>")
        ),
    )
    columns = {name: F.col(piece_col)[name] for name in _PIECE_FIELDS}
    return pieces.drop(text).withColumns(columns).drop(piece_col)


def _iter_slot_assignments(plan: Counter) -> Iterator[tuple[int, ...]]:
    """Yield the mapping from piece ranks to sequence slots for each length in each pattern."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, slots_per_sequence in Counter(pattern).items():
            yield length, assigned_counts[
                length
            ], slots_per_sequence, first_sequence, offset
            assigned_counts[length] += count * slots_per_sequence
            offset += length * slots_per_sequence
        first_sequence += count


def _rank_by_length(salted_df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window by ``lane`` to avoid skew."""
    lane_counts = salted_df.groupBy("length", "lane").count()
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    # Prepend an offset row to each lane so its running sum includes the count of earlier lanes.
    lane_offsets = lane_counts.select(
        "length", "lane", (cumulative_count - F.col("count")).alias("earlier")
    )
    lane_window = Window.partitionBy("length", "lane").orderBy(
        F.desc("earlier"), "digest"
    )
    running_count = F.sum(F.coalesce("earlier", F.lit(1)))
    return (
        salted_df.unionByName(lane_offsets, allowMissingColumns=True)
        .withColumn(
            "rank",
            running_count.over(lane_window.rowsBetween(Window.unboundedPreceding, 0))
            - 1,
        )
        .where(F.col("earlier").isNull())
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length"
) -> DataFrame:
    """Add or replace each piece's zero-based ``sequence_id`` and its ``offset`` in that sequence.

    Pieces are packed contiguously. Only the length histogram is collected to the driver.
    :func:`~residuum.llm.cutting_stock.plan_bins` converts it to packing patterns, and each piece is
    assigned a slot by its rank among pieces of the same length. Pieces of equal length, including
    duplicate rows, get distinct slots in arbitrary order. Other columns may have any type, and
    empty input yields no rows. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``.
    """
    spark = pieces.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashable_cols = [
        column(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    salted_df = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            column(length).cast("long").alias("length"),
            F.xxhash64(*hashable_cols).alias("digest"),
            F.pmod(
                F.hash(F.monotonically_increasing_id()), F.lit(num_partitions)
            ).alias("lane"),
        )
    )
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for size, count in salted_df.groupBy(valid_length).count().collect():
        demand[size] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")

    slot_fields = ("first_rank", "times", "first_sequence", "offset")
    schema = ", ".join(f"{name} long" for name in ("length", *slot_fields))
    slots = (
        literal_table(spark, _iter_slot_assignments(plan_bins(demand)), schema)
        .coalesce(1)
        .groupBy("length")
    )
    slots = slots.agg(F.collect_list(F.struct(*slot_fields)).alias("slots"))

    slot = F.array_max(F.filter("slots", lambda x: x["first_rank"] <= F.col("rank")))
    assigned_df = lookup_join(
        _rank_by_length(salted_df), slots, "length", "inner"
    ).withColumn("slot", slot)
    sequence_id = F.expr(
        "slot.first_sequence + (rank - slot.first_rank) div slot.times"
    )
    offset = F.expr("slot.offset + (rank - slot.first_rank) % slot.times * length")
    passthrough_cols = pieces.drop("sequence_id", "offset").columns
    return assigned_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        sequence_id.alias("sequence_id"),
        offset.alias("offset"),
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.struct("offset", column(id_column).alias("doc_id"), "ids")
    grouped_df = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(parts)).alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
