"""Exact corpus word counts for the add-one smoothed unigram model used as a scoring baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.llm.arrays import lengths_to_offsets, row_sums, to_list_array
from residuum.llm.batches import BATCH_BYTES, iter_chunks, map_partitions
from residuum.llm.documents import temp_column_name
from residuum.llm.words import TokenizedTexts, split_words
from residuum.sources.scratch import materialize

# End-of-text token. The empty string cannot collide with a real word.
END = ""

# Maximum number of frequent words to broadcast. All other words are looked up with a join.
MAX_COMMON_WORDS = 2**18

WORD_STATS_SCHEMA = "n_tokens long, n_known long, log_counts double, rare array<string>"


def lower_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class CommonWords:
    """Counts of the most frequent words and the ``END`` token."""

    words: pa.Array
    counts: np.ndarray
    ends: int

    def tally(self, words: TokenizedTexts) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's common-word totals and rare words as ``WORD_STATS_SCHEMA`` fields."""
        indices = pc.index_in(self.words, words.distinct).fill_null(-1).to_numpy()
        counts = np.zeros(len(words.distinct))
        counts[indices[indices >= 0]] = self.counts[indices >= 0]
        is_rare = (counts == 0)[words.codes]
        rare_lengths = row_sums(is_rare, words.offsets, np.int64)
        log_counts = row_sums(np.log10(counts + 1)[words.codes], words.offsets)
        return {
            "n_tokens": words.lengths + 1,
            "n_known": words.lengths - rare_lengths + (self.ends > 0),
            "log_counts": log_counts + math.log10(self.ends + 1),
            "rare": to_list_array(
                words.distinct.take(words.codes[is_rare]),
                lengths_to_offsets(rare_lengths),
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of each ``word`` and its count ``n``, plus corpus totals."""

    table: DataFrame
    tokens: int
    distinct: int
    common: CommonWords

    @classmethod
    def of(
        cls, texts: DataFrame, max_common_words: int = MAX_COMMON_WORDS
    ) -> WordCounts:
        """Count words in non-null texts, pre-aggregating each batch before the shuffle."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for words in map(lower_words, iter_chunks(batch[0], BATCH_BYTES)):
                    yield pa.record_batch(
                        {"word": words.distinct, "n": np.bincount(words.codes)}
                    )
                yield pa.record_batch(
                    {"word": pa.array([END], batch[0].type), "n": [len(batch)]}
                )

        partial_counts_df = map_partitions(count_words, texts, "word string, n long")
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        end_count = F.sum(F.when(F.col("word") == END, F.col("n")))
        n_tokens, vocab_size, n_end_tokens = counts_df.agg(
            F.sum("n"), F.count("*"), end_count
        ).first()
        top_words = _get_most_frequent_words(counts_df, max_common_words)
        common = CommonWords(
            top_words["word"].combine_chunks(),
            top_words["n"].to_numpy(),
            n_end_tokens or 0,
        )
        return cls(counts_df, n_tokens or 0, vocab_size, common)

    def complete(self, stats_df: DataFrame, stats_col: str) -> DataFrame:
        """Look up the rare words in the ``stats_col`` struct and add the unigram model's columns.

        Both sides of the join are materialized, so adaptive query execution can split skewed keys.
        """
        row_id_col = temp_column_name()
        rare_stats_col = temp_column_name()
        indexed_df = materialize(
            stats_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        rare_words_df = indexed_df.select(
            row_id_col, F.explode(F.col(stats_col)["rare"]).alias("word")
        )
        # Decimal addition is exact, so scores do not depend on row order.
        log_count = F.log10(F.col("n") + 1).cast("decimal(18, 15)")
        rare_stats = rare_words_df.join(self.table, "word").groupBy(row_id_col)
        rare_stats = rare_stats.agg(
            F.struct(F.count("*"), F.sum(log_count).cast("double")).alias(
                rare_stats_col
            )
        )

        def combine_totals(field: str, rare_field: str) -> Column:
            return F.col(stats_col)[field] + F.coalesce(
                F.col(rare_stats_col)[rare_field], F.lit(0)
            )

        n_tokens = F.col(stats_col)["n_tokens"]
        log_denominator = math.log10(self.tokens + self.distinct + 1)
        pruned_df = indexed_df.withColumn(
            stats_col, F.col(stats_col).dropFields("rare")
        )
        columns = {
            "n_tokens": n_tokens,
            "n_known": combine_totals("n_known", "col1"),
            "train_tokens": F.lit(self.tokens).cast("long"),
            "base_score": combine_totals("log_counts", "col2")
            - n_tokens * log_denominator,
        }
        return (
            pruned_df.join(rare_stats, row_id_col, "left")
            .withColumns(columns)
            .drop(row_id_col, rare_stats_col)
        )


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` top words of at most 64 bytes. A count threshold avoids a sort."""
    short_words_df = counts_df.where(F.octet_length("word") <= 64)
    frequency_bucket = F.floor(8 * F.log2("n"))
    min_bucket = math.inf
    for bucket, n_words in sorted(
        short_words_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (limit := limit - n_words) < 0:
            break
        min_bucket = bucket
    return short_words_df.where(frequency_bucket >= min_bucket).toArrow()
