"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns, including extra ones, and every stage accepts an empty
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.llm.documents import temp_column_name
from residuum.llm.jobs import build_packing_manifest
from residuum.llm.language_id import fit_language_classifier, filter_by_language_score
from residuum.llm.line_dedup import remove_repeated_lines
from residuum.llm.near_dedup import remove_near_duplicates
from residuum.llm.tables import read_documents, read_table
from residuum.llm.toxicity import remove_toxic
from residuum.llm.toxicity_training import fit_toxicity
from residuum.sources.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised, such as null and empty texts.

    The classifier is trained on rows with a ``lang`` label and applied to all rows, labelled or
    not. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_classifier(docs))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents.

    Only the text is scored, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return remove_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document and update ``n_chars`` on the affected rows.

    No rows are dropped, even if their text becomes empty; the next stage deduplicates those.
    """
    removed_col = temp_column_name()
    deduped_df = remove_repeated_lines(docs, report=removed_col)
    n_chars = F.when(F.col(removed_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).drop(removed_col)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the smallest id."""
    return remove_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row into 2048-token sequences. Null text is treated as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
