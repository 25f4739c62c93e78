"""Jobs that run each operator with production settings on a full table in a corpus directory."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.llm import byte_bpe
from residuum.llm.arrays import from_list_array
from residuum.llm.batches import map_columns
from residuum.llm.documents import in_fold
from residuum.llm.language_id import fit_language_classifier, identify_language
from residuum.llm.language_model import fit_language_model, score_texts
from residuum.llm.line_dedup import remove_repeated_lines
from residuum.llm.near_dedup import label_near_duplicates
from residuum.llm.neighbours import build_graph, search
from residuum.llm.packing import tokenize_and_split, pack
from residuum.llm.subwords import vocabulary_path
from residuum.llm.tables import read_documents, read_table
from residuum.llm.toxicity import score_toxicity
from residuum.llm.toxicity_training import fit_toxicity
from residuum.llm.url_rules import RULE_SCHEMA, apply_url_rules
from residuum.sources.scratch import literal_table

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is ``held_out`` from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_language(
        docs, fit_language_classifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and matching rule. Unmatched pages are allowed."""
    rules = literal_table(spark, URL_RULES, RULE_SCHEMA)
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _ids_sha256(id_lists: pa.Array) -> pa.Array:
    ids, offsets = from_list_array(id_lists)
    packed = ids.astype("<u4")
    return pa.array(
        [hashlib.sha256(packed[a:b]).hexdigest() for a, b in pairwise(offsets)]
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums to verify both steps."""
    ranks_path = vocabulary_path(BYTE_RANKS, tokenizer_dir)
    round_trip = byte_bpe.decode(
        byte_bpe.encode(read_documents(spark, data_dir), ranks_path), ranks_path
    )
    return round_trip.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        map_columns(_ids_sha256, ["ids"], "string").alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_and_split(docs, vocabulary_path(PACKING_TOKENIZER, tokenizer_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(pieces.select("doc_id", "piece", "start", "length", checksum))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_packing_manifest` on all documents, using 2048-token sequences."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are ``held_out`` for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "lines_removed")


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood. A seventh is ``held_out`` from training for evaluation."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(7, 2)
    model = fit_language_model(
        docs.where(~held_out), vocabulary_path(BYTE_RANKS, tokenizer_dir)
    )
    return score_texts(docs.withColumn("held_out", held_out), model)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    labelled = label_near_duplicates(read_documents(spark, data_dir))
    is_duplicate = F.col("class_id") != F.col("doc_id")
    return labelled.select("doc_id", "class_id", is_duplicate.alias("is_duplicate"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_graph(embeddings), embeddings.where(F.col("vec_id") % 100 == 0), k=10
    )
