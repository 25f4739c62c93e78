"""Tests for the pipeline stages from raw documents to packed sequences. Toxic examples are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from residuum.sources.scratch import literal_table, materialize
from tests.llm.corpus import generate_text

CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "toxic",
    "lines_removed",
    "class_id",
    "document",
    "ids",
    "length",
)


def _write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None if doc_id == 3 else "en", None, len(text or ""))
        for doc_id, text in texts
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = literal_table(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 200)) for n in range(40)]
    clean += [(40, generate_text(40, 20_000)), (None, generate_text(41, 50))]
    toxic_template = "{} dimwit {} numbskull dimwit"
    toxic = [
        (n, toxic_template.format(generate_text(n, 30), generate_text(n + 50, 30)))
        for n in range(100, 110)
    ]
    unknown_language = [(200, None), (201, ""), (202, "1 2 3")]
    overlapping = [(300, f"{generate_text(300, 40)}\n{clean[0][1]}")]
    duplicates = [
        (400, clean[1][1] + " more"),
        clean[2],
        (401, clean[5][1]),
        (402, clean[5][1]),
    ]
    labels = [(n, 0) for n in range(30)] + [(n, 1) for n in range(100, 107)]
    docs = _write_corpus(
        spark,
        tmp_path,
        clean + toxic + unknown_language + overlapping + duplicates,
        labels,
    )

    line_deduped = [(300, generate_text(300, 40)), (401, "")]
    expected = {
        "language_id": clean + toxic + overlapping + duplicates,
        "toxicity": clean + overlapping + duplicates,
        "line_dedup": [*clean, *line_deduped, *duplicates[:2], (402, "")],
        "near_dedup": clean + line_deduped,
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes
        assert sorted((row[:2] for row in rows), key=str) == sorted(
            expected[name], key=str
        )
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"extra"} for row in rows
        )
    pieces = packing_stage(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in pieces} == {
        doc_id for doc_id, _ in expected["near_dedup"]
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    _write_corpus(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == []
    assert (
        result.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
