"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.functions.columns import column
from residuum.llm.arrays import code_points, row_sums, to_struct
from residuum.llm.batches import iter_chunks, map_partitions, map_texts
from residuum.llm.documents import sanitize_text

UNDETERMINED = "und"

# Together with the bucket count, this bounds the size of the collected and broadcast matrix.
MAX_LANGUAGES = 256

_CHUNK_BYTES = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        """The number of features, also used as the sentinel bucket id for a missing n-gram."""
        return 1 << self.bits

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's sparse count matrix as bucket ids and per-text offsets.

        Row ``n - 1`` holds the n-gram starting at each character. Each text is padded with a space
        on both sides.
        """
        space = pa.scalar(" ", texts.type)
        separator = pa.scalar("", texts.type)
        padded = pc.binary_join_element_wise(
            space, pc.utf8_lower(texts), space, separator
        )
        characters, offsets = code_points(padded)
        bucket_ids = np.empty((self.longest, len(characters)), np.intp)
        hashes = np.ones(len(characters), np.uint32)
        for shift, row in enumerate(bucket_ids):
            hashes[: len(characters[shift:])] += characters[shift:]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            row[:] = (hashes * _HASH_MULTIPLIER) >> np.uint32(32 - self.bits)
            for from_end in range(1, shift + 1):
                row[np.maximum(offsets[1:] - from_end, offsets[:-1])] = self.buckets
        return bucket_ids, offsets


@dataclass(frozen=True)
class LanguageClassifier:
    """Per-language log priors and bucket log probabilities, with a trailing 0 for the sentinel."""

    hashing: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        label_ids = np.full(len(texts), len(self.languages))
        posterior = np.zeros(len(texts))
        if self.languages:
            bucket_ids, offsets = self.hashing.features(texts)
            log_likelihoods = [
                row_sums(row.take(bucket_ids).sum(0), offsets)
                for row in self.log_probabilities
            ]
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_joint = (np.column_stack(log_likelihoods) + self.log_priors)[has_letter]
            label_ids[has_letter] = log_joint.argmax(1)
            posterior[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(1, keepdims=True)
            ).sum(1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct(lang_pred=labels.take(label_ids), score=posterior)

    def prediction(self, text_column: str = "text") -> Column:
        """Return :meth:`classify` as a struct column, broadcasting the model once per executor."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: broadcast_model.value.classify(texts),
            sanitize_text(text_column),
            "lang_pred string, score double",
            _CHUNK_BYTES,
        )


def fit_language_classifier(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    hashing: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageClassifier:
    """Fit a classifier on all rows with a non-null text and label, including duplicates.

    N-gram counts are pre-aggregated per partition, so a dominant language does not cause skew.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    examples = docs.where(
        column(text_column).isNotNull() & column(label_column).isNotNull()
    ).select(
        column(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    )
    doc_counts = dict(examples.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(doc_counts))
    shape = (len(languages), hashing.buckets + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                row = counts[languages.index(language.as_py())]
                for chunk in iter_chunks(texts, _CHUNK_BYTES):
                    row += np.bincount(
                        hashing.features(chunk)[0].ravel(), minlength=len(row)
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = map_partitions(count_ngrams, examples, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    smoothed = np.full(shape, smoothing)
    smoothed.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    log_probabilities = np.log(smoothed / smoothed[:, :-1].sum(1, keepdims=True))
    log_probabilities[:, -1] = 0
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageClassifier(
        hashing, languages, log_priors, log_probabilities.astype(np.float32)
    )


def identify_language(
    docs: DataFrame, model: LanguageClassifier, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior probability ``score``.

    Each row is classified independently, using only its full text. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. Ties go to the
    language that sorts first. Empty input yields empty output.
    """
    prediction = model.prediction(text_column)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageClassifier,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unmodified, whose identified language scores at least ``min_score``.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.where(sanitize_text(text_column).rlike(r"\p{L}"))
    prediction = model.prediction(text_column)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
