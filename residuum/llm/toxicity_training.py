"""Train a toxicity lexicon and its calibration on labelled documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from residuum.functions.columns import column
from residuum.llm.arrays import from_list_array, splitmix64, to_list_array
from residuum.llm.batches import map_columns, map_texts
from residuum.llm.documents import sanitize_text
from residuum.llm.toxicity import (
    WORD_SEPARATOR_PATTERN,
    DEFAULT_CALIBRATION,
    Term,
    ToxicityModel,
    find_term_matches,
)
from residuum.llm.words import shingle_hashes
from residuum.sources.scratch import materialize

MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000

# Prior odds that a word is abusive, the assumed toxic fraction of documents containing an abusive
# word, and the minimum posterior odds for including a word in the lexicon.
_PRIOR_ODDS = 1 / 300
_TOXIC_SHARE_OF_USES = 0.9
_MIN_ODDS = 1 / 20

_MAX_TERM_LENGTH = 40
_NUM_MINHASHES = 3
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 200


def _sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` labelled ids by hash, keeping one text per id."""
    deduped_labels = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    matched_labels = deduped_labels.join(
        docs.select("id").distinct(), "id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("id")).limit(size)
    labelled_docs = docs.join(F.broadcast(sampled_labels), "id")
    return materialize(
        labelled_docs.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop texts sharing a MinHash and label with a lower id, to avoid inflating word counts."""

    def compute_minhashes(texts: pa.Array) -> pa.ListArray:
        hashes, offsets = shingle_hashes(texts, 5)
        minhashes = [
            np.minimum.reduceat(splitmix64(hashes + np.uint64(seed)), offsets[:-1])
            for seed in range(_NUM_MINHASHES)
        ]
        flat_hashes = np.column_stack(minhashes).ravel().view(np.int64)
        return to_list_array(flat_hashes, np.arange(len(texts) + 1) * _NUM_MINHASHES)

    minhash = F.explode_outer(
        map_texts(compute_minhashes, F.col("text"), "array<long>")
    )
    buckets = materialize(sample.select("id", "toxic", minhash.alias("family")))
    min_ids = buckets.groupBy("family", "toxic").agg(F.min("id").alias("first"))
    duplicates = buckets.join(F.broadcast(min_ids), ["family", "toxic"]).where(
        "id > first"
    )
    return sample.join(
        F.broadcast(duplicates.select("id").distinct()), "id", "left_anti"
    )


class _Lexicon:
    """The words most likely to be abusive, with their toxic and clean document frequencies."""

    def __init__(self, examples: DataFrame, max_terms: int, max_edits: int) -> None:
        length = F.length("text")
        toxic_chars, total_chars = examples.agg(
            F.sum(length * F.col("toxic")), F.sum(length)
        ).first()
        base_rate = min(((toxic_chars or 0) + 1) / ((total_chars or 0) + 2), 0.5)
        self.toxic_use = math.log(_TOXIC_SHARE_OF_USES / base_rate)
        self.clean_use = math.log((1 - _TOXIC_SHARE_OF_USES) / (1 - base_rate))

        word = F.explode(
            F.array_distinct(F.split(F.lower("text"), rf"{WORD_SEPARATOR_PATTERN}|\*"))
        )
        doc_freqs = examples.select("toxic", word.alias("word"))
        doc_freqs = doc_freqs.where(
            F.length("word").between(2, _MAX_TERM_LENGTH)
        ).groupBy("word")
        doc_freqs = doc_freqs.agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
        )
        # Include a word even if it only qualifies when one clean example is held out.
        optimistic_log_odds = self.log_odds(
            F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0))
        )
        candidates = doc_freqs.where(
            (F.col("toxic") > 1) & (optimistic_log_odds >= math.log(_MIN_ODDS))
        )
        rows = candidates.orderBy(optimistic_log_odds.desc(), "word").take(max_terms)

        self.words = tuple(row.word for row in rows)
        self.max_edits = max_edits
        self.exact = np.array([row[1:] for row in rows]).reshape(-1, 2)
        self.near = np.zeros_like(self.exact)
        term = F.explode_outer(
            map_texts(self._misspelled_terms, F.col("text"), "array<int>")
        )
        fuzzy_matches = (
            examples.select(term.alias("term"), "toxic").dropna().groupBy("term")
        )
        for term_id, *counts in fuzzy_matches.agg(
            F.sum("toxic"), F.sum(1 - F.col("toxic"))
        ).collect():
            self.near[term_id] = counts

    def _misspelled_terms(self, texts: pa.Array) -> pa.ListArray:
        matches = find_term_matches(texts, self.words, self.max_edits)
        pairs = np.unique(
            np.column_stack([matches.text, matches.term])[matches.misspelled], axis=0
        )
        offsets = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
        return to_list_array(pairs[:, 1].astype(np.int32), offsets)

    def log_odds(self, toxic_count, clean_count):
        """Return the log odds that a word is abusive, given its counts as arrays or columns."""
        return (
            math.log(_PRIOR_ODDS)
            + self.toxic_use * toxic_count
            + self.clean_use * clean_count
        )

    def weights(
        self, exact_counts: np.ndarray, fuzzy_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights for exact and fuzzy matches.

        Fuzzy matches are discounted, to almost zero if they are common words in clean texts.
        """
        weight = np.exp(-np.logaddexp(0, -self.log_odds(*exact_counts.T)))
        toxic_count, clean_count = fuzzy_counts.T
        return (
            weight,
            0.9 * weight * ((toxic_count + 1) / (toxic_count + clean_count + 1)) ** 3,
        )

    def held_out_features(self, texts: pa.Array, labels: pa.Array) -> pa.ListArray:
        """Compute leave-one-out features, excluding each example from the term counts."""
        matches = find_term_matches(texts, self.words, self.max_edits)
        one_hot_labels = np.eye(2, dtype=int)[1 - labels.to_numpy()[matches.text]]
        is_misspelled = matches.misspelled[:, None]
        exact_counts = np.maximum(
            self.exact[matches.term] - one_hot_labels * ~is_misspelled, 0
        )
        weight, fuzzy_weight = self.weights(
            exact_counts, self.near[matches.term] - one_hot_labels * is_misspelled
        )
        features = matches.features(np.where(matches.misspelled, fuzzy_weight, weight))
        return to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )


def calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps, regularized towards the default weights."""
    prior = np.array(DEFAULT_CALIBRATION)
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (predicted - labels) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights -= step / max(1.0, np.abs(features @ step).max(initial=0))
        if np.abs(step).max() < 1e-8:
            return tuple(weights.round(6).tolist())
    raise RuntimeError("The toxicity calibration did not converge")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_edits: int = 1,
) -> ToxicityModel:
    """Train a toxicity model on the full texts of up to ``max_examples`` labelled ids.

    ``max_examples`` and ``max_terms`` bound all broadcast and collected data. Labels with a null id
    or value, or no matching document, are ignored; an id with conflicting labels is treated as
    toxic. Null text is treated as empty. If an id has several texts, the last in sort order is
    used. Without toxic examples, the lexicon is empty and every text scores 0.
    """
    sample = _sample(
        docs.select(column(id_column).alias("id"), sanitize_text(text).alias("text")),
        labels.select(
            column(id_column).alias("id"),
            column(label).cast("boolean").cast("int").alias("toxic"),
        ),
        max_examples,
    )
    examples = _drop_near_duplicates(sample)
    lexicon = _Lexicon(examples, max_terms, max_edits)

    features = map_columns(
        lexicon.held_out_features, ["text", "toxic"], "array<double>"
    )
    table = examples.select("toxic", features.alias("features")).toArrow()
    values, _ = from_list_array(table["features"].combine_chunks())
    calibration = calibrate(
        values.reshape(-1, len(DEFAULT_CALIBRATION)), table["toxic"].to_numpy()
    )
    weights = (array.tolist() for array in lexicon.weights(lexicon.exact, lexicon.near))
    return ToxicityModel(
        tuple(map(Term, lexicon.words, *weights)), calibration, max_edits
    )
