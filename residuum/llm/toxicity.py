"""Score texts for toxicity using weighted lexicon terms, their misspellings, and their context."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from residuum.llm.arrays import lengths_to_offsets, runs
from residuum.llm.batches import map_texts, get_or_build_cached
from residuum.llm.documents import sanitize_text
from residuum.llm.fuzzy_lexicon import FuzzyLexicon
from residuum.llm.words import TokenizedTexts, split_words

THRESHOLD = 0.7

# Word delimiters. Symbols used as letter substitutes (@, $, *) are treated as part of a word.
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}@$*]+"

# Context cues in the tokens around a term, in English, German, French and Spanish.
OPENING_QUOTE_PATTERN = r"""^[(\[]?["'“„«»‘‚‹]"""
CLOSING_QUOTE_PATTERN = r"""["'”“»«’‘›][.,;:!?)\]]*$"""
REPORTED_SPEECH_WORDS = (
    "said says wrote called quote quoted quoting word term slur "
    "sagte schrieb nannte zitat wort dit écrit cite mot dijo escribió llamó palabra"
)
SECOND_PERSON_WORDS = (
    "you you're your yourself du dich dir dein deine tu toi vous t'es tú eres usted"
)

# Number of context tokens on each side of a term, and the weight multiplier for each cue.
CONTEXT_WINDOW = 6
QUOTED_FACTOR = 0.3
REPORTED_FACTOR = 0.5
ADDRESSED_FACTOR = 1.5

# A text scores at least as high as its most toxic passage of this many tokens would on its own.
PASSAGE_TOKENS = 500

# Default weights before training on labels: one high-confidence term is enough to flag a sentence
# as toxic, and two or three are enough to flag a page.
DEFAULT_CALIBRATION = (-2.5, 6.0, -1.5)


class Term(NamedTuple):
    """A lowercase lexicon word, with weights from 0 to 1 for exact and misspelled matches."""

    word: str
    weight: float = 1.0
    misspelled_weight: float = 0.9


class TermMatches(NamedTuple):
    """Parallel arrays with one entry per match, plus each text's token count in ``tokens``."""

    text: np.ndarray
    place: np.ndarray
    term: np.ndarray
    misspelled: np.ndarray
    context: np.ndarray
    tokens: np.ndarray

    def features(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's intercept, log evidence and log length, given the match weights."""
        evidence = np.bincount(self.text, weights * self.context, len(self.tokens))
        return _build_features(evidence, self.tokens)

    def passage_features(self, weights: np.ndarray) -> np.ndarray:
        """Return the :meth:`features` of the passage with the most evidence in each text."""
        padded_positions = self.place + PASSAGE_TOKENS * self.text
        ends = np.searchsorted(padded_positions, padded_positions + PASSAGE_TOKENS)
        bounds = np.column_stack([np.arange(len(padded_positions)), ends]).ravel()
        window_sums = np.add.reduceat(np.append(weights * self.context, 0), bounds)[::2]
        evidence = np.zeros(len(self.tokens))
        np.maximum.at(evidence, self.text, window_sums)
        return _build_features(evidence, np.minimum(self.tokens, PASSAGE_TOKENS))


def _build_features(evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(lengths)), np.log1p(evidence), np.log1p(lengths / 100)]
    )


def _context_factors(
    tokens: TokenizedTexts, positions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a weight multiplier per match, based on context cues for abuse or quotation."""
    windows = positions[:, None] + np.arange(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1)
    windows = np.clip(
        windows, tokens.offsets[rows, None], tokens.offsets[rows + 1, None] - 1
    )
    codes, inverse_indices = np.unique(tokens.codes[windows], return_inverse=True)
    context_tokens = tokens.distinct.take(codes)

    def match_pattern(pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(context_tokens, pattern).to_numpy(
            zero_copy_only=False
        )
        return is_match[inverse_indices.reshape(windows.shape)]

    def match_words(words: str) -> np.ndarray:
        return match_pattern(rf"^\P{{L}}*({'|'.join(words.split())})\P{{L}}*$")

    opens_quote = match_pattern(OPENING_QUOTE_PATTERN)
    closes_quote = match_pattern(CLOSING_QUOTE_PATTERN)
    ordinals = np.arange(1, CONTEXT_WINDOW + 2)
    last_open_pos = (opens_quote[:, : CONTEXT_WINDOW + 1] * ordinals).max(1)
    last_close_pos = (
        match_pattern(f".{CLOSING_QUOTE_PATTERN}")[:, :CONTEXT_WINDOW] * ordinals[:-1]
    ).max(1)
    is_quoted = (last_open_pos > last_close_pos) & closes_quote[:, CONTEXT_WINDOW:].any(
        1
    )
    is_reported = match_words(REPORTED_SPEECH_WORDS)[:, :CONTEXT_WINDOW].any(1)
    is_addressed = match_words(SECOND_PERSON_WORDS).any(1) & ~is_quoted
    return (
        QUOTED_FACTOR**is_quoted
        * REPORTED_FACTOR**is_reported
        * ADDRESSED_FACTOR**is_addressed
    )


def find_term_matches(
    texts: pa.Array, words: tuple[str, ...], max_edits: int
) -> TermMatches:
    """Find all exact and fuzzy matches of ``words`` in the texts, up to ``max_edits`` edits."""
    tokens = split_words(pc.utf8_lower(texts))
    parts = pc.split_pattern_regex(tokens.distinct, WORD_SEPARATOR_PATTERN)
    lexicon = get_or_build_cached(FuzzyLexicon, words, max_edits)
    terms, distances = lexicon.match(pc.utf8_trim(parts.flatten(), "*"))
    matched = np.flatnonzero(terms >= 0)
    counts = np.bincount(
        parts.value_parent_indices().to_numpy()[matched], minlength=len(parts)
    )

    positions = np.flatnonzero((counts > 0)[tokens.codes])
    codes = tokens.codes[positions]
    part_indices = matched[runs(lengths_to_offsets(counts)[codes], counts[codes])]
    positions = np.repeat(positions, counts[codes])
    rows = np.searchsorted(tokens.offsets, positions, side="right") - 1
    context = _context_factors(tokens, positions, rows)
    return TermMatches(
        rows,
        positions,
        terms[part_indices],
        distances[part_indices] > 0,
        context,
        tokens.lengths,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for :meth:`TermMatches.features`.

    Build one from your own list of terms, or train it with ``toxicity_training.fit_toxicity``.
    """

    terms: tuple[Term, ...]
    calibration: tuple[float, ...] = DEFAULT_CALIBRATION
    max_edits: int = 1

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 if there is no evidence."""
        matches = find_term_matches(
            texts, tuple(term.word for term in self.terms), self.max_edits
        )
        term_weights = np.array([term[1:] for term in self.terms]).reshape(-1, 2)
        weights = term_weights[matches.term, matches.misspelled.astype(int)]
        doc_features = matches.features(weights)
        passage_features = matches.passage_features(weights)
        logits = (
            (np.stack([doc_features, passage_features]) * self.calibration)
            .sum(2)
            .max(0)
        )
        return pa.array(
            np.where(doc_features[:, 1] > 0, np.exp(-np.logaddexp(0, -logits)), 0.0)
        )

    def prediction(self, text: str = "text") -> Column:
        """Return :meth:`score` as a column, broadcasting the model once to each executor."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: broadcast_model.value.score(texts),
            sanitize_text(text),
            "double",
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each row is scored independently using only its full text, so duplicate rows are preserved and
    get the same score. Null or empty text scores 0, and empty input yields no rows.
    """
    score = model.prediction(text)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def remove_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.where(model.prediction(text) < threshold)
