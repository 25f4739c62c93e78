"""Score texts with a causal self-attention language model trained on the corpus itself.

Texts are lowercased (ASCII only), split into words, and encoded as byte-level BPE token IDs. A
softmax over the full vocabulary would cost far more than the network itself, so a class-based
softmax is used (Goodman, 2001): the network predicts the class of the next token, and corpus counts
give the token's probability within that class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from residuum.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    to_list_array,
    to_struct,
)
from residuum.llm.attention import (
    Adam,
    AttentionConfig,
    AttentionNetwork,
    ContextWindows,
    build_context_windows,
)
from residuum.llm.batches import BATCH_BYTES, iter_chunks, map_partitions, map_texts
from residuum.llm.byte_bpe import read_ranks
from residuum.llm.documents import temp_column_name, sanitize_text
from residuum.llm.subwords import SegmentCache, gather_and_concat
from residuum.llm.word_counts import (
    MAX_COMMON_WORDS,
    END,
    WORD_STATS_SCHEMA,
    WordCounts,
    lower_words,
)
from residuum.llm.words import TokenizedTexts

# (relative share of the texts, learning rate) for each round. Early rounds are short because
# weight averaging only works while the tasks' embedding spaces stay aligned.
TRAINING_SCHEDULE = ((1, 0.03), (3, 0.02), (12, 0.01))

_WINDOWS_PER_STEP = 128


class SubwordEncoder:
    """Encodes each word, with a leading space, as token IDs from a BPE rank file."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding(
            "words", pat_str=" ?[^ ]{1,64}", mergeable_ranks=ranks, special_tokens={}
        )
        self.boundary = max(ranks.values()) + 1
        self._sizes, self.opens_word = np.zeros(self.boundary, int), np.zeros(
            self.boundary, bool
        )
        for token, token_id in ranks.items():
            self._sizes[token_id], self.opens_word[token_id] = len(
                token
            ), token.startswith(b" ")
        self.recall = SegmentCache(self.spell).look_up

    def spell(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token IDs."""
        line = " ".join(["", *words.to_numpy(zero_copy_only=False)])
        ids = self._encoding.encode_to_numpy(line, disallowed_special=()).astype(
            np.int32
        )
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), word_starts)
        )


@lru_cache(maxsize=1)
def load_speller(ranks_path: str) -> SubwordEncoder:
    """Load the subword encoder for a rank file, cached per process."""
    return SubwordEncoder(read_ranks(ranks_path))


@dataclass(frozen=True)
class SubwordModel:
    """Network weights plus each token's input symbol, class and within-class log probability."""

    ranks_path: str
    shape: AttentionConfig
    symbols: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, ranks_path: str, counts: np.ndarray, config: AttentionConfig, seed: int
    ) -> SubwordModel:
        """Initialise an untrained model from token counts.

        Frequent tokens get their own embedding, and classes cover equal shares of the corpus.
        Word-initial tokens, continuation tokens and the boundary token never share a class.
        """
        smoothed = counts + 0.1
        token_types = np.append(load_speller(ranks_path).opens_word, 2)
        order = np.lexsort((-smoothed, token_types))
        cumulative_probs = (
            np.cumsum(smoothed[order]) - smoothed[order]
        ) / smoothed.sum()
        bins = (cumulative_probs * (config.outputs - 2)).astype(int) + token_types[
            order
        ]
        classes = np.empty(len(counts), np.intp)
        classes[order] = np.unique(bins, return_inverse=True)[1]
        totals = np.bincount(classes, smoothed)

        symbols = classes.copy()
        frequent_ids = np.argsort(-counts, kind="stable")[: config.inputs - len(totals)]
        symbols[frequent_ids] = len(totals) + np.arange(len(frequent_ids))
        config = replace(config, outputs=len(totals))
        weights = config.initial_weights(totals / totals.sum(), seed)
        return cls(
            ranks_path,
            config,
            symbols,
            classes,
            np.log(smoothed / totals[classes]),
            weights,
        )

    def windows(self, words: TokenizedTexts) -> ContextWindows:
        """Build overlapping context windows over each text's token IDs."""
        encoder = load_speller(self.ranks_path)
        ids = gather_and_concat(
            encoder.recall(words.distinct), words.codes, words.offsets
        )
        return build_context_windows(
            *from_list_array(ids), encoder.boundary, self.shape
        )

    def _examples(
        self, windows: ContextWindows, indices: slice | np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return self.symbols.take(windows.read[indices]), self.classes.take(
            windows.predicted[indices]
        )

    def score(self, words: TokenizedTexts) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        network = AttentionNetwork(self.shape, self.weights)
        windows = self.windows(words)
        window_scores = np.zeros(len(windows.row))
        for start in range(0, len(window_scores), _WINDOWS_PER_STEP):
            indices = slice(start, start + _WINDOWS_PER_STEP)
            class_logp = network.log_probabilities(*self._examples(windows, indices))
            in_class_logp = self.log_shares.take(windows.predicted[indices])
            window_scores[indices] = np.einsum(
                "ws,ws->w", class_logp + in_class_logp, windows.counted[indices]
            )
        return np.bincount(windows.row, window_scores) / math.log(10)

    def learn(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train a model replica on one partition and yield its weights and token count."""
        weights, tokens_seen = self.weights.copy(), 0
        network = AttentionNetwork(self.shape, weights)
        optimiser = None
        rng = np.random.default_rng(0)
        for batch in batches:
            optimiser = optimiser or Adam(weights, batch["rate"][0].as_py())
            for texts in iter_chunks(batch["text"], BATCH_BYTES):
                windows = self.windows(lower_words(texts))
                order = rng.permutation(len(windows.row))
                for start in range(0, len(order), _WINDOWS_PER_STEP):
                    indices = order[start : start + _WINDOWS_PER_STEP]
                    examples = self._examples(windows, indices)
                    optimiser.step(
                        network.gradient(*examples, windows.counted[indices])
                    )
                tokens_seen += windows.counted.sum()
        if tokens_seen:
            index = np.arange(len(weights))
            token_counts = np.full(len(weights), tokens_seen)
            yield pa.record_batch(
                {"index": index, "weight": weights, "seen": token_counts}
            )


@dataclass(frozen=True)
class LanguageModel:
    """An attention model and a word-count baseline fitted on the same texts."""

    subwords: SubwordModel
    words: WordCounts


def _count_token_ids(word_counts: WordCounts, ranks_path: str) -> np.ndarray:
    """Count each token ID's occurrences in the corpus, encoding each distinct word only once."""
    vocab_size = load_speller(ranks_path).boundary + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for batch in batches:
            ids, offsets = from_list_array(
                load_speller(ranks_path).spell(batch["word"])
            )
            counts += np.bincount(
                ids, np.repeat(batch["n"].to_numpy(), np.diff(offsets)), vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_partitions(
        count_partition,
        word_counts.table.where(F.col("word") != END),
        "id long, n double",
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size)
    counts[totals["id"].to_numpy()], counts[-1] = (
        totals["n"].to_numpy(),
        word_counts.common.ends,
    )
    return counts


def fit_language_model(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    config: AttentionConfig = AttentionConfig(),
    schedule: Sequence[tuple[int, float]] = TRAINING_SCHEDULE,
    common_words: int = MAX_COMMON_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train the attention model for one epoch, without truncating texts.

    Null texts are treated as empty, and duplicate texts are counted each time they occur.

    Texts are assigned to the rounds of ``schedule`` by hash. In each round, every task trains its
    own replica, and Spark averages the replicas weighted by token count. The result therefore
    depends slightly on the partitioning. With an empty corpus, all tokens stay about equally likely.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    word_counts = WordCounts.of(texts, common_words)
    model = SubwordModel.untrained(
        ranks_path, _count_token_ids(word_counts, ranks_path), config, seed
    )

    bucket = F.pmod(F.xxhash64("text"), F.lit(sum(share for share, _ in schedule)))
    offset = 0
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum(
        "seen"
    )
    for share, learning_rate in schedule:
        round_texts = texts.where(
            bucket.between(offset, offset + share - 1)
        ).withColumn("rate", F.lit(learning_rate))
        replicas = map_partitions(
            model.learn, round_texts, "index long, weight float, seen long"
        )
        averaged = (
            replicas.groupBy("index")
            .agg(weighted_mean.alias("weight"))
            .toArrow()
            .sort_by("index")
        )
        if averaged.num_rows:
            model = replace(
                model, weights=averaged["weight"].to_numpy().astype(np.float32)
            )
        offset += share
    return LanguageModel(model, word_counts)


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Score each text in full and replace the text column with the following columns.

    ``score``         log10 probability under the attention model, including the end-of-text token
    ``base_score``    log10 probability under a word unigram model with add-one smoothing
    ``n_tokens``      number of words, plus one for the end-of-text token
    ``n_known``       number of those tokens seen in training
    ``train_tokens``  total number of words and end-of-text tokens in the training corpus

    Existing columns with these names are overwritten. A null text is treated as empty and has only
    the end-of-text token. All rows are returned, including duplicates. Empty input gives an empty
    result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.subwords, model.words.common)
    )

    def score_batch(texts: pa.Array) -> pa.StructArray:
        subword_model, common_words = broadcast_model.value
        words = lower_words(texts)
        return to_struct(score=subword_model.score(words), **common_words.tally(words))

    stats_column = temp_column_name()
    stats = map_texts(
        score_batch, sanitize_text(text), f"score double, {WORD_STATS_SCHEMA}"
    )
    scored = model.words.complete(
        docs.withColumn(stats_column, stats).drop(text), stats_column
    )
    return scored.withColumn("score", F.col(stats_column)["score"]).drop(stats_column)
