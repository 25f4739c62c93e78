"""Tokenize Arrow batches with the ``tokenizers`` library.

A small number of distinct words make up most of a corpus. Texts are therefore split at boundaries
that no token can span, each distinct segment is encoded once, and the token ids are concatenated.
The result is identical to encoding the full texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from residuum.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    runs,
    to_binary_array,
    to_list_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Approximate per-worker memory limit for caching the token ids of the most frequent segments.
CACHE_BYTES = 24 * 2**20

_SEGMENTS_PER_CALL = 256


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Resolve a file in ``directory`` (default ``$TOKENIZER_DIR``). It must exist on all executors."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def mark_segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each text and whitespace run, and the end of the data.

    A run is not marked if the preceding character might be non-ASCII whitespace.
    """
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    starts[2:-1] &= data[:-2] != 0xC2
    starts[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    starts[offsets] = True
    return starts


def gather_and_concat(
    lists: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the entries of ``lists`` selected by each row of ``indices``."""
    values, starts = from_list_array(lists)
    lengths = np.diff(starts)[indices]
    return to_list_array(
        values[runs(starts[indices], lengths)], lengths_to_offsets(lengths)[offsets]
    )


class SegmentCache:
    """Cache of ``tokenize`` results that evicts the least frequently used segments."""

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.ListArray],
        memory_bytes: int = CACHE_BYTES,
    ) -> None:
        self._tokenize = tokenize
        self._memory_bytes = memory_bytes
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0)

    def look_up(self, segments: pa.Array) -> pa.ListArray:
        """Return each segment's token ids, tokenizing cache misses. Segments must be distinct."""
        segments = segments.cast(pa.string())
        input_indices = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        self._segments = pa.concat_arrays([self._segments, misses])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(misses)])
        self._uses = np.concatenate([0.98 * self._uses, np.zeros(len(misses))])
        self._uses[cache_indices] += 1
        token_ids = self._ids.take(cache_indices)

        while self._segments.nbytes + self._ids.nbytes > self._memory_bytes and len(
            self._uses
        ):
            top_indices = np.sort(np.argsort(-self._uses)[: len(self._uses) * 2 // 3])
            self._segments, self._ids = self._segments.take(
                top_indices
            ), self._ids.take(top_indices)
            self._uses = self._uses[top_indices]
        return token_ids


class BatchEncoder:
    """Batch encoder for tokenizers whose tokens never cross from non-whitespace into whitespace."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = tokenizer
        self._memory = SegmentCache(self._tokenize, memory_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text, without adding special tokens."""
        data, offsets = from_binary_array(texts)
        starts = np.flatnonzero(self._cuts(data, offsets))
        segments = to_binary_array(data, starts).dictionary_encode()
        ids = self._memory.look_up(segments.dictionary)
        return gather_and_concat(
            ids, segments.indices.to_numpy(), np.searchsorted(starts, offsets)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return mark_segment_starts(data, offsets)

    def _tokenize(self, segments: pa.Array) -> pa.ListArray:
        strings = segments.to_numpy(zero_copy_only=False).tolist()
        ids = []
        lengths = np.zeros(len(strings), np.int64)
        for start in range(0, len(strings), _SEGMENTS_PER_CALL):
            batch = strings[start : start + _SEGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            word_ids = np.array(encoding.word_ids, np.int64)
            lengths[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(lengths)
        )
