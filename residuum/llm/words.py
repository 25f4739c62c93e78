"""Batch tokenization with dictionary encoding, so each distinct word is processed only once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from residuum.llm.arrays import lengths_to_offsets, runs, splitmix64


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all lowercased word shingles, and each text's offset into them.

    A text with fewer than ``shingle_size`` words, including an empty text, yields one shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that shingles never cross text boundaries.
    starts = lengths_to_offsets(words.lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[runs(starts[:-1], words.lengths)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(words.lengths - shingle_size + 1, 1)
    return splitmix64(
        rolling_hashes[runs(starts[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
