"""Byte-level BPE: texts to token ids with their offsets, and ids back to bytes and texts."""

from __future__ import annotations

import base64
import codecs
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from residuum.functions.columns import column
from residuum.llm.arrays import (
    from_binary_array,
    from_list_array,
    row_sums,
    to_binary_array,
    to_list_array,
    to_struct,
)
from residuum.llm.batches import map_columns, map_texts
from residuum.llm.documents import sanitize_text
from residuum.llm.subwords import BatchEncoder

# The split pattern that the rank files were made with. Each match is encoded on its own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_byte_to_character() -> dict[int, int]:
    """A visible character for every byte: itself if it is one, otherwise the next from U+0100."""
    hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + n for n, byte in enumerate(hidden)
    }


BYTE_TO_CHARACTER = _build_byte_to_character()
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}
_CHARACTERS = np.array([BYTE_TO_CHARACTER[byte] for byte in range(256)], "<u2")


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in Base64, and its id, which is also its merge priority."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges two adjacent tokens by the rank of the token that they form."""
    vocabulary = {
        token.decode("latin-1").translate(BYTE_TO_CHARACTER): ranks[token]
        for token in sorted(ranks, key=ranks.get)
    }
    merges = [
        (token[:cut], token[cut:])
        for token in vocabulary
        for cut in range(1, len(token))
        if token[:cut] in vocabulary and token[cut:] in vocabulary
    ]
    tokenizer = Tokenizer(
        models.BPE(vocabulary, merges, cache_capacity=0, ignore_merges=True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class _WordEncoder(BatchEncoder):
    """Hands plain words straight to the BPE model, as ``SPLIT_PATTERN`` leaves them whole.

    The tokenizer's own splitting and tracking of offsets cost more than the merges do.
    """

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Also cut between a letter and punctuation, so that a word is the same before any mark."""
        starts = super()._cuts(data, offsets)
        letter = (data | 32) - np.uint8(ord("a")) < 26
        starts[1:-1] |= letter[:-1] & ~letter[1:] & (data[1:] < 128)
        return starts

    def _tokenize(self, segments: pa.Array) -> pa.ListArray:
        plain = pc.match_substring_regex(segments, r"\A ?\p{L}+\z").to_numpy(
            zero_copy_only=False
        )
        parts = [
            super()._tokenize(segments.filter(~plain)),
            self._merge(segments.filter(plain)),
        ]
        return pa.concat_arrays(parts).take(
            plain.argsort(kind="stable").argsort(kind="stable")
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = from_binary_array(words)
        spelled = (
            np.insert(_CHARACTERS[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        ends = [0]
        for word in spelled.split():
            ids += [token.id for token in tokenize(word)]
            ends.append(len(ids))
        return to_list_array(pa.array(ids, pa.int32()), ends)


class ByteCodec:
    """Both directions for one vocabulary, on Arrow arrays."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.encode = _WordEncoder(tokenizer).encode
        names = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self._tokens = pa.array(
            [
                name and name.translate(CHARACTER_TO_BYTE).encode("latin-1")
                for name in names
            ],
            pa.binary(),
        )
        # The number of characters that begin in each token, and the number that it touches.
        data, starts = from_binary_array(self._spell(np.arange(len(self._tokens))))
        begins = data & 0xC0 != 0x80
        self._begun = row_sums(begins, starts, np.int32)
        self._touched = self._begun + ~begins[starts[:-1]]

    def _spell(self, ids: np.ndarray) -> pa.Array:
        known = (ids >= 0) & (ids < len(self._tokens))
        tokens = self._tokens.take(
            pa.array(np.where(known, ids, 0).astype(np.int32), mask=~known)
        )
        return tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """The bytes of each list. Tokens are joined first, which reunites split characters."""
        ids, offsets = from_list_array(id_lists)
        data, token_starts = from_binary_array(self._spell(ids))
        return to_binary_array(data, token_starts[offsets])

    def locate(self, id_lists: pa.Array) -> dict[str, pa.ListArray]:
        """The code points from ``starts`` up to ``ends`` that each id of a whole text touches."""
        ids, offsets = from_list_array(id_lists)
        begun = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(self._begun.take(ids), dtype=np.int32, out=begun[1:])
        ends = begun[1:] - begun[offsets[:-1]].repeat(np.diff(offsets))
        starts = ends - self._touched.take(ids)
        return {
            "starts": to_list_array(starts, offsets),
            "ends": to_list_array(ends, offsets),
        }

    def encode_with_offsets(self, texts: pa.Array) -> pa.StructArray:
        """The ids, and for each the code points from ``starts`` up to ``ends`` that it touches."""
        id_lists = self.encode(texts)
        return to_struct(ids=id_lists, **self.locate(id_lists))

    def decode_each(self, id_lists: pa.Array) -> pa.ListArray:
        """A text per id. A split character goes to the token that completes it."""
        ids, offsets = from_list_array(id_lists)
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ends = set(offsets.tolist())
        tokens = enumerate(self._spell(ids).to_numpy(zero_copy_only=False), start=1)
        texts = [decoder.decode(token, final=count in ends) for count, token in tokens]
        return to_list_array(pa.array(texts, pa.string()), offsets)


@lru_cache(maxsize=1)
def load_codec(ranks_path: str) -> ByteCodec:
    """The codec of a rank file, built once per worker."""
    return ByteCodec(tokenizer_from_ranks(read_ranks(ranks_path)))


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add the ``ids`` of each whole text and their offsets ``starts`` and ``ends``.

    Offsets count code points, and tokens that share a character each span all of it. The names of
    special tokens are ordinary text. A null or empty text gives empty arrays. Columns of the same
    names are replaced. Rows are independent, so repeats stay and an empty table stays empty.
    """
    ids = map_texts(
        lambda texts: load_codec(ranks_path).encode(texts),
        sanitize_text(text),
        "array<int>",
    )
    # Offsets are twice the size of the ids. As a step of their own, they travel only when read.
    spans = map_columns(
        lambda lists: to_struct(**load_codec(ranks_path).locate(lists)),
        [F.col("ids")],
        "starts array<int>, ends array<int>",
    )
    return docs.withColumn("ids", ids).withColumns(
        {end: spans[end] for end in ("starts", "ends")}
    )


def decode(rows: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add the exact ``decoded_bytes`` of each id array and the text ``decoded``, replacing such.

    Where the ids begin or end inside a character, the text has U+FFFD. A null or unknown id decodes
    to U+FFFD too, and a null array is empty.
    """
    data = map_columns(
        lambda lists: load_codec(ranks_path).decode(lists), [column(ids)], "binary"
    )
    return rows.withColumns(
        {"decoded_bytes": data, "decoded": F.make_valid_utf8(data.cast("string"))}
    )


def decode_tokens(rows: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add ``tokens``, one valid text per id, which together make up the text of :func:`decode`."""
    tokens = map_columns(
        lambda lists: load_codec(ranks_path).decode_each(lists),
        [column(ids)],
        "array<string>",
    )
    return rows.withColumn("tokens", tokens)
