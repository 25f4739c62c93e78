"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import struct
from unittest.mock import Mock

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from residuum.llm import byte_bpe
from residuum.llm.jobs import token_digests
from residuum.llm.subwords import BatchEncoder
from residuum.llm.tables import read_table
from residuum.sources.scratch import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000'stable1.é日🙂\u0301", max_size=30
)


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(ranks_path):
    return byte_bpe.tokenizer_from_ranks(byte_bpe.read_ranks(ranks_path))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x5FF)),
        min_size=1,
        max_size=4,
    )
)
def test_ids_match_tiktoken_and_offsets_match_tokenizer(
    ranks_path, expected_ids, tokenizer, texts
):
    actual = (
        byte_bpe.load_codec(ranks_path).encode_with_offsets(pa.array(texts)).to_pylist()
    )
    for text, encoding in zip(texts, actual, strict=True):
        assert encoding["ids"] == expected_ids(text)
        assert (
            list(zip(encoding["starts"], encoding["ends"]))
            == tokenizer.encode(text).offsets
        )


def test_segment_cache_eviction_does_not_change_ids(tokenizer, expected_ids):
    encoder = BatchEncoder(tokenizer, memory_bytes=2000)
    for seed in range(5):
        text = generate_text(seed, 400)
        assert encoder.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_word_is_tokenized_once_regardless_of_trailing_punctuation(
    tokenizer, expected_ids
):
    spy = Mock(wraps=tokenizer)
    spy.id_to_token = tokenizer.id_to_token
    text = " größer größer, größer. größer! größer's größer7"
    assert byte_bpe.ByteCodec(spy).encode(pa.array([text])).to_pylist() == [
        expected_ids(text)
    ]
    assert [call.args[0] for call in spy.encode.call_args_list] == [
        [",", ".", "!", "'s", "7"]
    ]
    assert spy.model.tokenize.call_count == 1


def test_edge_case_rows_round_trip(odd_docs, ranks_path, expected_ids):
    conflicting_df = odd_docs.withColumns({"ids": F.lit("old"), "decoded": F.lit(1)})
    rows = byte_bpe.decode(
        byte_bpe.encode(conflicting_df, ranks_path), ranks_path
    ).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        text = row.text or ""
        assert row.ids == expected_ids(text)
        assert (row.decoded, row.decoded_bytes) == (text, text.encode())


def test_offset_columns_match_tokenizer(odd_docs, ranks_path, tokenizer):
    for row in byte_bpe.encode(odd_docs, ranks_path).collect():
        assert (
            list(zip(row.starts, row.ends)) == tokenizer.encode(row.text or "").offsets
        )


def test_decodes_split_characters_and_unknown_ids(spark, ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    emoji_ids = [ranks[bytes([byte])] for byte in "🙂".encode()]
    id_lists = [emoji_ids, emoji_ids[:2], [-1, None, 10**6], None]
    df = literal_table(spark, [(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    actual = byte_bpe.decode_tokens(
        byte_bpe.decode(df, ranks_path), ranks_path
    ).collect()
    assert [row.decoded for row in actual] == ["🙂", "\ufffd", "\ufffd" * 3, ""]
    assert actual[1].decoded_bytes == "🙂".encode()[:2]
    assert actual[0].tokens == ["", "", "", "🙂"]
    assert all("".join(row.tokens) == row.decoded for row in actual)


def test_empty_input_returns_no_rows(no_docs, ranks_path):
    assert (
        byte_bpe.decode(byte_bpe.encode(no_docs, ranks_path), ranks_path).collect()
        == []
    )


def test_token_digests_match_reference(spark, data_dir, expected_ids):
    def compute_digests(doc_id, text):
        ids = expected_ids(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert sorted(token_digests(spark, data_dir).collect()) == sorted(
        compute_digests(*row) for row in docs
    )
