"""Test the recursive BPE encoder for parity with tiktoken and lossless round trips."""

import struct
from contextlib import closing

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillstar.llm import byte_bpe
from tillstar.llm.byte_bpe import LONG_WORD_BYTES, Codec, decode, encode, round_trip
from tillstar.llm.vocabulary import Vocabulary

TRICKY_TEXT = st.text("aab   \n\t\r'stle01.=é漢😀 \u0085 　 «—\x1c", max_size=40)


@pytest.fixture(scope="module")
def codec(vocabulary):
    with closing(Codec(vocabulary)) as bpe_codec:
        yield bpe_codec


def encode_texts(codec: Codec, texts: list[str]) -> list[list[int]]:
    return [
        ids
        for batch in codec.encode(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(TRICKY_TEXT, max_size=30))
def test_encoding_matches_tiktoken(codec, encoding, texts):
    ids = encode_texts(codec, texts)
    assert ids == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        t.encode() for t in texts
    ]


def test_ties_and_long_words_merge_left_to_right(codec, encoding):
    lengths = [*range(1, 20), LONG_WORD_BYTES, LONG_WORD_BYTES + 1, 20_001]
    texts = [
        (pattern * length)[:length]
        for pattern in ("a", "=", "ab", "0", "\n")
        for length in lengths
    ]
    texts.append("".join(filter(str.isalpha, prose(1, 3000))))
    assert encode_texts(codec, texts) == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_unicode_character_classes_match_tiktoken(codec, encoding):
    # After a letter or digit, 's is a separate pre-token. After a symbol, the apostrophe joins it.
    code_points = [
        *range(0x80, 0x3400),
        *range(0x10000, 0x12000),
        *range(0x12000, 0x40000, 97),
    ]
    texts = [f"1{chr(code_point)}'s" for code_point in code_points]
    assert encode_texts(codec, texts) == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_encoding_is_independent_of_batch_size(codec, encoding, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_TEXT_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(byte_bpe, "_ROWS_PER_QUERY", 90)
    texts = ["", *[prose(seed, 12 * seed) for seed in range(9)], ""]
    assert encode_texts(codec, texts) == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, encoding):
    docs = create_documents_df(spark, make_edge_case_rows())
    round_trip_rows = round_trip(docs, vocabulary).collect()
    assert len(round_trip_rows) == len(make_edge_case_rows())
    for row in round_trip_rows + decode(encode(docs, vocabulary), vocabulary).collect():
        ids = encoding.encode_ordinary(row.text or "")
        assert (
            row.token_ids,
            row.n_tokens,
            row.decoded,
        ) == (ids, len(ids), (row.text or "").encode())
    assert all(
        row.packed_ids == struct.pack(f"<{row.n_tokens}I", *row.token_ids)
        for row in round_trip_rows
    )


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        round_trip(docs, vocabulary).select("decoded").first().decoded
        == "a\ufffdb".encode()
    )


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    tokens_df = spark.sql(
        """VALUES (1, array(64, 65)), (2, array(64, 50256)), (3, array(64, NULL)), (4, NULL),
        (5, array(127)) AS t(doc_id, token_ids)"""
    )
    decoded = dict(decode(tokens_df, vocabulary).select("doc_id", "decoded").collect())
    assert decoded == {1: b"ab", 2: None, 3: None, 4: b"", 5: b"\xc3"}


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_handles_empty_input_and_conflicting_columns(spark, vocabulary):
    assert round_trip(create_documents_df(spark, []), vocabulary).collect() == []
    result_df = round_trip(
        with_conflicting_columns(create_documents_df(spark, [(1, "a")])), vocabulary
    )
    assert_extra_columns_preserved(result_df, "token_ids", "n_tokens", "decoded")
