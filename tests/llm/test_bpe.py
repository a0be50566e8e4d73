"""Tests for byte-level BPE, using tiktoken as the reference."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetloom.llm import arrays
from fleetloom.llm.bpe import Vocabulary, decode_ids, encode_texts
from fleetloom.llm.perfect_hash import PerfectHash
from fleetloom.llm.pieces import PieceCache, build_safe_split_table
from fleetloom.llm.queries import bpe_round_trip, tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rank_encoding,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("size", [1, 2, 1024, 3001])
def test_perfect_hash_finds_only_known_keys(size):
    keys = [b"%d" % i for i in range(size)]
    assert PerfectHash(keys).find([*keys, b"", b"0\0", b"absent"]).tolist() == [
        *range(size),
        -1,
        -1,
        -1,
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("aelrstvT19'.<| \n\t\r\x1c\x00\x85\xa0 　éàß日🙂", max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_into_pieces_preserves_token_ids(vocabulary, texts):
    actual = arrays.list_array(
        *PieceCache(vocabulary.encode, build_safe_split_table())(pa.array(texts))
    )
    assert actual.to_pylist() == list(map(rank_encoding().encode_ordinary, texts))


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a" * 20_001,
        "".join(rng.choices("abcé", k=20_000)),
        generate_text(rng, 2000) * 250,
    ]
    df = with_conflicting_columns(documents(spark, texts))
    actual = decode_ids(encode_texts(df, vocabulary), vocabulary)
    assert actual.columns == [*df.columns, "decoded"]
    filled_texts = [text or "" for text in texts]
    expected = [
        (i, rank_encoding().encode_ordinary(text), text.encode())
        for i, text in enumerate(filled_texts)
    ]
    assert_same_rows(actual.select("doc_id", "ids", "decoded"), expected)


def test_decode_skips_null_ids_and_keeps_partial_utf8_bytes(spark, vocabulary):
    lead_byte_id = rank_encoding().encode_single_token(b"\xc3")
    df = spark.createDataFrame([(None,), ([None, lead_byte_id],)], "ids array<int>")
    assert_same_rows(decode_ids(df, vocabulary).select("decoded"), [(b"",), (b"\xc3",)])


def test_corpus_digests_match_reference(spark, corpus_dir):
    expected = []
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = rank_encoding().encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, corpus_dir), expected)
