"""Compare token files with the result of tokenizing each full text directly."""

import os
import random
import zlib
from collections.abc import Callable
from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from fleetloom.llm import pieces, stream_vbyte, token_files
from fleetloom.llm.queries import token_file_round_trip
from fleetloom.llm.token_files import MAGIC, read_token_files, write_token_files
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rank_encoding,
    with_conflicting_columns,
)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_stored_rows(rows: list[tuple], path: str, end_id: int) -> list[tuple]:
    """Return the expected token file contents for sorted (doc_id, text) rows."""
    tokenizer = Tokenizer.from_file(path)
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )


def test_stream_vbyte_encodes_known_example():
    control, data = stream_vbyte.encode(np.array([255, 256, 65536, 2**24]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00],
        [255, 0, 1, 0, 0, 1, 0, 0, 0, 1],
    )


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_stream_vbyte_round_trip(quads):
    values = np.array(quads, np.int64).ravel()
    assert stream_vbyte.decode(*stream_vbyte.encode(values)).tolist() == values.tolist()


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, name, end_id):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "the" + " the" * 100_000,
        *(generate_text(rng, rng.randrange(300)) for _ in range(80)),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "first"),
        *[(-1, "twice")] * 2,
        *enumerate(texts),
    ]
    df = spark.createDataFrame(
        [(*row, None, None) for row in rng.sample(rows, len(rows))], DOCUMENT_SCHEMA
    )
    df = with_conflicting_columns(df)
    output_dir = tmp_path / "odd %41 name"
    manifest = write_token_files(
        df, str(output_dir), tokenizer_path(name), end_id, file_bytes=30_000
    )
    assert_same_rows(
        read_token_files(spark, str(output_dir)),
        expected_stored_rows(rows, tokenizer_path(name), end_id),
    )

    file_names = [name for name, *_ in collect_rows(manifest.orderBy("start"))]
    assert len(file_names) > 4 and file_names == sorted(
        file.name for file in output_dir.glob("*.svb")
    )
    [most_frequent_id] = (
        Tokenizer.from_file(tokenizer_path(name))
        .encode(" the", add_special_tokens=False)
        .ids
    )
    assert (
        np.frombuffer(
            (output_dir / file_names[0]).read_bytes(), "<u4", 1, len(MAGIC) + 8
        )
        == most_frequent_id
    )
    with pytest.raises(FileExistsError):
        write_token_files(df, str(output_dir), tokenizer_path(name), end_id)


def test_reader_ignores_failed_task_output_and_reports_truncated_file(
    spark, tmp_path, monkeypatch
):
    write_part = token_files._write_part

    def write_then_fail_first_attempt(*args):
        yield from write_part(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost for the test")

    monkeypatch.setattr(token_files, "_write_part", write_then_fail_first_attempt)
    texts = [f"text {i}" for i in range(40)]
    manifest = write_token_files(
        documents(spark, texts), str(tmp_path), tokenizer_path(), 2, file_bytes=64
    )
    assert len(list(tmp_path.glob("*.svb"))) == 2 * manifest.count()
    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        expected_stored_rows(list(enumerate(texts)), tokenizer_path(), 2),
    )

    truncated_file = tmp_path / manifest.first().file
    truncated_file.write_bytes(truncated_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match=f"{truncated_file.name} is cut short"):
        read_token_files(spark, str(tmp_path)).collect()


def test_special_tokens_can_be_encoded_as_ordinary_text(spark, tmp_path):
    text = "a <|endoftext|> b"
    write_token_files(
        documents(spark, [text]),
        str(tmp_path),
        tokenizer_path(),
        2,
        special_as_text=True,
    )
    assert read_token_files(spark, str(tmp_path)).first().ids == [
        *rank_encoding().encode_ordinary(text),
        2,
    ]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path(), 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_corpus_round_trip_checksums(spark, corpus_dir):
    corpus = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    stored_rows = expected_stored_rows(
        list(zip(corpus["doc_id"], corpus["text"])), tokenizer_path(), 2
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *metadata, ids in stored_rows
    ]
    assert_same_rows(token_file_round_trip(spark, corpus_dir), expected)


def test_uncached_pieces_are_batched_without_changing_token_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer_inputs = []
    rng = random.Random(3)

    def encode_batch_fast(texts, **options):
        tokenizer_inputs.extend(texts)
        return tokenizer.encode_batch_fast(texts, **options)

    tokenizer_spy = SimpleNamespace(
        to_str=tokenizer.to_str, encode_batch_fast=encode_batch_fast
    )
    encode = token_files._document_encoder(
        tokenizer_spy, 2, np.dtype("<u2"), special_as_text=False
    )
    encode(pa.array([" ".join(f"word{i}" for i in range(1000))]))
    assert len(tokenizer_inputs) < 100

    # The random texts are synthetic test data.
    fragments = [*"ab1's. \n\t\xa0\u3000é字😀", "  ", "'ll", tokenizer.id_to_token(2)]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *("".join(rng.choices(fragments, k=40)) for _ in range(2000)),
    ]
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def make_checked_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], int]:
    """Build an encoder that checks IDs against full-text tokenization and counts characters sent to the tokenizer."""
    tokenizer_inputs = []

    def encode_batch_fast(texts, **options):
        tokenizer_inputs.extend(texts)
        return tokenizer.encode_batch_fast(texts, **options)

    tokenizer_spy = SimpleNamespace(
        to_str=tokenizer.to_str, encode_batch_fast=encode_batch_fast
    )
    encode = token_files._document_encoder(
        tokenizer_spy, 2, np.dtype("<u2"), special_as_text=False
    )

    def encode_and_count_chars(texts: list[str]) -> int:
        tokenizer_inputs.clear()
        actual = [
            np.frombuffer(ids, "<u2").tolist()
            for ids in encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        return sum(map(len, tokenizer_inputs))

    return encode_and_count_chars


@pytest.mark.parametrize(
    "parts",
    [(" café", " groß", " déjà", " нет"), ("grü", "schö", "spä", "señ"), "日本語字"],
)
def test_non_ascii_words_are_not_reencoded_for_each_combination(parts):
    texts = list(map("".join, product(parts, repeat=5)))
    assert (
        make_checked_encoder(Tokenizer.from_file(tokenizer_path()))(texts)
        < sum(map(len, texts)) / 10
    )


def test_one_megabyte_cache_holds_twelve_thousand_words(monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_BYTES", 1 << 20)
    encode_and_count_chars = make_checked_encoder(Tokenizer.from_file(tokenizer_path()))
    texts = [
        "".join(f" word{i}" for i in range(start, start + 500))
        for start in range(0, 12_000, 500)
    ]
    cold_cache_chars, warm_cache_chars = (
        sum(encode_and_count_chars([text]) for text in texts) for _ in range(2)
    )
    assert warm_cache_chars < cold_cache_chars / 20


def test_splitting_at_multibyte_characters_and_whitespace_preserves_token_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(5)
    spaces = [
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    ]
    # The random texts are synthetic test data.
    fragments = [
        *"aensrt1'.!  \néèàßüñ²“’…—тр字の。😀\u0301\u180e\u200b\ufeff",
        "'s",
        "'re",
        "<|endoftext|>",
    ]
    texts = [
        f"a{space * 2}{suffix}b"
        for space in spaces
        for suffix in ("", " ", "  ", "\n\n", "é", "'s")
    ]
    texts += [
        "".join(rng.choices([*fragments, *[rng.choice(spaces)] * 4], k=30))
        for _ in range(3000)
    ]
    make_checked_encoder(tokenizer)(texts)


def test_vocabulary_words_are_not_split_with_ignore_merges():
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokens = [*ByteLevel.alphabet(), "caf", pre_tokenizer.pre_tokenize_str("thé")[0][0]]
    tokenizer = Tokenizer(
        BPE({token: i for i, token in enumerate(tokens)}, [], ignore_merges=True)
    )
    tokenizer.pre_tokenizer = pre_tokenizer
    make_checked_encoder(tokenizer)(["café", "caf", "thé", "thés"])
