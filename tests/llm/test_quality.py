"""Tests for the quality filters. All clean and low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetloom.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality,
)
from fleetloom.llm.queries import quality_assessments
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def expected_metrics(text: str) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
        not failed,
    )


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_histograms():
    actual = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [3, 3]]), np.array([1.0, 0.0])
    )
    assert actual == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(10)
    at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        at_threshold,
        at_threshold[:-3],
        "x\n x\nx\n \n \nx\r\n",
        generate_text(rng, 9000) * 60,
    ]
    texts += [
        "".join(rng.choices(["a ", "A ", "<b>\n", "\n"], k=rng.randrange(90)))
        for _ in range(150)
    ]
    actual_df = assess_quality(
        with_conflicting_columns(documents(spark, texts)), references={}
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert_same_rows(
        actual_df.select("doc_id", *columns),
        [(i, *expected_metrics(text or "")) for i, text in enumerate(texts)],
    )


def test_filter_drops_low_quality_text_and_preserves_prose_in_any_language(spark):
    rng = random.Random(11)
    greek = {"letters": "αεηιοκλμνπ", "fillers": "και το να"}
    clean = [(generate_text(rng, rng.randrange(10, 400)), "en") for _ in range(60)]
    clean += [
        (generate_text(rng, rng.randrange(10, 400), **greek), "el") for _ in range(30)
    ]
    clean += [
        (generate_text(rng, 300, **greek), "en"),
        (generate_text(rng, 300), None),
        (generate_text(rng, 300, "абвгд", "и не"), "rare"),
    ]
    clean += [(" ".join(f"{i}$$" for i in range(15)), "en")]
    low_quality = [
        generate_text(rng, 200).upper(),
        generate_text(rng, 200).replace(" ", "$$ "),
        " ".join(map(str, range(200))),
    ]
    low_quality += [
        " ".join(word for word in generate_text(rng, 400).split() if len(word) > 4)
    ]
    rows = [
        (i, *row, None)
        for i, row in enumerate(
            clean + [(text, lang) for text in low_quality for lang in ("en", None)]
        )
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    filtered_df = filter_by_quality(df)
    assert filtered_df.columns == df.columns
    assert_same_rows(filtered_df, df.collect()[: len(clean)])


def test_duplicates_and_oversized_document_do_not_skew_reference_distributions(spark):
    rng = random.Random(15)
    clean = [generate_text(rng, rng.randrange(50, 2000)) for _ in range(60)] + [
        generate_text(rng, 150)
    ] * 200
    oversized_text = " ".join(f"spam {i}" for i in range(500_000))
    filtered_df = filter_by_quality(
        documents(spark, [*clean, oversized_text, *["buy now " * 500] * 200])
    )
    assert_same_rows(filtered_df.select("doc_id"), zip(range(len(clean))))


def test_assessments_agree_with_held_out_labels(spark, corpus_dir):
    labeled_df = quality_assessments(spark, corpus_dir).join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    pass_rate = (
        labeled_df.where("NOT base_failed").toPandas().groupby("quality")["kept"].mean()
    )
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.15
