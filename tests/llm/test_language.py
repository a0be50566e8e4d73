"""Tests for language identification on synthetic languages and held-out documents."""

import random
import zlib

import numpy as np
import pytest

from fleetloom.llm.language import identify_languages, train_language_model
from fleetloom.llm.queries import language_predictions
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

ALPHABETS = {
    f"l{i}": "".join(chr(0x4E00 + 4 * i + offset) for offset in range(6))
    for i in range(10)
} | {"en": "etaoin"}


def sample(rng: random.Random, language: str, n_words: int) -> str:
    return generate_text(rng, n_words, ALPHABETS[language], ALPHABETS[language][2:4])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        (None, sample(rng, language, 500), language, None)
        for language in [*ALPHABETS, "en"]
    ]
    rows += [
        (1, "ωω " * 9000, None, None),
        (2, None, "silent", None),
        (3, "123", "silent", None),
    ]
    return train_language_model(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        min_share=2e-4,
    )


def test_predicts_language_with_most_matching_ngrams(spark, model):
    rng = random.Random(13)
    cases = [(sample(rng, language, 12), language) for language in ALPHABETS] * 2
    cases += [
        (sample(rng, "l3", 3000) + (" " + sample(rng, "en", 2000).upper()) * 200, "en")
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 = 🙂")]
    actual = identify_languages(
        with_conflicting_columns(
            documents(spark, [text for text, _ in cases], "wrong")
        ),
        model,
    )
    expected = [
        (doc_id, language, language != "und")
        for doc_id, (_, language) in enumerate(cases)
    ]
    assert_same_rows(
        actual.selectExpr("doc_id", "lang_pred", "score > 0 AND score <= 1"), expected
    )
    assert sorted(model.languages) == sorted(ALPHABETS)


def test_corrects_for_false_positives_and_breaks_ties_by_most_common_language(
    spark, model
):
    random_hits = model.containing(
        np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    )
    rates = np.unpackbits(random_hits, axis=1, bitorder="little").mean(axis=0)[
        : len(model.languages)
    ]
    assert rates == pytest.approx(model.false_positive_rates, abs=1e-4)
    assert_same_rows(
        identify_languages(documents(spark, ["ω"]), model).select("lang_pred", "score"),
        [("en", 0.0)],
    )


def test_handles_empty_training_and_input_data(spark, model):
    predictions = identify_languages(
        documents(spark, ["text"]), train_language_model(documents(spark, []))
    )
    assert_same_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_languages(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = language_predictions(spark, corpus_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
