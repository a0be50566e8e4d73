"""Tests for license scanning. The texts and the edits to their license notices are synthetic."""

import random
import re

from fleetloom.llm.license_templates import NOTICES
from fleetloom.llm.licenses import find_license_spans, scan_licenses
from fleetloom.llm.queries import license_labels
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

PHRASES = {
    (b"mit", b"license"): "mit",
    (b"apache", b"license"): "apache",
    (b"general", b"public", b"license"): "gpl",
}


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    matches = [
        (i, PHRASES[key])
        for i in range(len(words))
        for key in PHRASES
        if words[i : i + len(key)] == key
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_phrases_on_consecutive_words(spark):
    rng = random.Random(5)
    parts = [
        "MIT",
        "mit",
        "License",
        "license,",
        "Apache",
        "general",
        "PUBLIC",
        "public_license",
        "MİT",
        "mité",
        "-\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit license",
        "general public",
        "MIT license " * 40_000 + "general public license",
    ]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    rows = [
        *enumerate(texts),
        (8, "mit license"),
        (8, "the apache license"),
        (None, "mit license"),
        (None, "none"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    )
    actual = scan_licenses(df).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *expected_metrics(text)) for doc_id, text in rows],
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in actual
    )


def test_matches_edited_notices_but_not_truncated_or_shuffled_ones(spark):
    notice = [word.decode() for word in split_words(NOTICES[0].text)]
    size = len(notice)
    edited = [
        *notice[:10],
        "two",
        "more",
        *notice[10:30],
        "changed",
        *notice[31:50],
        *notice[53:],
    ]
    shuffled = [
        word
        for i in range(0, size, 8)
        for word in notice[i + 4 : i + 8] + notice[i : i + 4]
    ]
    texts = [
        ["intro"] * 3 + notice + ["gap"] * 20 + notice,
        ["intro", *edited, "outro"],
        notice[:30],
        shuffled,
    ]
    actual = find_license_spans(documents(spark, map(" ".join, texts)), NOTICES).drop(
        "template"
    )
    expected = [(0, "mit", 3, size + 2, 1.0), (0, "mit", size + 23, 2 * size + 22, 1.0)]
    assert_same_rows(actual, [*expected, (1, "mit", 1, len(edited), 1 - 6 / size)])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_scan_extends_base_labels_without_python_udfs(spark, corpus_dir, capsys):
    labels_df = license_labels(spark, corpus_dir)
    rows = labels_df.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert {"mit", "apache", "gpl", "cc-by-nc", "all-rights-reserved"} <= {
        row.labels for row in rows
    }
    labels_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", capsys.readouterr().out
    )
