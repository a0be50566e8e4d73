"""End-to-end tests for the pipeline from raw documents to token ids. All documents are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from fleetloom.workspace import save
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rank_encoding,
    with_conflicting_columns,
)


def test_each_stage_transforms_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(14)
    clean = {i: generate_text(rng, 60_000 if i == 1 else 150) for i in range(330)}
    raw = {
        i: f"Share this page\n{text}" if i % 5 else text for i, text in clean.items()
    }
    duplicates = {1000: raw[3], 1001: raw[4] + " The end."}
    low_quality = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS[:4],
                generate_text(rng, 200).upper(),
                "again and again " * 40,
            ],
            2000,
        )
    )
    sources = ("books", "web", None)
    rows = [
        (i, text, "en", sources[i % 3], len(text or ""))
        for i, text in (raw | duplicates | low_quality).items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], f"{DOCUMENT_SCHEMA}, n_chars long")
    )

    results = []
    for name, run_stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = save(run_stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        results.append(docs.collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert all(
                row[column] == f"own {column}"
                for row in results[-1]
                for column in CONFLICTING_COLUMNS
            )
    filtered, stripped, deduplicated, mixed, encoded = results

    assert sorted(row.doc_id for row in filtered) == [0, *clean, *duplicates]
    assert len(stripped) == len(filtered) and all(
        row.n_chars == len(row.text) for row in stripped
    )
    assert sorted((row.doc_id, row.text) for row in deduplicated) == list(clean.items())
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts.values()) == {1, 2} and all(
        copy_counts[i] == 2 for i in clean if i % 3 == 0
    )
    assert Counter(row.doc_id for row in encoded) == copy_counts
    assert all(
        row.ids == rank_encoding().encode_ordinary(clean[row.doc_id]) for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).selectExpr("*", "0L AS n_chars").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
