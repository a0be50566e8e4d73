"""Queries that run the corpus operators with production parameters, each over a full table in `data_dir`.

Tokenizer files are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom import files
from fleetloom.llm import (
    boilerplate,
    bpe,
    chat,
    jaccard,
    language,
    licenses,
    mixing,
    quality,
    token_files,
    top_k,
)
from fleetloom.sources.tables import read_parquet, table_path
from fleetloom.workspace import new_scratch_path

SOURCE_WEIGHTS = mixing.repeating_weights(5, 2, 1)
MIX_LIMITS = {"budget_share": 1.5, "max_epochs": 2}
END_OF_DOCUMENT = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's URI. Paths without a scheme are driver-local, regardless of the default file system."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return (
        f"{directory}/{name}"
        if ":/" in directory
        else f"file://{Path(directory, name).resolve()}"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.jaccard_join(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix with repeating weights 5, 2, 1, a budget of 1.5x the corpus size and at most two epochs."""
    planned = mixing.plan_mix(
        read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, **MIX_LIMITS
    )
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.expr("size * copies").alias("taken"),
        "copies",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    tokenizer_uri = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), output_dir, tokenizer_uri, END_OF_DOCUMENT
    )
    files.remove_at_exit(spark, output_dir)
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k.search_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, skipping any that are a prefix of a longer conversation."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def encode_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return doc_id, n_tokens, SHA-256 digests of the space-separated token ids and the decoded bytes, and the ids."""
    vocabulary = bpe.Vocabulary.load(
        documents.sparkSession, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode_texts(
        documents.select("doc_id", "text"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    return encode_with_digests(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality filters."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = quality.assess_quality(read_corpus_table(spark, data_dir))
    return assessed.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_corpus_table(spark, data_dir).withColumn(
        "held_out", F.coalesce(is_held_out, F.lit(False))
    )
    model = language.train_language_model(documents.where("NOT held_out"))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of a source's documents, using the source as a proxy for the host."""
    cleaned = boilerplate.remove_boilerplate(
        read_corpus_table(spark, data_dir), "source"
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_lines_removed", "text")
