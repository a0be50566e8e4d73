"""Convert raw documents to token IDs: filter, strip boilerplate, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns, including any extra ones. The first stage drops null, blank and very short texts; null languages
and sources form their own groups; the third stage removes duplicate rows; and empty input produces empty output at
every stage. See the operators' docstrings for details.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables folder> <new output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm import boilerplate, jaccard, mixing, quality, queries
from fleetloom.llm.frames import stage, unique_column_name
from fleetloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike prose in any of the corpus languages."""
    return quality.filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across a source's documents and recompute n_chars. No rows are dropped."""
    row_col = unique_column_name(docs, "row")
    cleaned_df = boilerplate.remove_boilerplate(
        docs.withColumn(row_col, F.struct("*")), "source"
    )
    updated_row = (
        F.col(row_col)
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned_df.select(updated_row.alias(row_col)).select(f"{row_col}.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their doc_id."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, **queries.MIX_LIMITS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token IDs per input row, with digests of the IDs and the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), tables).write.parquet(output)
