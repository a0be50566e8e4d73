"""Compare corpus queries with their SQL equivalents in DuckDB."""

import duckdb
import pytest

from fleetloom.llm import queries, statements
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_components",
        "nearest_embeddings",
        "chat_training_texts",
        "texts_without_boilerplate",
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "conversations"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    expected = connection.sql(getattr(statements, f"{name.upper()}_SQL"))
    actual_df = getattr(queries, name)(spark, corpus_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
