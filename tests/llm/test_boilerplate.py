"""Tests for frequency-based line deduplication within a site. All pages and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from fleetloom.llm import boilerplate
from fleetloom.llm.boilerplate import remove_boilerplate, url_host
from tests.helpers import assert_same_rows
from tests.llm.samples import with_conflicting_columns


@pytest.fixture(autouse=True, params=["listed", "joined"])
def either_way(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(boilerplate, "MAX_LISTED_LINES", 0)


def test_removes_only_lines_frequent_within_a_site(spark):
    long_page = "\n".join(f"line {i}" for i in range(30_000))
    cases = [
        (
            1,
            "http://a.example/1",
            "Menu\nfirst\n\nhalf\n Menu\r",
            "first\n\nhalf",
            5,
            2,
        ),
        (
            2,
            "https://A.example:8080/2?x",
            "Menu\n\nhalf\nown\nown\nown\nown",
            "\nhalf\nown\nown\nown\nown",
            7,
            1,
        ),
        (2, "http://a.example/3", "menu\n\nhalf\nMenu", "menu\n\nhalf", 4, 1),
        (None, "http://a.example/4", "Menu", "", 1, 1),
        (5, "http://a.example/5", None, None, 0, 0),
        (
            6,
            "http://a.example/6",
            long_page + "\nMenu" * 30_000,
            long_page,
            60_000,
            30_000,
        ),
        (7, "http://b.example/1", "Menu\nsmall site", "Menu\nsmall site", 2, 0),
        (8, "http://b.example/2", "Menu", "Menu", 1, 0),
        *[(8, "http://b.example/2", "fetched often", "fetched often", 1, 0)] * 9,
        *((9, "not an address", f"no host\n{i}", str(i), 2, 1) for i in range(3)),
        (10, None, "", "", 1, 0),
    ]
    base_df = spark.createDataFrame(
        [case[:3] for case in cases], "page long, url string, body string"
    )
    pages = with_conflicting_columns(base_df)
    actual = remove_boilerplate(
        pages, url_host("url"), max_ratio=0.5, id_column="page", text_column="body"
    )
    assert actual.columns == [*pages.columns, "n_lines_removed"]
    expected = [(*case[:2], *case[3:], "own lines", "own cut") for case in cases]
    assert_same_rows(
        actual.select(
            "page", "url", "body", "n_lines", "n_lines_removed", "lines", "cut"
        ),
        expected,
    )


def test_duplicate_pages_from_one_site_do_not_skew_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages = spark.range(8000).selectExpr(
        "id AS doc_id", "'hot' AS source", "'Menu\n' || id % 3 AS text"
    )
    partition_counts = (
        remove_boilerplate(pages)
        .groupBy(F.spark_partition_id())
        .sum("n_lines_removed")
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 8000
    assert max(count for _, count in partition_counts) < 8000 / 5
