"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
import re
from itertools import combinations

import pytest

from fleetloom.llm import jaccard
from fleetloom.llm.components import connected_components
from fleetloom.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(
    texts: list[str | None], shingle_words: int, min_percent: int
) -> list[tuple]:
    tokenized = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
            if words
        }
        for words in tokenized
    ]
    components, degrees = list(range(len(shingles))), [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = {components[a], components[b]}
            components = [
                min(merged) if component in merged else component
                for component in components
            ]
    return list(zip(range(len(shingles)), map(len, shingles), components, degrees))


def generate_overlapping_texts() -> list[str | None]:
    rng = random.Random(1)

    def replace_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
        return " ".join(words)

    base, passage, long_text, chain = (
        generate_text(rng, size) for size in (110, 60, 30_000, 400)
    )
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "a b c",
            "A  B\nC",
            "a b c d",
            "é b c",
            "É b c",
            "x " * 5,
            "x " * 500,
            "x " * 4,
        ),
        *(" ".join(unique_words[:size]) for size in (104, 84, 83, 67)),
        *(replace_words(base, rng.randrange(5)) for _ in range(90)),
        *[base] * 40,
        *(f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(40)),
        *(" ".join(chain.split()[start : start + 100]) for start in range(0, 300, 8)),
        *(long_text, replace_words(long_text, 600), replace_words(long_text, 900)),
        *(generate_text(rng, rng.randrange(200)) for _ in range(30)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent", "group_size"), [(5, 80, 7), (2, 50, 512)])
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, group_size
):
    texts = generate_overlapping_texts()
    df = with_conflicting_columns(documents(spark, texts))
    actual = jaccard_join(
        df, shingle_words=width, min_percent=percent, group_size=group_size
    )
    assert_same_rows(actual, brute_force_clusters(texts, width, percent))


def test_prunes_group_pairs_in_large_cluster_without_losing_connectivity(
    spark, monkeypatch
):
    words = generate_text(random.Random(4), 200).split()
    cluster = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]])
        for i in range(600)
    ]
    # The suffix is long enough that this text meets the similarity threshold with only one cluster member.
    outlier = " ".join([cluster[100], *(f"tail{i}" for i in range(49))])
    texts = [*generate_overlapping_texts(), *cluster, outlier]
    pair_counts = []
    open_groups = jaccard._open_groups

    def open_groups_spy(members, queries, percent):
        pair_counts.append(queries.select("home", "group").distinct().count())
        return open_groups(members, queries, percent)

    monkeypatch.setattr(jaccard, "_open_groups", open_groups_spy)
    expected = [row[:3] for row in brute_force_clusters(texts, 5, 80)]
    assert expected[-1][2] == expected[-2][2]
    assert_same_rows(
        jaccard_join(documents(spark, texts), group_size=7, count_links=False), expected
    )
    total_group_pairs = (len(cluster) / 7) ** 2 / 2
    assert pair_counts[0] < total_group_pairs / 5


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    first = generate_text(rng, 200)
    second = generate_text(rng, 200)
    retained = [(-3, first), (2, second), (7, None), (8, None), (None, first)]
    duplicates = [
        (5, first + " more"),
        (2, second),
        (2, generate_text(rng, 50)),
        (9, second),
    ]

    def create_df(pairs: list[tuple]):
        return with_conflicting_columns(
            spark.createDataFrame(
                [(*pair, None, None) for pair in pairs], DOCUMENT_SCHEMA
            )
        )

    actual = drop_near_duplicates(create_df(duplicates + retained))
    assert actual.columns == create_df(retained).columns
    assert_same_rows(actual, create_df(retained).collect())


def test_path_and_star_graphs_each_form_one_component(spark):
    nodes = random.Random(3).sample(range(1000), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7777, 7777),
    ]
    expected = [(node, min(nodes)) for node in sorted(nodes)[1:]]
    expected += [(node, 2000) for node in (*range(2001, 2300), 5000)]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
