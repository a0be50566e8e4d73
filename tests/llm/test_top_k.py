"""Compare bit-sliced top-k search with brute-force inner products."""

import math
import random

import numpy as np
import pytest

from fleetloom.llm import bit_slices
from fleetloom.llm.top_k import search_top_k
from tests.helpers import assert_same_rows
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("largest", [1, 7, 300])
def test_bitmap_sums_match_inner_products_up_to_constant_offset(largest):
    rng = np.random.default_rng(largest)
    values = rng.integers(0, largest + 1, (130, 11))
    weights = rng.integers(-largest, largest + 1, (5, 11))
    sums = bit_slices.weighted_sums(bit_slices.slice_attributes(values), weights)
    assert (
        np.ptp(bit_slices.read_rows(sums, np.arange(130)) - values @ weights.T, axis=0)
        == 0
    ).all()


@pytest.mark.parametrize(("k", "block_rows"), [(5, 70), (400, 8192)])
def test_top_k_matches_brute_force_search(spark, k, block_rows):
    rng = random.Random(7)
    valid = {
        vec_id: [rng.choice([-0.004, 0.0, 0.004]) for _ in range(4)]
        for vec_id in range(-20, 200)
    }
    valid |= {
        vec_id: [rng.gauss(0, 1) for _ in range(rng.randrange(7))]
        for vec_id in range(200, 300)
    }
    valid |= {300: [0.0] * 4, 310: [1e15, -1e15], 311: [1e15], 320: []}
    invalid = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [math.inf]),
        (440, [1e30]),
        (None, [9.0]),
    ]
    duplicates = [(0, valid[0]), (10, [5.0])]
    df = with_conflicting_columns(
        spark.createDataFrame([*valid.items(), *duplicates, *invalid], VECTOR_SCHEMA)
    )

    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], vector))
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        for rank, vec_id in enumerate(top_ids, 1):
            expected.append(
                (
                    query_id,
                    rank,
                    vec_id,
                    scores[vec_id] if abs(scores[vec_id]) < 2**63 else None,
                )
            )
    actual_df = search_top_k(
        df, df.where("vec_id % 10 = 0"), k, block_rows=block_rows, block_queries=9
    )
    assert_same_rows(actual_df, expected)


def test_returns_no_rows_without_candidates_or_queries(spark):
    df = spark.createDataFrame([(0, [1.0])], VECTOR_SCHEMA)
    for vectors, queries in ((df, df), (df.limit(0), df), (df, df.limit(0))):
        assert search_top_k(vectors, queries, 5).count() == 0
