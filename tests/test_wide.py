"""Tests for merging sparse wide-format rows."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fleetloom.operators.wide import merge_within_partitions, merge_sparse
from tests.helpers import assert_same_rows, collect_rows, table


def timestamp_ns_array(*times: int | None) -> pa.Array:
    return pa.array(times, pa.timestamp("ns"))


def test_sparse_merge_handles_duplicates_across_small_arrow_batches(spark, setting):
    rng = random.Random(5)

    def maybe_null(value: object) -> object:
        return rng.choice([None, None, value])

    messages = [
        (
            rng.choice([f"k{seq // 15}"] * 3 + [None]),
            log_id,
            seq,
            maybe_null(seq),
            maybe_null(f"t{seq}"),
        )
        for log_id in (1, 2)
        for seq in range(60)
    ]
    expected = {}
    for key, _, _, *values in messages:
        expected[key] = [
            old if new is None else new
            for old, new in zip(expected.get(key, values), values)
        ]

    rows_with_duplicates = (
        messages[::2] + messages[20:50] + messages[1::2] + messages[70:80]
    )
    df = spark.createDataFrame(
        rows_with_duplicates,
        "key string, log_id bigint, seq bigint, `v.max` bigint, text string",
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    actual = collect_rows(merge_sparse(merge_within_partitions(df, ["key"]), ["key"]))
    assert_same_rows(actual, [(key, *values) for key, values in expected.items()])
