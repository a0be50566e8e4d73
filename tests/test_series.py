"""Splitting a series into blocks preserves results and distributes long series across tasks."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetloom.jobs.line_export import order_for_export
from fleetloom.operators.deadband import summarise_page, filter_by_deadband
from fleetloom.operators.ranges import range_index
from fleetloom.operators.series import MergeableAggregate, BlockedSeries
from fleetloom.operators.smoothing import with_moving_average
from fleetloom.operators.strict_time import with_strict_time
from fleetloom.session import BLOCK_MESSAGES, TASK_ROWS
from tests.helpers import assert_same_rows, collect_rows

BLOCK_WIDTHS = pytest.mark.parametrize("width", [1, 9, 10**6])


@pytest.fixture(scope="module")
def walks() -> dict[str | None, list[tuple[int, int]]]:
    """Return a random walk of (seq, value) per key, with gaps in seq, long constant runs and decreases."""
    rng = random.Random(3)
    lengths = {"long": 300, None: 40, "single": 1}
    steps = [0] * 9 + [4, 9, -7]
    return {
        key: list(
            zip(
                sorted(rng.sample(range(-200, 400), size)),
                accumulate(rng.choices(steps, k=size)),
            )
        )
        for key, size in lengths.items()
    }


def make_series(
    spark, walks: dict, width: int, value_type: type = int
) -> BlockedSeries:
    rows = [
        (key, seq, value_type(value))
        for key, walk in walks.items()
        for seq, value in walk
    ]
    schema = (
        f"key string, seq bigint, value {'bigint' if value_type is int else 'double'}"
    )
    return BlockedSeries.by_width(
        spark.createDataFrame(rows[::-1], schema), ["key"], ["seq"], width
    )


@BLOCK_WIDTHS
def test_sliding_window_spans_blocks(spark, walks, width):
    result_df = make_series(spark, walks, width).neighbours(
        lambda window: {
            "around": F.collect_list("value").over(window.rowsBetween(-3, 2))
        },
        before=3,
        after=2,
    )
    expected = [
        (key, *row, [value for _, value in walk[max(index - 3, 0) : index + 3]])
        for key, walk in walks.items()
        for index, row in enumerate(walk)
    ]
    assert_same_rows(result_df, expected)


@BLOCK_WIDTHS
def test_running_aggregates_span_blocks(spark, walks, width):
    result = make_series(spark, walks, width).running(
        sum=MergeableAggregate(F.sum, F.col("value")),
        max=MergeableAggregate(F.max, F.col("value")),
    )
    expected = [
        (
            key,
            seq,
            *(
                agg_func(value for _, value in walk[: index + 1])
                for agg_func in (sum, max)
            ),
        )
        for key, walk in walks.items()
        for index, (seq, _) in enumerate(walk)
    ]
    assert_same_rows(result.rows.select("key", "seq", "sum", "max"), expected)


@BLOCK_WIDTHS
def test_runs_of_equal_values_span_blocks(spark, walks, width):
    expected = []
    for key, walk in walks.items():
        runs = [list(run) for _, run in groupby(walk, lambda row: row[1])]
        for run, next_run in zip(runs, [*runs[1:], [[None]]]):
            if len(run) >= 3:
                expected.append(
                    (key, run[0][1], len(run), run[0][0], run[-1][0], next_run[0][0])
                )
    result_df = make_series(spark, walks, width).runs(
        "value", min_length=3, end=MergeableAggregate(F.max, F.col("seq"))
    )
    assert_same_rows(
        result_df.selectExpr(
            "key", "value", "length", "first.seq", "end", "next.seq AS next"
        ),
        expected,
    )


def test_strict_time_matches_worked_example(spark):
    points_df = spark.createDataFrame(
        enumerate([100, 100, 100, 102, 50, 500]), "seq bigint, raw_ns bigint"
    )
    result_df = with_strict_time(points_df, keys=[]).select("seq", "time_ns")
    assert_same_rows(result_df, enumerate([100, 101, 102, 103, 104, 500]))


@BLOCK_WIDTHS
def test_strict_time_matches_sequential_reference(spark, walks, width, setting):
    setting(BLOCK_MESSAGES.key, width)
    expected = [
        (key, seq, time)
        for key, walk in walks.items()
        for (seq, _), time in zip(
            walk,
            accumulate((raw for _, raw in walk), lambda prev, raw: max(raw, prev + 1)),
        )
    ]
    points_df = make_series(spark, walks, width).rows.withColumnRenamed(
        "value", "raw_ns"
    )
    assert_same_rows(
        with_strict_time(points_df, ["key"]).select("key", "seq", "time_ns"), expected
    )


def test_moving_average_handles_decay_underflow_in_long_series(spark):
    values = [float(index % 97) for index in range(30_000)]
    result_df = with_moving_average(
        make_series(spark, {"long": list(enumerate(values))}, 12_000, float), "value"
    )
    expected = accumulate(values, lambda ema, value: 0.1 * value + 0.9 * ema)
    assert_same_rows(result_df.select("seq", "ema"), enumerate(expected))


def test_moving_average_propagates_non_finite_values_across_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    values = [1.0, 2.0, 3.0, 4.0, np.inf, 5.0, 6.0, -np.inf, 7.0, 8.0, 9.0]
    result_df = with_moving_average(
        make_series(spark, dict.fromkeys("ab", list(enumerate(values))), 99, float),
        "value",
    )
    expected = list(
        enumerate(accumulate(values, lambda ema, value: 0.1 * value + 0.9 * ema))
    )
    assert_same_rows(result_df.select("seq", "ema"), expected * 2)


def test_page_summary_of_slow_ramp_stays_small():
    assert len(summarise_page(np.arange(60_000) / 1e5, 5)) < 100


@pytest.mark.parametrize("task_rows", [500, TASK_ROWS.default])
def test_deadband_tracks_last_emitted_value_through_noise_and_slow_ramps(
    spark, setting, task_rows
):
    setting(TASK_ROWS.key, task_rows)
    noise = [0, *[4, -4] * 1500]
    ramp = [index / 256 for index in range(3000)]
    series = make_series(
        spark,
        {"noise": list(enumerate(noise)), "ramp": list(enumerate(ramp))},
        1100,
        float,
    )
    expected = [
        ("noise", 0),
        ("noise", 3000),
        *(("ramp", seq) for seq in (0, 1281, 2562, 2999)),
    ]
    assert_same_rows(
        filter_by_deadband(series, "value", 5).select("key", "seq"), expected
    )


def test_long_series_is_distributed_across_partitions(spark, setting):
    points_df = spark.range(40_000).selectExpr(
        "id % 1 AS log_id", "'IMU' AS msg_type", "id AS seq", "id % 5 AS raw_ns"
    )
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_sizes = collect_rows(
        with_strict_time(points_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("time_ns"))
    )
    assert max(size for _, size in partition_sizes) < 40_000 / 5


def test_block_skewed_by_stuck_clock_is_split(spark, setting):
    setting(TASK_ROWS.key, 1000)
    df = spark.range(20_000).selectExpr(
        "id AS seq", "CASE WHEN id % 50 = 0 THEN id ELSE 7777 END AS time_ns"
    )
    series = BlockedSeries.by_time(df, [], ["time_ns", "seq"])
    assert max(size for _, size in collect_rows(series.per_block().count())) < 2000
    ordered_seqs = [seq for _, seq in sorted(collect_rows(df.select("time_ns", "seq")))]
    assert_same_rows(
        series.numbered("place").rows.select("place", "seq"), enumerate(ordered_seqs, 1)
    )


def test_export_line_numbering_is_distributed_for_repaired_stuck_clock(spark, setting):
    setting(TASK_ROWS.key, 1000)
    points_df = spark.range(20_000).selectExpr(
        "'IMU' AS measurement", "'kite' AS vehicle", "id AS time_ns"
    )
    assert (
        max(
            size
            for *_, size in collect_rows(
                order_for_export(points_df).per_block().count()
            )
        )
        < 2000
    )


def test_range_index_counts_boundaries_below_value(spark):
    boundaries = [-3, 0, 1, 5, 6]
    result_df = spark.range(-5, 9).select("id", range_index(F.col("id"), boundaries))
    assert_same_rows(
        result_df,
        [
            (value, sum(boundary < value for boundary in boundaries))
            for value in range(-5, 9)
        ],
    )
