"""Edge cases for clustering, linear models, patch labelling, interval overlaps and sketches."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetloom.operators import clustering
from fleetloom.operators.clipping import clip_outliers
from fleetloom.operators.clustering import ConvergenceError, cluster
from fleetloom.operators.intervals import overlapping_pairs
from fleetloom.operators.moments import LinearModel, Moments
from fleetloom.operators.patches import label_patches
from fleetloom.operators.segmentation import segment_by_change_points
from fleetloom.reports.estimates import (
    build_daily_latency_sketches,
    find_frequent_frames,
    estimate_latency_quantiles,
    sample_per_topic,
)
from fleetloom.session import TASK_ROWS
from tests.helpers import assert_same_rows, collect_rows


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_cluster_count_is_min_of_k_and_distinct_values_even_for_close_values(
    spark, distinct
):
    df = spark.range(5 * distinct).selectExpr("0.1D + (id div 5) / 1000 AS x")
    assignments = collect_rows(
        cluster(df, ["x"], 4).select("x", "cluster_no").distinct()
    )
    assert len(assignments) == distinct
    assert {cluster_no for _, cluster_no in assignments} == set(range(min(distinct, 4)))


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        cluster(
            spark.range(3000).selectExpr(
                "sin(id) AS x", "sin(id * id) AS y", "cos(id / 3) AS z"
            ),
            "xyz",
            12,
        )


@pytest.mark.parametrize("task_rows", [1, 100])
def test_clipping_keeps_value_at_exactly_three_sigma_for_any_group_size(
    spark, setting, task_rows
):
    setting(TASK_ROWS.key, task_rows)
    groups = {
        "edge": [0] * 9 + [7],
        "beyond": [0] * 10 + [7],
        "vast": [2**63 - 1] * 9 + [-(2**63)],
    }
    rows = [(name, value) for name in groups for value in groups[name]]
    df = spark.createDataFrame(rows, "name string, value long")
    result_df = clip_outliers(df, ["name"], "value").select("name", "kept", "rounds")
    assert_same_rows(result_df, [("edge", 10, 0), ("beyond", 10, 1), ("vast", 10, 0)])


def test_constant_and_collinear_columns_do_not_break_fit_or_cause_anomalies(
    spark, tmp_path
):
    df = spark.range(100).selectExpr(
        "id / 7 AS x", "id / 3 AS twin", "0.1D AS constant", "1e6 + id AS target"
    )
    LinearModel.fit(df, ["x", "twin", "constant"], "target").save(
        spark, f"{tmp_path}/model"
    )
    abs_error = F.abs(
        LinearModel.load(spark, f"{tmp_path}/model").prediction() - F.col("target")
    )
    anomaly_score = Moments.of(df, df.columns).distance_from_components(1)
    assert collect_rows(df.agg(F.max(abs_error) < 1e-6, F.max(anomaly_score))) == [
        (True, 0)
    ]


def test_connected_patch_gets_one_label_across_tiles(spark):
    horizontal_cells = [(y, x) for y in range(-20, 21, 4) for x in range(-20, 21)]
    vertical_cells = [
        (y + step, 21 if y % 8 else -21)
        for y in range(-20, 20, 4)
        for step in (1, 2, 3)
    ]
    isolated_cells = [(-18, 0), (2, -1)]
    result_df = label_patches(
        spark.createDataFrame(
            horizontal_cells + vertical_cells + isolated_cells, "cell_y int, cell_x int"
        ),
        tile_sides=(4, 16),
    )
    expected_connected = [
        (*cell, *min(horizontal_cells + vertical_cells))
        for cell in horizontal_cells + vertical_cells
    ]
    assert_same_rows(
        result_df, expected_connected + [(*cell, *cell) for cell in isolated_cells]
    )


def test_overlapping_intervals_of_any_length_are_paired_once(spark):
    rng = random.Random(11)
    starts = [
        rng.randrange(-(10**exponent), 10**exponent)
        for exponent in rng.choices(range(19), k=120)
    ]
    intervals = [
        (None, i, start, start + rng.randrange(10 ** rng.randrange(19)))
        for i, start in enumerate(starts)
    ]
    overlaps = {
        (a[1], b[1]): min(a[3], b[3]) - max(a[2], b[2])
        for a, b in combinations(intervals, 2)
    }
    df = spark.createDataFrame(
        intervals, "key string, no int, start_ns long, end_ns long"
    )
    pairs_df = overlapping_pairs(df, ["key"], "no")
    assert_same_rows(
        pairs_df.select(
            F.least("earlier", "later"), F.greatest("earlier", "later"), "overlap_ns"
        ),
        [
            (*pair, overlap_ns)
            for pair, overlap_ns in overlaps.items()
            if overlap_ns >= 0
        ],
    )


def test_many_identical_intervals_produce_all_pairs(spark):
    intervals_df = spark.range(700).selectExpr(
        "'same' AS key", "id", "5L AS start_ns", "9L AS end_ns"
    )
    pairs_df = overlapping_pairs(intervals_df, ["key"], "id")
    assert collect_rows(
        pairs_df.agg(F.count("*"), F.count_distinct("earlier", "later"))
    ) == [(700 * 699 // 2,) * 2]


@pytest.fixture(scope="module")
def busy_topic(spark):
    """Return 200,000 frames over two days, with latencies increasing from 0; every 40th is the same idle frame."""
    data_expr = "if(id % 40 = 0, array_repeat(255L, 8), array(0, 0, 0, 0, 0, id div 65536, id div 256 % 256, id % 256))"
    return spark.range(200_000).selectExpr(
        "1L AS log_id",
        "id AS seq",
        "'can/0x001' AS topic",
        "id % 2 * 86400000000000 AS publish_time_ns",
        "publish_time_ns + id AS log_time_ns",
        f"CAST(to_json(named_struct('data', {data_expr})) AS BINARY) AS payload",
    )


def test_sketches_stay_within_error_bounds_at_capacity(busy_topic):
    quantiles = collect_rows(
        estimate_latency_quantiles(build_daily_latency_sketches(busy_topic)).select(
            "pct", "latency_ns"
        )
    )
    assert len(quantiles) == 9
    assert all(
        abs(latency / 2000 - percentile) < 0.25 for percentile, latency in quantiles
    )
    assert collect_rows(find_frequent_frames(busy_topic)) == [
        ("can/0x001", "F" * 16, 200_000, pytest.approx(5000, abs=500))
    ]


def test_sample_does_not_depend_on_row_order(busy_topic):
    assert_same_rows(
        sample_per_topic(busy_topic.repartition(5)),
        collect_rows(sample_per_topic(busy_topic)),
    )


def brute_force_segment_starts(values: np.ndarray) -> list[int]:
    starts, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        n_left = np.arange(10, stop - start - 9)
        n_right = stop - start - n_left
        prefix_sums = np.cumsum(values[start:stop] - values[start])
        mean_diff = (
            prefix_sums[n_left - 1] / n_left
            - (prefix_sums[-1] - prefix_sums[n_left - 1]) / n_right
        )
        gains = mean_diff**2 * n_left * n_right / (stop - start)
        costs = values[start:stop].var() * (stop - start) - gains
        if gains.max(initial=0) > 1000:
            split_index = start + n_left[np.argmax(costs <= costs.min() * (1 + 1e-9))]
            pending += [(start, split_index), (split_index, stop)]
        else:
            starts.append(int(start))
    return starts


def detect_segment_starts(spark, series: dict[str, np.ndarray]) -> list[tuple]:
    rows = [
        (name, seq, seq, value)
        for name, values in series.items()
        for seq, value in enumerate(values.tolist())
    ]
    readings_df = spark.createDataFrame(
        rows, "name string, publish_time_ns long, seq long, level double"
    )
    return collect_rows(
        segment_by_change_points(readings_df, ["name"], "level", 10, 1000).select(
            "name", "start_seq"
        )
    )


@pytest.mark.parametrize("task_rows", [3000, TASK_ROWS.default])
def test_segmentation_of_long_series_matches_brute_force(spark, setting, task_rows):
    setting(TASK_ROWS.key, task_rows)
    rng = np.random.default_rng(2)
    series = {
        "wave": 20 * np.sin(np.arange(20_000) / 40) + rng.normal(size=20_000),
        "walk": 1e6 + np.cumsum(rng.normal(size=30_000)),
        "flat": np.full(9000, 1e18 / 3),
    }
    expected = [
        (name, start)
        for name, values in series.items()
        for start in brute_force_segment_starts(values)
    ]
    for spike in (1e15, 1e18, 3.4e38):
        series[str(spike)] = np.where(
            np.arange(40_000) == 50, spike, np.repeat([10.0, 60.0], 20_000)
        )
        expected += [(str(spike), start) for start in (0, 41, 51, 20_000)]
    assert_same_rows(detect_segment_starts(spark, series), expected)


def test_segmentation_pass_count_is_independent_of_sine_period_count(spark, setting):
    setting(TASK_ROWS.key, 2000)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for length in (2600, 26_000):
        wave, folders_before = 20 * np.sin(np.arange(length) / 8), set(
            checkpoint_dir.iterdir()
        )
        actual = detect_segment_starts(spark, {"sine": wave})
        assert_same_rows(
            actual, [("sine", start) for start in brute_force_segment_starts(wave)]
        )
        new_checkpoints = sorted(
            folder.name.rpartition("-")[0]
            for folder in set(checkpoint_dir.iterdir()) - folders_before
        )
        assert new_checkpoints == ["page-values", "page-walk", "pages"]
