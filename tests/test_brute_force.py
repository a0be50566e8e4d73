"""Check named queries that have no SQL equivalent against brute-force results or their error bounds."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise, product

import numpy as np
import pytest

from fleetloom.jobs.line_export import build_point_lines
from fleetloom.plans import buses, flights, sensors, store, topics, wide
from fleetloom.session import TASK_ROWS
from fleetloom.sources.tables import read_table
from fleetloom.store.cells import writes_to_cells, get_latest_cells
from tests.brute_force import (
    load_readings_by_channel,
    load_core_samples,
    group_by,
    is_number,
    load,
    parse_json_object,
    load_vehicles_by_log,
)
from tests.helpers import assert_same_rows, duckdb_over, collect_rows

VALIDATION_STATUSES = [
    "missing_key",
    "wrong_type",
    "wrong_length",
    "out_of_range",
    "valid",
]
PYTHON_TYPES = {
    "integer": [int],
    "number": [int, float],
    "boolean": [bool],
    "string": [str],
    "null": [type(None)],
    "array": [list],
    "object": [dict],
}


def latency(message: dict) -> int:
    return message["log_time_ns"] - message["publish_time_ns"]


def iter_schema_violations(value: object, schema: dict):
    type_names = schema.get("type", list(PYTHON_TYPES))
    if not any(
        type(value) in PYTHON_TYPES[name]
        for name in ([type_names] if isinstance(type_names, str) else type_names)
    ):
        yield "wrong_type"
    if is_number(value) and not schema.get("minimum", value) <= value <= schema.get(
        "maximum", value
    ):
        yield "out_of_range"
    if isinstance(value, list):
        if (
            not schema.get("minItems", 0)
            <= len(value)
            <= schema.get("maxItems", len(value))
        ):
            yield "wrong_length"
        for item in value:
            yield from iter_schema_violations(item, schema.get("items", {}))
    if isinstance(value, dict):
        if set(schema.get("required", [])) - set(value):
            yield "missing_key"
        for key, child in value.items():
            yield from iter_schema_violations(
                child, schema.get("properties", {}).get(key, {})
            )


def parse_line_protocol(line: str) -> tuple:
    name_pattern = r"(?:[^\\, =\n]|\\.)*"
    field_pattern = rf'({name_pattern})=("(?:[^\\"\n]|\\.)*"|[-+.\dE]+)'

    def unescape(text: str | None) -> str | None:
        return text and re.sub(
            r"\\(.)", lambda escape: "\n" if escape[1] == "n" else escape[1], text
        )

    parts = re.fullmatch(
        rf"({name_pattern})(?:,vehicle=({name_pattern}))? ((?:{field_pattern},?)+) (-?\d+)",
        line,
    )
    fields = [
        (unescape(key), unescape(value[1:-1]) if value[0] == '"' else float(value))
        for key, value in re.findall(field_pattern, parts[3])
    ]
    return unescape(parts[1]), unescape(parts[2]), int(parts[6]), fields


def test_line_protocol_export_round_trip(spark, data_dir):
    points = {}
    for write in load(data_dir, "point_writes", ("write_id",)):
        number = write["value_num"]
        text = write["value_text"]
        if number is not None or text is not None:
            fields = points.setdefault(
                (write["measurement"], write["vehicle"] or None, write["time_ns"]), {}
            )
            fields[write["field_name"]] = (
                number if number is not None and math.isfinite(number) else text
            )
    expected = {
        key: sorted(item for item in fields.items() if item[1] is not None)
        for key, fields in points.items()
    }

    lines = collect_rows(store.point_line_export(spark, data_dir))
    assert {row[:3] for row in lines} == {
        key for key, fields in expected.items() if fields
    }
    for *key, _, field_count, line in lines:
        assert parse_line_protocol(line) == (*key, expected[tuple(key)])
        assert field_count == len(expected[tuple(key)])


def test_exported_lines_are_batched_in_time_order(spark, data_dir):
    cells = get_latest_cells(
        writes_to_cells(read_table(spark, data_dir, "point_writes"))
    )
    for lines in group_by(
        build_point_lines(cells, lines_per_batch=50).collect(),
        lambda line: line.measurement,
    ).values():
        sorted_lines = sorted(
            lines, key=lambda line: (line.time_ns, line.vehicle or "")
        )
        assert [line.batch_no for line in sorted_lines] == [
            i // 50 for i in range(len(lines))
        ]


def expected_clipped_baselines(data_dir: str):
    vehicles_by_log = load_vehicles_by_log(data_dir)
    groups = group_by(
        load(data_dir, "topic_messages"),
        lambda m: (vehicles_by_log.get(m["log_id"]), m["topic"]),
    )
    for key, messages in groups.items():
        latencies, passes = list(map(latency, messages)), 0
        while True:
            mean = Fraction(sum(latencies), len(latencies))
            variance = (
                Fraction(sum(value * value for value in latencies), len(latencies))
                - mean * mean
            )
            inliers = [
                value for value in latencies if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == latencies:
                break
            latencies, passes = inliers, passes + 1
        yield *key, len(messages), len(latencies), passes, float(mean), math.sqrt(
            variance
        )


def test_clipped_latency(spark, data_dir):
    assert_same_rows(
        topics.latency_clipped_baseline(spark, data_dir),
        expected_clipped_baselines(data_dir),
    )


def test_clipped_latency_when_groups_exceed_task_row_limit(spark, rough_dir, setting):
    setting(TASK_ROWS.key, 100)
    assert_same_rows(
        topics.latency_clipped_baseline(spark, rough_dir),
        expected_clipped_baselines(rough_dir),
    )


def expected_level_segments(data_dir: str):
    def cost(values: np.ndarray) -> float:
        return len(values) * values.var()

    def split(readings: list[tuple]):
        values = np.array([reading[2] for reading in readings])
        costs = {
            i: cost(values[:i]) + cost(values[i:]) for i in range(10, len(values) - 9)
        }
        min_cost = min(costs.values(), default=math.inf)
        if cost(values) - min_cost > 1000:
            split_index = min(
                i for i, total in costs.items() if total <= min_cost * (1 + 1e-9)
            )
            yield from split(readings[:split_index])
            yield from split(readings[split_index:])
        else:
            yield readings[0][1], readings[0][0], readings[-1][0], len(values), float(
                values.mean()
            )

    channels = load_readings_by_channel(data_dir)
    return [
        (*channel, *segment)
        for channel, readings in channels.items()
        for segment in split(readings)
    ]


def test_change_points(spark, data_dir):
    assert_same_rows(
        sensors.sensor_change_points(spark, data_dir), expected_level_segments(data_dir)
    )


def test_change_points_when_series_exceed_task_row_limit(spark, rough_dir, setting):
    setting(TASK_ROWS.key, 60)
    assert_same_rows(
        sensors.sensor_change_points(spark, rough_dir),
        expected_level_segments(rough_dir),
    )


def test_deadband_compression_matches_sequential_reference(spark, data_dir):
    expected = set()
    for (log_id, topic), readings in load_readings_by_channel(data_dir).items():
        retained = readings[:1]
        for reading in readings:
            if abs(reading[2] - retained[-1][2]) > 5:
                retained.append(reading)
        expected |= {
            (log_id, seq, topic, time, value)
            for time, seq, value in [*retained, readings[-1]]
        }
    assert_same_rows(sensors.sensor_deadband_compress(spark, data_dir), expected)


def test_forecast_weights(spark, data_dir):
    examples = {}
    for (_, topic), readings in load_readings_by_channel(data_dir).items():
        times, values = zip(*{time: value for time, _, value in readings}.items())
        for start in range(len(times) - 3):
            if all(
                later - earlier <= 150_000_000
                for earlier, later in pairwise(times[start : start + 4])
            ):
                examples.setdefault(topic, []).append(
                    np.diff(values[start : start + 4])
                )
    expected = []
    for topic, deltas in examples.items():
        features, targets = np.array(deltas)[:, 1::-1], np.array(deltas)[:, 2]
        weights, _, rank, _ = np.linalg.lstsq(features, targets)
        if len(deltas) >= 20 and rank == 2:
            errors = (
                math.sqrt(np.square(residuals).mean())
                for residuals in (targets - features @ weights, targets)
            )
            expected.append((topic, len(deltas), *weights.tolist(), *errors))
    assert_same_rows(sensors.sensor_forecast(spark, data_dir), expected)


def test_operating_areas(spark, data_dir):
    visits = {}
    for message in load(data_dir, "flight_messages"):
        fields, time = (
            parse_json_object(message["fields_json"]) or {},
            message["timestamp_s"],
        )
        status, lat, lng = (
            fields[key] if is_number(fields.get(key)) else math.nan
            for key in ("Status", "Lat", "Lng")
        )
        is_timestamped_gps = (
            message["msg_type"] == "GPS" and time is not None and abs(time) < 9e9
        )
        if is_timestamped_gps and status >= 3 and abs(lat) <= 90 and abs(lng) <= 180:
            visits.setdefault(
                (math.floor(lat * 1000), math.floor(lng * 1000)), []
            ).append(message["log_id"])

    expected, unassigned = [], set(visits)
    while unassigned:
        area = [unassigned.pop()]
        for y, x in area:
            neighbors = unassigned & set(product((y - 1, y, y + 1), (x - 1, x, x + 1)))
            area += neighbors
            unassigned -= neighbors
        log_ids = {log_id for cell in area for log_id in visits[cell]}
        expected += [
            (*cell, len(visits[cell]), *min(area), len(area), len(log_ids))
            for cell in area
        ]
    assert_same_rows(flights.operating_areas(spark, data_dir), expected)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    messages = load(data_dir, "topic_messages")
    groups = group_by(messages, lambda m: (m["topic"], None)) | group_by(
        messages,
        lambda m: (
            m["topic"],
            np.datetime64(m["publish_time_ns"], "ns").astype("datetime64[D]").item(),
        ),
    )
    actual = collect_rows(topics.approx_latency_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, percent) for key in groups for percent in (50, 90, 99)
    )
    for topic, day, percent, size, estimate in actual:
        exact = sorted(map(latency, groups[topic, day]))
        low, high = (
            exact[math.ceil(len(exact) * (percent + tolerance) / 100) - 1]
            for tolerance in (-0.5, 0.5)
        )
        assert size == len(exact)
        assert low <= estimate <= high


def test_stored_row_estimates_are_within_tolerance(spark, data_dir):
    exact = duckdb_over(data_dir).sql("""
        SELECT target, grouping(tag) = 1, tag, count(*), count(DISTINCT (tag, publish_time_ns))
        FROM (SELECT *, coalesce(nullif(measurement, ''), 'sensor_data') AS target, nullif(vehicle, '') AS tag
              FROM topic_messages LEFT JOIN log_files USING (log_id))
        GROUP BY target, ROLLUP (tag)
    """)
    actual = {
        row[:4]: row[4]
        for row in collect_rows(topics.approx_stored_rows(spark, data_dir))
    }
    assert actual == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact.fetchall()
    }


def test_frequent_frames_include_all_heavy_hitters_and_exclude_rare_patterns(
    spark, data_dir
):
    pattern_counts = Counter()
    topic_counts = Counter()
    for message in load(data_dir, "topic_messages"):
        data = (parse_json_object(message["payload"]) or {}).get("data")
        is_frame = (
            isinstance(data, list)
            and len(data) == 8
            and all(type(b) is int and 0 <= b < 256 for b in data)
        )
        if is_frame and message["topic"].startswith("can/"):
            pattern_counts[message["topic"], bytes(data).hex().upper()] += 1
            topic_counts[message["topic"]] += 1

    actual = collect_rows(buses.approx_frequent_frames(spark, data_dir))
    frequent = {
        key
        for key, count in pattern_counts.items()
        if count >= 0.02 * topic_counts[key[0]]
    }
    assert frequent and frequent <= {row[:2] for row in actual}
    for topic, pattern, frame_count, estimate in actual:
        assert frame_count == topic_counts[topic]
        assert (
            abs(estimate - pattern_counts[topic, pattern])
            <= 0.01 * frame_count
            <= pattern_counts[topic, pattern]
        )


def test_sample_is_uniform_and_weighted_per_topic(spark, data_dir):
    samples = group_by(
        collect_rows(topics.topic_message_sample(spark, data_dir)), lambda row: row[2]
    )
    for topic, messages in group_by(
        load(data_dir, "topic_messages"), lambda m: m["topic"]
    ).items():
        sorted_keys = sorted(
            (m["publish_time_ns"], m["log_id"], m["seq"]) for m in messages
        )
        indices = {
            sorted_keys.index((time, log_id, seq))
            for log_id, seq, _, time, _ in samples[topic]
        }
        assert len(indices) == len(samples[topic]) == min(50, len(messages))
        assert sum(row[4] for row in samples[topic]) == pytest.approx(len(messages))
        assert (
            len(messages) <= 50
            or 8 <= sum(i < len(messages) / 2 for i in indices) <= 42
        )


def standardised(samples: dict) -> np.ndarray:
    values = np.array(list(samples.values()))
    return (values - values.mean(axis=0)) / values.std(axis=0)


def test_anomaly_scores(spark, data_dir):
    samples = load_core_samples(data_dir)
    points = standardised(samples)
    principal_components = np.linalg.svd(points, full_matrices=False).Vh[:3]
    scores = np.square(
        points - points @ principal_components.T @ principal_components
    ).sum(axis=1)
    expected = [
        (*key, score, bool(score > 10 * scores.mean()))
        for key, score in zip(samples, scores.tolist())
    ]
    assert_same_rows(wide.sensor_anomaly_scores(spark, data_dir), expected)


def test_operating_modes_are_close_to_best_reference_kmeans_run(spark, data_dir):
    samples = load_core_samples(data_dir)
    points = standardised(samples)

    def centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = (
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        )
        return np.array(
            [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
        )

    def compute_kmeans_cost(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = np.linalg.norm(points - initial_centroids[:, None], axis=2).argmin(
            axis=0
        )
        for _ in range(50):
            labels = centroid_distances(labels).argmin(axis=0)
        return np.square(centroid_distances(labels).min(axis=0)).sum()

    actual = {
        row[:2]: row[2:]
        for row in collect_rows(wide.operating_mode_clusters(spark, data_dir))
    }
    assert actual.keys() == samples.keys()
    labels, actual_distances = (
        np.array(column) for column in zip(*map(actual.get, samples))
    )
    assert set(labels) == {0, 1, 2, 3}
    assert actual_distances == pytest.approx(
        centroid_distances(labels)[labels, np.arange(len(points))]
    )
    assert (centroid_distances(labels).argmin(axis=0) == labels).mean() >= 0.99
    assert np.square(actual_distances).sum() <= 1.05 * min(
        map(compute_kmeans_cost, range(20))
    )


def test_virtual_sensor_matches_least_squares_on_held_out_logs(spark, data_dir):
    samples = load_core_samples(data_dir)
    held_out = sorted({log_id for log_id, _ in samples})[2::3]
    training = np.array(
        [
            [1, *values]
            for (log_id, _), values in samples.items()
            if log_id not in held_out
        ]
    )
    weights = np.linalg.lstsq(training[:, :-1], training[:, -1])[0]
    expected = [
        (*key, values[-1], float(weights @ [1, *values[:-1]]))
        for key, values in samples.items()
        if key[0] in held_out
    ]
    assert_same_rows(wide.virtual_sensor_model(spark, data_dir), expected)
