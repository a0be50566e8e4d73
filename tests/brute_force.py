"""Brute-force, in-memory reference implementations of the library's logic."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq


def load(
    data_dir: str, table: str, key_columns: tuple[str, ...] = ("log_id", "seq")
) -> list[dict]:
    """Load a table's rows, deduplicated and sorted by `key_columns`."""
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return [
        row
        for _, row in sorted(
            {tuple(row[name] for name in key_columns): row for row in rows}.items()
        )
    ]


def load_vehicles_by_log(data_dir: str) -> dict[int, str | None]:
    return {
        log["log_id"]: log["vehicle"] or None
        for log in load(data_dir, "log_files", ("log_id",))
    }


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_json_object(raw: bytes | str | None) -> dict | None:
    """Parse a JSON object, or return None for any other input. Duplicate keys keep their last value and position."""

    def deduplicate_keys(pairs: list[tuple]) -> dict:
        return {
            key: value
            for i, (key, value) in enumerate(pairs)
            if key not in dict(pairs[i + 1 :])
        }

    def parse_int(text: str) -> float:
        return int(text) if -(2**63) <= int(text) < 2**63 else float(text)

    try:
        text = raw.decode() if isinstance(raw, bytes) else raw or ""
        document = json.loads(
            text,
            object_pairs_hook=deduplicate_keys,
            parse_int=parse_int,
            parse_constant=int,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def is_number(value: object) -> bool:
    return type(value) in (int, float)


def load_readings_by_channel(
    data_dir: str,
) -> dict[tuple[int, str], list[tuple[int, int, float]]]:
    """Return sorted (publish_time_ns, seq, value_raw) readings for each log and topic."""
    channels = defaultdict(list)
    for message in load(data_dir, "topic_messages"):
        value = (parse_json_object(message["payload"]) or {}).get("value_raw")
        if message["topic"].startswith("sensor/") and is_number(value):
            reading = (message["publish_time_ns"], message["seq"], float(value))
            channels[message["log_id"], message["topic"]].append(reading)
    return {channel: sorted(readings) for channel, readings in channels.items()}


def load_core_samples(data_dir: str) -> dict[tuple[int, int], list[float]]:
    """Return the latest finite values of sensors 1 to 6 per log and publish time, dropping incomplete samples."""
    samples = defaultdict(dict)
    for row in load(data_dir, "wide_rows"):
        for sensor in range(1, 7):
            value = row[f"sensor{sensor}_value_raw"]
            if (
                row["publish_time"] is not None
                and value is not None
                and math.isfinite(value)
            ):
                samples[row["log_id"], row["publish_time"]][sensor] = value
    return {
        key: [values[sensor] for sensor in range(1, 7)]
        for key, values in samples.items()
        if len(values) == 6
    }
