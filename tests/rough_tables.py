"""Small input tables covering every data quality issue the library must handle.

All logs, tags and corrupted texts here are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetloom.sources.tables import SCHEMAS

MIDNIGHT_NS = 1_772_409_600 * 10**9
TICK_NS = 10_000_000
NAN, INF = math.nan, math.inf

TAGS = ["ant", "ant", "ant", "ANT ", "", None, "MÖWE", "a,b=c d\\"]
WIDE_LEAVES = {
    **{f"can_001_data_{byte}": "smallint" for byte in range(3)},
    "rs232_id": "int",
    **{f"sensor{sensor}_value_raw": "double" for sensor in range(1, 8)},
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

INVALID_PAYLOADS = [
    None,
    "",
    "  ",
    "17",
    "null",
    '"text"',
    '[{"value_raw": 1}]',
    "{}",
    '{"value_raw": 1',
    '{"value_raw": "cut',
    '{"value_raw": 1} trailing',
    '{"value_raw": 1}{"value_raw": 2}',
    '{"value_raw": 1},7]',
    '{"value_raw": NaN}',
    '{"value_raw": -Infinity}',
    '{"value_raw": 01}',
    '{"value_raw": 1.}',
    '{"value_raw": 1,}',
    "{'value_raw': 1}",
    '﻿{"value_raw": 1}',
    '{"value_raw": "tab\there"}',
]
EDGE_CASE_PAYLOADS = [
    '{"value_raw": "5", "value_filtered": 5}',
    '{"value_raw": true}',
    '{"value_raw": 3, "value_raw": null}',
    '{"value_raw": "x", "value_raw": 4e1, "value_filtered": 40}',
    '{"\\u0076alue_raw": 12}',
    '{"data": [1, 2, 3, 4, 5, 6, 7, 8.0]}',
    '{"data": [1, 2, 3, 4, 5, 6, 7, 256]}',
    '{"data": [1, 2, 3, 4, 5, 6, 7, -1]}',
    '{"data": [1, 2, 3, null, 5, 6, 7, 8]}',
    '{"data": [1, 2, 3, 4, 5, 6, 7, true]}',
    '{"data": [1, 2, 3, 4, 5, 6, 7, 8,]}',
    '{"data": [1, 2, 3, 4, 5, 6, 7, 8] junk}',
    '{"data": [1, 2, 3, 4, 5, 6, 7, 8]}}',
    '{"data": [1, 2, 3, 4, 5, 6, 7, 8], "data": "gone"}',
    '{"data": 0, "data": [255, 2, 3, 4, 170, 6, 7, -0]}',
    ' {\n"data" : [19,136,200,4,85,6,7,8]\n}\n',
    '{"data": [7]}',
    '{"data": {"0": 1}}',
    '{"a": {"b": 1}, "c": [2, 3]}',
    '{"a/b": 1, "a": {"b": null}}',
    '{"a": {"b": 2}, "a/b": 3, "a": {"b": 4.5}}',
    '{"c[0]": "first", "c": [[1, 2], {"z": 3}]}',
    '{"": {"": 1}, "e": {}, "l": [], "n": [null, [null]]}',
    '{"only": {"null\\":1": null, "empty": [[], {}]}}',
    '{"big": 9223372036854775807, "least": -9223372036854775808, "beyond": 9223372036854775808}',
    '{"mode": 1, "Mode": 2.0, "v.max": 3, "two words": "", "back`tick": true, "höhe": "\\u00e9\\n\\"7\\\\"}',
    '{"mode": 1.5, "Mode": 2, "userdata": [300], "two words": 5}',
]
PAYLOAD_SCHEMAS = [
    {
        "type": "object",
        "required": ["value_raw", "value_filtered"],
        "properties": {"value_raw": {"type": "number"}},
    },
    {
        "required": ["data"],
        "properties": {
            "data": {
                "type": "array",
                "minItems": 8,
                "maxItems": 8,
                "items": {"type": "integer", "minimum": 0, "maximum": 255},
            }
        },
    },
    {
        "properties": {
            "a": {"properties": {"b": {"type": ["integer", "null"]}}},
            "big": {"maximum": 9223372036854775806},
            "c": {"items": {"required": ["y"], "maximum": 2.5}},
            "userdata": {"minItems": 2},
        }
    },
]


def write_dirty_tables(
    output_dir: Path, base_dir: str | None = None, seed: int = 7
) -> str:
    rng = random.Random(seed)
    flight_messages = _generate_flight_messages(rng)
    tables = {
        "log_files": _generate_log_files(),
        "topic_messages": _simulate_redelivery(rng, _generate_topic_messages(rng)),
        "topic_channels": _generate_topic_channels(rng),
        "flight_messages": _simulate_redelivery(rng, flight_messages),
        "wide_rows": _simulate_redelivery(rng, _generate_wide_rows(rng)),
        "point_writes": _simulate_redelivery(
            rng, _generate_point_writes(rng, flight_messages)
        ),
        "payload_schemas": [
            *(
                (schema_id, f"schema{schema_id}", json.dumps(schema))
                for schema_id, schema in enumerate(PAYLOAD_SCHEMAS, 90)
            ),
            (98, "torn", '{"type": "obj'),
        ],
        "can_signals": [
            ("narrow_rpm", "can/0x002", 0, 2, 4900, 5100),
            ("crossed_limits", "can/0x002", 2, 1, 60, 40),
            ("longest", "can/0x001", 1, 7, None, None),
            ("too_long", "can/0x001", 0, 8, None, None),
            ("overhanging", "can/0x001", 7, 2, None, None),
            ("negative", "can/0x001", -1, 2, None, None),
            ("far", "can/0x001", 2**31 - 1, 2, None, None),
            ("unheard", "can/0x0FF", 0, 1, None, 3),
        ],
    }
    return write_tables(output_dir, tables, base_dir)


def write_tables(
    output_dir: Path, tables: dict[str, list[tuple]], base_dir: str | None = None
) -> str:
    """Write all input tables as Parquet, appending any given rows to those from `base_dir` if it is set."""
    for name, schema in SCHEMAS.items():
        columns = dict(column.split() for column in schema.split(",")) | (
            WIDE_LEAVES if name == "wide_rows" else {}
        )
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(
            rows,
            pa.schema(
                {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
            ),
        )
        if base_dir:
            table = pa.concat_tables(
                [pq.read_table(f"{base_dir}/{name}.parquet"), table],
                promote_options="default",
            )
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=5000)
    return str(output_dir)


def _simulate_redelivery(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 50
    return rng.sample(rows, len(rows))


def _log_ids(kind: str) -> range:
    """Return ten log IDs for the given log kind. The last two are missing from `log_files`."""
    first_id = {"topic": 100, "flight": 200, "wide": 300}[kind]
    return range(first_id, first_id + 10)


def _generate_log_files() -> list[tuple]:
    rows = [
        (
            log_id,
            "dock/reused.log",
            kind,
            tag,
            [None, "sensor_data", "", "bench/2"][i % 4],
            i * 42,
        )
        for kind in ("topic", "flight", "wide")
        for i, (log_id, tag) in enumerate(
            [*zip(_log_ids(kind), TAGS), (_log_ids(kind)[-1] + 50, "idle")]
        )
    ]
    return [
        (*row, datetime(2026, 3, 2) + timedelta(hours=hours)) for *row, hours in rows
    ]


def _start_ns(log_id: int) -> int:
    """Return a log's start time, chosen so that logs overlap around midnight, some around the Unix epoch."""
    return (
        (0 if log_id % 5 == 4 else MIDNIGHT_NS)
        - 2_000_000_000
        + log_id % 3 * 700_000_000
    )


def _maybe_corrupt_payload(rng: random.Random, fields: dict) -> str | None:
    return (
        rng.choice(INVALID_PAYLOADS + EDGE_CASE_PAYLOADS)
        if rng.random() < 0.06
        else json.dumps(fields)
    )


def _generate_topic_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for log_id in _log_ids("topic")[:-1]:
        messages, filtered = [], [0.0] * 3
        for step in range(90):
            tick = 10 * step + (150 if step > 60 else 0)
            for sensor in range(3):
                signal = (
                    60 * (step // 25 % 2)
                    + 20 * math.sin(step / (1 + sensor))
                    + rng.gauss(0, 2)
                )
                is_stuck = sensor == 2 and (log_id % 2 or 20 < step < 60)
                raw = 5 if is_stuck else round(signal + 400 * (rng.random() < 0.02), 3)
                filtered[sensor] += (0.3 if sensor == 1 else 0.1) * (
                    raw - filtered[sensor]
                )
                messages.append(
                    (
                        tick,
                        f"sensor/s{sensor}",
                        {"value_raw": raw, "value_filtered": filtered[sensor]},
                    )
                )
            counter = (65500 + step) % 65536
            rpm = int(4900 + 250 * math.sin(step / 4) + rng.gauss(0, 60))
            serial = [(250 + step) % 256, rng.randrange(256), 9]
            tick = step + 40 * (step // 20)
            messages += [
                (
                    tick,
                    "can/0x001",
                    {
                        "data": [
                            *divmod(counter, 256),
                            rng.randrange(256),
                            0,
                            0,
                            0,
                            0,
                            255,
                        ]
                    },
                ),
                (
                    tick,
                    "can/0x002",
                    {"data": [*divmod(rpm, 256), rng.randrange(130), 0, 0, 0, 0, 0]},
                ),
                (
                    tick,
                    "can/0x003",
                    {
                        "data": [
                            200,
                            0,
                            0,
                            0,
                            rng.choice([170, 85, 170, 85, 3]),
                            0,
                            0,
                            0,
                        ]
                    },
                ),
                (
                    20 * step,
                    "rs232/0x41",
                    {
                        "id": 65,
                        "data": [*serial, (sum(serial) + (step % 9 == 0)) % 256],
                    },
                ),
            ]
        serialized = [
            (tick, topic, _maybe_corrupt_payload(rng, fields))
            for tick, topic, fields in messages
            if rng.random() > 0.03
        ]
        serialized += [
            (tick, topic, _maybe_corrupt_payload(rng, {"value_raw": 1.5}))
            for tick, topic, _ in rng.sample(serialized, 8)
        ]
        serialized += [
            (rng.randrange(900), rng.choice(["diag", "diag/a", "Sensor/s0"]), text)
            for text in EDGE_CASE_PAYLOADS
        ]
        health = json.dumps({f"fan{log_id % 2}": 1, "t": [1, 1.5, "x"][log_id % 3]})
        serialized += [(50 * step, "health", health) for step in range(4)]
        serialized.sort(
            key=lambda entry: entry[0]
            + (rng.randrange(200) if rng.random() < 0.03 else 0)
        )
        for i, (tick, topic, text) in enumerate(serialized):
            publish_ns = (
                _start_ns(log_id)
                + tick * TICK_NS
                + rng.choice([0] * 30 + [-1, 5_000_000])
            )
            is_outlier = rng.random() < 0.02
            latency = (
                rng.choice([-7, 50_000_000, 900_000_000])
                if is_outlier
                else rng.randrange(10**6, 5 * 10**6)
            )
            payload = (
                b'{"note": "caf\xe9"}'
                if rng.random() < 0.003
                else None if text is None else text.encode()
            )
            rows.append(
                (
                    log_id,
                    2 * i + rng.randrange(2),
                    topic,
                    publish_ns + latency,
                    publish_ns,
                    payload,
                )
            )
    duplicate_log = [
        (_log_ids("topic")[-1], 3 * seq - 40, *rest)
        for log_id, seq, *rest in rows
        if log_id == 104
    ]
    return [*rows, *duplicate_log, (-1, 0, "", 5, 5, None), (-2, 0, "", 5, 5, b"")]


def _generate_topic_channels(rng: random.Random) -> list[tuple]:
    schema_ids = {
        "sensor/s0": 90,
        "sensor/s1": 98,
        "sensor/mute": 90,
        "can/0x001": 91,
        "can/0x002": 99,
        "diag": 92,
    }
    return [
        (
            log_id,
            topic,
            schema_id,
            rng.choice([None, 0, 4, 88, 89, 200]) if log_id % 4 else None,
        )
        for log_id in (*_log_ids("topic")[1:], 159, 999)
        for topic, schema_id in [*schema_ids.items(), ("health", None)]
    ]


def _generate_flight_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for log_id in _log_ids("flight"):
        clock = _start_ns(log_id) / 1e9
        lat = rng.choice([0.0, 0.512, -8.192])
        lng = rng.choice([0.0, 65.536])
        for i in range(180):
            clock += rng.choice([0, 0, 0, 0.25, 0.25, 0.5]) - 8 * (rng.random() < 0.01)
            lat = lat + rng.gauss(0, 0.0005)
            lng = lng + rng.gauss(0, 0.0005)
            position = {"Lat": lat, "Lng": lng, "Alt": i}
            fields_by_type = {
                "GPS": {
                    "Status": rng.choice([1, 3, 3, 4.0]),
                    "NSats": rng.randrange(20),
                    **position,
                },
                "BAT": {
                    "Volt": rng.uniform(14, 17),
                    "Curr": rng.choice([2, 7.5, "7.5"]),
                    "Temp": None,
                },
                "ATT": {"Roll": rng.gauss(0, 5), "DesRoll": rng.choice([0, 1.5, None])},
                "VIBE": {
                    "VibeZ": rng.uniform(0, 30),
                    "Clip": rng.choice([0, [1, 2]]),
                    "ok": rng.random() < 0.5,
                },
                "MODE": {"Mode": rng.choice([1, 1, 2, 2.0, "3"])},
                "PARM": {
                    "Name": rng.choice(["GAIN", "gain", "", 7]),
                    "Value": rng.choice([1, 1.0, 1, 2.5, None]),
                },
                "ERR": {"Subsys": rng.choice([3, 3.5]), "ECode": 1},
                rng.choice(["FMT", "ISBD", "Fmt", "", "a/b=ü %", "007"]): {
                    "vehicle": "clash",
                    "time_ns": 1,
                },
            }
            msg_type = rng.choice([*fields_by_type, "GPS"])
            timestamp_s = (
                rng.choice([None, NAN, INF, -9e9]) if rng.random() < 0.04 else clock
            )
            fields_json = _maybe_corrupt_payload(
                rng, {"mavpackettype": msg_type} | fields_by_type[msg_type]
            )
            rows.append(
                (
                    log_id,
                    3 * i - 20 + rng.randrange(3),
                    msg_type,
                    timestamp_s,
                    fields_json,
                )
            )
    return [*rows, (280, 0, "FMT", 1.0, "{}"), (281, 0, "GPS", None, "{}")]


def _generate_wide_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for log_id in _log_ids("wide"):
        entries = []
        for step in range(40):
            tick = 10 * step + (51 if step > 30 else 0)
            load = rng.choice([0, 10, 30]) + rng.gauss(0, 1)
            temperature = rng.gauss(0, 3)
            for sensor in range(1, 7):
                value = (
                    sensor * load
                    + (3 - sensor) ** 2 * temperature
                    + rng.gauss(1000, 1)
                    + 90 * (rng.random() < 0.004)
                )
                value = rng.choice([NAN, INF]) if rng.random() < 0.02 else value
                entries.append((tick, {f"sensor{sensor}_value_raw": value}))
            entries.append(
                (
                    tick + step % 2,
                    {
                        f"can_001_data_{byte}": rng.randrange(3)
                        for byte in range(step % 4)
                    },
                )
            )
            entries += [(tick, {"rs232_id": 65})] * (step % 9 == 0)
            entries += [(tick, {"sensor2_value_raw": rng.choice([NAN, 1000.0])})] * (
                step % 11 == 0
            )
        for seq, (tick, leaf_values) in enumerate(entries):
            publish_ns = _start_ns(log_id) + tick * TICK_NS
            times = (
                None if log_id == 303 else publish_ns + seq,
                None if log_id == 306 or seq % 97 == 5 else publish_ns,
            )
            rows.append(
                (log_id, seq + seq // 13, *times, *map(leaf_values.get, WIDE_LEAVES))
            )
    return rows


def _generate_point_writes(
    rng: random.Random, flight_messages: list[tuple]
) -> list[tuple]:
    timestamps = sorted(
        {int(row[3] * 1e9) for row in flight_messages if row[3] and abs(row[3]) < 2e9}
    )[::12]
    timestamps += [
        timestamps[-1] + gap for gap in (10**10, 2 * 10**10 + 1, 3 * 86_400 * 10**9)
    ]
    fields = [
        ("GPS", "Spd"),
        ("GPS", "Status"),
        ("BAT", "Curr"),
        ("a/b=ü %", "odd, name=\n"),
        ("", "vehicle"),
    ]
    rows = []
    for write_id in range(1500):
        time_ns = rng.choice(timestamps)
        delay_us = rng.choice([1000, 5000, 60_000_000, 60_000_001, 7_200_000_000])
        received_at = datetime(1970, 1, 1) + timedelta(
            microseconds=time_ns // 1000 + delay_us
        )
        number = rng.choice(
            [
                None,
                None,
                NAN,
                -INF,
                3.0,
                3.0,
                1e21,
                rng.uniform(-2, 30),
                rng.uniform(-2, 30),
            ]
        )
        text = rng.choice([None, None, None, None, "", "12", 'say "hi"\\\nbye'])
        measurement, field_name = rng.choice(fields)
        rows.append(
            (
                7 * write_id,
                received_at,
                measurement,
                rng.choice([*TAGS, " "]),
                time_ns,
                field_name,
                number,
                text,
            )
        )
    return rows
