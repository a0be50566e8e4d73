"""Tests for reading raw vehicle logs. All files, including their corruption, are synthetic."""

import base64
import json
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fleetloom.sources.flight_binary import read_flight_logs
from fleetloom.sources.log_paths import (
    split_into_byte_ranges,
    list_files,
    list_stored_files,
    spread,
)
from tests.helpers import assert_same_rows, collect_rows, table

RANGE_SIZES = pytest.mark.parametrize("range_bytes", [701, 2**20])
MCAP_MAGIC = b"\x89MCAP0\r\n"


def encode_flight_record(type_id: int, struct_format: str, *values) -> bytes:
    return bytes([0xA3, 0x95, type_id]) + struct.pack(f"<{struct_format}", *values)


def encode_fmt_record(type_id: int, length: int, *text_fields: str) -> bytes:
    return encode_flight_record(
        0x80, "BB4s16s64s", type_id, length, *map(str.encode, text_fields)
    )


@RANGE_SIZES
def test_flight_log_decoding_skips_corrupt_bytes(spark, tmp_path, range_bytes):
    def encode_imu_record(index: int) -> bytes:
        # The bytes of the last field look like the header of another IMU record.
        return encode_flight_record(
            2, "QfI", 5_000_000 + 250_000 * index, index, 0x000295A3
        )

    log_parts = [
        encode_fmt_record(1, 23, "GPS", "QHILc", "TimeUS,GWk,GMS,Lat,Spd"),
        encode_fmt_record(2, 19, "IMU", "QfI", "TimeUS,X,Raw"),
        encode_flight_record(1, "QHIih", 1_000_000, 0, 0, 0, 0),
        encode_flight_record(1, "QHIih", 4_000_000, 2400, 18_000, -353632621, 1234),
        *map(encode_imu_record, range(300)),
        b"junk \xa3\x95\x63 junk",
        *map(encode_imu_record, range(300, 600)),
        encode_imu_record(600)[:7],
        encode_imu_record(601),
        encode_fmt_record(3, 23, "MSG", "Nf", "Text,Level"),
        encode_flight_record(3, "16sf", "grün".encode(), float("nan")),
        encode_imu_record(602)[:-1],
    ]
    (tmp_path / "log_id=7.bin").write_bytes(b"".join(log_parts))
    (tmp_path / "log_id=8.bin").write_bytes(
        encode_fmt_record(1, 11, "EV", "Q", "TimeUS")
        + encode_flight_record(1, "Q", 1_500_000)
    )
    (tmp_path / "log_id=9.bin").touch()

    boot_time = 315_964_800 + 2400 * 604_800 - 4.0
    expected = [
        (
            "GPS",
            boot_time + 1,
            {"TimeUS": 1_000_000, "GWk": 0, "GMS": 0, "Lat": 0.0, "Spd": 0.0},
        ),
        (
            "GPS",
            boot_time + 4,
            {
                "TimeUS": 4_000_000,
                "GWk": 2400,
                "GMS": 18_000,
                "Lat": -35.3632621,
                "Spd": 12.34,
            },
        ),
        *(
            (
                "IMU",
                boot_time + 5 + i / 4,
                {"TimeUS": 5_000_000 + 250_000 * i, "X": float(i), "Raw": 0x000295A3},
            )
            for i in (*range(600), 601)
        ),
        ("MSG", boot_time + 5 + 601 / 4, {"Text": "grün", "Level": float("nan")}),
    ]
    logs = read_flight_logs(spark, str(tmp_path), range_bytes)
    rows = sorted(collect_rows(logs.messages.drop("time_us")))
    assert [seq for _, seq, *_ in rows] == [*range(len(expected) + 3), 0, 1]

    def as_dict(fields: list[dict]) -> dict:
        return {
            field.pop("path"): next(
                value for value in field.values() if value is not None
            )
            for field in fields
        }

    actual = [
        (msg_type, time, as_dict(fields))
        for _, _, msg_type, time, fields in rows
        if msg_type != "FMT"
    ]
    assert repr(actual) == repr([*expected, ("EV", 1.5, {"TimeUS": 1_500_000})])
    assert_same_rows(
        logs.files.drop("path"),
        [(7, len(expected) + 3, 13 + 7 + 18), (8, 2, 0), (9, 0, 0)],
    )


def build_battery_log(volts: float, time_field: str = "TimeUS") -> bytes:
    return encode_fmt_record(
        1, 15, "BAT", "Iff", f"{time_field},Volt,Temp"
    ) + encode_flight_record(1, "Iff", 2000, volts, float("inf"))


def test_byte_ranges_of_many_large_files_are_partitioned_evenly(
    spark, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", 250)
    for file_index in range(32):
        (tmp_path / str(file_index)).write_bytes(bytes(32))
    ranges_df = spread(split_into_byte_ranges(list_files(spark, str(tmp_path)), 1))
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in ranges_df.select(F.spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total(),
        len(partition_sizes),
        max(partition_sizes.values()),
    ) == (32 * 32, 250, 5)


def record(opcode: int, *parts: bytes) -> bytes:
    return struct.pack("<BQ", opcode, sum(map(len, parts))) + b"".join(parts)


def length_prefixed(content: bytes) -> bytes:
    return struct.pack("<I", len(content)) + content


def chunk(codec: str, *records: bytes) -> bytes:
    uncompressed = b"".join(records)
    compressed = (
        pa.compress(uncompressed, codec, asbytes=True) if codec else uncompressed
    )
    header = struct.pack("<QQQI", 0, 0, len(uncompressed), zlib.crc32(uncompressed))
    return record(
        6,
        header,
        length_prefixed(codec.encode()),
        struct.pack("<Q", len(compressed)),
        compressed,
    )


def encode_message_record(index: int, channel: int = 1) -> bytes:
    return record(
        5, struct.pack("<HIQQ", channel, 0, 2**60 + index, index), b'{"n": %d}' % index
    )


@pytest.mark.parametrize("reader", [read_flight_logs])
def test_missing_directory_error_includes_path(spark, tmp_path, reader):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        reader(spark, f"{tmp_path}/nowhere")


def test_stored_files_use_all_partitions_regardless_of_id_spacing(spark):
    num_partitions = max(spark.sparkContext.defaultParallelism, 8)
    containers_df = table(
        spark,
        "topic_containers",
        [(i * num_partitions, "path", None, b"") for i in range(50 * num_partitions)],
    )
    ranges_df = spread(split_into_byte_ranges(list_stored_files(containers_df), 1))
    assert (
        len(set(collect_rows(ranges_df.select(F.spark_partition_id()))))
        == num_partitions
    )
