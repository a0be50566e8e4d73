"""Read binary flight logs as timestamped messages.

Files are split into byte ranges so that a large log is decoded in parallel. The first pass collects
each file's record layouts, the second decodes the records, and Spark then reconstructs the timestamps.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetloom.functions.columns import total
from fleetloom.operators.keyed import union_by_name
from fleetloom.sources.flight_records import (
    FIELD_STRUCT,
    FMT,
    MAX_RECORD_BYTES,
    RecordLayout,
    RecordScanner,
    ByteBuffer,
    decode_fields,
)
from fleetloom.sources.log_paths import (
    RANGE_BYTES,
    split_into_byte_ranges,
    iter_rows,
    list_files,
    open_listed_file,
    spread,
)
from fleetloom.workspace import materialize

# GPS time counts weeks from 6 January 1980 and is ahead of UTC by the leap seconds added since then.
GPS_EPOCH_S = 315_964_800
GPS_WEEK_S = 604_800
GPS_LEAP_S = 18

_READ_AHEAD_BYTES = 4096
_CHUNK_BYTES = 2**21

_LAYOUT_SCHEMA = (
    "file_no long, offset long, type_no long, name string, codes string, columns string"
)
_CHUNK_KEY = ["log_id", "file_no", "piece"]
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_CHUNK_KEY, "number", "bytes", "boot_us", "gps_week", "gps_ms"], pa.int64()
    )
    | {"msg_type": pa.string(), "fields": pa.list_(FIELD_STRUCT)}
)


@dataclass(frozen=True)
class FlightLogs:
    """Decoded messages and per-file statistics for a set of binary flight logs."""

    messages: DataFrame
    """Columns: log_id, seq, msg_type, time_us, timestamp_s and `fields` (each with a `path` and one non-null value)."""
    files: DataFrame
    """One row per file, including empty files: log_id, path, `messages` (count) and `skipped_bytes` (not decoded)."""


def read_flight_logs(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> FlightLogs:
    """Read a binary flight log or a directory of logs. See `decode_flight_logs`."""
    return decode_flight_logs(list_files(spark, path), range_bytes)


def decode_flight_logs(
    listing: DataFrame, range_bytes: int = RANGE_BYTES
) -> FlightLogs:
    """Decode the listed files once, producing one message per record (including FMT) and skipping corrupt bytes.

    Time since boot comes from a message's integer `TimeUS`, falling back to `TimeMS` and then to the previous message.
    The log's first GPS message with a valid week anchors it to UTC; without one, times are relative to the Unix epoch.
    Messages before the first time value have null timestamps.
    """
    ranges = split_into_byte_ranges(listing, range_bytes)
    if "content" not in listing.columns:
        ranges = ranges.join(_group_layouts_by_file(ranges), "file_no", "left")
    records = materialize(
        spread(ranges).mapInArrow(_decode_ranges, from_arrow_schema(_RECORD_SCHEMA)),
        "flight-records",
    )

    week, millis = F.col("gps_week"), F.col("gps_ms")
    gps_us = ((week * GPS_WEEK_S + GPS_EPOCH_S - GPS_LEAP_S) * 1000 + millis) * 1000
    boot_epoch_us = F.when(
        week.between(1, 2**16) & millis.between(0, 2**32),
        F.try_subtract(gps_us, "boot_us"),
    )
    chunk_stats = records.groupBy(*_CHUNK_KEY).agg(
        F.count("*").alias("messages"),
        F.sum("bytes").alias("bytes"),
        F.max_by("boot_us", "number").alias("last_us"),
        F.min_by(
            boot_epoch_us, F.when(boot_epoch_us.isNotNull(), F.col("number"))
        ).alias("booted_us"),
    )
    log_window = Window.partitionBy("log_id").orderBy(*_CHUNK_KEY)
    preceding_window = log_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = log_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "first_seq": F.zeroifnull(F.sum("messages").over(preceding_window)),
        "earlier_us": F.last("last_us", ignorenulls=True).over(preceding_window),
        "booted_us": F.first("booted_us", ignorenulls=True).over(full_window),
    }
    chunk_stats = materialize(chunk_stats.withColumns(window_cols), "flight-pieces")

    time_us = F.try_add(F.zeroifnull("booted_us"), F.coalesce("boot_us", "earlier_us"))
    seq = (F.col("first_seq") + F.col("number")).alias("seq")
    time_cols = (time_us.alias("time_us"), (time_us / 1e6).alias("timestamp_s"))
    grouped_by_file = union_by_name(listing.drop("content"), chunk_stats).groupBy(
        "log_id", "file_no"
    )
    skipped_bytes = (total("size") - total("bytes")).alias("skipped_bytes")
    return FlightLogs(
        records.join(chunk_stats, _CHUNK_KEY).select(
            "log_id", seq, "msg_type", *time_cols, "fields"
        ),
        grouped_by_file.agg(
            F.max("path").alias("path"),
            total("messages").alias("messages"),
            skipped_bytes,
        ).drop("file_no"),
    )


def _group_layouts_by_file(ranges: DataFrame) -> DataFrame:
    def scan_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in iter_rows(batches):
            with open_listed_file(byte_range) as stream:
                layouts = _read_range(
                    stream, byte_range["start"], byte_range["stop"]
                ).layouts()
            if layouts:
                yield pa.RecordBatch.from_pylist(
                    [
                        {"file_no": byte_range["file_no"]} | asdict(layout)
                        for layout in layouts
                    ]
                )

    definition = F.struct("name", "codes", "columns")
    is_unchanged = definition.eqNullSafe(
        F.lag(definition).over(
            Window.partitionBy("file_no", "type_no").orderBy("offset")
        )
    )
    layouts_df = (
        spread(ranges)
        .mapInArrow(scan_layouts, _LAYOUT_SCHEMA)
        .repartition("file_no")
        .withColumn("repeats", is_unchanged)
    )
    return (
        layouts_df.where("NOT repeats")
        .groupBy("file_no")
        .agg(F.collect_list(F.struct(*asdict(FMT))).alias("layouts"))
    )


def _read_range(stream: pa.NativeFile, start: int, stop: int) -> ByteBuffer:
    """Read the bytes from `start` to `stop`, plus a read-ahead margin."""
    size = min(stop + _READ_AHEAD_BYTES, stream.size()) - start
    return ByteBuffer(stream.read_at(size, start) if size else b"", start)


def _find_sync_offset(
    stream: pa.NativeFile, start: int, layouts: list[RecordLayout]
) -> int:
    """Find an offset from which a scan is aligned with record boundaries by the time it reaches `start`.

    Field data can contain the sync marker by chance. The lookback doubles until scans from all candidates
    for the first real marker converge on the same record.
    """
    lookback = _READ_AHEAD_BYTES
    while lookback < start:
        buffer = _read_range(stream, start - lookback, start)
        scans = map(
            RecordScanner(buffer, layouts).from_byte,
            buffer.marks[buffer.marks <= MAX_RECORD_BYTES],
        )
        if (
            len({tuple(scan[buffer.marks[scan] >= lookback][:1]) for scan in scans})
            <= 1
        ):
            return start - lookback
        lookback *= 2
    return 0


def _decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in iter_rows(batches):
        with open_listed_file(byte_range) as stream:
            content_layouts = (
                ByteBuffer(byte_range["content"], 0).layouts()
                if "content" in byte_range
                else []
            )
            layouts = [
                FMT,
                *content_layouts,
                *(RecordLayout(**layout) for layout in byte_range.get("layouts") or []),
            ]
            for start in range(byte_range["start"], byte_range["stop"], _CHUNK_BYTES):
                stop = min(start + _CHUNK_BYTES, byte_range["stop"])
                buffer = _read_range(
                    stream, _find_sync_offset(stream, start, layouts), stop
                )
                chunk_key = dict(
                    zip(
                        _CHUNK_KEY, (byte_range["log_id"], byte_range["file_no"], start)
                    )
                )
                if decoded := _decode_chunk(
                    buffer, range(start, stop), layouts, chunk_key
                ):
                    yield pa.concat_batches(decoded)


def _decode_chunk(
    buffer: ByteBuffer, offsets: range, layouts: list[RecordLayout], chunk_key: dict
) -> list[pa.RecordBatch]:
    """Decode the records that start within `offsets`, in file order, forward filling `boot_us`."""
    if not len(buffer.marks):
        return []
    scanner = RecordScanner(buffer, layouts)
    marker_indices = scanner.from_byte(0)
    marker_indices = marker_indices[
        slice(
            *(buffer.base + buffer.marks[marker_indices]).searchsorted(
                [offsets.start, offsets.stop]
            )
        )
    ]
    batches = []
    for layout_no in np.unique(scanner.layout_no[marker_indices]):
        layout, record_indices = layouts[layout_no], np.flatnonzero(
            scanner.layout_no[marker_indices] == layout_no
        )
        fields, num_records = decode_fields(
            buffer.bodies(buffer.marks[marker_indices[record_indices]], layout), layout
        ), len(record_indices)
        row_major_fields = pa.concat_arrays(fields.values()).take(
            np.arange(num_records * len(fields)).reshape(-1, num_records).T.ravel()
        )
        constants = {
            name: pa.repeat(value, num_records)
            for name, value in (chunk_key | {"msg_type": layout.name}).items()
        }
        columns = {
            "number": record_indices,
            "bytes": scanner.lengths[marker_indices[record_indices]],
            "fields": pa.ListArray.from_arrays(
                np.arange(num_records + 1) * len(fields), row_major_fields
            ),
        }
        batches.append(
            pa.record_batch(
                constants
                | columns
                | _extract_clock_columns(layout.name, fields, num_records),
                _RECORD_SCHEMA,
            )
        )
    table = pa.Table.from_batches(batches, _RECORD_SCHEMA).sort_by("number")
    filled_boot_us = pc.fill_null_forward(table["boot_us"])
    return table.set_column(
        _RECORD_SCHEMA.names.index("boot_us"), "boot_us", filled_boot_us
    ).to_batches()


def _extract_clock_columns(
    msg_type: str, fields: dict[str, pa.StructArray], num_records: int
) -> dict[str, pa.Array]:
    def get_int_field(name: str, enabled: bool = True) -> pa.Array:
        return (
            fields[name].field("value_int")
            if enabled and name in fields
            else pa.nulls(num_records, pa.int64())
        )

    boot_us = pc.coalesce(
        get_int_field("TimeUS"), pc.multiply(get_int_field("TimeMS"), 1000)
    )
    return {
        "boot_us": boot_us,
        "gps_week": get_int_field("GWk", msg_type == "GPS"),
        "gps_ms": get_int_field("GMS"),
    }
