"""Extract points, fields and position fixes from flight messages."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import evaluate_once
from fleetloom.functions.json_leaves import extract_top_level_scalars
from fleetloom.functions.json_values import (
    VALUE_COLUMNS,
    as_number,
    get_member,
    with_members,
)
from fleetloom.functions.times import is_valid_time, seconds_to_ns

# Message types that describe the log rather than the flight, the JSON key that duplicates the
# message type, and the placeholder field that prevents points without values from being dropped.
METADATA_TYPES = ("FMT", "FMTU", "MULT", "ISBD", "ISBH")
TYPE_KEY = "mavpackettype"
PLACEHOLDER_FIELD = "_placeholder"

LOWEST_FIX_STATUS = 3


def is_metadata() -> Column:
    return F.col("msg_type").isin(*METADATA_TYPES)


def is_point() -> Column:
    """Return a predicate for loadable messages: non-metadata messages with a valid timestamp."""
    return ~is_metadata() & is_valid_time(F.col("timestamp_s"))


def raw_points(messages: DataFrame) -> DataFrame:
    """Return loadable messages, including duplicate deliveries, with their timestamp as `raw_ns`."""
    return messages.where(is_point()).withColumn(
        "raw_ns", seconds_to_ns(F.col("timestamp_s"))
    )


def deduplicated_points(messages: DataFrame) -> DataFrame:
    """Return deduplicated loadable messages with their timestamp as `raw_ns`.

    The type and timestamp are in the deduplication key only to allow predicate pushdown on those columns.
    """
    return (
        messages.where(is_point())
        .dropDuplicates(["seq", "log_id", "msg_type", "timestamp_s"])
        .withColumn("raw_ns", seconds_to_ns(F.col("timestamp_s")))
    )


class Field(NamedTuple):
    """A field of one message type and the function that parses its value."""

    msg_type: str
    key: str
    read: Callable[[Column], Column] = as_number


def point_values(messages: DataFrame, **fields: Field) -> DataFrame:
    """Like `deduplicated_points`, but replace the JSON with a column per field, null for other message types.

    Only the requested message types are parsed, and parsing happens before the shuffle.
    """
    msg_type = F.col("msg_type")
    json_to_parse = F.when(
        msg_type.isin(sorted({field.msg_type for field in fields.values()})),
        F.col("fields_json"),
    )
    values = {
        name: F.when(msg_type == field.msg_type, field.read(get_member(field.key)))
        for name, field in fields.items()
    }
    parsed_df = evaluate_once(
        with_members(messages.where(is_point()), json_to_parse), **values
    )
    points_df = parsed_df.select(
        "log_id", "seq", "msg_type", "timestamp_s", *fields
    ).distinct()
    return points_df.withColumn("raw_ns", seconds_to_ns(F.col("timestamp_s")))


def filter_by_type(messages: DataFrame, msg_type: str) -> DataFrame:
    return messages.where(F.col("msg_type") == msg_type)


def with_fields(points: DataFrame) -> DataFrame:
    """Set `fields` to an array of each point's loadable fields, as structs of `path` and the value columns.

    These are the numbers, booleans and strings in the decoded `fields`, or at the top level of `fields_json`.
    Points with no scalar fields get a placeholder.
    """
    if "fields" in points.columns:
        scalars = F.transform(
            F.filter("fields", lambda field: field["value_list"].isNull()),
            lambda field: field.dropFields("value_list"),
        )
    else:
        scalars = extract_top_level_scalars(F.col("fields_json"), except_key=TYPE_KEY)
    placeholder_values = (
        F.lit(1 if name == "value_int" else None).cast(dtype).alias(name)
        for name, dtype in VALUE_COLUMNS.items()
    )
    placeholder = F.array(
        F.struct(F.lit(PLACEHOLDER_FIELD).alias("path"), *placeholder_values)
    )
    fields = F.when(F.array_size("fields") > 0, F.col("fields")).otherwise(placeholder)
    return (
        points.withColumn("fields", scalars)
        .withColumn("fields", fields)
        .drop("fields_json")
    )


def explode_fields(points: DataFrame) -> DataFrame:
    """Return one row per point and loadable field, with a 0-based `field_no`, `field_name` and typed value columns."""
    exploded_df = with_fields(points).select(
        "*", F.posexplode("fields").alias("field_no", "_field")
    )
    return (
        exploded_df.select("*", "_field.*")
        .drop("fields", "_field")
        .withColumnRenamed("path", "field_name")
    )


def position_fixes(messages: DataFrame) -> DataFrame:
    """Return log_id, seq, raw_ns, lat, lng and alt for GPS points with a fix and valid coordinates."""
    gps_fields = {
        key.lower(): Field("GPS", key) for key in ("Status", "Lat", "Lng", "Alt")
    }
    return (
        point_values(filter_by_type(messages, "GPS"), **gps_fields)
        .where(F.col("status") >= LOWEST_FIX_STATUS)
        .where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
        .select("log_id", "seq", "raw_ns", "lat", "lng", "alt")
    )
