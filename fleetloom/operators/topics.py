"""Extract sensor readings and bus frames from topic messages.

Payloads are parsed in the scan stage, so only a few numbers per message are ever shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import evaluate_once
from fleetloom.functions.frames import FRAME_BYTES, is_byte_list, pack_word
from fleetloom.functions.json_values import (
    as_number,
    get_member,
    with_integer_list,
    with_members,
)
from fleetloom.operators.series import BlockedSeries

SENSOR_TOPIC_PREFIX = "sensor/"
CAN_TOPIC_PREFIX = "can/"
SERIAL_TOPIC_PREFIX = "rs232/"

# Expected messages per second, by topic prefix.
NOMINAL_HZ = {CAN_TOPIC_PREFIX: 100, SENSOR_TOPIC_PREFIX: 10, SERIAL_TOPIC_PREFIX: 5}

TICK_TOPIC = "can/0x001"
ENGINE_TOPIC = "can/0x002"
COMMAND_TOPIC = "rs232/0x41"

CHANNEL_KEY = ("log_id", "topic")
MESSAGE_COLUMNS = ("log_id", "seq", "topic", "publish_time_ns")


def has_topic_prefix(prefix: str) -> Column:
    return F.col("topic").startswith(prefix)


def nominal_hz() -> Column:
    """Return the expected message rate of a row's topic, or null for non-periodic topics."""
    return F.coalesce(
        *(F.when(has_topic_prefix(prefix), rate) for prefix, rate in NOMINAL_HZ.items())
    )


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select log_id, seq, topic and `columns`, dropping duplicate deliveries."""
    return messages.select("log_id", "seq", "topic", *columns).distinct()


def build_channel_series(df: DataFrame) -> BlockedSeries:
    """Build one series per log and topic, ordered by publish time."""
    return BlockedSeries.by_time(df, CHANNEL_KEY, ["publish_time_ns", "seq"])


def extract_sensor_values(messages: DataFrame, *keys: str) -> DataFrame:
    """Extract the number under each key of the sensor payloads, or null if there is none. Keeps duplicates."""
    parsed_df = with_members(
        messages.where(has_topic_prefix(SENSOR_TOPIC_PREFIX)), F.col("payload")
    )
    return evaluate_once(
        parsed_df, **{key: as_number(get_member(key)) for key in keys}
    ).select(*MESSAGE_COLUMNS, *keys)


def extract_sensor_readings(messages: DataFrame) -> DataFrame:
    """Return deduplicated sensor messages that have a numeric `value_raw`."""
    return (
        extract_sensor_values(messages, "value_raw")
        .dropna(subset="value_raw")
        .distinct()
    )


def get_latest_sensor_samples(messages: DataFrame) -> DataFrame:
    """Return the latest `value_raw` per channel and timestamp, so a resent reading replaces the earlier one."""
    return (
        extract_sensor_values(messages, "value_raw")
        .dropna(subset="value_raw")
        .groupBy(*CHANNEL_KEY, "publish_time_ns")
        .agg(F.max_by("value_raw", "seq").alias("value_raw"))
    )


def with_data_bytes(messages: DataFrame) -> DataFrame:
    """Add the payload's `data` array as a column, or null unless every element is a byte."""
    parsed_df = with_integer_list(messages, F.col("payload"), "data")
    return parsed_df.withColumn(
        "data", F.when(is_byte_list(F.col("data")), F.col("data"))
    )


def extract_can_frames(messages: DataFrame, *topics: str) -> DataFrame:
    """Return deduplicated eight-byte frames of `topics` (default: all CAN topics), packed into `word`."""
    topic_filter = (
        F.col("topic").isin(*topics) if topics else has_topic_prefix(CAN_TOPIC_PREFIX)
    )
    packed_word = F.when(F.array_size("data") == FRAME_BYTES, pack_word(F.col("data")))
    frames_df = evaluate_once(
        with_data_bytes(messages.where(topic_filter)), word=packed_word
    )
    return frames_df.dropna(subset="word").select(*MESSAGE_COLUMNS, "word").distinct()
