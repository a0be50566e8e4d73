"""Queries over CAN and serial frames."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.reports import buses, estimates
from fleetloom.sources.tables import read_table, read_tables


def can_signal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode CAN frames into the signals defined in the layout table, clamped to their limits."""
    return buses.decode_signals(
        *read_tables(spark, data_dir, "topic_messages", "can_signals")
    )


def serial_checksum_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the checksum of every serial frame."""
    return buses.verify_checksums(read_table(spark, data_dir, "topic_messages"))


def counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, duplicates and backward steps in the CAN and serial rolling counters."""
    return buses.find_counter_faults(read_table(spark, data_dir, "topic_messages"))


def can_toggle_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CAN node's toggle flag against the bus tick, to find stuck or corrupt nodes."""
    return buses.check_toggle_flags(read_table(spark, data_dir, "topic_messages"))


def can_byte_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every byte of every CAN topic, to distinguish constants, flags, counters and analog signals."""
    return buses.profile_bytes(read_table(spark, data_dir, "topic_messages"))


def approx_frequent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent byte patterns in each CAN topic, such as idle and fault frames."""
    return estimates.find_frequent_frames(read_table(spark, data_dir, "topic_messages"))


def rpm_exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of high engine speed, with hysteresis so that noise near the threshold does not split them."""
    return buses.find_high_rpm_episodes(read_table(spark, data_dir, "topic_messages"))


def rpm_load_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's duty map: the time spent in every band of engine speed and load."""
    return buses.build_duty_map(
        *read_tables(spark, data_dir, "topic_messages", "log_files")
    )
