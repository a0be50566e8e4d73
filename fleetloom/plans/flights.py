"""Queries over flight logs."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.reports import flight_logs, flights
from fleetloom.sources.tables import read_table, read_tables
from fleetloom.store.cells import writes_to_cells


def strict_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign strictly increasing nanosecond timestamps to the flight points of each log and message type."""
    return flight_logs.compute_repaired_times(
        read_table(spark, data_dir, "flight_messages")
    )


def time_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys on which flight points would overwrite each other without time repair."""
    return flight_logs.find_time_collisions(
        *read_tables(spark, data_dir, "flight_messages", "log_files")
    )


def time_bump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how far time repair shifts timestamps, per log and message type."""
    return flight_logs.summarise_time_adjustments(
        read_table(spark, data_dir, "flight_messages")
    )


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest whole message per type, vehicle and raw timestamp, as an alternative to time repair."""
    return flight_logs.get_latest_messages(
        *read_tables(spark, data_dir, "flight_messages", "log_files")
    )


def points_per_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight log points per message type, in descending order, followed by the total."""
    return flight_logs.count_points(
        read_table(spark, data_dir, "flight_messages")
    ).orderBy("is_total", "place")


def flight_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the per-type tables: completeness, value range and type conflicts."""
    return flight_logs.build_field_catalog(
        read_table(spark, data_dir, "flight_messages")
    )


def flight_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and fields that a load silently drops, per log."""
    return flight_logs.audit_dropped_data(
        read_table(spark, data_dir, "flight_messages")
    )


def count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the points expected from the flight logs with those stored by the live links."""
    messages, log_files, writes = read_tables(
        spark, data_dir, "flight_messages", "log_files", "point_writes"
    )
    return flight_logs.reconcile_points(messages, log_files, writes_to_cells(writes))


def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each flight: duration, distance flown, maximum altitude and battery energy used."""
    return flights.summarise_flights(
        *read_tables(spark, data_dir, "flight_messages", "log_files")
    )


def flight_mode_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment flights by flight mode and measure roll tracking in each segment."""
    return flights.segment_by_flight_mode(
        read_table(spark, data_dir, "flight_messages")
    )


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show battery, vibration and satellite conditions in the five seconds before every logged error."""
    return flights.summarise_pre_error_conditions(
        read_table(spark, data_dir, "flight_messages")
    )


def parameter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of each vehicle's settings from the parameter dumps of all flights."""
    return flights.build_parameter_history(
        *read_tables(spark, data_dir, "flight_messages", "log_files")
    )


def operating_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fleet's operating areas as connected components of visited grid cells."""
    return flights.find_operating_areas(read_table(spark, data_dir, "flight_messages"))
