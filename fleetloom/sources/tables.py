"""Schemas and readers for the fleet telemetry Parquet tables. All BIGINT times are Unix epoch nanoseconds.

A message is keyed by (log_id, seq), where seq is its position in the log file. A message that
was delivered twice appears as duplicate rows.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fleetloom import files
from fleetloom.session import configure

SCHEMAS = {
    "log_files": (
        "log_id bigint, source_file string, log_kind string, vehicle string, measurement string, "
        "registered_at timestamp_ntz"
    ),
    "flight_messages": "log_id bigint, seq bigint, msg_type string, timestamp_s double, fields_json string",
    "topic_messages": (
        "log_id bigint, seq bigint, topic string, log_time_ns bigint, publish_time_ns bigint, payload binary"
    ),
    "topic_channels": "log_id bigint, topic string, schema_id bigint, declared_count bigint",
    "payload_schemas": "schema_id bigint, schema_label string, schema_json string",
    "can_signals": (
        "signal_name string, topic string, start_byte int, byte_count int, min_value bigint, max_value bigint"
    ),
    # One whole binary file per row.
    "flight_files": "file_id bigint, source_file string, vehicle string, content binary",
    "topic_containers": "file_id bigint, source_file string, vehicle string, content binary",
    # Followed by any number of leaf columns.
    "wide_rows": "log_id bigint, seq bigint, log_time bigint, publish_time bigint",
    "point_writes": (
        "write_id bigint, received_at timestamp_ntz, measurement string, vehicle string, time_ns bigint, "
        "field_name string, value_num double, value_text string"
    ),
}


class UnreadableInputError(ValueError):
    """Raised when an input exists but does not have the expected format or schema."""


def read_parquet(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a Parquet file or directory. Corrupt files fail the job and are never skipped."""
    reader = configure(spark).read.options(
        ignoreCorruptFiles="false", ignoreMissingFiles="false", **options
    )
    try:
        return reader.parquet(files.require_path(spark, path))
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(f"Cannot read {path} as Parquet.") from error


def read_validated(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read `path` and validate that it has all columns required by `table`."""
    df = read_parquet(spark, path)
    missing = {column.split()[0] for column in SCHEMAS[table].split(",")} - set(
        df.columns
    )
    if missing:
        raise UnreadableInputError(
            f"{path} is not a {table} table: it lacks {', '.join(sorted(missing))}."
        )
    return df


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return read_validated(spark, table_path(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
