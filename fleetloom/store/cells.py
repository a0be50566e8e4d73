"""Cells: the storage format for points, with one row per field.

A point is keyed by measurement, vehicle and time. Writes are field-level upserts, and the write
with the highest (log_id, write_no) wins. Live-link writes have no log_id, so downloaded logs take
precedence. Every cell stores these ordering columns, which makes merges idempotent and
independent of the order in which batches arrive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.json_values import VALUE_COLUMNS
from fleetloom.operators.flights import raw_points, with_fields
from fleetloom.operators.keyed import get_latest_records
from fleetloom.operators.strict_time import with_strict_time
from fleetloom.operators.tags import empty_to_null, tag_logs

POINT_KEY = ("time_ns", "measurement", "vehicle")
CELL_KEY = (*POINT_KEY, "field_name")
CELL_RANK = ("log_id", "write_no")
CELL_SCHEMA = (
    "measurement string, vehicle string, time_ns bigint, field_name string, value_int bigint, "
    "value_double double, value_bool boolean, value_text string, log_id bigint, write_no bigint"
)


def has_value() -> Column:
    """Return whether a write journal row has a value. Rows without one neither insert nor delete anything."""
    return F.col("value_num").isNotNull() | F.col("value_text").isNotNull()


def cell_as_double() -> Column:
    """Return a cell's value as a double. Booleans become 1 or 0, and strings become null."""
    return F.coalesce(
        "value_double",
        F.col("value_int").cast("double"),
        F.col("value_bool").cast("double"),
    )


def writes_to_cells(writes: DataFrame) -> DataFrame:
    """Convert write journal rows to cells, including superseded writes."""
    return writes.where(has_value()).select(
        "measurement",
        empty_to_null(F.col("vehicle")).alias("vehicle"),
        "time_ns",
        "field_name",
        F.lit(None).cast("bigint").alias("value_int"),
        F.col("value_num").alias("value_double"),
        F.lit(None).cast("boolean").alias("value_bool"),
        "value_text",
        F.lit(None).cast("bigint").alias("log_id"),
        F.col("write_id").alias("write_no"),
    )


def build_keyed_flight_points(
    messages: DataFrame, log_files: DataFrame | None = None, vehicle: str | None = None
) -> DataFrame:
    """Build flight points with their storage key: message type as measurement, vehicle tag and repaired time."""
    tagged = tag_logs(with_strict_time(raw_points(messages)), log_files, vehicle)
    return tagged.withColumn("measurement", F.col("msg_type"))


def flight_messages_to_points(
    messages: DataFrame, log_files: DataFrame | None = None, vehicle: str | None = None
) -> DataFrame:
    """Convert flight messages to points with the point key, ordering columns and a `fields` array."""
    points = with_fields(build_keyed_flight_points(messages, log_files, vehicle))
    return points.select(*POINT_KEY, "log_id", F.col("seq").alias("write_no"), "fields")


def points_to_cells(points: DataFrame) -> DataFrame:
    cells = points.select(
        "measurement", "vehicle", "time_ns", F.inline_outer("fields"), *CELL_RANK
    )
    return cells.withColumnRenamed("path", "field_name")


def get_latest_cells(cells: DataFrame) -> DataFrame:
    return get_latest_records(cells, CELL_KEY, CELL_RANK)


def merge_points(stored: DataFrame, points: DataFrame) -> DataFrame:
    """Upsert `points` into `stored` cells, keeping the latest write per cell. Points are ranked before exploding."""
    field = F.array(F.struct(F.col("field_name").alias("path"), *VALUE_COLUMNS))
    writes = points.unionByName(
        stored.select(*POINT_KEY, *CELL_RANK, field.alias("fields"))
    )
    # The key columns follow the sort order of the stored files, which keeps the sort on write cheap.
    rank_window = Window.partitionBy("measurement", "vehicle", "time_ns").orderBy(
        *map(F.desc, CELL_RANK)
    )
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    names = F.col("fields.path")
    superseded_names = F.col("_taken")
    ranked = writes.withColumn(
        "_taken", F.flatten(F.collect_set(names).over(preceding_window))
    )

    def is_latest(cell: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.concat(superseded_names, F.slice(names, index + 2, F.size(names))),
            cell["path"],
        )

    no_conflicts = (F.size(superseded_names) == 0) & (
        F.size(F.array_distinct(names)) == F.size(names)
    )
    latest = ranked.withColumn(
        "fields",
        F.when(no_conflicts, F.col("fields")).otherwise(F.filter("fields", is_latest)),
    )
    return points_to_cells(latest).where(F.col("field_name").isNotNull())
