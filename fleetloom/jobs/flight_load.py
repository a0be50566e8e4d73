"""Load flight logs into one measurement per message type, with the vehicle as the only tag."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.columns import total
from fleetloom.operators.flights import is_metadata, is_point, raw_points
from fleetloom.operators.keyed import join_null_safe, union_by_name
from fleetloom.operators.ranges import split_by_range
from fleetloom.operators.strict_time import with_strict_time
from fleetloom.reports.flight_logs import count_points
from fleetloom.sources.flight_binary import FlightLogs, decode_flight_logs
from fleetloom.sources.log_paths import list_files, list_stored_files, log_id_from_path
from fleetloom.sources.tables import UnreadableInputError, read_validated
from fleetloom.store.cells import (
    CELL_KEY,
    POINT_KEY,
    cell_as_double,
    points_to_cells,
    merge_points,
    flight_messages_to_points,
    get_latest_cells,
)
from fleetloom.store.database import Database
from fleetloom.store.table import VersionedTable
from fleetloom.workspace import collect_at_most, materialize, save

_UNNUMBERED_IDS = 2**62
_MAX_NAMED_FILES = 10_000

LEDGER_SCHEMA = (
    "log_id bigint, messages bigint, points bigint, first_ns bigint, last_ns bigint"
)


def load_flight_logs(
    spark: SparkSession,
    input_path: str,
    database: Database,
    vehicle: str | None = None,
    log_files: DataFrame | None = None,
) -> DataFrame:
    """Upsert a Parquet table of flight messages into `database`.

    Logs are tagged with `vehicle` if given, otherwise from `log_files`. Corrected timestamps depend only on
    the log itself, so the load is idempotent. Returns point counts per message type and in total, which are
    also saved under `load_reports` in the database.
    """
    messages = read_validated(spark, input_path, "flight_messages")
    database.points.upsert_points(
        flight_messages_to_points(messages, log_files, vehicle)
    )
    return save(
        count_points(messages),
        f"{database.path}/load_reports/{database.points.snapshot().version}",
    )


class FileLoadReport(NamedTuple):
    """Reports from a binary file load. Both are also saved in the database."""

    points: DataFrame
    """Point counts per message type and in total."""
    files: DataFrame
    """Per-log status, skipped_bytes, message counts by outcome, cell count and time range."""


def load_flight_files(
    source: str | DataFrame,
    database: Database,
    vehicle: str | None = None,
    log_files: DataFrame | None = None,
    skip_invalid_files: bool = False,
) -> FileLoadReport:
    """Merge binary flight logs into `database` and report all data skipped in each file.

    `source` is a path or a DataFrame of file_id, source_file, vehicle and content. When two files write the same cell,
    the higher id wins. A file whose path has no `log_id=` gets an id above those of all earlier loads, so a
    corrected file loaded later takes precedence. A file with no messages fails the load before anything is written,
    unless `skip_invalid_files` is set.
    """
    if isinstance(source, str):
        next_id = (
            _UNNUMBERED_IDS
            + (database.points.snapshot().version << 32)
            + F.col("file_no")
        )
        listing = list_files(database.spark, source).withColumn(
            "log_id", log_id_from_path(F.col("path"), next_id)
        )
    else:
        listing = list_stored_files(source)
        log_files = source.select(
            F.col("file_id").alias("log_id"), "vehicle", F.lit("").alias("measurement")
        )
    logs = decode_flight_logs(listing)
    if not skip_invalid_files:
        empty = logs.files.where("messages = 0").select("path")
        if rejected := sorted(
            path
            for (path,) in collect_at_most(
                empty, _MAX_NAMED_FILES, "files without a message"
            )
        ):
            raise UnreadableInputError(
                f"These files hold no binary flight log: {', '.join(rejected)}"
            )
    points = materialize(
        flight_messages_to_points(logs.messages, log_files, vehicle), "points"
    )
    database.points.merge(points, merge_points)
    version = database.points.snapshot().version
    return FileLoadReport(
        save(count_points(logs.messages), f"{database.path}/load_reports/{version}"),
        save(
            _build_load_report(logs, points), f"{database.path}/file_reports/{version}"
        ),
    )


def _build_load_report(logs: FlightLogs, points: DataFrame) -> DataFrame:
    skip_flags = (
        is_metadata().alias("is_meta"),
        (~is_metadata() & ~is_point().eqNullSafe(True)).alias("is_timeless"),
    )
    stored = points.select("log_id", "time_ns", F.size("fields").alias("cells"))
    status = (
        F.when(total("messages") == 0, "rejected")
        .when(F.count("time_ns") == 0, "no_points")
        .otherwise("loaded")
    )
    return (
        union_by_name(logs.files, logs.messages.select("log_id", *skip_flags), stored)
        .groupBy("log_id")
        .agg(
            F.min("path").alias("path"),
            status.alias("status"),
            total("skipped_bytes").alias("skipped_bytes"),
            total("messages").alias("messages"),
            F.count_if("is_meta").alias("skipped_meta"),
            F.count_if("is_timeless").alias("timeless"),
            F.count("time_ns").alias("points"),
            total("cells").alias("cells"),
            F.min("time_ns").alias("first_ns"),
            F.max("time_ns").alias("last_ns"),
        )
    )


class BacklogLoader:
    """Resumable loader for a backlog of flight logs.

    Points are written first, then their logs are recorded in a ledger. A failure between the two steps leaves
    logs stored but still pending, which is safe to retry because the write is idempotent.
    """

    def __init__(self, messages: DataFrame, log_files: DataFrame, database: Database):
        self.messages = messages
        self.log_files = log_files
        self.database = database
        self.ledger = VersionedTable(
            database.spark, f"{database.path}/ledger", LEDGER_SCHEMA
        )

    def pending(self) -> DataFrame:
        """Return the ids of logs still to load, including logs recorded as empty that have late-arriving messages."""
        ledger = self.ledger.read()
        arrived = (
            self.messages.select("log_id")
            .distinct()
            .join(ledger.where("messages > 0"), "log_id", "anti")
        )
        unrecorded = (
            self.log_files.where(F.col("log_kind") == "flight")
            .select("log_id")
            .join(ledger, "log_id", "anti")
        )
        return materialize(arrived.union(unrecorded).distinct(), "pending-logs")

    def store(self, log_ids: DataFrame) -> None:
        messages = self.messages.join(log_ids, "log_id", "semi")
        self.database.points.upsert_points(
            flight_messages_to_points(messages, self.log_files)
        )

    def record(self, log_ids: DataFrame) -> None:
        messages = self.messages.join(log_ids, "log_id", "semi")
        message_counts = messages.groupBy("log_id").agg(
            F.count_distinct("seq").alias("messages")
        )
        point_stats = (
            with_strict_time(raw_points(messages))
            .groupBy("log_id")
            .agg(
                F.count("*").alias("points"),
                F.min("time_ns").alias("first_ns"),
                F.max("time_ns").alias("last_ns"),
            )
        )
        self.ledger.append(
            _aggregate_by_log(union_by_name(log_ids, message_counts, point_stats))
        )

    def run(self, n_batches: int = 1) -> int:
        """Load pending logs in batches and return the log count. An interruption loses at most one batch of work."""
        pending = self.pending()
        log_count = pending.count()
        if log_count:
            for log_ids in split_by_range(pending, "log_id", n_batches):
                self.store(log_ids)
                self.record(log_ids)
        return log_count

    def report(self) -> DataFrame:
        """Return the ledger with each log's status and `owned_points`, the count of points it was last to write."""
        last_writers = (
            self.database.points.read()
            .groupBy(*POINT_KEY)
            .agg(F.max("log_id").alias("log_id"))
        )
        owned_counts = last_writers.groupBy("log_id").agg(
            F.count("*").alias("owned_points")
        )
        return (
            _aggregate_by_log(self.ledger.read())
            .join(owned_counts, "log_id", "left")
            .withColumn(
                "status", F.when(F.col("points") > 0, "loaded").otherwise("empty")
            )
            .fillna(0, "owned_points")
            .select(
                "log_id",
                "status",
                "messages",
                "points",
                "first_ns",
                "last_ns",
                "owned_points",
            )
        )


def _aggregate_by_log(entries: DataFrame) -> DataFrame:
    return entries.groupBy("log_id").agg(
        total("messages").alias("messages"),
        total("points").alias("points"),
        F.min("first_ns").alias("first_ns"),
        F.max("last_ns").alias("last_ns"),
    )


def backfill_flights(
    messages: DataFrame, log_files: DataFrame, database: Database
) -> DataFrame:
    """Upsert downloaded logs over the live telemetry already in `database`.

    Numbers and booleans are stored as doubles to match the live telemetry. Returns the inserted, updated,
    unchanged, kept and total cell counts per measurement and vehicle.
    """
    as_doubles = points_to_cells(
        flight_messages_to_points(messages, log_files).repartition(*POINT_KEY)
    ).withColumns(
        {
            "value_double": cell_as_double(),
            "value_int": F.lit(None).cast("bigint"),
            "value_bool": F.lit(None).cast("boolean"),
        }
    )
    incoming = materialize(get_latest_cells(as_doubles), "backfill")
    before = database.points.read()
    database.points.merge(
        incoming,
        lambda stored, new: join_null_safe(stored, new, CELL_KEY, "anti").unionByName(
            new
        ),
    )

    old, new = F.col("old"), F.col("new")
    value = F.struct("value_double", "value_text")
    series_key = ("measurement", "vehicle")
    compared = join_null_safe(
        incoming.select(*CELL_KEY, value.alias("new")),
        before.select(*CELL_KEY, value.alias("old")),
        CELL_KEY,
        "left",
    )
    change_counts = compared.groupBy(*series_key).agg(
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(old != new).alias("updated"),
        F.count_if(old == new).alias("unchanged"),
    )
    counts_before = before.groupBy(*series_key).agg(F.count("*").alias("cells_before"))
    counts_after = (
        database.points.read()
        .groupBy(*series_key)
        .agg(F.count("*").alias("total_cells"))
    )
    return (
        union_by_name(change_counts, counts_before, counts_after)
        .groupBy(*series_key)
        .agg(
            *(total(name).alias(name) for name in ("inserted", "updated", "unchanged")),
            (total("cells_before") - total("updated") - total("unchanged")).alias(
                "kept"
            ),
            total("total_cells").alias("total_cells"),
        )
    )
