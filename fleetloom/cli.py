"""Command-line interface: `python -m fleetloom <command>`. Paths may be on any file system that Spark can access."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetloom.jobs.flight_load import (
    BacklogLoader,
    backfill_flights,
    load_flight_files,
    load_flight_logs,
)
from fleetloom.jobs.line_export import export_lines
from fleetloom.jobs.schema_evolution import EvolvingMeasurements
from fleetloom.jobs.topic_convert import (
    convert_topic_logs,
    freeze_schema,
    load_topic_logs,
)
from fleetloom.jobs.upkeep import (
    compact_writes,
    retag_vehicles,
    retag_wide_rows,
    write_rollups,
)
from fleetloom.jobs.verify import CountMismatch, verify_counts
from fleetloom.jobs.wide_load import admit_wide_files, load_wide_files
from fleetloom.plans.catalog import get_named_queries
from fleetloom.session import build_session
from fleetloom.sources.tables import UnreadableInputError, read_validated
from fleetloom.sources.topic_logs import TOPIC_FORMATS, read_topic_messages
from fleetloom.store.database import Database, NotAQuery
from fleetloom.streaming.flights import TimeRepairStream
from fleetloom.streaming.live_link import (
    LatestValuesStream,
    LinkSessionStream,
    LiveRollupStream,
)
from fleetloom.streaming.topics import (
    FramePairStream,
    LeafIngestStream,
    SensorAlertStream,
    TopicRateStream,
)

Arguments = argparse.Namespace

STREAMS = {
    "time-repair": TimeRepairStream,
    "leaves": LeafIngestStream,
    "topic-rates": TopicRateStream,
    "sensor-alerts": SensorAlertStream,
    "frame-pairs": FramePairStream,
    "latest-values": LatestValuesStream,
    "live-rollup": LiveRollupStream,
    "link-sessions": LinkSessionStream,
}

ARGUMENTS = {
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder or file to create"},
    "database": {"help": "folder of the database"},
    "log_files": {
        "help": "Parquet table that gives each log its vehicle and measurement"
    },
    "--log-files": {
        "help": "Parquet table that gives each log its vehicle and measurement"
    },
    "--vehicle": {"help": "tag for all logs of this load"},
    "--measurement": {
        "help": "table for all logs of this load (default: the log's own, else sensor_data)"
    },
    "--schema": {
        "help": "convert against this saved schema instead of discovering one"
    },
    "--format": {
        "choices": TOPIC_FORMATS,
        "default": "parquet",
        "help": "form of the topic logs",
    },
    "--set-aside": {
        "action": "store_true",
        "help": "report files without any message instead of failing",
    },
    "--waves": {"type": int, "default": 1, "help": "record progress this many times"},
    "--interval": {
        "help": "keep running with a batch every so often, such as '1 minute'"
    },
    "--batch-bytes": {
        "type": int,
        "help": "take a backlog in batches of about this size",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first UTC day to read",
    },
    "--until": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last UTC day to read",
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "root": {"help": "folder that holds the databases"},
    "tables": {"nargs": "+", "metavar": "DATABASE/MEASUREMENT"},
    "text": {"help": "one SQL query"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of the input tables"},
}

_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable:
    def register(
        handler: Callable[[SparkSession, Arguments], DataFrame | None],
    ) -> Callable:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _read_log_files(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        read_validated(spark, args.log_files, "log_files") if args.log_files else None
    )


@_register_command("load-flights", "input", "database", "--vehicle", "--log-files")
def _load_flights(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a table of flight messages into one table per message type."""
    database = Database(spark, args.database)
    report_df = load_flight_logs(
        spark, args.input, database, args.vehicle, _read_log_files(spark, args)
    )
    return report_df.orderBy("is_total", "place")


@_register_command(
    "load-flight-files", "input", "database", "--vehicle", "--log-files", "--set-aside"
)
def _load_flight_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load binary flight logs and report data loss per file."""
    database = Database(spark, args.database)
    reports = load_flight_files(
        args.input, database, args.vehicle, _read_log_files(spark, args), args.set_aside
    )
    reports.points.orderBy("is_total", "place").show(args.rows, truncate=False)
    return reports.files.orderBy("skipped_bytes", ascending=False)


@_register_command("load-backlog", "input", "log_files", "database", "--waves")
def _load_backlog(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load flight logs not yet recorded in the database's ledger."""
    messages_df = read_validated(spark, args.input, "flight_messages")
    loader = BacklogLoader(
        messages_df, _read_log_files(spark, args), Database(spark, args.database)
    )
    loader.run(args.waves)
    return loader.ledger.read()


@_register_command("backfill", "input", "log_files", "database")
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert flight logs into live-link data and report the changes."""
    messages_df = read_validated(spark, args.input, "flight_messages")
    return backfill_flights(
        messages_df, _read_log_files(spark, args), Database(spark, args.database)
    )


@_register_command("convert", "input", "output", "--schema", "--format")
def _convert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert topic logs to a wide Parquet table."""
    conversion = convert_topic_logs(
        spark, args.input, args.output, args.schema, args.format
    )
    return conversion.column_report().orderBy("column_no")


@_register_command("freeze-schema", "input", "log_files", "output", "--format")
def _freeze_schema(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save the wide schema of the first week's topic logs."""
    messages_df = read_topic_messages(spark, args.input, args.format)
    return freeze_schema(
        messages_df, _read_log_files(spark, args), args.output
    ).describe(spark)


@_register_command("admit", "input", "output")
def _validate_wide_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a folder of wide files and show those that cannot be loaded."""
    return (
        admit_wide_files(spark, args.input, args.output)
        .where("status != 'accepted'")
        .select("path", "reason")
    )


@_register_command(
    "load-wide", "input", "database", "--measurement", "--vehicle", "--log-files"
)
def _load_wide(spark: SparkSession, args: Arguments) -> None:
    """Merge wide files into one row per vehicle and publish time."""
    database = Database(spark, args.database)
    load_wide_files(
        spark,
        args.input,
        database,
        args.measurement,
        args.vehicle,
        _read_log_files(spark, args),
    )


@_register_command(
    "load-topics",
    "input",
    "database",
    "--measurement",
    "--vehicle",
    "--log-files",
    "--schema",
    "--format",
)
def _load_topics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert and load topic logs, verify the counts and show the number of rejected values per column."""
    target_args = (
        Database(spark, args.database),
        args.measurement,
        args.vehicle,
        _read_log_files(spark, args),
    )
    conversion = load_topic_logs(
        spark, args.input, *target_args, args.schema, args.format
    )
    return (
        conversion.rejected.groupBy("column_name")
        .count()
        .withColumnRenamed("count", "rejected")
    )


@_register_command(
    "evolve",
    "input",
    "database",
    "--measurement",
    "--vehicle",
    "--log-files",
    "--format",
)
def _evolve_schema(spark: SparkSession, args: Arguments) -> None:
    """Load topic logs with schema evolution, widening column types instead of rejecting values."""
    messages_df = read_topic_messages(spark, args.input, args.format)
    target = EvolvingMeasurements(Database(spark, args.database))
    target.load(
        messages_df, _read_log_files(spark, args), args.measurement, args.vehicle
    )


@_register_command("load-writes", "input", "database")
def _load_writes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a journal of field writes into the database."""
    return compact_writes(
        read_validated(spark, args.input, "point_writes"),
        Database(spark, args.database).points,
    )


@_register_command("verify", "root", "tables")
def _verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows in the given tables."""
    return verify_counts(
        spark, args.root, [name.partition("/")[::2] for name in args.tables]
    ).drop("pushed_rows")


@_register_command("tables", "database")
def _list_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the tables of a database and their columns."""
    return Database(spark, args.database).columns()


@_register_command("inventory", "database", "--save")
def _inventory(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarize a database's contents by measurement and vehicle."""
    return Database(spark, args.database).inventory()


@_register_command("sql", "database", "text", "--since", "--until", "--save")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a read-only SQL query."""
    return Database(spark, args.database).sql(args.text, (args.since, args.until))


@_register_command("retag", "database")
def _retag(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite the stored points with trimmed, lowercase vehicle tags."""
    database = Database(spark, args.database)
    retag_wide_rows(database.wide)
    return retag_vehicles(database.points.read(), database.points)


@_register_command("rollup", "database", "output")
def _rollup(spark: SparkSession, args: Arguments) -> None:
    """Write five-second and one-minute rollups of the stored points."""
    write_rollups(Database(spark, args.database).cells(), args.output)


@_register_command("export", "database", "output")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the stored points as batches of line protocol."""
    export_lines(Database(spark, args.database).cells(), args.output)


@_register_command(
    "stream", "job", "input", "output", "--interval", "--batch-bytes", "--log-files"
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest new files from a folder, resuming from the output's checkpoint."""
    stream_cls = STREAMS[args.job]
    stream_kwargs = (
        {"log_files": lambda: _read_log_files(spark, args)}
        if stream_cls is TopicRateStream
        else {}
    )
    stream = stream_cls(spark, args.output, **stream_kwargs)
    stream.start(
        args.input, interval=args.interval, batch_bytes=args.batch_bytes
    ).awaitTermination()
    if (quarantined_df := stream.set_aside()) is not None:
        print(f"Rows set aside so far: {quarantined_df.count():,}")


@_register_command("query", "name", "data_dir", "--save")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a folder of input tables."""
    return get_named_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetloom", description="Vehicle and robot telemetry on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, save=None)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        result_df = args.handler(build_session(), args)
        if args.save:
            result_df.write.parquet(args.save)
        elif result_df is not None:
            result_df.show(args.rows, truncate=False)
    except (
        FileNotFoundError,
        FileExistsError,
        UnreadableInputError,
        NotAQuery,
        CountMismatch,
        AnalysisException,
    ) as error:
        print(f"fleetloom: {error}", file=sys.stderr)
        return 1
    return 0
