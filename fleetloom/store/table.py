"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses data if a job fails midway. Instead, each commit writes the
affected partitions to a new folder and then publishes a small snapshot file listing the
active partition folders. Existing files are never modified or deleted:

    <path>/data/commit_id=<tier>_<id>/measurement=GPS/utc_day=2026-03-02/part-*.parquet
    <path>/snapshots/000000000007.json

Tiered compaction limits the growth of that list. When a partition accumulates enough folders in one tier,
they are compacted into one in the next, so its folder count grows logarithmically with the number of appends.

A table supports only one writer at a time, with any number of concurrent readers.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetloom import files
from fleetloom.functions.columns import quoted
from fleetloom.functions.times import DAY, HOUR, SECOND, floor_div
from fleetloom.session import configure
from fleetloom.workspace import collect_at_most

MAX_PARTITIONS = 500_000
MAX_ROWS_PER_FILE = 20_000_000
FOLDERS_PER_TIER = 8

Partition = tuple[str, ...]
Projection = Callable[[DataFrame], DataFrame]

_DEFAULT_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TimePartitioning:
    """A partition level that groups the timestamps in `column` by UTC day or hour."""

    column: str
    level: str
    length_ns: int
    pattern: str

    def of_row(self) -> Column:
        return F.date_format(
            F.timestamp_seconds(floor_div(F.col(self.column), SECOND)), self.pattern
        )

    def span(self, value: str) -> tuple[int, int]:
        """Return the inclusive start and end of a time partition, in epoch nanoseconds."""
        start_ns = (
            (datetime.fromisoformat(value) - datetime(1970, 1, 1))
            // timedelta(seconds=1)
            * SECOND
        )
        return start_ns, start_ns + self.length_ns - 1


def partition_by_day(column: str) -> TimePartitioning:
    return TimePartitioning(column, "utc_day", DAY, "yyyy-MM-dd")


def partition_by_hour(column: str) -> TimePartitioning:
    return TimePartitioning(column, "utc_hour", HOUR, "yyyy-MM-dd'T'HH")


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a table."""

    schema: dict
    version: int = 0
    folders: Sequence[str] = ()
    """The partition folders in this version, relative to `data`."""
    batch_id: int = -1
    """The ID of the last committed streaming batch."""
    fields: Sequence[Sequence[str]] = ()
    """The fields of each measurement, for tables that store measurements."""


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class VersionedTable:
    """A table partitioned by the string columns `partition_by`, then by a time `period`.

    The initial `schema` evolves as writes add new columns. Every write accepts a streaming
    `batch_id` and is a no-op if that batch has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        period: TimePartitioning | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.path = path
        self._data = f"{path}/data"
        self._latest = Snapshot(StructType.fromDDL(schema).jsonValue())
        self._partition_by = list(partition_by)
        self.period = period
        self._levels = [*partition_by, period.level] if period else list(partition_by)
        self._sort_by = list(sort_by)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Uses exponential search, since streams create too many to list cheaply."""
        version, stride = self._latest.version, 1
        while stride:
            if files.exists(self.spark, self._snapshot_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._latest.version:
            self._latest = Snapshot(
                **json.loads(files.read_text(self.spark, self._snapshot_path(version)))
            )
        return self._latest

    def columns(self) -> list[str]:
        return StructType.fromJson(self.snapshot().schema).names

    def partitions(self) -> set[Partition]:
        """Return the values of all non-empty partitions, with the period in ISO format."""
        return set(map(partition_of, self.snapshot().folders))

    def partitions_between(
        self, time_ranges: Iterable[tuple[int, int]]
    ) -> set[Partition]:
        """Return the partitions that overlap any of `time_ranges`. The ranges are expected to be short."""
        period_ns = self.period.length_ns
        periods = {
            index
            for start, end in time_ranges
            for index in range(start // period_ns, end // period_ns + 1)
        }
        return {
            partition
            for partition in self.partitions()
            if self.period.span(partition[-1])[0] // period_ns in periods
        }

    def touched_by(self, rows: DataFrame) -> set[Partition]:
        """Return the existing partitions that `rows` belong to."""
        existing = self.partitions()
        if not existing or not self._levels:
            return existing
        partitions_df = self._with_period(rows).select(*self._levels).distinct()
        partition_rows = collect_at_most(
            partitions_df, MAX_PARTITIONS, "partitions in one write"
        )
        return existing & {tuple(map(str, row)) for row in partition_rows}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `partitions`. Later writes do not affect the result."""
        snapshot = self.snapshot()
        folders = [
            folder
            for folder in snapshot.folders
            if partitions is None or partition_of(folder) in partitions
        ]
        return self._scan(folders, StructType.fromJson(snapshot.schema))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self.replace(rows, partitions=(), batch_id=batch_id)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        pruning_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions that `rows` belong to with `combine(existing rows, rows)`.

        Finding those partitions scans `rows`, or a cheaper `pruning_df` that covers the same partitions.
        """
        affected_partitions = self.touched_by(
            rows if pruning_df is None else pruning_df
        )
        self.replace(
            combine(self.read(affected_partitions), rows), affected_partitions, batch_id
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        batch_id: int | None = None,
        expand: Projection = _identity,
    ) -> None:
        """Overwrite the given `partitions`, or the whole table, with `rows`.

        `rows` may be in a form that is cheaper to shuffle, in which case `expand` projects them to the stored columns.
        """
        base = self.snapshot()
        if batch_id is not None and batch_id <= base.batch_id:
            return
        write_schema = expand(rows).schema
        schema = _merge_schemas(StructType.fromJson(base.schema), write_schema)
        folders = self._write(rows, expand=expand)
        fields = self._fields_of(folders, write_schema)
        if partitions is not None:
            folders += (
                folder
                for folder in base.folders
                if partition_of(folder) not in partitions
            )
            fields |= set(map(tuple, base.fields))

        last_batch_id = base.batch_id if batch_id is None else batch_id
        folders = self._with_full_tiers_merged(folders, schema)
        snapshot = Snapshot(
            schema.jsonValue(), base.version + 1, folders, last_batch_id, sorted(fields)
        )
        files.publish_text(
            self.spark,
            self._snapshot_path(snapshot.version),
            json.dumps(asdict(snapshot)),
        )

    def consolidate(self) -> None:
        """Rewrite the table to compact the small files left by many appends."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List commit folders not referenced by the current snapshot. They can be deleted when no job is running."""
        referenced = {folder.partition("/")[0] for folder in self.snapshot().folders}
        return [
            f"{self._data}/{name}"
            for name in files.list_names(self.spark, self._data)
            if name not in referenced
        ]

    def _fields_of(
        self, folders: list[str], schema: StructType
    ) -> set[tuple[str, ...]]:
        """Return the field metadata to store in the snapshot for newly written folders. Empty by default."""
        return set()

    def _with_full_tiers_merged(
        self, folders: list[str], schema: StructType
    ) -> list[str]:
        tiers = defaultdict(list)
        for folder in folders:
            tiers[_parse_tier(folder), partition_of(folder)].append(folder)
        full_tiers = [
            (tier, group)
            for (tier, _), group in tiers.items()
            if len(group) >= FOLDERS_PER_TIER
        ]
        if not full_tiers:
            return folders
        lowest_tier = min(tier for tier, _ in full_tiers)
        to_compact = {
            folder
            for tier, group in full_tiers
            if tier == lowest_tier
            for folder in group
        }
        compacted = self._write(
            self._scan(sorted(to_compact), schema).hint("rebalance"), lowest_tier + 1
        )
        return self._with_full_tiers_merged(
            [*compacted, *(folder for folder in folders if folder not in to_compact)],
            schema,
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        # Spark escapes every glob metacharacter in a partition value except the closing brace.
        paths = (f"{self._data}/{folder}".replace("}", "\\}") for folder in folders)
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )
        # Partitioning moves the partition columns to the end and turns empty strings into nulls; undo both.
        restored = rows.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in self._partition_by}
        )
        return restored.selectExpr(*map(quoted, schema.names))

    def _write(
        self, rows: DataFrame, tier: int = 0, expand: Projection = _identity
    ) -> list[str]:
        """Write `rows` to a new commit as sorted, well-sized files and return its partition folders."""
        # Unlike a repartition, a rebalance splits a partition that is too large for one task.
        output_df = (
            self._with_period(rows).hint("rebalance", *self._levels)
            if self._levels
            else rows
        )
        if self._sort_by:
            output_df = output_df.sortWithinPartitions(*self._levels, *self._sort_by)
        commit = f"commit_id={tier}_{uuid.uuid4()}"
        writer = (
            expand(output_df)
            .write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .partitionBy(*self._levels)
        )
        writer.parquet(f"{self._data}/{commit}")

        folders = [commit]
        for level in self._levels:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in files.list_names(self.spark, f"{self._data}/{folder}")
                if name.startswith(f"{level}=")
            ]
        return folders

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/snapshots/{version:012d}.json"

    def _with_period(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.period.level, self.period.of_row())
            if self.period
            else rows
        )


def partition_of(folder: str) -> Partition:
    """Parse the partition values from a partition folder path."""
    values = (level.partition("=")[2] for level in folder.split("/")[1:])
    return tuple(
        "" if value == _DEFAULT_PARTITION_VALUE else unquote(value) for value in values
    )


def _parse_tier(folder: str) -> int:
    return int(
        folder.partition("/")[0].removeprefix("commit_id=").rpartition("_")[0] or 0
    )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return `existing` plus any new columns from `incoming`. Raise TypeError if a column's type changes."""
    types = {column.name: column.dataType for column in existing}
    for column in incoming:
        expected = types.setdefault(column.name, column.dataType).simpleString()
        actual = column.dataType.simpleString()
        if expected != actual:
            raise TypeError(
                f"Column {column.name!r} is stored as {expected} and cannot take {actual}."
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
