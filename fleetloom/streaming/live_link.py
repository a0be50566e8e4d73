"""Streaming jobs over the field writes that vehicles send by radio: latest values, rollups and sessions."""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.columns import is_finite
from fleetloom.functions.times import MICROSECOND, SECOND, floor_div, floor_to
from fleetloom.operators.intervals import merge_intervals
from fleetloom.operators.keyed import get_latest_records, union_by_name
from fleetloom.operators.series import MergeableAggregate
from fleetloom.operators.tags import empty_to_null
from fleetloom.sources.tables import SCHEMAS
from fleetloom.store.cells import has_value
from fleetloom.store.table import Partition, VersionedTable, partition_by_hour
from fleetloom.streaming.job import StreamJob, cached
from fleetloom.streaming.memory import StreamDeduplicator, get_hourly_time_ranges

_FIELD_KEY = ("measurement", "vehicle", "field_name")
_FIELD_SCHEMA = "measurement string, vehicle string, field_name string"


def _create_write_deduplicator(
    spark: SparkSession, folder: str, time_col: str
) -> StreamDeduplicator:
    return StreamDeduplicator(
        spark,
        f"{folder}/seen",
        f"write_id bigint, {time_col} bigint",
        ["write_id"],
        time_col,
    )


class LatestValuesStream(StreamJob):
    """Maintains the latest value per vehicle and field. Late writes with an older event time are ignored."""

    source = "point_writes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_FIELD_SCHEMA}, time_ns bigint, write_id bigint, value_num double, value_text string"
        self.values = VersionedTable(spark, f"{folder}/values", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        non_null_writes = stream_df.where(has_value()).withColumn(
            "vehicle", empty_to_null(F.col("vehicle"))
        )
        return non_null_writes.select(*self.values.columns())

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.values.merge(
            batch,
            lambda old, new: get_latest_records(
                union_by_name(old, new), _FIELD_KEY, ["time_ns", "write_id"]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.values.read()


class LiveRollupStream(StreamJob):
    """Aggregates numeric writes into ten-second windows. Writes over a minute late are only counted and quarantined.

    A retry has the same receipt time as the original write, so deduplication reads very little
    history as long as files arrive in receipt order.
    """

    source = "point_writes"
    WINDOW_NS = 10 * SECOND
    LATE_NS = 60 * SECOND

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"{_FIELD_SCHEMA}, window_start_ns bigint, on_time bigint, late bigint, "
            "min_value double, max_value double, value_sum double"
        )
        self.windows = VersionedTable(
            spark,
            f"{folder}/windows",
            schema,
            period=partition_by_hour("window_start_ns"),
        )
        self.late_writes = VersionedTable(
            spark, f"{folder}/late_writes", SCHEMAS[self.source]
        )
        self.seen = _create_write_deduplicator(spark, folder, "received_ns")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        received_ns = (
            F.unix_micros(F.col("received_at").cast("timestamp")) * MICROSECOND
        )
        return stream_df.where(is_finite(F.col("value_num"))).withColumn(
            "received_ns", received_ns
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_ns") - self.LATE_NS > F.col("time_ns")
        on_time_value = F.when(~is_late, F.col("value_num"))
        with cached(self.seen.unseen(batch)) as new_writes:
            partial_aggregates = new_writes.select(
                "measurement",
                empty_to_null(F.col("vehicle")).alias("vehicle"),
                "field_name",
                floor_to(F.col("time_ns"), self.WINDOW_NS).alias("window_start_ns"),
                (~is_late).cast("bigint").alias("on_time"),
                is_late.cast("bigint").alias("late"),
                *(
                    on_time_value.alias(name)
                    for name in ("min_value", "max_value", "value_sum")
                ),
            )
            self.late_writes.append(
                new_writes.where(is_late).select(*self.late_writes.columns()), batch_id
            )
            self.windows.merge(partial_aggregates, self._combine, batch_id)
            self.seen.remember(new_writes, batch_id)

    @staticmethod
    def _combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        agg_funcs = {
            "on_time": F.sum,
            "late": F.sum,
            "min_value": F.min,
            "max_value": F.max,
            "value_sum": F.sum,
        }
        windows = union_by_name(existing, incoming).groupBy(
            *_FIELD_KEY, "window_start_ns"
        )
        return windows.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .withColumn("mean_value", F.try_divide("value_sum", "on_time"))
            .drop("value_sum")
        )

    def set_aside(self) -> DataFrame:
        return self.late_writes.read()


class LinkSessionStream(StreamJob):
    """Sessionizes each tagged vehicle's writes, allowing gaps up to `max_gap_ns`. Late writes may merge sessions.

    Sessions are partitioned by start hour and end hour, so each batch reads only the partitions
    it could affect.
    """

    source = "point_writes"
    _START = partition_by_hour("start_ns")

    def __init__(self, spark: SparkSession, folder: str, max_gap_ns: int = 10 * SECOND):
        super().__init__(spark, folder)
        session_schema = "vehicle string, start_ns bigint, end_ns bigint, writes bigint, measurements array<string>"
        schema = f"{session_schema}, start_hour string"
        self.max_gap_ns = max_gap_ns
        self.sessions = VersionedTable(
            spark,
            f"{folder}/sessions",
            schema,
            ["start_hour"],
            partition_by_hour("end_ns"),
        )
        self.seen = _create_write_deduplicator(spark, folder, "time_ns")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.col("vehicle") != "").select(
            "write_id", "vehicle", "time_ns", "measurement"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        def union_arrays(column: str) -> Column:
            return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column))))

        with cached(self.seen.unseen(batch)) as new_writes:
            if not (
                time_ranges := sorted(
                    get_hourly_time_ranges(new_writes, "time_ns", self.max_gap_ns)
                )
            ):
                return
            # Pre-aggregate into buckets of `max_gap_ns`, since writes in the same bucket always share a session.
            partial_sessions = new_writes.groupBy(
                "vehicle", floor_div(F.col("time_ns"), self.max_gap_ns).alias("slot")
            ).agg(
                F.min("time_ns").alias("start_ns"),
                F.max("time_ns").alias("end_ns"),
                F.count("*").alias("writes"),
                F.sort_array(F.collect_set("measurement")).alias("measurements"),
            )
            affected_partitions = {
                partition
                for partition in self.sessions.partitions()
                if self._meets(partition, time_ranges)
            }
            merged = merge_intervals(
                union_by_name(
                    self.sessions.read(affected_partitions), partial_sessions
                ),
                ["vehicle"],
                self.max_gap_ns,
                writes=MergeableAggregate(F.sum, F.col("writes")),
                measurements=MergeableAggregate(union_arrays, F.col("measurements")),
            )
            self.sessions.replace(
                merged.withColumn("start_hour", self._START.of_row()),
                affected_partitions,
                batch_id,
            )
            self.seen.remember(new_writes, batch_id)

    def _meets(self, partition: Partition, time_ranges: list[tuple[int, int]]) -> bool:
        (start_ns, _), (_, end_ns) = self._START.span(
            partition[0]
        ), self.sessions.period.span(partition[1])
        index = bisect_left(time_ranges, start_ns, key=lambda time_range: time_range[1])
        return index < len(time_ranges) and time_ranges[index][0] <= end_ns

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .drop("start_hour")
            .withColumn("measurements", F.size("measurements").cast("bigint"))
        )
