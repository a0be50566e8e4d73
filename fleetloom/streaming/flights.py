"""Streaming timestamp repair for flight logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.flights import raw_points
from fleetloom.operators.strict_time import with_strict_time
from fleetloom.store.table import VersionedTable
from fleetloom.streaming.job import StreamJob
from fleetloom.streaming.memory import SeriesStateStore

_POINT_SCHEMA = "log_id bigint, seq bigint, msg_type string, raw_ns bigint"


class TimeRepairStream(StreamJob):
    """Appends flight points with repaired timestamps that match a batch repair of the complete log.

    Duplicates may arrive at any time. A message first seen after later ones of its type is routed to `tails.late`.
    """

    source = "flight_messages"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.points = VersionedTable(
            spark, f"{folder}/points", f"{_POINT_SCHEMA}, time_ns bigint"
        )
        self.tails = SeriesStateStore(
            spark, folder, _POINT_SCHEMA, ["log_id", "msg_type"], "raw_ns"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        def write_points(repaired: DataFrame) -> DataFrame:
            self.points.append(repaired.select(*self.points.columns()), batch_id)
            # Store the repaired timestamp as state, since the next point's timestamp must exceed it.
            return repaired.withColumn("raw_ns", F.col("time_ns"))

        self.tails.advance(
            raw_points(batch).select(*self.tails.table.columns()),
            batch_id,
            with_strict_time,
            write_points,
        )

    def set_aside(self) -> DataFrame:
        return self.tails.late.read()

    def result(self) -> DataFrame:
        return self.points.read()
