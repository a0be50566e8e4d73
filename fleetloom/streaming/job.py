"""Shared base for streaming jobs: a file source, a checkpoint, and tables updated once per micro-batch.

Telemetry can arrive hours or days late and must still be processed, so the jobs cannot use a watermark.
The data is also skewed: one long-running log can make up a third of a batch. Spark's state store would
grow without bound and process that log in a single task. The jobs therefore keep their state in tables
and process each micro-batch with the same skew-resistant operators as the batch jobs.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetloom import files
from fleetloom.operators.keyed import union_by_name
from fleetloom.session import configure
from fleetloom.sources.tables import SCHEMAS


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `folder` and resumes from them on restart."""

    source: ClassVar[str]
    """The name of the input table that defines the schema of incoming files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter the input stream to the rows the job needs."""
        return stream_df

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch.

        Spark retries an interrupted batch on restart, and each table skips batches it has already committed.
        The deduplication state must therefore be written last, so that until then a retry
        computes exactly the same result as the first attempt.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def set_aside(self) -> DataFrame | None:
        """Return the quarantined rows, or None if the job never quarantines any."""
        return None

    def start(
        self,
        *landing_dirs: str,
        interval: str | None = None,
        batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from `landing_dirs` every `interval`, or if unset, process available files and stop.

        If `batch_bytes` is set, a backlog is processed in batches of about that size, oldest files first.
        """
        reader = (
            self.spark.readStream.schema(SCHEMAS[self.source]).option(
                "recursiveFileLookup", "true"
            )
            # By default, Spark ignores files more than a week older than the newest file it has seen.
            .option("maxFileAge", "36500d")
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        stream_df = union_by_name(
            *(
                reader.parquet(files.require_path(self.spark, path))
                for path in landing_dirs
            )
        )
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.absorb)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
