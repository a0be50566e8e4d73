"""Streaming queries, each run by replaying its recorded source table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.topics import ENGINE_TOPIC, TICK_TOPIC
from fleetloom.sources.tables import read_table
from fleetloom.streaming.flights import TimeRepairStream
from fleetloom.streaming.job import StreamJob
from fleetloom.streaming.live_link import (
    LatestValuesStream,
    LinkSessionStream,
    LiveRollupStream,
)
from fleetloom.streaming.replay import replay
from fleetloom.streaming.topics import (
    FramePairStream,
    LeafIngestStream,
    SensorAlertStream,
    TopicRateStream,
)
from fleetloom.workspace import new_scratch_path


def _run_stream_replay(
    spark: SparkSession,
    data_dir: str,
    job: type[StreamJob],
    arrival: Column,
    **settings
) -> DataFrame:
    source_df = read_table(spark, data_dir, job.source)
    return replay(
        job(spark, new_scratch_path(spark, "stream"), **settings), arrival, source_df
    )


def strict_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair flight timestamps on arrival, keeping the last one per log and type across batches and restarts."""
    return _run_stream_replay(spark, data_dir, TimeRepairStream, F.col("seq"))


def topic_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming topic messages, quarantine unparseable ones, and return the leaf field registry."""
    return _run_stream_replay(spark, data_dir, LeafIngestStream, F.col("log_time_ns"))


def topic_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor message and byte rates per vehicle and topic in sliding windows."""
    log_files = read_table(spark, data_dir, "log_files")
    return _run_stream_replay(
        spark,
        data_dir,
        TopicRateStream,
        F.col("log_time_ns"),
        log_files=lambda: log_files,
    )


def sensor_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a live sensor reading deviates sharply from its moving average."""
    return _run_stream_replay(spark, data_dir, SensorAlertStream, F.col("seq"))


def can_pair_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two live CAN topics by time to combine temperature with engine speed and load."""
    messages = read_table(spark, data_dir, "topic_messages")
    topic_dfs = (
        messages.where(F.col("topic") == topic) for topic in (TICK_TOPIC, ENGINE_TOPIC)
    )
    return replay(
        FramePairStream(spark, new_scratch_path(spark, "stream")),
        F.col("log_time_ns"),
        *topic_dfs
    )


def latest_values_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value per vehicle and field; late backfill never overwrites newer values."""
    return _run_stream_replay(spark, data_dir, LatestValuesStream, F.col("write_id"))


def live_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live writes in ten-second windows, deduplicating retries and diverting writes over a minute late."""
    return _run_stream_replay(
        spark,
        data_dir,
        LiveRollupStream,
        F.unix_micros(F.col("received_at").cast("timestamp")),
    )


def link_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each vehicle's live data, merging sessions when late backfill closes the gap between them."""
    return _run_stream_replay(spark, data_dir, LinkSessionStream, F.col("write_id"))
