"""File-level and message-level queries over topic logs: payloads, completeness and timing."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.operators.flatten import explode_leaves, flatten_messages
from fleetloom.reports import estimates, leaves, timing, topic_logs
from fleetloom.sources.tables import read_table, read_tables
from fleetloom.workspace import save, new_scratch_path


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten arbitrary JSON payloads into one typed row per message and leaf field."""
    return explode_leaves(
        flatten_messages(read_table(spark, data_dir, "topic_messages"))
    )


def leaf_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every leaf field with its first-seen type, widest type and type conflicts."""
    return leaves.infer_leaf_types(read_table(spark, data_dir, "topic_messages"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leaf fields that are added, are removed or change type between a vehicle's consecutive logs."""
    return leaves.detect_schema_drift(
        *read_tables(spark, data_dir, "topic_messages", "log_files")
    )


def measurement_column_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logs add columns to their measurement, and when it exceeds 250 columns."""
    return leaves.compute_column_growth(
        *read_tables(spark, data_dir, "topic_messages", "log_files")
    )


def payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payloads that would convert to empty rows, by log and cause."""
    return topic_logs.count_payload_states(
        read_table(spark, data_dir, "topic_messages")
    )


def messages_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts per log and topic with the counts declared in each file's summary."""
    return topic_logs.count_messages(
        *read_tables(spark, data_dir, "topic_messages", "topic_channels")
    )


def log_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise completeness, payload validity, silent channels and latency in one row per log."""
    return topic_logs.build_health_scorecard(
        *read_tables(spark, data_dir, "topic_messages", "topic_channels", "log_files")
    )


def duplicate_log_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate logs submitted under different IDs."""
    return topic_logs.find_duplicate_logs(read_table(spark, data_dir, "topic_messages"))


def log_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs of the same vehicle and measurement that overlap in time, so their rows would be merged."""
    return topic_logs.find_overlaps(
        *read_tables(spark, data_dir, "topic_messages", "log_files")
    )


def transport_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latency between publishing and recording per topic, with exact percentiles."""
    return timing.profile_latency(read_table(spark, data_dir, "topic_messages"))


def latency_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline latency per vehicle and topic by iteratively removing outliers until none remain."""
    return timing.compute_latency_baseline(
        *read_tables(spark, data_dir, "topic_messages", "log_files")
    )


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many messages are recorded out of publish order, and by how much."""
    return timing.count_out_of_order_messages(
        read_table(spark, data_dir, "topic_messages")
    )


def topic_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's observed publish intervals with its nominal rate."""
    return timing.profile_publish_intervals(
        read_table(spark, data_dir, "topic_messages")
    )


def channel_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which a periodic channel had no messages while its log was still recording."""
    return timing.find_dropouts(
        *read_tables(spark, data_dir, "topic_messages", "topic_channels")
    )


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each log's offset and drift between the publisher's and the recorder's clock."""
    return timing.fit_clock_drift(read_table(spark, data_dir, "topic_messages"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a latency sketch per topic and day, and use them to estimate daily and overall percentiles."""
    daily_sketches = estimates.build_daily_latency_sketches(
        read_table(spark, data_dir, "topic_messages")
    )
    return estimates.estimate_latency_quantiles(
        save(daily_sketches, new_scratch_path(spark, "latency-sketches"))
    )


def approx_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the merged row count per measurement after loading the topic logs."""
    return estimates.estimate_merged_rows(
        *read_tables(spark, data_dir, "topic_messages", "log_files")
    )


def topic_message_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic sample of up to 50 messages per topic, so previews include low-volume topics."""
    return estimates.sample_per_topic(read_table(spark, data_dir, "topic_messages"))
