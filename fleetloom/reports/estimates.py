"""Low-cost approximate reports based on bounded-size sketches and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.frames import word_hex
from fleetloom.functions.times import latency_ns, utc_day
from fleetloom.operators.keyed import union_by_name
from fleetloom.operators.tags import tag_logs
from fleetloom.operators.topics import extract_can_frames, deduplicate_messages

PERCENTILES = (50, 90, 99)

# Sized for about 0.1% rank error, 1% distinct count error and a frequency error of 0.1% of all frames.
QUANTILE_SKETCH_K = 4096
DISTINCT_SKETCH_LOG_K = 15
MAX_TRACKED_PATTERNS = 3000


def build_daily_latency_sketches(messages: DataFrame) -> DataFrame:
    """Build one KLL latency `sketch` per topic and UTC publish day, with the exact message count."""
    publish_day = utc_day(F.col("publish_time_ns")).alias("publish_day")
    return (
        deduplicate_messages(messages, publish_day, latency_ns().alias("latency_ns"))
        .groupBy("topic", "publish_day")
        .agg(
            F.count("*").alias("messages"),
            F.kll_sketch_agg_bigint("latency_ns", QUANTILE_SKETCH_K).alias("sketch"),
        )
    )


def estimate_latency_quantiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate percentiles per topic and day from the daily sketches. Rows with a null day cover all days."""
    merged_sketches = daily_sketches.groupBy("topic").agg(
        F.sum("messages").alias("messages"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_K).alias("sketch"),
    )
    quantiles = (
        F.struct(
            F.lit(percentile).alias("pct"),
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).alias(
                "latency_ns"
            ),
        )
        for percentile in PERCENTILES
    )
    estimates = union_by_name(daily_sketches, merged_sketches).select(
        "topic", "publish_day", "messages", F.inline(F.array(*quantiles))
    )
    return estimates.select("topic", "publish_day", "pct", "messages", "latency_ns")


def estimate_merged_rows(messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """Estimate the merged row count after a load per measurement and vehicle, with a total per measurement."""
    approx_distinct_timestamps = F.hll_sketch_estimate(
        F.hll_sketch_agg("publish_time_ns", DISTINCT_SKETCH_LOG_K)
    )
    group_keys = ("measurement", "vehicle")
    # Rows are never merged across vehicles, so the per-vehicle estimates can be summed.
    return (
        tag_logs(messages, log_files)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("input_rows"),
            approx_distinct_timestamps.alias("estimated_rows"),
        )
        .groupingSets([group_keys, ["measurement"]], *group_keys)
        .agg(
            (F.grouping("vehicle") == 1).alias("is_total"),
            F.sum("input_rows").alias("input_rows"),
            F.sum("estimated_rows").alias("estimated_rows"),
        )
        .select("measurement", "is_total", "vehicle", "input_rows", "estimated_rows")
    )


def find_frequent_frames(messages: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find byte patterns making up about `min_share` or more of their CAN topic, using a frequent-items sketch."""
    top_patterns = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(int(2 / min_share)),
        F.lit(MAX_TRACKED_PATTERNS),
    )
    estimated_count = F.col("count")
    return (
        extract_can_frames(messages)
        .groupBy("topic")
        .agg(F.count("*").alias("topic_frames"), top_patterns.alias("leaders"))
        .select("topic", "topic_frames", F.inline("leaders"))
        .where(estimated_count >= min_share * F.col("topic_frames"))
        .select(
            "topic",
            word_hex(F.col("item")).alias("pattern"),
            "topic_frames",
            estimated_count.alias("estimated_count"),
        )
    )


def sample_per_topic(messages: DataFrame, sample_size: int = 50) -> DataFrame:
    """Take a uniform, deterministic sample per topic; `weight` is the number of messages each row represents.

    Selects the messages with the lowest key hashes, so each task shuffles only its local top-k rows.
    """
    candidates = deduplicate_messages(messages, "publish_time_ns")
    hash_window = Window.partitionBy("topic").orderBy(
        F.xxhash64("log_id", "seq"), "log_id", "seq"
    )
    sampled = candidates.withColumn("ticket", F.row_number().over(hash_window)).where(
        F.col("ticket") <= sample_size
    )
    weights = candidates.groupBy("topic").agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "topic").select(*candidates.columns, "weight")
