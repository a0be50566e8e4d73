"""Data quality reports for topic logs: completeness, payload validity, duplicates and overlaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import total
from fleetloom.functions.json_values import (
    MEMBERS_TYPE,
    has_no_scalars,
    utf8_text,
    with_json,
    with_members,
)
from fleetloom.functions.times import MILLISECOND, latency_ns
from fleetloom.operators.intervals import overlapping_pairs
from fleetloom.operators.keyed import join_summary, union_by_name
from fleetloom.operators.series import BlockedSeries
from fleetloom.operators.tags import tag_logs
from fleetloom.operators.topics import CHANNEL_KEY, deduplicate_messages
from fleetloom.workspace import materialize

PAYLOAD_STATES = (
    "no_payload",
    "bad_utf8",
    "bad_json",
    "not_object",
    "no_values",
    "usable",
)


def count_messages(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Reconcile message counts per channel and per log with the counts declared in the file summary."""
    channel_counts = (
        deduplicate_messages(messages)
        .groupBy(*CHANNEL_KEY)
        .agg(F.count("*").alias("messages"))
    )
    actual = F.col("messages")
    declared = F.col("declared")
    status = (
        F.when(declared.isNull(), "undeclared")
        .when(actual < declared, "short")
        .when(actual > declared, "surplus")
        .otherwise("complete")
    )
    return (
        union_by_name(channel_counts, channels)
        .groupingSets([CHANNEL_KEY, ["log_id"]], *CHANNEL_KEY)
        .agg(
            total("messages").alias("messages"),
            F.sum("declared_count").alias("declared"),
        )
        .select(
            "log_id",
            F.col("topic").isNull().alias("is_total"),
            "topic",
            actual,
            declared,
            status.alias("status"),
        )
    )


def count_payload_states(messages: DataFrame) -> DataFrame:
    """Count messages per log by payload state: `usable`, or the first reason it would convert to an empty row."""
    payload = F.col("payload")
    document = F.col("document")
    state = (
        F.when(payload.isNull() | (F.length(payload) == 0), "no_payload")
        .when(utf8_text(payload).isNull(), "bad_utf8")
        .when(document.isNull(), "bad_json")
        .when(document.try_cast(MEMBERS_TYPE).isNull(), "not_object")
        .when(has_no_scalars(document), "no_values")
        .otherwise("usable")
    )
    return (
        with_json(messages, payload, "document")
        .groupBy("log_id", "seq", state.alias("state"))
        .agg((F.count("*") - 1).alias("repeats"))
        .groupBy("log_id")
        .agg(
            F.count("*").alias("messages"),
            F.sum("repeats").alias("repeated_rows"),
            *(
                F.count_if(F.col("state") == name).alias(name)
                for name in PAYLOAD_STATES
            ),
        )
    )


def build_health_scorecard(
    messages: DataFrame,
    channels: DataFrame,
    log_files: DataFrame,
    max_latency_ns: int = 50 * MILLISECOND,
) -> DataFrame:
    """Return one row of health metrics per topic log.

    `good_share` is the fraction of expected messages that arrived on time with a readable payload.
    """
    is_readable = F.col("readable")
    is_slow = F.col("is_slow")
    channel_stats = (
        deduplicate_messages(
            with_members(messages, F.col("payload")),
            "publish_time_ns",
            F.col("members").isNotNull().alias("readable"),
            (latency_ns() > max_latency_ns).alias("is_slow"),
        )
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.min("publish_time_ns").alias("first_ns"),
            F.max("publish_time_ns").alias("last_ns"),
            F.count_if(~is_readable).alias("unreadable"),
            F.count_if(is_slow).alias("slow"),
            F.count_if(is_readable & ~is_slow).alias("good"),
        )
    )
    listed_logs = log_files.where(F.col("log_kind") == "topic").select(
        "log_id", F.lit(True).alias("listed")
    )
    missing_count = F.greatest(
        F.col("declared_count") - F.zeroifnull("messages"), F.lit(0)
    )
    log_stats = (
        union_by_name(
            channel_stats.join(channels, list(CHANNEL_KEY), "full"), listed_logs
        )
        .groupBy("log_id")
        .agg(
            *(
                total(name).alias(name)
                for name in ("messages", "unreadable", "slow", "good")
            ),
            (F.max("last_ns") - F.min("first_ns")).alias("span_ns"),
            F.count_if(F.col("topic").isNotNull() & F.col("messages").isNull()).alias(
                "silent_channels"
            ),
            total(missing_count).alias("missing"),
            F.max("listed").alias("listed"),
        )
        .where("messages > 0 OR listed")
        .withColumn(
            "good_share", F.try_divide("good", F.col("messages") + F.col("missing"))
        )
    )
    return tag_logs(log_stats, log_files).select(
        "log_id",
        "vehicle",
        "messages",
        "span_ns",
        "unreadable",
        "slow",
        "silent_channels",
        "missing",
        "good_share",
    )


def find_duplicate_logs(messages: DataFrame) -> DataFrame:
    """Group logs with identical message sequences and return each log with its group's lowest id and size.

    A log's fingerprint is its message count plus 128 bits that combine each message's hash with its position.
    The aggregation is order-independent, so long logs are fingerprinted in parallel with no pairwise comparison.
    """
    content_cols = (
        F.length("topic"),
        "topic",
        "log_time_ns",
        "publish_time_ns",
        F.length("payload"),
        "payload",
    )
    hash_cols = ("low", "high")
    hashed = messages.select(
        "log_id",
        "seq",
        *(F.xxhash64(F.lit(name), *content_cols).alias(name) for name in hash_cols),
    )
    numbered = (
        BlockedSeries.by_seq(hashed.distinct(), ["log_id"]).numbered("place").rows
    )
    fingerprints = materialize(
        numbered.groupBy("log_id").agg(
            F.count("*").alias("messages"),
            *(F.bit_xor(F.xxhash64(name, "place")).alias(name) for name in hash_cols),
        ),
        "fingerprints",
    )
    fingerprint_cols = ["messages", *hash_cols]
    groups = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("log_id").alias("original_log_id"), F.count("*").alias("group_size")
    )
    return join_summary(fingerprints, groups, fingerprint_cols).select(
        "log_id", "messages", "original_log_id", "group_size"
    )


def find_overlaps(messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """Find pairs of logs with the same measurement and vehicle whose time ranges overlap.

    `shared_instants` counts the timestamps present in both logs, at which their rows would merge.
    """
    group_cols = ["measurement", "vehicle"]
    pair_cols = ["log_a", "log_b"]
    spans = messages.groupBy("log_id").agg(
        F.min("publish_time_ns").alias("start_ns"),
        F.max("publish_time_ns").alias("end_ns"),
    )
    overlaps = overlapping_pairs(
        materialize(tag_logs(spans, log_files), "log-spans"), group_cols, "log_id"
    ).select(
        F.least("earlier", "later").alias("log_a"),
        F.greatest("earlier", "later").alias("log_b"),
        *group_cols,
        "overlap_ns",
    )
    overlaps = materialize(overlaps, "overlaps")

    # Count timestamps per set of logs first, so pairs are generated once per set instead of once per timestamp.
    # All logs in a set overlap, so the collected array is small relative to the pairs they add to the result.
    overlapping_logs = overlaps.select(
        F.explode(F.array(*pair_cols)).alias("log_id")
    ).distinct()
    publish_times = (
        messages.join(overlapping_logs, "log_id", "semi")
        .select("log_id", "publish_time_ns")
        .distinct()
    )
    shared_counts = (
        tag_logs(publish_times, log_files)
        .groupBy("publish_time_ns", *group_cols)
        .agg(F.sort_array(F.collect_list("log_id")).alias("logs"))
        .where(F.size("logs") > 1)
        .groupBy("logs")
        .agg(F.count("*").alias("instants"))
        .select("*", F.posexplode("logs").alias("place", "log_b"))
        .repartition("log_b")
        .select(
            "instants",
            "log_b",
            F.explode(F.slice("logs", 1, F.col("place"))).alias("log_a"),
        )
        .groupBy(*pair_cols)
        .agg(F.sum("instants").alias("shared_instants"))
    )
    return overlaps.join(shared_counts, pair_cols, "left").fillna(0, "shared_instants")
