"""Timing reports for topic messages: latency, ordering, publish rate, dropouts and clock drift. No payload is read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import total
from fleetloom.functions.times import MICROSECOND, SECOND, floor_div, latency_ns
from fleetloom.operators.clipping import clip_outliers
from fleetloom.operators.keyed import join_summary, union_by_name
from fleetloom.operators.series import MergeableAggregate, BlockedSeries
from fleetloom.operators.tags import tag_logs
from fleetloom.operators.topics import CHANNEL_KEY, deduplicate_messages, nominal_hz
from fleetloom.workspace import materialize

PERCENTILES = (50, 95, 99)


def _extract_latencies(messages: DataFrame) -> DataFrame:
    return deduplicate_messages(messages, latency_ns().alias("latency_ns"))


def _compute_publish_intervals(messages: DataFrame) -> DataFrame:
    """Return each distinct publish time per channel as `end_ns`, with the previous one as `start_ns`."""
    publish_times = messages.select(
        *CHANNEL_KEY, F.col("publish_time_ns").alias("end_ns")
    ).distinct()
    intervals = BlockedSeries.by_time(
        publish_times, CHANNEL_KEY, ["end_ns"]
    ).with_previous("end_ns")
    return intervals.withColumnRenamed("previous_end_ns", "start_ns")


def profile_latency(messages: DataFrame) -> DataFrame:
    """Compute the latency range, mean and exact percentiles per topic from a cumulative histogram."""
    latency = F.col("latency_ns")
    weight = F.col("weight")
    histogram = (
        _extract_latencies(messages)
        .groupBy("topic", "latency_ns")
        .agg(F.count("*").alias("weight"))
    )
    series = BlockedSeries.by_quantile(histogram, ["topic"], "latency_ns")
    topic_counts = series.rows.groupBy("topic").agg(F.sum(weight).alias("messages"))
    return (
        join_summary(
            series.running(reached=MergeableAggregate(F.sum, weight)).rows,
            topic_counts,
            ["topic"],
        )
        .groupBy("topic", "messages")
        .agg(
            total(F.when(latency < 0, weight)).alias("negative"),
            F.min(latency).alias("min_ns"),
            (F.sum(latency.cast("double") * weight) / F.sum(weight)).alias("mean_ns"),
            F.max(latency).alias("max_ns"),
            *(
                F.min(
                    F.when(
                        100 * F.col("reached") >= percent * F.col("messages"), latency
                    )
                ).alias(f"p{percent}_ns")
                for percent in PERCENTILES
            ),
        )
    )


def compute_latency_baseline(
    messages: DataFrame, log_files: DataFrame, num_stddevs: int = 3
) -> DataFrame:
    """Compute the baseline latency per vehicle and topic, sigma clipping until no outliers remain."""
    clipped = clip_outliers(
        tag_logs(_extract_latencies(messages), log_files),
        ["vehicle", "topic"],
        "latency_ns",
        num_stddevs,
    )
    return clipped.withColumnsRenamed(
        {"size": "messages", "mean": "mean_ns", "std": "std_ns"}
    )


def count_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Count each channel's messages recorded after one with a later publish time, in the log and in the topic."""
    deduplicated = deduplicate_messages(messages, "publish_time_ns")
    max_publish_time = MergeableAggregate(F.max, F.col("publish_time_ns"))
    lag = F.col("newest_ns") - F.col("publish_time_ns")
    by_log = (
        BlockedSeries.by_seq(deduplicated, ["log_id"])
        .running(newest_ns=max_publish_time)
        .rows
    )
    by_topic = (
        BlockedSeries.by_seq(deduplicated, CHANNEL_KEY)
        .running(newest_ns=max_publish_time)
        .rows
    )
    return (
        union_by_name(
            by_log.select(*CHANNEL_KEY, lag.alias("lag")),
            by_topic.select(*CHANNEL_KEY, lag.alias("topic_lag")),
        )
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("lag").alias("messages"),
            F.count_if(F.col("lag") > 0).alias("late"),
            F.count_if(F.col("topic_lag") > 0).alias("late_in_topic"),
            F.max("lag").alias("max_lag_ns"),
        )
    )


def profile_publish_intervals(
    messages: DataFrame, long_gap_periods: float = 1.5
) -> DataFrame:
    """Profile the gaps between each channel's distinct publish times against its nominal rate."""
    gap = F.col("end_ns") - F.col("start_ns")
    long_gap_count = F.count_if(gap > long_gap_periods * SECOND / nominal_hz())
    return (
        _compute_publish_intervals(messages)
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("instants"),
            F.min(gap).alias("min_gap_ns"),
            F.avg(gap).alias("mean_gap_ns"),
            F.max(gap).alias("max_gap_ns"),
            (SECOND / F.avg(gap)).alias("rate_hz"),
            nominal_hz().alias("nominal_hz"),
            F.when(nominal_hz().isNotNull(), long_gap_count).alias("long_gaps"),
        )
    )


def find_dropouts(
    messages: DataFrame, channels: DataFrame, max_gap_periods: float = 3.5
) -> DataFrame:
    """Find intervals in which a periodic channel published nothing while its log was still recording.

    `kind` is `gap` between two messages, `late_start` or `early_end` at the log's boundaries, and `silent`
    for a registered channel with no messages.
    """
    channel_spans = (
        union_by_name(
            messages.select(*CHANNEL_KEY, "publish_time_ns"),
            channels.select(*CHANNEL_KEY),
        )
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.min("publish_time_ns").alias("first_ns"),
            F.max("publish_time_ns").alias("last_ns"),
        )
    )
    channel_spans = materialize(channel_spans, "channel-spans")
    log_spans = channel_spans.groupBy("log_id").agg(
        F.min("first_ns").alias("log_start"), F.max("last_ns").alias("log_end")
    )

    def build_interval(start: Column, end: Column, kind: str) -> Column:
        return F.struct(
            start.alias("start_ns"), end.alias("end_ns"), F.lit(kind).alias("kind")
        )

    log_start, log_end, first_ns, last_ns = map(
        F.col, ("log_start", "log_end", "first_ns", "last_ns")
    )
    boundary_intervals = F.array(
        build_interval(log_start, first_ns, "late_start"),
        build_interval(last_ns, log_end, "early_end"),
        build_interval(F.when(first_ns.isNull(), log_start), log_end, "silent"),
    )
    gaps = _compute_publish_intervals(
        messages.where(nominal_hz().isNotNull())
    ).withColumn("kind", F.lit("gap"))
    intervals = (
        channel_spans.join(log_spans, "log_id")
        .select(*CHANNEL_KEY, F.inline(boundary_intervals))
        .unionByName(gaps)
    )
    return intervals.where(
        F.col("end_ns") - F.col("start_ns") > max_gap_periods * SECOND / nominal_hz()
    )


def fit_clock_drift(messages: DataFrame) -> DataFrame:
    """Estimate the offset and drift of the recorder's clock relative to the publisher's for each log.

    Queueing can only add delay, so the regression uses the minimum latency in each second.
    """
    log_starts = messages.groupBy("log_id").agg(
        F.min("publish_time_ns").alias("start_ns")
    )
    return (
        messages.join(materialize(log_starts, "log-starts"), "log_id")
        .groupBy(
            "log_id",
            floor_div(F.col("publish_time_ns") - F.col("start_ns"), SECOND).alias(
                "second"
            ),
        )
        .agg((F.min(latency_ns()) / MICROSECOND).alias("delay_us"))
        .groupBy("log_id")
        .agg(
            F.count("*").alias("observations"),
            F.regr_intercept("delay_us", "second").alias("offset_us"),
            F.regr_slope("delay_us", "second").alias("drift_ppm"),
        )
        .where("observations > 1")
    )
