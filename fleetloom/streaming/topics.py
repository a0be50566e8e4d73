"""Streaming jobs over topic messages: ingestion, rates, sensor alerts and pairing CAN frames."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.frames import load_pct, rpm, temperature
from fleetloom.functions.json_values import VALUE_COLUMNS, value_type
from fleetloom.functions.times import (
    MILLISECOND,
    SECOND,
    floor_div,
    floor_to,
    latency_ns,
)
from fleetloom.operators.flatten import explode_leaves, widest_type, with_leaves
from fleetloom.operators.keyed import join_salted, union_by_name
from fleetloom.operators.series import BlockedSeries
from fleetloom.operators.smoothing import with_moving_average
from fleetloom.operators.tags import tag_logs
from fleetloom.operators.topics import (
    CHANNEL_KEY,
    ENGINE_TOPIC,
    SENSOR_TOPIC_PREFIX,
    TICK_TOPIC,
    extract_can_frames,
    has_topic_prefix,
    extract_sensor_readings,
)
from fleetloom.sources.tables import SCHEMAS
from fleetloom.store.table import VersionedTable, partition_by_hour
from fleetloom.streaming.job import StreamJob, cached
from fleetloom.streaming.memory import StreamDeduplicator, SeriesStateStore

_MESSAGE_SCHEMA = "log_id bigint, seq bigint, topic string, publish_time_ns bigint"


def _create_message_deduplicator(
    spark: SparkSession, base_dir: str, *extra_columns: str
) -> StreamDeduplicator:
    schema = ", ".join(
        ["log_id bigint, seq bigint, publish_time_ns bigint", *extra_columns]
    )
    return StreamDeduplicator(
        spark, f"{base_dir}/seen", schema, ["log_id", "seq"], "publish_time_ns"
    )


class LeafIngestStream(StreamJob):
    """Stores the non-null leaves of deduplicated messages, quarantines malformed ones, and updates the registry."""

    source = "topic_messages"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        value_fields = ", ".join(
            f"{name} {data_type}" for name, data_type in VALUE_COLUMNS.items()
        )
        leaf_schema = f"log_id bigint, seq bigint, column_name string, publish_time_ns bigint, {value_fields}"
        registry_schema = "column_name string, wide_type string, cells bigint, first_ns bigint, last_ns bigint"
        self.leaves = VersionedTable(spark, f"{base_dir}/leaves", leaf_schema)
        self.quarantine = VersionedTable(
            spark, f"{base_dir}/quarantine", SCHEMAS[self.source]
        )
        self.registry = VersionedTable(spark, f"{base_dir}/registry", registry_schema)
        self.seen = _create_message_deduplicator(spark, base_dir)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        is_malformed = F.col("leaves").isNull()
        flattened = with_leaves(self.seen.unseen(batch)).withColumn(
            "payload", F.when(is_malformed, F.col("payload"))
        )
        with cached(flattened):
            leaves = explode_leaves(flattened)
            registry_updates = leaves.groupBy(
                "column_name", value_type().alias("wide_type")
            ).agg(
                F.count("*").alias("cells"),
                F.min("publish_time_ns").alias("first_ns"),
                F.max("publish_time_ns").alias("last_ns"),
            )
            self.leaves.append(leaves, batch_id)
            self.quarantine.append(
                flattened.where(is_malformed).drop("leaves"), batch_id
            )
            self.registry.merge(registry_updates, self._combine, batch_id)
            self.seen.remember(flattened, batch_id)

    @staticmethod
    def _combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            union_by_name(existing, incoming)
            .groupBy("column_name")
            .agg(
                widest_type(F.collect_set("wide_type")).alias("wide_type"),
                F.sum("cells").alias("cells"),
                F.min("first_ns").alias("first_ns"),
                F.max("last_ns").alias("last_ns"),
            )
        )

    def result(self) -> DataFrame:
        return self.registry.read()

    def set_aside(self) -> DataFrame:
        return self.quarantine.read()


class TopicRateStream(StreamJob):
    """Aggregates message count, bytes and max latency per vehicle and topic over 10s windows that slide every 5s.

    `log_files` is called for each batch, so that newly registered logs get their tags.
    """

    source = "topic_messages"
    SLIDE_NS = 5 * SECOND
    _WINDOW = ("vehicle", "topic", "window_start_ns")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        log_files: Callable[[], DataFrame | None] = lambda: None,
    ):
        super().__init__(spark, base_dir)
        schema = (
            "vehicle string, topic string, window_start_ns bigint, "
            "messages bigint, payload_bytes bigint, max_latency_ns bigint"
        )
        self.log_files = log_files
        self.windows = VersionedTable(
            spark,
            f"{base_dir}/windows",
            schema,
            period=partition_by_hour("window_start_ns"),
        )
        self.seen = _create_message_deduplicator(spark, base_dir)

    def prepare(self, messages: DataFrame) -> DataFrame:
        size = F.zeroifnull(F.length("payload")).alias("size")
        return messages.select(
            "log_id",
            "seq",
            "topic",
            "publish_time_ns",
            size,
            latency_ns().alias("latency_ns"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self.seen.unseen(batch)) as new_df:
            buckets = new_df.groupBy(
                *CHANNEL_KEY,
                floor_to(F.col("publish_time_ns"), self.SLIDE_NS).alias("half_ns"),
            ).agg(
                F.count("*").alias("messages"),
                F.sum("size").alias("payload_bytes"),
                F.max("latency_ns").alias("max_latency_ns"),
            )
            window_starts = F.explode(
                F.array(F.col("half_ns") - self.SLIDE_NS, F.col("half_ns"))
            )
            windows = tag_logs(buckets, self.log_files()).withColumn(
                "window_start_ns", window_starts
            )
            self.windows.merge(windows, self._combine, batch_id)
            self.seen.remember(new_df, batch_id)

    def _combine(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            union_by_name(existing, incoming)
            .groupBy(*self._WINDOW)
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("payload_bytes").alias("payload_bytes"),
                F.max("max_latency_ns").alias("max_latency_ns"),
            )
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class SensorAlertStream(StreamJob):
    """Appends an alert for each reading that deviates from its channel's prior moving average by more than `threshold`.

    Duplicates may arrive at any time. A new reading that arrives out of order for its topic is routed to `tails.late`.
    """

    source = "topic_messages"

    def __init__(self, spark: SparkSession, base_dir: str, threshold: float = 30):
        super().__init__(spark, base_dir)
        self.threshold = threshold
        self.alerts = VersionedTable(
            spark,
            f"{base_dir}/alerts",
            f"{_MESSAGE_SCHEMA}, value_raw double, ema_before double",
        )
        self.tails = SeriesStateStore(
            spark,
            base_dir,
            f"{_MESSAGE_SCHEMA}, value_raw double",
            CHANNEL_KEY,
            "publish_time_ns",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.where(has_topic_prefix(SENSOR_TOPIC_PREFIX))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        exceeds_threshold = (
            F.abs(F.col("value_raw") - F.col("ema_before")) > self.threshold
        )

        def compute_ema(readings: DataFrame) -> DataFrame:
            return with_moving_average(
                BlockedSeries.by_seq(readings, CHANNEL_KEY), "value_raw"
            )

        def emit_alerts(smoothed: DataFrame) -> DataFrame:
            self.alerts.append(
                smoothed.where(exceeds_threshold).select(*self.alerts.columns()),
                batch_id,
            )
            # The EMA is seeded with its first value, so storing it as the state's value resumes it in the next batch.
            return smoothed.withColumn("value_raw", F.col("ema"))

        with cached(extract_sensor_readings(batch)) as readings:
            self.tails.advance(readings, batch_id, compute_ema, emit_alerts)

    def set_aside(self) -> DataFrame:
        return self.tails.late.read()

    def result(self) -> DataFrame:
        return self.alerts.read()


class FramePairStream(StreamJob):
    """Joins temperature and engine frames of the same log at most `tolerance_ns` apart, and appends the pairs."""

    source = "topic_messages"

    def __init__(
        self, spark: SparkSession, base_dir: str, tolerance_ns: int = 5 * MILLISECOND
    ):
        super().__init__(spark, base_dir)
        pair_schema = (
            "log_id bigint, temp_seq bigint, engine_seq bigint, publish_time_ns bigint, "
            "temperature int, rpm int, load_pct int"
        )
        self.tolerance_ns = tolerance_ns
        self.pairs = VersionedTable(spark, f"{base_dir}/pairs", pair_schema)
        self.seen = _create_message_deduplicator(
            spark, base_dir, "topic string", "word bigint"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.where(F.col("topic").isin(TICK_TOPIC, ENGINE_TOPIC))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        seen_df = self.seen.near(batch, self.tolerance_ns)
        with cached(
            self.seen.unseen(extract_can_frames(batch), seen_df, outline=batch)
        ) as new_df:
            frames = union_by_name(
                new_df.withColumn("is_new", F.lit(True)),
                seen_df.withColumn("is_new", F.lit(False)),
            )
            self.pairs.append(self._new_pairs(frames), batch_id)
            self.seen.remember(new_df, batch_id)

    def _new_pairs(self, frames: DataFrame) -> DataFrame:
        """Return the pairs with at least one new frame, joining on short time buckets and salting skewed ones."""
        time = F.col("publish_time_ns")
        word = F.col("word")
        tolerance = self.tolerance_ns
        bucket_ns = 4 * tolerance + 1
        temperature_frames = frames.where(F.col("topic") == TICK_TOPIC).select(
            "log_id",
            F.explode(
                F.sequence(
                    floor_div(time - tolerance, bucket_ns),
                    floor_div(time + tolerance, bucket_ns),
                )
            ).alias("slot"),
            F.col("seq").alias("temp_seq"),
            time,
            temperature(word).alias("temperature"),
            "is_new",
        )
        engine_frames = frames.where(F.col("topic") == ENGINE_TOPIC).select(
            "log_id",
            floor_div(time, bucket_ns).alias("slot"),
            F.col("seq").alias("engine_seq"),
            time.alias("engine_ns"),
            rpm(word).alias("rpm"),
            load_pct(word).alias("load_pct"),
            F.col("is_new").alias("engine_is_new"),
        )
        return (
            join_salted(temperature_frames, engine_frames, ["log_id", "slot"])
            .where(
                (F.abs(time - F.col("engine_ns")) <= tolerance)
                & (F.col("is_new") | F.col("engine_is_new"))
            )
            .select(*self.pairs.columns())
        )

    def result(self) -> DataFrame:
        return self.pairs.read()
