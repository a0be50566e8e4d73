"""Spark session configuration and library-specific tuning options."""

from typing import NamedTuple

from pyspark.sql import SparkSession

# Settings required for correct results.
REQUIRED_SETTINGS = {
    # Leaf fields such as `mode` and `Mode` must map to different columns.
    "spark.sql.caseSensitive": "true",
    # Spark timestamps have microsecond precision, so read nanosecond Parquet timestamps as BIGINT.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.session.timeZone": "UTC",
    # Payloads may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # One log can hold a third of a table, so split skewed join partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Telemetry compresses to about a dozen bytes per message, so even a few megabytes justify several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
    # The JVM does not JIT-compile methods above this size, which codegen can exceed on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let stages with identical generated code share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Avoid writing a small cached micro-batch as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class TuningOption(NamedTuple):
    """A session setting that only affects how work is partitioned."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BLOCK_MILLIS = TuningOption("spark.fleetloom.blockMillis", 300_000)
"""Block size, in milliseconds, for series in time order."""

BLOCK_MESSAGES = TuningOption("spark.fleetloom.blockMessages", 65_536)
"""Block size, in messages, for series in file order."""

TASK_ROWS = TuningOption("spark.fleetloom.taskRows", 2_000_000)
"""Maximum rows per group in a single task; larger groups are split further or stay distributed."""


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. Every source calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # By default, Spark starts one file listing task per partition directory.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        )
    }
    for key, value in (PREFERRED_SETTINGS | listing_settings).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def build_session(
    app_name: str = "fleetloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library's jobs; `settings` overrides the tuning defaults."""
    default_settings = {
        "spark.ui.enabled": "false",
        # Recording a Python call site for each expression is slow on tables with hundreds of columns.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Large enough that a streaming query does not recompile its generated code for every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=default_settings | (settings or {})
    )
    return configure(builder.getOrCreate())
