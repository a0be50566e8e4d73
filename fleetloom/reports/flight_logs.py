"""Flight log load audits: point counts, timestamp adjustments, dropped fields and overwritten points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.columns import total
from fleetloom.functions.json_values import is_nested, value_type, with_members
from fleetloom.operators.flights import (
    TYPE_KEY,
    explode_fields,
    deduplicated_points,
    is_metadata,
    is_point,
    raw_points,
)
from fleetloom.operators.keyed import union_by_name
from fleetloom.operators.series import MergeableAggregate, BlockedSeries
from fleetloom.operators.strict_time import with_strict_time
from fleetloom.operators.tags import tag_logs
from fleetloom.store.cells import POINT_KEY, build_keyed_flight_points


def count_points(messages: DataFrame) -> DataFrame:
    """Count points and logs per message type, plus a total row. Types are ranked by points, then first occurrence."""
    per_log = (
        deduplicated_points(messages)
        .groupBy("msg_type", "log_id")
        .agg(F.count("*").alias("points"), F.min("seq").alias("seq"))
    )
    is_total = F.col("is_total")
    # The placeholder row ensures the rollup emits a total even when there are no points.
    placeholder_row = messages.sparkSession.range(1).select(F.lit(0).alias("points"))
    rank_window = Window.partitionBy(is_total).orderBy(F.desc("points"), "first_seen")
    return (
        union_by_name(per_log, placeholder_row)
        .rollup("msg_type")
        .agg(
            (F.grouping("msg_type") == 1).alias("is_total"),
            F.sum("points").alias("points"),
            F.count_distinct("log_id").alias("logs"),
            F.min(F.struct("log_id", "seq")).alias("first_seen"),
        )
        .where(is_total | (F.col("points") > 0))
        .select(
            is_total,
            "msg_type",
            "points",
            "logs",
            F.when(~is_total, F.row_number().over(rank_window)).alias("place"),
        )
    )


def compute_repaired_times(messages: DataFrame) -> DataFrame:
    """Return each point's raw and repaired timestamps, and their difference as `bump_ns`."""
    adjustment_ns = F.col("time_ns") - F.col("raw_ns")
    return with_strict_time(raw_points(messages)).select(
        "log_id", "seq", "msg_type", "raw_ns", "time_ns", adjustment_ns.alias("bump_ns")
    )


def summarise_time_adjustments(messages: DataFrame) -> DataFrame:
    """Summarise timestamp adjustments per log and message type: count, size and longest consecutive run."""
    keys = ("log_id", "msg_type")
    adjustment_ns = F.col("time_ns") - F.col("raw_ns")
    runs = (
        BlockedSeries(with_strict_time(raw_points(messages)), keys, ["seq"])
        .with_columns(moved=adjustment_ns > 0)
        .runs(
            "moved",
            backward=MergeableAggregate(
                F.sum, (F.col("raw_ns") < F.col("previous_raw_ns")).cast("int")
            ),
            max_bump_ns=MergeableAggregate(F.max, adjustment_ns),
            bump_sum=MergeableAggregate(F.sum, adjustment_ns.cast("double")),
        )
    )
    adjusted_count = F.when(F.col("moved"), F.col("length")).otherwise(0)
    return runs.groupBy(*keys).agg(
        F.sum("length").alias("points"),
        F.sum(adjusted_count).alias("bumped"),
        total("backward").alias("backward"),
        F.max("max_bump_ns").alias("max_bump_ns"),
        (F.sum("bump_sum") / F.sum("length")).alias("mean_bump_ns"),
        F.max(adjusted_count).alias("longest_run"),
    )


def find_time_collisions(messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """Find (message type, vehicle, raw timestamp) keys shared by multiple points."""
    return (
        tag_logs(deduplicated_points(messages), log_files)
        .groupBy("msg_type", "vehicle", "raw_ns")
        .agg(
            F.count("*").alias("points"),
            F.count_distinct("log_id").alias("logs"),
            F.min("log_id").alias("first_log_id"),
        )
        .where("points > 1")
    )


def get_latest_messages(messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """Return the latest whole message per type, vehicle and raw timestamp, and how many others it overwrites."""
    latest_message = F.max_by(
        F.struct("log_id", "seq", "fields_json"), F.struct("log_id", "seq")
    )
    return (
        tag_logs(deduplicated_points(messages), log_files)
        .groupBy("raw_ns", "msg_type", "vehicle")
        .agg(latest_message.alias("last"), (F.count("*") - 1).alias("overwritten"))
        .select("msg_type", "vehicle", "raw_ns", "last.*", "overwritten")
    )


def build_field_catalog(messages: DataFrame) -> DataFrame:
    """Profile each field per message type: non-null count, first-seen type, type conflicts and value range."""
    numeric_value = F.coalesce("value_double", F.col("value_int").cast("double"))
    # Group by log first so the pass over all fields has only numeric aggregates and can use hash aggregation.
    per_log = (
        explode_fields(deduplicated_points(messages))
        .groupBy("msg_type", "field_name", value_type().alias("value_type"), "log_id")
        .agg(
            F.count("*").alias("filled"),
            F.count_if(F.col("field_no") == 0).alias("points"),
            F.min("seq").alias("seq"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    aggregates = (
        F.sum("filled").alias("filled"),
        F.sum("points").alias("points"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return (
        per_log.groupBy("msg_type", "field_name", "value_type")
        .agg(*aggregates, F.min(F.struct("log_id", "seq")).alias("first_seen"))
        .groupBy("msg_type", "field_name")
        .agg(
            *aggregates,
            F.min_by(F.struct("value_type", "filled"), "first_seen").alias("first")
        )
        .select(
            "msg_type",
            "field_name",
            F.sum("points").over(Window.partitionBy("msg_type")).alias("type_points"),
            "filled",
            F.col("first.value_type").alias("first_type"),
            (F.col("filled") - F.col("first.filled")).alias("clashes"),
            "min_value",
            "max_value",
        )
    )


def audit_dropped_data(messages: DataFrame) -> DataFrame:
    """Count, per log, the messages and fields that a load drops and the points that need a placeholder."""
    classified_messages = (
        with_members(messages, F.when(is_point(), F.col("fields_json")))
        .withColumn(
            "values",
            F.map_values(F.map_filter("members", lambda key, _: key != TYPE_KEY)),
        )
        .select(
            "log_id",
            "seq",
            is_metadata().alias("is_metadata"),
            is_point().eqNullSafe(True).alias("is_point"),
            F.array_size("values").alias("fields"),
            F.array_size(F.filter("values", F.is_variant_null)).alias("nulls"),
            F.array_size(F.filter("values", is_nested)).alias("nested"),
        )
        .distinct()
    )
    is_point_row = F.col("is_point")
    retained_field_count = F.col("fields") - F.col("nulls") - F.col("nested")
    return classified_messages.groupBy("log_id").agg(
        F.count("*").alias("messages"),
        F.count_if("is_metadata").alias("skipped_meta"),
        F.count_if(~is_point_row & ~F.col("is_metadata")).alias("no_time"),
        F.count_if(is_point_row).alias("points"),
        F.count_if(is_point_row & retained_field_count.isNull()).alias("unreadable"),
        total(retained_field_count).alias("kept_fields"),
        total("nulls").alias("null_fields"),
        total("nested").alias("nested_fields"),
        F.count_if(is_point_row & (F.zeroifnull(retained_field_count) == 0)).alias(
            "placeholders"
        ),
    )


def reconcile_points(
    messages: DataFrame, log_files: DataFrame, stored: DataFrame
) -> DataFrame:
    """Reconcile the distinct points expected from the logs with those in `stored`, per measurement and vehicle."""
    expected = build_keyed_flight_points(messages, log_files).select(
        *POINT_KEY, F.lit(True).alias("expected")
    )
    counts = (
        union_by_name(expected, stored.select(*POINT_KEY, F.lit(True).alias("stored")))
        .groupBy(*POINT_KEY)
        .agg(F.max("expected").alias("expected"), F.max("stored").alias("stored"))
        .groupBy("measurement", "vehicle")
        .agg(
            F.count("expected").alias("expected_points"),
            F.count("stored").alias("stored_points"),
            F.count_if(F.col("expected") & F.col("stored")).alias("matched_points"),
        )
    )
    expected_count = F.col("expected_points")
    stored_count = F.col("stored_points")
    matched_count = F.col("matched_points")
    status = (
        F.when(stored_count == 0, "missing")
        .when(expected_count == 0, "unexpected")
        .when((matched_count == expected_count) & (matched_count == stored_count), "ok")
        .otherwise("differs")
    )
    return counts.withColumns(
        {"delta": stored_count - expected_count, "status": status}
    )
