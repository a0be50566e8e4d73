"""Schema reports for the leaf fields of topic payloads: type inference, schema drift and column growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import total
from fleetloom.operators.flatten import (
    flatten_messages,
    is_byte_path,
    leaf_census,
    widest_type,
    with_leaves,
)
from fleetloom.operators.keyed import union_by_name
from fleetloom.operators.series import MergeableAggregate, BlockedSeries
from fleetloom.operators.tags import tag_logs
from fleetloom.workspace import materialize

# Typical per-table column limit of a time-series database; time, vehicle and log_time use three of the columns.
COLUMN_LIMIT = 250
FIXED_COLUMN_COUNT = 3


def infer_leaf_types(messages: DataFrame) -> DataFrame:
    """Return each leaf's counts by JSON type, the Arrow type inferred from its first value, and its widest type."""
    json_type = F.col("value_type")
    arrow_type = (
        F.when(json_type == "double", "float64")
        .when(json_type == "boolean", "bool")
        .when(
            json_type == "integer",
            F.when(is_byte_path(F.col("path")), "uint8").otherwise("int32"),
        )
        .otherwise("string")
    )
    first_seen = F.struct(
        F.col("log_id").alias("first_log_id"),
        "first_seq",
        arrow_type.alias("first_type"),
    )
    type_conditions = {
        f"{name}s": json_type == name
        for name in ("integer", "double", "boolean", "string")
    }
    type_conditions["null_count"] = json_type.isNull()
    return (
        leaf_census(flatten_messages(messages))
        .dropna(subset="path")
        .groupBy("column_name")
        .agg(
            F.min(first_seen).alias("first"),
            F.collect_set(json_type).alias("types"),
            *(
                total(F.when(condition, F.col("cells"))).alias(name)
                for name, condition in type_conditions.items()
            ),
        )
        .select(
            "column_name",
            "first.*",
            widest_type(F.col("types")).alias("wide_type"),
            (F.size("types") > 1).alias("conflict"),
            *type_conditions,
        )
    )


def detect_schema_drift(messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """Find added leaves, removed leaves and type changes between consecutive logs, per tagged vehicle and topic.

    Only leaves populated in more than half of a channel's parseable messages are compared, using their most
    frequent type, so that outlier payloads are not mistaken for a firmware change.
    """
    channel_keys = ["log_id", "topic"]
    leaf_stats = materialize(
        leaf_census(flatten_messages(messages)).where("readable"), "census"
    )
    message_counts = leaf_stats.groupBy(*channel_keys).agg(
        F.sum("messages").alias("readable_messages")
    )
    most_frequent_type = F.min_by("value_type", F.struct(-F.col("cells"), "value_type"))
    majority_leaves = (
        leaf_stats.dropna(subset="value_type")
        .groupBy(*channel_keys, "column_name")
        .agg(F.sum("cells").alias("cells"), most_frequent_type.alias("type"))
        .join(message_counts, channel_keys, "right")
        .withColumn(
            "leaf",
            F.when(
                2 * F.col("cells") > F.col("readable_messages"),
                F.struct("column_name", "type"),
            ),
        )
    )
    # The map stays small: a channel's majority leaves number less than twice its average leaf count per message.
    schemas = majority_leaves.groupBy(*channel_keys).agg(
        F.map_from_entries(F.collect_list("leaf")).alias("shape")
    )
    type_pairs = F.map_zip_with(
        "previous_shape",
        "shape",
        lambda _, old, new: F.struct(old.alias("old_type"), new.alias("new_type")),
    )
    return (
        BlockedSeries.by_quantile(
            tag_logs(schemas, log_files).dropna(subset="vehicle"),
            ["vehicle", "topic"],
            "log_id",
        )
        .with_previous("log_id", "shape")
        .select(
            *channel_keys,
            F.explode(type_pairs).alias("column_name", "types"),
            "vehicle",
            "previous_log_id",
        )
        .select(*channel_keys, "column_name", "vehicle", "previous_log_id", "types.*")
        .where(~F.col("old_type").eqNullSafe(F.col("new_type")))
    )


def compute_column_growth(
    messages: DataFrame, log_files: DataFrame, column_limit: int = COLUMN_LIMIT
) -> DataFrame:
    """Count each log's columns, those new to its measurement, and the measurement's running total in load order."""
    populated_column_name = F.when(
        F.col("value_type").isNotNull(), F.col("column_name")
    ).alias("column_name")
    log_columns = (
        leaf_census(with_leaves(messages))
        .select("log_id", populated_column_name)
        .distinct()
    )
    log_columns = materialize(tag_logs(log_columns, log_files), "log-columns")
    grouped_columns = log_columns.dropna(subset="column_name").groupBy(
        "measurement", F.col("column_name").alias("new_name")
    )
    per_log = (
        union_by_name(log_columns, grouped_columns.agg(F.min("log_id").alias("log_id")))
        .groupBy("log_id", "measurement")
        .agg(
            F.count("column_name").alias("log_columns"),
            F.count("new_name").alias("new_columns"),
        )
    )
    running_totals = BlockedSeries.by_quantile(
        per_log, ["measurement"], "log_id"
    ).running(width=MergeableAggregate(F.sum, F.col("new_columns")))
    total_columns = F.col("width") + FIXED_COLUMN_COUNT
    return running_totals.rows.select(
        *per_log.columns,
        total_columns.alias("total_columns"),
        (total_columns > column_limit).alias("over_limit"),
    )
