"""Operations with a fixed lookback window: as-of joins, forward fills and trailing aggregates.

All use running aggregates over short time buckets, which distributes the work evenly regardless of
series length and avoids pairwise row comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.columns import quoted
from fleetloom.functions.times import floor_div
from fleetloom.operators.keyed import union_by_name
from fleetloom.operators.series import (
    MergeableAggregate,
    BlockedSeries,
    cumulative_window,
)
from fleetloom.workspace import materialize

# Time bucket (slot) width in lookback windows. About one row in this many is replicated to the next bucket.
SLOT_LOOKBACKS = 16


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    tolerance_ns: int,
) -> DataFrame:
    """Join each left row to the latest right row with the same key that is at most `tolerance_ns` old.

    Unmatched rows get nulls. Both sides must have the integer `order_cols`: a timestamp, then any tiebreakers.
    """
    time_col, *tiebreakers = order_cols
    value_cols = [name for name in right.columns if name not in (*keys, *order_cols)]
    candidates_df = right.select(
        *keys,
        *order_cols,
        F.struct(time_col, *value_cols).alias("_offer"),
        F.lit(False).alias("_asks")
    )
    combined_df = materialize(
        union_by_name(left.withColumn("_asks", F.lit(True)), candidates_df), "as-of"
    )
    filled_df = (
        BlockedSeries.by_time(combined_df, keys, [time_col, "_asks", *tiebreakers])
        .holding("_match", F.col("_offer"))
        .rows
    )
    match = F.when(
        F.col(time_col) - F.col("_match")[time_col] <= tolerance_ns, F.col("_match")
    )
    return filled_df.where("_asks").select(
        *left.columns, *(match[name].alias(name) for name in value_cols)
    )


def fill_forward(
    df: DataFrame, keys: Sequence[str], time_col: str, max_age_ns: int
) -> DataFrame:
    """Forward-fill nulls with the column's latest non-null value, if it is at most `max_age_ns` old.

    `df` must have one row per key and timestamp; all other columns are filled.
    """
    row_time = F.col(time_col)
    bucket_width = SLOT_LOOKBACKS * max_age_ns
    window = cumulative_window(Window.partitionBy("_slot", *keys).orderBy(time_col))

    def fill_column(name: str) -> Column:
        value = F.col(quoted(name))
        age = row_time - F.max(F.when(value.isNotNull(), row_time)).over(window)
        return F.when(
            age <= max_age_ns, F.last(value, ignorenulls=True).over(window)
        ).alias(name)

    return (
        df.withColumn(
            "_slot",
            F.explode(
                F.sequence(
                    floor_div(row_time, bucket_width),
                    floor_div(row_time + max_age_ns, bucket_width),
                )
            ),
        )
        .select(
            "_slot",
            *keys,
            time_col,
            *(fill_column(name) for name in df.columns if name not in (*keys, time_col))
        )
        .where(F.col("_slot") == floor_div(row_time, bucket_width))
        .drop("_slot")
    )


def aggregate_before(
    query_times: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_ns: int,
    **aggs: MergeableAggregate
) -> DataFrame:
    """Aggregate events over the trailing `lookback_ns` window for each distinct key and timestamp in `query_times`.

    Time buckets are as wide as the window, so each window covers the tail of one bucket and the head of the
    next. Both are running aggregates, so the cost stays linear however dense the query times are.
    """
    agg_exprs = [agg.aggregate(name).alias(name) for name, agg in aggs.items()]
    row_time = F.col("_at")
    is_head = F.col("_at") == F.col(time_col)
    bucket = floor_div(row_time, lookback_ns)
    probes_df = (
        query_times.select(*keys, time_col)
        .distinct()
        .withColumn(
            "_at", F.explode(F.array(F.col(time_col), F.col(time_col) - lookback_ns))
        )
        .withColumn("_slot", bucket)
    )
    event_aggs_df = (
        events.select(
            *keys,
            F.col(time_col).alias("_at"),
            *(agg.column.alias(name) for name, agg in aggs.items())
        )
        .groupBy(*keys, "_at")
        .agg(*agg_exprs)
        .withColumn("_slot", bucket)
    )
    # `time_col` is null for events, so on equal timestamps they sort before the probes in both directions.
    head_window = cumulative_window(
        Window.partitionBy("_slot", *keys).orderBy(row_time, time_col)
    )
    tail_window = cumulative_window(
        Window.partitionBy("_slot", *keys).orderBy(row_time.desc(), time_col)
    )
    partial_aggs = {
        name: F.when(is_head, agg.aggregate(name).over(head_window)).otherwise(
            agg.aggregate(name).over(tail_window)
        )
        for name, agg in aggs.items()
    }
    return (
        union_by_name(probes_df, event_aggs_df)
        .withColumns(partial_aggs)
        .dropna(subset=time_col)
        .groupBy(*keys, time_col)
        .agg(*agg_exprs)
    )
