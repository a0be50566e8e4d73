"""Overlap detection and merging for closed time intervals, given as `start_ns` and `end_ns`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.keyed import join_salted
from fleetloom.operators.series import MergeableAggregate, BlockedSeries

# Each grid has cells 2**shift nanoseconds wide; the coarsest has just two cells.
GRID_SHIFTS = list(range(3, 64, 4))


def overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each pair of overlapping intervals per key once, as `keys`, `earlier`, `later` and `overlap_ns`.

    Two intervals overlap when the later one starts inside the other. Each interval is indexed in the
    finest grid where it spans at most two cells, and each start time probes its cell in every grid.
    Only intervals that are close relative to their length are compared, whether they last seconds or years.
    """

    def get_cell(time_col: str, shift: Column) -> Column:
        return F.call_function("shiftright", F.col(time_col), shift)

    shifts, shift = F.lit(GRID_SHIFTS), F.col("shift")
    finest_shift = F.array_min(
        F.filter(shifts, lambda s: get_cell("end_ns", s) - get_cell("start_ns", s) <= 1)
    )
    indexed_df = intervals.withColumn("shift", finest_shift).select(
        *keys,
        "shift",
        F.explode(
            F.sequence(get_cell("start_ns", shift), get_cell("end_ns", shift))
        ).alias("cell"),
        F.struct("start_ns", id_col, "end_ns").alias("earlier"),
    )
    probes_df = intervals.withColumn("shift", F.explode(shifts)).select(
        *keys,
        "shift",
        get_cell("start_ns", shift).alias("cell"),
        F.struct("start_ns", id_col, "end_ns").alias("later"),
    )
    earlier, later = F.col("earlier"), F.col("later")
    return (
        join_salted(indexed_df, probes_df, ["cell", "shift", *keys])
        .where((earlier < later) & (later["start_ns"] <= earlier["end_ns"]))
        .select(
            *keys,
            earlier[id_col].alias("earlier"),
            later[id_col].alias("later"),
            (F.least(earlier["end_ns"], later["end_ns"]) - later["start_ns"]).alias(
                "overlap_ns"
            ),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap_ns: int,
    **aggs: MergeableAggregate
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap_ns` apart, aggregating them with `aggs`.

    Uses a sweep line: each interval opens at its start and closes `max_gap_ns` after its end. A merged
    interval continues while at least one interval is open.
    """
    aggs |= {"end_ns": MergeableAggregate(F.max, F.col("end_ns"))}
    is_closing = F.col("closes")
    event_time = F.when(is_closing, F.col("end_ns") + max_gap_ns).otherwise(
        F.col("start_ns")
    )
    events_df = (
        intervals.withColumn("closes", F.explode(F.lit([False, True])))
        .select(
            *keys,
            event_time.alias("at_ns"),
            is_closing,
            F.when(is_closing, -1).otherwise(1).alias("change"),
            *(
                F.when(~is_closing, agg.column).alias(name)
                for name, agg in aggs.items()
            ),
        )
        .groupBy(*keys, "at_ns", is_closing)
        .agg(
            F.sum("change").alias("change"),
            *(agg.aggregate(name).alias(name) for name, agg in aggs.items()),
        )
    )
    return (
        BlockedSeries.by_time(events_df, keys, ["at_ns", "closes"])
        .running(depth=MergeableAggregate(F.sum, F.col("change")))
        .with_columns(covered=F.col("depth") > 0)
        .runs(
            "covered",
            **{
                name: MergeableAggregate(agg.aggregate, F.col(name))
                for name, agg in aggs.items()
            },
        )
        .where("covered")
        .select(*keys, F.col("first.at_ns").alias("start_ns"), *aggs)
    )
