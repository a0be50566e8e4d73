"""Time repair: strictly increasing timestamps for every series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.operators.series import BLOCK_COLUMN, BlockedSeries, cumulative_window


def with_strict_time(
    points: DataFrame, keys: Sequence[str] = ("log_id", "msg_type")
) -> DataFrame:
    """Add `time_ns`: in `seq` order, the greater of `raw_ns` and the previous `time_ns` plus one.

    Stored points are keyed by time, so messages with the same timestamp would overwrite each
    other. The rule looks sequential but unrolls to `rank + max(raw_ns - rank)` over all rows so
    far, a running maximum. Each block is seeded with the last timestamp of the preceding blocks,
    computed with the same formula from one row per block. Also adds `previous_raw_ns`.

    Rows are deduplicated by `seq`. This reuses the window's sort, so it needs no extra shuffle.
    """
    series = BlockedSeries.by_seq(points.withColumn("time_ns", F.col("raw_ns")), keys)
    rank = F.dense_rank().over(series.in_block)
    base_time = F.max(F.col("time_ns") - F.col("_place"))

    preceding_blocks = series.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    seeds_df = (
        series.with_columns(_place=rank)
        .per_block()
        .agg(
            F.max("_place").alias("size"),
            base_time.alias("headroom"),
            F.max_by("raw_ns", "seq").alias("raw_ns"),
        )
        .withColumn(
            "offset", F.coalesce(F.sum("size").over(preceding_blocks), F.lit(0))
        )
        .select(
            *keys,
            BLOCK_COLUMN,
            (
                F.col("offset")
                + F.max(F.col("headroom") - F.col("offset")).over(preceding_blocks)
            ).alias("time_ns"),
            F.lag("raw_ns").over(series.across_blocks).alias("raw_ns"),
        )
        .where(F.col("time_ns").isNotNull())
    )
    is_duplicate = F.coalesce(
        F.col("seq") == F.lag("seq").over(series.in_block), F.lit(False)
    )
    repaired_series = (
        series.with_seeds(seeds_df)
        .with_columns(
            _place=rank,
            _repeats=is_duplicate,
            previous_raw_ns=F.lag("raw_ns").over(series.in_block),
        )
        .where(~F.col("_repeats"))
        .with_columns(
            time_ns=F.col("_place") + base_time.over(cumulative_window(series.in_block))
        )
    )
    return repaired_series.without_seeds().rows.drop("_place", "_repeats")
