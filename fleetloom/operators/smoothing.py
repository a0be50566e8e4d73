"""Exponential moving averages (EMA) over series of any length."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetloom.operators.series import BLOCK_COLUMN, BlockedSeries

# The smoothing factor (weight of a new reading) used by the on-device filters.
DEFAULT_ALPHA = 0.1

_Scan = Callable[[float | None, pa.RecordBatch], pa.Array]
"""Given the EMA before a batch, return the EMA after each of its rows. `_starts` marks where the EMA resets."""


def with_moving_average(
    series: BlockedSeries, value_column: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Add `ema_before` and `ema`, the EMA just before and just after each row.

    The EMA starts at the first value, and nulls leave it unchanged. A whole block updates it to
    `decay * ema + gain`, so the EMA at every block boundary can be derived from one row per
    block, and the blocks are then smoothed in parallel.
    """
    decay_factor = 1 - alpha

    def scan_blocks(ema: float | None, blocks: pa.RecordBatch) -> pa.Array:
        ema_values = []
        for block in blocks.select(["_starts", "first", "decay", "gain"]).to_pylist():
            if block["_starts"] or ema is None:
                ema = block["first"]
            if block["first"] is not None:
                ema = block["decay"] * ema + block["gain"]
            ema_values.append(ema)
        return pa.array(ema_values, pa.float64())

    def scan_rows(ema: float | None, batch: pa.RecordBatch) -> pa.Array:
        readings = pa.concat_arrays(
            [pa.array([ema], pa.float64()), batch[value_column].cast(pa.float64())]
        )
        return _compute_ema(
            readings,
            np.append(True, batch["_starts"].to_numpy(zero_copy_only=False)).cumsum(),
            alpha,
        )[1:]

    reading = F.col(value_column)
    reverse_window = Window.partitionBy(BLOCK_COLUMN, *series.keys).orderBy(
        *map(F.desc, series.order)
    )
    later_value_count = F.count(value_column).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries_df = (
        series.with_columns(_later=later_value_count)
        .per_block()
        .agg(
            F.max_by(value_column, F.when(reading.isNotNull(), F.col("_later"))).alias(
                "first"
            ),
            F.pow(F.lit(decay_factor), F.count(value_column)).alias("decay"),
            F.sum(alpha * reading * F.pow(F.lit(decay_factor), "_later")).alias("gain"),
        )
    )
    seeds_df = _with_previous_ema(
        block_summaries_df, series.keys, [BLOCK_COLUMN], value_column, scan_blocks
    )
    seeded_series = series.with_seeds(
        seeds_df.select(*series.keys, BLOCK_COLUMN, value_column)
    )
    scanned_df = _with_previous_ema(
        seeded_series.rows,
        [BLOCK_COLUMN, *series.keys],
        series.order,
        "ema_before",
        scan_rows,
    )
    df = BlockedSeries(scanned_df, series.keys, series.order).without_seeds().rows
    ema_before = F.col("ema_before")
    return df.drop(BLOCK_COLUMN).withColumn(
        "ema",
        F.coalesce(alpha * reading + decay_factor * ema_before, reading, ema_before),
    )


def _compute_ema(readings: pa.Array, group_ids: np.ndarray, alpha: float) -> pa.Array:
    """Return the EMA after each reading, computed per group. `group_ids` must ascend from 1."""
    values = readings.to_numpy(zero_copy_only=False)
    is_valid = readings.is_valid().to_numpy(zero_copy_only=False)
    ema_values = (
        pd.Series(values)
        .groupby(group_ids)
        .ewm(alpha=alpha, adjust=False, ignore_na=True)
        .mean()
        .to_numpy()
    )

    def cumulative_any(mask: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(group_ids * mask) == group_ids

    # Pandas skips non-finite values, but they must propagate through the rest of the group. NaN sets both masks.
    seen_pos_inf = cumulative_any(is_valid & ~(values < np.inf))
    seen_neg_inf = cumulative_any(is_valid & ~(values > -np.inf))
    return pa.array(
        np.select(
            [seen_pos_inf & seen_neg_inf, seen_pos_inf, seen_neg_inf],
            [np.nan, np.inf, -np.inf],
            ema_values,
        ),
        mask=~cumulative_any(is_valid),
    )


def _with_previous_ema(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str,
    scan: _Scan,
) -> DataFrame:
    """Add the EMA before each row as `output_column`.

    Sorted partitions stream through `scan` in Arrow batches, so no group is held in memory.
    """
    is_group_start = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    sorted_df = (
        df.repartition(*keys)
        .withColumn("_starts", is_group_start)
        .sortWithinPartitions(*keys, *order)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_ema = pa.nulls(1, pa.float64())
        for batch in filter(len, batches):
            ema_values = scan(last_ema[0].as_py(), batch)
            yield batch.append_column(
                output_column,
                pc.if_else(
                    batch["_starts"],
                    None,
                    pa.concat_arrays([last_ema, ema_values[:-1]]),
                ),
            )
            last_ema = ema_values[-1:]

    schema = StructType([*sorted_df.schema, StructField(output_column, DoubleType())])
    return sorted_df.mapInArrow(scan_partition, schema).drop("_starts")
