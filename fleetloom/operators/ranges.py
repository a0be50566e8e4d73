"""Partition sizing and range partitioning helpers."""

from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.session import TASK_ROWS

# A divisor rather than a row count: tasks may be this many times smaller than TASK_ROWS to use idle cores.
_MIN_ROWS_PER_TASK = 32


def estimate_num_partitions(df: DataFrame, expansion_factor: int) -> int:
    """Estimate the partition count for `df` when each row expands to `expansion_factor` rows. Triggers a count.

    Spark sizes partitions by compressed shuffle bytes, which would put millions of messages in one task.
    """
    spark = df.sparkSession
    full_tasks = df.count() * expansion_factor / TASK_ROWS.get(spark)
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(ceil(full_tasks / cores) * cores, ceil(full_tasks * _MIN_ROWS_PER_TASK)), 1
    )


def quantile_boundaries(df: DataFrame, value: Column, num_ranges: int) -> list[int]:
    """Return up to `num_ranges - 1` ascending integer boundaries that split `df` roughly evenly by `value`."""
    if num_ranges < 2:
        return []
    quantiles = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    return sorted(set(df.agg(F.percentile_approx(value, quantiles)).first()[0] or []))


def split_by_range(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split `df` into up to `num_ranges` contiguous ranges of the integer `column`, allowing predicate pushdown."""
    boundaries = [
        -(2**63) - 1,
        *quantile_boundaries(df, F.col(column), num_ranges),
        2**63 - 1,
    ]
    return [
        df.where(f"{column} > {lower} AND {column} <= {upper}")
        for lower, upper in pairwise(boundaries)
    ]


def range_index(value: Column, boundaries: list[int] | list[list[int]]) -> Column:
    """Count the ascending `boundaries` below `value`, an integer or integer array, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.expr(_sql_literal(boundaries))
    strides = F.array(
        *(F.lit(1 << power) for power in reversed(range(len(boundaries).bit_length())))
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _sql_literal(value: int | list) -> str:
    """Format `value` as a SQL literal. One string is much faster to send to Spark than thousands of separate values."""
    return (
        f"array({', '.join(map(_sql_literal, value))})"
        if isinstance(value, list)
        else f"{value}L"
    )
