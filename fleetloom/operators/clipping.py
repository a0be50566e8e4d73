"""Sigma clipping: discarding outliers again and again until there are none.

Groups are reduced to histograms first. A histogram that fits one task is clipped to the end
there. A larger one is summed a pass at a time by Spark; since what remains is always a range of
values, only its two limits are carried from pass to pass. Both use one rule, in exact integers.
"""

import math
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.keyed import join_null_safe, union_by_name
from fleetloom.session import TASK_ROWS
from fleetloom.workspace import materialize

_STAT_COLUMNS = ("size", "kept", "rounds", "mean", "std")


class _Sums(NamedTuple):
    """The count, sum and sum of squares of a group's values."""

    count: int
    total: int
    squares: int

    def figures(self, n_sigma: int) -> dict:
        """Return `mean`, `std` and the inclusive integer bounds `low` and `high` at `n_sigma` standard deviations."""
        scaled_variance = self.count * self.squares - self.total**2
        scaled_margin = math.isqrt(n_sigma**2 * scaled_variance)
        return {
            "low": max(-((scaled_margin - self.total) // self.count), -(2**63)),
            "high": min((self.total + scaled_margin) // self.count, 2**63 - 1),
            "mean": self.total / self.count,
            "std": math.sqrt(scaled_variance) / self.count,
        }


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value_column: str, n_sigma: int = 3
) -> DataFrame:
    """Per key, iteratively drop integer values more than `n_sigma` population standard deviations from the mean.

    Returns the initial `size`, the number of values `kept`, the number of `rounds` that dropped values, and the
    final `mean` and `std`.
    """
    histogram = df.groupBy(*keys, F.col(value_column).alias("value")).agg(
        F.count("*").alias("weight")
    )
    histogram = materialize(histogram, "histogram")
    large_groups = materialize(
        histogram.groupBy(*keys)
        .agg(
            F.count("*").alias("bins"),
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .where(F.col("bins") > TASK_ROWS.get(df.sparkSession))
        .drop("bins"),
        "limits",
    )
    small_groups = join_null_safe(histogram, large_groups, keys, "anti")
    return union_by_name(
        _clip_in_tasks(small_groups, keys, n_sigma),
        *_clip_in_passes(histogram, large_groups, keys, n_sigma),
    )


def _clip_in_tasks(
    histogram: DataFrame, keys: Sequence[str], n_sigma: int
) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        bins = deque(
            sorted(zip(group["value"].to_pylist(), group["weight"].to_pylist()))
        )
        sums = [
            sum(weight * value**power for value, weight in bins) for power in range(3)
        ]
        size, rounds = sums[0], 0
        while True:
            stats, dropped = _Sums(*sums).figures(n_sigma), []
            while bins[0][0] < stats["low"]:
                dropped.append(bins.popleft())
            while bins[-1][0] > stats["high"]:
                dropped.append(bins.pop())
            if not dropped:
                break
            rounds += 1
            sums = [
                sums[power] - sum(weight * value**power for value, weight in dropped)
                for power in range(3)
            ]
        stat_values = (
            [size],
            sums[:1],
            pa.array([rounds], pa.int32()),
            [stats["mean"]],
            [stats["std"]],
        )
        return pa.table(
            {key: group[key].slice(0, 1) for key in keys}
            | dict(zip(_STAT_COLUMNS, stat_values))
        )

    key_schema = histogram.select(*keys).schema.toDDL()
    schema = (
        f"{key_schema}, size bigint, kept bigint, rounds int, mean double, std double"
    )
    return histogram.groupBy(*keys).applyInArrow(clip_group, schema)


def _clip_in_passes(
    histogram: DataFrame, bounds: DataFrame, keys: Sequence[str], n_sigma: int
) -> list[DataFrame]:
    """Clip the groups in `bounds` with Spark aggregations. Returns one DataFrame of converged groups per iteration."""
    value = F.col("value")
    # Squared 64-bit values would overflow a decimal, so sum the products of their 32-bit halves instead.
    upper, lower = (
        half.cast("decimal(10)")
        for half in (F.shiftright(value, 32), value.bitwiseAND(2**32 - 1))
    )
    terms = (upper, lower, upper * upper, upper * lower, lower * lower)
    partial_sums = F.array(*(F.sum(term * F.col("weight")) for term in terms))

    @F.arrow_udf("low long, high long, mean double, std double")
    def compute_stats(counts: pa.Array, partials: pa.Array) -> pa.Array:
        int_rows = (
            (count, *map(int, sums))
            for count, sums in zip(counts.to_pylist(), partials.to_pylist())
        )
        group_sums = (
            _Sums(n, (a << 32) + b, (aa << 64) + (ab << 33) + bb)
            for n, a, b, aa, ab, bb in int_rows
        )
        return pa.array([sums.figures(n_sigma) for sums in group_sums])

    results = []
    while not bounds.isEmpty():
        remaining = join_null_safe(histogram, bounds, keys).where(
            "value BETWEEN low AND high"
        )
        totals = remaining.groupBy(*keys, "size").agg(
            F.sum("weight").alias("kept"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
            partial_sums.alias("sums"),
        )
        stats = materialize(
            totals.withColumn("sums", compute_stats("kept", "sums")).select(
                "*", "sums.*"
            ),
            "limits",
        )
        converged = F.expr("low <= least AND most <= high")
        results.append(
            stats.where(converged)
            .withColumn("rounds", F.lit(len(results)))
            .select(*keys, *_STAT_COLUMNS)
        )
        next_bounds = (
            F.greatest("low", "least").alias("low"),
            F.least("high", "most").alias("high"),
        )
        bounds = stats.where(~converged).select(*keys, "size", *next_bounds)
    return results
