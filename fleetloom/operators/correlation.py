"""Correlation matrices over sparse observations, each of which has only a subset of the variables.

Observations are never exploded into value pairs. Those with the same variables are stacked into
a matrix, whose Gram matrix gives the moments of all variable pairs at once. Only these partial
moments are shuffled and merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.keyed import join_summary
from fleetloom.workspace import materialize

_MOMENTS_SCHEMA = (
    "log_id bigint, samples bigint, product double, "
    "name_a string, mean_a double, squares_a double, low_a double, high_a double, "
    "name_b string, mean_b double, squares_b double, low_b double, high_b double"
)


def _moments(group: pa.RecordBatch) -> pa.RecordBatch:
    """Compute central moments for each variable pair. All observations must have the same log and variables."""
    names = group["names"][0].values
    values = group["values"].flatten().to_numpy().reshape(len(group), len(names))
    mean = values.mean(axis=0)
    products = (values - mean).T @ (values - mean)
    stats = {
        "mean": mean,
        "squares": products.diagonal(),
        "low": values.min(axis=0),
        "high": values.max(axis=0),
    }
    indices_a, indices_b = np.triu_indices(len(names), 1)
    columns = {
        "log_id": pa.repeat(group["log_id"][0], len(indices_a)),
        "samples": np.full(len(indices_a), len(group)),
        "product": products[indices_a, indices_b],
    }
    for side, indices in (("a", indices_a), ("b", indices_b)):
        columns[f"name_{side}"] = names.take(indices)
        columns |= {
            f"{stat}_{side}": stat_values[indices]
            for stat, stat_values in stats.items()
        }
    return pa.record_batch(columns)


def _moments_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_ids = pc.dictionary_encode(batch["kind"]).indices.to_numpy()
        groups = np.split(
            np.argsort(group_ids, kind="stable"), np.cumsum(np.bincount(group_ids))[:-1]
        )
        yield pa.concat_batches([_moments(batch.take(group)) for group in groups])


def pair_moments(observations: DataFrame) -> DataFrame:
    """Compute partial moments per log and variable pair, to be merged by `correlate`.

    Each observation has a `log_id`, a sorted `names` array and the corresponding `values`. Co-locating a log's
    observations in the same batches reduces the number of output rows.
    """
    group_key = F.to_json(F.struct("log_id", "names")).alias("kind")
    return observations.select("log_id", "names", "values", group_key).mapInArrow(
        _moments_per_batch, _MOMENTS_SCHEMA
    )


def correlate(moments: DataFrame, key: str) -> DataFrame:
    """Aggregate the output of `pair_moments` by `key` into name_a, name_b, `samples` and the Pearson `correlation`.

    The correlation is null if either variable is constant over the shared samples.
    """
    pair_keys = [key, "name_a", "name_b"]
    samples = F.col("samples")
    moments = materialize(moments, "moments")
    pooled_means = moments.groupBy(*pair_keys).agg(
        *(
            (F.sum(samples * F.col(f"mean_{side}")) / F.sum(samples)).alias(
                f"centre_{side}"
            )
            for side in "ab"
        )
    )
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"centre_{side}") for side in "ab"
    )

    def merge_moment(within_group: str, between_groups: Column) -> Column:
        return F.sum(F.col(within_group) + samples * between_groups)

    denominator = F.sqrt(merge_moment("squares_a", delta_a * delta_a)) * F.sqrt(
        merge_moment("squares_b", delta_b * delta_b)
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    coefficient = F.when(
        both_vary, F.try_divide(merge_moment("product", delta_a * delta_b), denominator)
    )
    return (
        join_summary(moments, pooled_means, pair_keys)
        .groupBy(*pair_keys)
        .agg(F.sum(samples).alias("samples"), coefficient.alias("correlation"))
    )
