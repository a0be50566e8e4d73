"""Null-safe keyed operations: null keys, such as a missing vehicle tag, compare as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.session import shuffle_partitions


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`. Map-side aggregation drops older rows before the shuffle.

    Spark sorts by `keys` to do this, so list the most selective key first.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_winner"))
        .select(*keys, "_winner.*")
        .select(*df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key back to `df`, whose keys may be skewed.

    Spark's skew join optimisation requires both sides to come directly from a shuffle, which an aggregate does not.
    Rebalancing the aggregate also reveals its actual size, which Spark uses to decide whether to broadcast it.
    """
    return join_null_safe(df, summary.hint("rebalance"), keys, how)


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_bucket: int = 256
) -> DataFrame:
    """Run a salted inner join to handle many-to-many skew, which Spark cannot detect from input sizes.

    Each key's left rows are hashed into buckets of about `rows_per_bucket`; its right rows are replicated to each.
    """
    bucket_counts_df = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_shares")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = join_summary(df, bucket_counts_df, keys).withColumn("_salt", salt)
        keyed_df = salted_df.select(
            *df.columns, F.struct(*keys, "_salt").alias("_share")
        )
        # An explicit partition count prevents AQE from coalescing the small partitions.
        return keyed_df.repartition(shuffle_partitions(df.sparkSession), "_share")

    salted_left_df = add_salt(left, F.pmod(F.xxhash64(*left.columns), "_shares"))
    salted_right_df = add_salt(
        right, F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    return salted_left_df.join(salted_right_df.drop(*keys), "_share").drop("_share")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null.

    Grouping the result compares tables like a full outer join does, but with map-side aggregation.
    """
    if len(dfs) <= 1:
        return dfs[0]
    # Spark reanalyses the plan on every union, so a balanced tree is much faster than a linear chain.
    mid = len(dfs) // 2
    return union_by_name(*dfs[:mid]).unionByName(
        union_by_name(*dfs[mid:]), allowMissingColumns=True
    )
