"""Helpers to materialize intermediate results on shared storage or collect them with a row limit."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from fleetloom import files


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def save(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back, with partition columns last."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Materialize `df` to scratch storage so that it can be reused without recomputation.

    The copy truncates lineage, survives executor loss and gives Spark size statistics. It is deleted on exit.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    materialized_df = save(df, path, *partition_by)
    files.remove_at_exit(df.sparkSession, path)
    return materialized_df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata such as column names, raising instead of truncating if there are more than `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows
