"""Queries over wide-format files."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.reports import sensor_models, wide_logs
from fleetloom.sources.tables import read_table, read_tables
from fleetloom.workspace import new_scratch_path


def wide_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every leaf column and flag the empty columns that a load would drop."""
    return wide_logs.profile_columns(read_table(spark, data_dir, "wide_rows"))


def merge_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells where merging by publish time overwrites a different value."""
    return wide_logs.merge_conflicts(
        *read_tables(spark, data_dir, "wide_rows", "log_files")
    )


def wide_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align channels with different sample rates by forward-filling each column for up to 500 ms."""
    return wide_logs.align_channels(
        *read_tables(spark, data_dir, "wide_rows", "log_files")
    )


def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleet's core sensor readings into four operating modes and assign each timestamp to one."""
    return sensor_models.cluster_operating_modes(
        read_table(spark, data_dir, "wide_rows")
    )


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each timestamp by its deviation from the normal correlation between the core sensors."""
    return sensor_models.score_anomalies(read_table(spark, data_dir, "wide_rows"))


def virtual_sensor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict sensor 6 from sensors 1 to 5, save it, and evaluate it on every third log."""
    model_path = f"{new_scratch_path(spark, 'virtual-sensor')}/model.json"
    return sensor_models.train_virtual_sensor(
        read_table(spark, data_dir, "wide_rows"), model_path
    )
