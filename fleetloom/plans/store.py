"""Queries over the points written by live links: upserts, maintenance, SQL and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.jobs.line_export import export_lines
from fleetloom.jobs.upkeep import (
    compact_writes,
    land_writes,
    retag_vehicles,
    write_rollups,
)
from fleetloom.operators.ranges import quantile_boundaries, range_index
from fleetloom.sources.tables import read_table
from fleetloom.store.cells import writes_to_cells, get_latest_cells
from fleetloom.store.database import Database
from fleetloom.workspace import materialize, new_scratch_path

CURRENT_BY_SPEED = """
    SELECT GPS.vehicle, CAST(GPS.Spd - GPS.Spd % 5 AS INT) AS speed_band,
           count(*) AS instants, avg(BAT.Curr) AS mean_curr, max(BAT.Curr) AS max_curr
    FROM GPS JOIN BAT ON GPS.vehicle <=> BAT.vehicle AND GPS.time_ns = BAT.time_ns
    WHERE GPS.Spd BETWEEN 0 AND 1000 AND abs(BAT.Curr) < double('inf')
    GROUP BY ALL
"""
CURRENT_BY_SPEED_SCHEMA = (
    "vehicle string, speed_band int, instants bigint, mean_curr double, max_curr double"
)


def _create_database(spark: SparkSession) -> Database:
    return Database(spark, new_scratch_path(spark, "live_link"))


def _read_journal_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return writes_to_cells(read_table(spark, data_dir, "point_writes"))


def point_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write journal in three batches, replay the first, and return the table's contents."""
    table = _create_database(spark).points
    cells_df = _read_journal_cells(spark, data_dir)
    batch_index = range_index(
        F.col("write_no"), quantile_boundaries(cells_df, F.col("write_no"), 3)
    )
    for batch in (0, 1, 2, 0):
        table.upsert(cells_df.where(batch_index == batch))
    stored_df = table.read().withColumnsRenamed(
        {"value_double": "value_num", "write_no": "write_id"}
    )
    return stored_df.select(
        "measurement",
        "vehicle",
        "time_ns",
        "field_name",
        "value_num",
        "value_text",
        "write_id",
    )


def readonly_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the journal and query its GPS and BAT tables in SQL for each vehicle's current draw per speed band."""
    database = _create_database(spark)
    database.points.upsert(_read_journal_cells(spark, data_dir))
    for measurement, field_name in (("GPS", "Spd"), ("BAT", "Curr")):
        dtypes = (
            database.table(measurement).dtypes
            if measurement in database.measurements()
            else []
        )
        if (field_name, "double") not in dtypes:
            return spark.createDataFrame([], CURRENT_BY_SPEED_SCHEMA)
    return database.sql(CURRENT_BY_SPEED)


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the journal and list the data available to query, per measurement and vehicle."""
    database = _create_database(spark)
    database.points.upsert(_read_journal_cells(spark, data_dir))
    return database.inventory()


def point_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the points as text files of at most 5,000 lines per measurement, and return the lines."""
    return export_lines(
        get_latest_cells(_read_journal_cells(spark, data_dir)),
        new_scratch_path(spark, "export"),
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw journal, compact it into sorted daily files, and count rows before and after."""
    landed = land_writes(
        read_table(spark, data_dir, "point_writes"), new_scratch_path(spark, "landed")
    )
    return compact_writes(landed, _create_database(spark).points)


def vehicle_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the points with normalised vehicle tags, and report the outcome for each old tag's cells."""
    stored_df = materialize(
        get_latest_cells(_read_journal_cells(spark, data_dir)), "cells"
    )
    return retag_vehicles(stored_df, _create_database(spark).points)


def field_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every numeric field into five-second and one-minute rollup tables."""
    return write_rollups(
        get_latest_cells(_read_journal_cells(spark, data_dir)),
        new_scratch_path(spark, "rollups"),
    )
