"""Tests for the store: atomic writes, partition-level merges, compaction and line protocol export."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetloom.functions.times import DAY
from fleetloom.jobs.line_export import export_lines
from fleetloom.store.cells import CELL_SCHEMA
from fleetloom.store.table import VersionedTable, partition_by_day, partition_of
from tests.helpers import assert_same_rows, collect_rows, table


def cells(spark, *entries: tuple):
    """Build cells from (measurement, vehicle, time_ns, field_name, value) tuples; later entries take precedence."""
    rows = [
        (
            *key,
            *(
                value if type(value) is value_type else None
                for value_type in (int, float, bool, str)
            ),
            None,
            write_no,
        )
        for write_no, (*key, value) in enumerate(entries)
    ]
    return spark.createDataFrame(rows, CELL_SCHEMA)


def test_failed_write_is_not_committed_and_merge_rewrites_only_affected_partitions(
    spark, tmp_path
):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "time_ns bigint", period=partition_by_day("time_ns")
    )
    days_df = spark.range(0, 3 * DAY, DAY).toDF("time_ns")
    versioned_table.append(days_df)
    initial_df = versioned_table.read()
    initial_snapshot = versioned_table.snapshot()

    failing_column = F.when(
        F.col("time_ns") > DAY, F.raise_error("disk full")
    ).otherwise("")
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        versioned_table.replace(days_df.withColumn("note", failing_column))
    assert versioned_table.snapshot() == initial_snapshot

    versioned_table.merge(
        spark.range(DAY + 1, DAY + 2).toDF("time_ns"),
        lambda _, incoming_df: incoming_df,
    )
    assert_same_rows(versioned_table.read(), [(0,), (DAY + 1,), (2 * DAY,)])
    unchanged_folders = set(versioned_table.snapshot().folders) & set(
        initial_snapshot.folders
    )
    assert set(map(partition_of, unchanged_folders)) == {
        ("1970-01-01",),
        ("1970-01-03",),
    }
    assert_same_rows(initial_df, collect_rows(days_df))

    unused_count = len(versioned_table.unused_folders())
    versioned_table.consolidate()
    assert len(versioned_table.unused_folders()) == unused_count + 2
    assert versioned_table.read().count() == 3


def test_snapshots_stay_small_over_a_hundred_batches(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint")
    folder_counts = []
    for batch_id in range(100):
        versioned_table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        folder_counts.append(len(versioned_table.snapshot().folders))
    assert max(folder_counts) <= 14
    assert_same_rows(versioned_table.read(), zip(range(100)))


def test_export_writes_one_file_per_batch_in_time_order(spark, tmp_path):
    entries = [
        ("GPS", vehicle, time_ns, "x", 15)
        for time_ns in (-DAY, DAY)
        for vehicle in ("ü", None)
    ]
    export_lines(cells(spark, *entries), f"{tmp_path}/out", lines_per_batch=3)
    batches = {
        file.parent.name: file.read_text("utf-8")
        for file in tmp_path.glob("out/measurement=GPS/*/part-*")
    }
    assert len(list(tmp_path.rglob("part-*"))) == 2
    assert batches == {
        "batch_no=0": f"GPS x=15i {-DAY}\nGPS,vehicle=ü x=15i {-DAY}\nGPS x=15i {DAY}\n",
        "batch_no=1": f"GPS,vehicle=ü x=15i {DAY}\n",
    }
