"""Store maintenance: compaction, vehicle tag normalization and dashboard rollups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.columns import is_finite, total
from fleetloom.functions.times import SECOND, floor_to, utc_day
from fleetloom.operators.keyed import union_by_name
from fleetloom.operators.packing import Packing
from fleetloom.operators.tags import empty_to_null
from fleetloom.store.cells import cell_as_double, writes_to_cells, get_latest_cells
from fleetloom.store.measurements import PointTable, WideTable
from fleetloom.workspace import save


def land_writes(writes: DataFrame, landing_path: str) -> DataFrame:
    """Append raw journal rows to the landing table, partitioned by received day, and return the full table."""
    dated = writes.withColumn("received_day", F.to_date("received_at"))
    dated.write.mode("append").partitionBy("received_day").parquet(landing_path)
    return writes.sparkSession.read.schema(dated.schema).parquet(landing_path)


def compact_writes(landed: DataFrame, table: PointTable) -> DataFrame:
    """Upsert landed writes into `table`, whose files are sorted by vehicle and time per measurement and day.

    The landing files are never modified, so an interrupted run is safe. Returns the row counts before and after
    compaction per measurement and day.
    """
    table.upsert(writes_to_cells(landed))
    keys = (F.col("measurement"), utc_day(F.col("time_ns")).alias("point_day"))
    return (
        union_by_name(
            landed.select(*keys, F.lit(1).alias("landed")),
            table.read().select(*keys, "time_ns", "write_no"),
        )
        .groupBy("measurement", "point_day")
        .agg(
            F.count("landed").alias("rows_before"),
            F.count("time_ns").alias("rows_after"),
            F.min("time_ns").alias("first_ns"),
            F.max("time_ns").alias("last_ns"),
            F.max("write_no").alias("last_write_id"),
        )
        .where("rows_before > 0")
    )


def normalize_tag(vehicle: Column) -> Column:
    """Trim and lowercase a tag, returning null if the result is empty."""
    return empty_to_null(F.lower(F.trim(vehicle)))


def retag_vehicles(cells: DataFrame, table: PointTable) -> DataFrame:
    """Overwrite `table` with `cells` after normalizing their tags. `cells` may be read from `table` itself.

    If a mistyped tag had split a point, duplicate cells resolve to the latest write. Returns, per old tag,
    its cell counts before and after deduplication and the total cell count under its new tag.
    """
    tags = {"old_vehicle": F.col("vehicle"), "vehicle": normalize_tag(F.col("vehicle"))}
    deduplicated = get_latest_cells(cells.withColumns(tags))
    table.replace(deduplicated.drop("old_vehicle"))

    counts_before = cells.groupBy(F.col("vehicle").alias("old_vehicle")).agg(
        F.count("*").alias("cells")
    )
    counts_after = deduplicated.groupBy("old_vehicle").agg(
        F.count("*").alias("surviving")
    )
    return (
        union_by_name(counts_before, counts_after)
        .groupBy(
            "old_vehicle", normalize_tag(F.col("old_vehicle")).alias("new_vehicle")
        )
        .agg(total("cells").alias("cells"), total("surviving").alias("surviving"))
        .withColumn(
            "new_vehicle_cells",
            F.sum("surviving").over(Window.partitionBy("new_vehicle")),
        )
    )


def retag_wide_rows(table: WideTable) -> None:
    """Normalize the vehicle tags in `table`, rewriting only the affected day partitions.

    Merged rows do not record write order, so on a key collision the row whose tag was already normalized wins.
    """
    is_normalized = normalize_tag(F.col("vehicle")).eqNullSafe(F.col("vehicle"))
    if partitions := table.touched_by(table.read().where(~is_normalized)):
        precedence = {
            "log_id": is_normalized.cast("bigint"),
            "seq": F.xxhash64("vehicle"),
        }
        retagged = table.read(partitions).withColumns(
            precedence | {"vehicle": normalize_tag(F.col("vehicle"))}
        )
        packing = Packing(table.columns())
        table.replace_merged(packing.pack(retagged), packing, partitions)


def write_rollups(
    cells: DataFrame, output_path: str, bucket_seconds: Sequence[int] = (5, 60)
) -> DataFrame:
    """Write one table of count, min, max, mean, open and close per resolution, and return their union.

    Only the finest resolution reads the cells. Each later one aggregates the previous one and must be a multiple of it.
    """
    if any(coarse % fine for fine, coarse in zip(bucket_seconds, bucket_seconds[1:])):
        raise ValueError("Each resolution must be a multiple of the one before.")
    series_key = ("measurement", "vehicle", "field_name")
    previous_level = cells.where(is_finite(cell_as_double())).select(
        *series_key,
        F.col("time_ns").alias("bucket_ns"),
        F.lit(1).alias("samples"),
        *(
            cell_as_double().alias(f"{metric}_value")
            for metric in ("min", "max", "mean", "open", "close")
        ),
    )
    tables = []
    for seconds in bucket_seconds:
        rollup = (
            previous_level.withColumnRenamed("bucket_ns", "at_ns")
            .groupBy(
                *series_key,
                floor_to(F.col("at_ns"), seconds * SECOND).alias("bucket_ns"),
            )
            .agg(
                F.sum("samples").alias("samples"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                (
                    F.sum(F.col("mean_value") * F.col("samples")) / F.sum("samples")
                ).alias("mean_value"),
                F.min_by("open_value", "at_ns").alias("open_value"),
                F.max_by("close_value", "at_ns").alias("close_value"),
            )
        )
        previous_level = save(
            rollup.select(F.lit(seconds).alias("bucket_s"), "*"),
            f"{output_path}/{seconds}s",
        )
        tables.append(previous_level)
    return union_by_name(*tables)
