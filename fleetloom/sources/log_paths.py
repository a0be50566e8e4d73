"""List log files as DataFrame rows, assign log IDs, and split large files into byte ranges for parallel reads.

A *listing* has one row per file: file_no, log_id, path and size. Files are stored in a directory or in a table,
in which case the listing also includes their `content`.
"""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom import files
from fleetloom.functions.times import floor_div
from fleetloom.session import configure, shuffle_partitions
from fleetloom.workspace import materialize

RANGE_BYTES = 16 * 2**20

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def log_id_from_path(path: Column, default: Column | None = None) -> Column:
    """Extract the number after the last `log_id=` in a path, falling back to `default` or a hash of the path.

    Files with the same ID are parts of one rotated log, ordered by path.
    """
    parsed_id = F.regexp_extract(path, r"log_id=(-?\d+)(?!.*log_id=)", 1).try_cast(
        "bigint"
    )
    return F.coalesce(
        parsed_id,
        F.shiftrightunsigned(F.xxhash64(path), 1) if default is None else default,
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file from `list_files` for random-access reads. Intended for use on executors."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def open_listed_file(row: dict) -> pa.NativeFile:
    """Open the file for a listing row, from its `content` if present and otherwise from its path."""
    return (
        pa.BufferReader(row["content"]) if "content" in row else open_file(row["path"])
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path, whose file names are not URL-encoded."""
    scheme, authority = urlsplit(uri)[:2]
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a single file or all files under a directory, assigning file_no in path order.

    Unlike Spark's built-in sources, this includes empty files. Names starting with `.` or `_` are skipped.
    The driver lists only the top-level directory; subdirectories are listed on executors.
    """
    top_level = _list_entries(
        files.qualify_path(configure(spark), files.require_path(spark, path)),
        recursive=False,
    )
    entries = spark.createDataFrame(top_level)
    if top_level["size"].null_count:

        def list_recursively(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for subdir in iter_rows(batches):
                yield from _list_entries(subdir["path"], recursive=True).to_batches()

        subdirs = entries.where("size IS NULL").repartition(
            min(top_level["size"].null_count, _get_parallelism(spark))
        )
        entries = materialize(
            entries.union(
                subdirs.mapInArrow(list_recursively, entries.schema)
            ).dropna(),
            "listing",
        )
    file_no = (F.row_number().over(Window.orderBy("path")) - 1).cast("bigint")
    return entries.coalesce(1).select(
        file_no.alias("file_no"),
        log_id_from_path(F.col("path")).alias("log_id"),
        "path",
        "size",
    )


def list_stored_files(files_df: DataFrame) -> DataFrame:
    """Build a listing from a table of file_id, source_file and content, using each file_id as the log_id."""
    ids = (F.col("file_id").alias(name) for name in ("file_no", "log_id"))
    size = F.length("content").cast("bigint")
    return files_df.select(
        *ids, F.col("source_file").alias("path"), size.alias("size"), "content"
    )


def _list_entries(uri: str, recursive: bool) -> pa.Table:
    """List the file or directory contents at `uri`. Directories have a null size."""
    filesystem, root = resolve_uri(uri)
    entry = filesystem.get_file_info(root)
    entries = (
        [entry]
        if entry.is_file
        else filesystem.get_file_info(fs.FileSelector(root, recursive=recursive))
    )
    sizes = {
        entry.path.removeprefix(root): entry.size if entry.is_file else None
        for entry in entries
    }
    visible = {
        uri + name: size
        for name, size in sizes.items()
        if "/." not in name and "/_" not in name
    }
    return pa.table([list(visible), list(visible.values())], schema=_ENTRY_SCHEMA)


def split_into_byte_ranges(listing: DataFrame, range_bytes: int) -> DataFrame:
    """Return one row per file and byte range [`start`, `stop`), numbered across all files by `range_no`.

    A file stored in a table is already loaded by a single task, so it forms one range. Its `range_no` is a hash,
    because evenly spaced IDs would be assigned to only a few partitions.
    """
    if "content" in listing.columns:
        return listing.withColumns(
            {
                "start": F.lit(0),
                "stop": F.col("size"),
                "range_no": F.xxhash64("file_no"),
            }
        )
    num_ranges = floor_div(F.greatest(F.col("size") - 1, F.lit(0)), range_bytes) + 1
    with_offsets = listing.withColumn(
        "earlier", F.sum(num_ranges).over(Window.orderBy("path")) - num_ranges
    )
    start = F.col("place") * range_bytes
    ranges = with_offsets.withColumn(
        "place", F.explode(F.sequence(F.lit(0), num_ranges - 1))
    )
    bounds = {"start": start, "stop": F.least(start + range_bytes, F.col("size"))}
    return (
        ranges.withColumns(bounds)
        .withColumn("range_no", F.expr("earlier + place"))
        .drop("earlier", "place")
    )


def spread(df: DataFrame, index_col: str = "range_no") -> DataFrame:
    """Repartition rows round-robin by `index_col`. Otherwise Spark would use one task because the rows are small."""
    num_partitions = _get_parallelism(df.sparkSession)
    return df.repartitionById(
        num_partitions, F.pmod(index_col, F.lit(num_partitions)).cast("int")
    )


def _get_parallelism(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over a task's input rows (files or byte ranges) as dicts."""
    return (row for batch in batches for row in batch.to_pylist())
