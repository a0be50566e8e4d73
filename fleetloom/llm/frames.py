"""DataFrame helpers shared by the corpus operators."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom import files
from fleetloom.functions.columns import quoted
from fleetloom.workspace import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def column(name: str) -> Column:
    return F.col(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct to `df` as top-level columns, replacing any with the same name."""
    tmp_col = unique_column_name(df, "fields")
    nested = df.withColumn(tmp_col, struct_col)
    return nested.withColumns(
        {name: F.col(tmp_col)[name] for name in nested.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch storage and let Spark free its shuffle files immediately.

    A multi-step job then only needs disk space for its largest step, and losing an executor only affects the
    current step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    files.remove_at_exit(spark, path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_folders[staged_df] = path
    return staged_df


def remove_staged(*staged_dfs: DataFrame) -> None:
    """Delete `stage` outputs that will not be read again. The rest are deleted when the application exits."""
    for df in staged_dfs:
        files.remove_scratch(df.sparkSession, _staged_folders.pop(df))
