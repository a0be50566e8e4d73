"""Sparse wide tables: merging and profiling rows that populate only a few of hundreds of columns.

A grouped `max_by` per column would update every column for every row, null or not. The merge
therefore works on Arrow batches, column by column, and processes only non-null values.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from fleetloom.functions.columns import quoted

# The columns of a wide file that identify a message; all others are leaf columns.
MESSAGE_COLUMNS = ("log_id", "seq", "log_time", "publish_time")

Batches = Iterator[pa.RecordBatch]


def get_leaf_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in MESSAGE_COLUMNS]


def typed_column_name(name: str, dtype: str) -> str:
    """Return the column name for a field's values of one type. It never collides with a key or helper column."""
    return f"{dtype}:{name}"


def group_types_by_field(columns: Iterable[str]) -> dict[str, list[str]]:
    """Parse columns named by `typed_column_name` into a mapping of field to types, in code-point order."""
    types = defaultdict(list)
    for dtype, name in sorted(
        {tuple(column.split(":", 1)) for column in columns if ":" in column}
    ):
        types[name].append(dtype)
    return dict(sorted(types.items()))


def scatter(
    values: pa.Array,
    source_indices: np.ndarray,
    target_indices: np.ndarray,
    length: int,
) -> pa.Array:
    """Return an array of `length` with `values[source_indices]` at the ascending `target_indices`, null elsewhere."""
    nulls = pa.nulls(length, values.type)
    if not len(target_indices):
        return nulls
    is_target = np.zeros(length, bool)
    is_target[target_indices] = True
    if pa.types.is_nested(values.type):
        return values.take(
            pa.array(source_indices[is_target.cumsum() - 1], mask=~is_target)
        )
    return pc.replace_with_mask(nulls, pa.array(is_target), values.take(source_indices))


def _last_in_group_mask(group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the last element in each run of equal group ids."""
    return np.diff(group_ids, append=-1) != 0


def _merge_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str], whole_keys: bool
) -> pa.RecordBatch:
    """Keep each key's last non-null value of every column, merged into as few rows as is safe.

    With `whole_keys`, the batch is sorted and yields one row per key. Otherwise other tasks may hold
    intervening messages, so values merge only within contiguous runs of `seq`, into the run's last row.
    """
    key_codes = [
        pc.dictionary_encode(batch[key], null_encoding="encode").indices.to_numpy()
        for key in keys
    ]
    log_id = batch["log_id"].to_numpy()
    seq = batch["seq"].to_numpy()
    order = (
        np.arange(len(batch)) if whole_keys else np.lexsort([seq, log_id, *key_codes])
    )
    is_new_key = np.any([np.diff(codes[order]) != 0 for codes in key_codes], axis=0)
    has_gap = (np.diff(log_id[order]) != 0) | (np.diff(seq[order]) > 1)
    key_ids = np.append(0, np.cumsum(is_new_key))
    run_ids = key_ids if whole_keys else np.append(0, np.cumsum(is_new_key | has_gap))

    latest_indices = {}
    for name, column in zip(batch.schema.names, batch.columns):
        if name not in (*keys, "log_id", "seq") and column.null_count < len(batch):
            non_null_indices = np.flatnonzero(
                column.is_valid().to_numpy(zero_copy_only=False)[order]
            )
            latest_indices[name] = non_null_indices[
                _last_in_group_mask(key_ids[non_null_indices])
            ]

    is_output_run = np.zeros(run_ids[-1] + 1, bool)
    for selection in (_last_in_group_mask(key_ids), *latest_indices.values()):
        is_output_run[run_ids[selection]] = True
    run_end_indices = pa.array(order[_last_in_group_mask(run_ids)][is_output_run])
    target_indices = (np.cumsum(is_output_run) - 1)[run_ids]
    columns = [
        (
            scatter(
                column,
                order[latest_indices[name]],
                target_indices[latest_indices[name]],
                len(run_end_indices),
            )
            if name in latest_indices
            else column.take(run_end_indices)
        )
        for name, column in zip(batch.schema.names, batch.columns)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=batch.schema)


def merge_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine rows map-side, without a shuffle and without changing the result of `merge_sparse`.

    A log in file order shrinks by a factor of its channel count, and a hot timestamp to a few rows per batch.
    """
    return _map_batches(
        df,
        lambda batches: (
            _merge_batch_by_key(batch, keys, whole_keys=False)
            for batch in batches
            if batch
        ),
    )


def merge_sparse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, taking each column's non-null value with the greatest (log_id, seq)."""

    def merge_partition(batches: Batches) -> Batches:
        pending = []
        for batch in filter(len, batches):
            merged = _merge_batch_by_key(
                pa.concat_batches([*pending, batch]), keys, whole_keys=True
            )
            pending = [merged.slice(len(merged) - 1)]
            yield merged.slice(0, len(merged) - 1)
        yield from pending

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "log_id", "seq")
    return _map_batches(sorted_df, merge_partition).drop("log_id", "seq")


def _map_batches(df: DataFrame, function: Callable[[Batches], Batches]) -> DataFrame:
    """Apply `mapInArrow` to columns of any name; Spark would otherwise parse a dot as nested field access."""
    names = df.columns
    schema = StructType(
        [StructField(field.name, field.dataType) for field in df.schema]
    )
    escaped_df = df.withColumnsRenamed(
        {
            name: f"_{name.encode().hex()}"
            for name in names
            if "." in name or "`" in name
        }
    )
    return escaped_df.mapInArrow(
        lambda batches: function(batch.rename_columns(names) for batch in batches),
        schema,
    )


def non_null_counts(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for an array with the non-null count of each of `columns`."""
    return F.expr(
        f"CAST(array({', '.join(f'count({quoted(name)})' for name in columns)}) AS ARRAY<BIGINT>)"
    )


def drop_empty_columns(
    df: DataFrame, keep: Sequence[str] = MESSAGE_COLUMNS
) -> DataFrame:
    """Drop all-null columns, except those in `keep`. Triggers a Spark job."""
    counts = df.agg(non_null_counts(df.columns)).first()[0]
    return df.selectExpr(
        *(
            quoted(name)
            for name, count in zip(df.columns, counts)
            if count or name in keep
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return df.withColumns(
        {
            name: F.expr(f"nanvl({quoted(name)}, {dtype}(NULL))")
            for name, dtype in float_columns.items()
        }
    )


def string_array_literal(names: Sequence[str]) -> Column:
    return F.lit(list(names)).cast("array<string>")


def to_double_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Combine `columns` into an array of doubles, with null for each non-numeric column."""
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    cast_exprs = (
        f"CAST({quoted(name) if name in numeric_columns else 'NULL'} AS DOUBLE)"
        for name in columns
    )
    return F.expr(f"CAST(array({', '.join(cast_exprs)}) AS ARRAY<DOUBLE>)")


def count_non_null_per_row(columns: Sequence[str]) -> Column:
    """Count how many of `columns` are non-null in each row."""
    flags = ", ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return F.expr(
        f"CAST(size(array_remove(CAST(array({flags}) AS ARRAY<BOOLEAN>), false)) AS BIGINT)"
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per non-null number: `id_columns`, `column_no` (its index in `columns`) and `value`."""
    cells_df = df.select(
        *id_columns,
        F.posexplode(to_double_array(df, columns)).alias("column_no", "value"),
    )
    return cells_df.where(F.col("value").isNotNull())
