"""General helpers for building expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column) -> Column:
    """Check that `value` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, which
    would reparse a payload for each predicate. Generator output is not inlined.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
