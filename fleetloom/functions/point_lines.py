"""Serialize points as line protocol: `measurement,vehicle=V name=value,name=value time_ns`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escape(text: Column, pattern: str) -> Column:
    return F.replace(
        F.regexp_replace(text, pattern, r"\\$0"), F.lit("\n"), F.lit(r"\n")
    )


def _escape_name(text: Column) -> Column:
    return _escape(text, r"[\\, =]")


def format_field(
    name: Column, integer: Column, double: Column, boolean: Column, text: Column
) -> Column:
    """Format the first non-null value as `name=value`. Integers get an `i` suffix and strings are quoted."""
    formatted_values = (
        F.concat(integer.cast("string"), F.lit("i")),
        double.cast("string"),
        boolean.cast("string"),
        F.concat(F.lit('"'), _escape(text, r'[\\"]'), F.lit('"')),
    )
    return F.concat(_escape_name(name), F.lit("="), F.coalesce(*formatted_values))


def format_point_line(
    measurement: Column, vehicle: Column, fields: Column, time_ns: Column
) -> Column:
    """Build one line from an array of `format_field` values. The vehicle tag is omitted if null."""
    series_key = F.concat_ws(
        ",vehicle=", _escape_name(measurement), _escape_name(vehicle)
    )
    return F.concat_ws(
        " ", series_key, F.array_join(fields, ","), time_ns.cast("string")
    )
