"""Time arithmetic on BIGINT nanoseconds since the Unix epoch.

Distinct points can be one nanosecond apart, which Spark's microsecond timestamps cannot represent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = 1_000
MILLISECOND = 1_000_000
SECOND = 1_000_000_000
HOUR = 3_600 * SECOND
DAY = 86_400 * SECOND

# Bound on epoch seconds that prevents int64 overflow when converting to nanoseconds.
MAX_SECONDS = 9e9


def is_valid_time(seconds: Column) -> Column:
    """Check that epoch seconds are within the supported range. NaN fails because Spark orders it above every number."""
    return (seconds > -MAX_SECONDS) & (seconds < MAX_SECONDS)


def seconds_to_ns(seconds: Column) -> Column:
    """Convert seconds to nanoseconds in double precision, truncating toward zero. Invalid times return null."""
    return F.when(is_valid_time(seconds), (seconds * float(SECOND)).cast("bigint"))


def floor_to(value: Column, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def utc_day(time_ns: Column) -> Column:
    return F.date_from_unix_date(floor_div(time_ns, DAY).cast("int"))


def latency_ns() -> Column:
    """Return the latency between a topic message's publish time and log time."""
    return F.col("log_time_ns") - F.col("publish_time_ns")
