"""Assign a vehicle tag and target measurement to each log's rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MEASUREMENT = "sensor_data"


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def tag_logs(
    df: DataFrame,
    log_files: DataFrame | None = None,
    vehicle: str | None = None,
    measurement: str | None = None,
) -> DataFrame:
    """Add `vehicle` and `measurement` to rows that have a `log_id`.

    An explicit argument applies to all rows; otherwise the value is looked up in `log_files`.
    An empty or unknown tag becomes null, and an empty or unknown measurement becomes the default.
    `log_files` grows with the fleet, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    if log_files is None:
        df = df.withColumns({"vehicle": F.lit(""), "measurement": F.lit("")})
    else:
        df = df.join(
            log_files.select("log_id", "vehicle", "measurement"), "log_id", "left"
        )
    vehicle_expr = F.lit(vehicle) if vehicle else F.col("vehicle")
    measurement_expr = F.lit(measurement) if measurement else F.col("measurement")
    return df.withColumns(
        {
            "vehicle": empty_to_null(vehicle_expr),
            "measurement": F.coalesce(
                empty_to_null(measurement_expr), F.lit(DEFAULT_MEASUREMENT)
            ),
        }
    )
