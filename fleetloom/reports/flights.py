"""Flight reports: distance and energy, flight modes, errors, parameter history and operating areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import total
from fleetloom.functions.geo import great_circle_m
from fleetloom.functions.json_values import as_integer, as_string
from fleetloom.functions.times import SECOND, is_valid_time
from fleetloom.operators.flights import (
    Field,
    deduplicated_points,
    filter_by_type,
    point_values,
    position_fixes,
)
from fleetloom.operators.keyed import join_summary, union_by_name
from fleetloom.operators.lookback import aggregate_before
from fleetloom.operators.patches import label_patches
from fleetloom.operators.series import MergeableAggregate, BlockedSeries
from fleetloom.operators.tags import tag_logs
from fleetloom.workspace import materialize

SECONDS_PER_HOUR = 3600


def summarise_flights(
    messages: DataFrame, log_files: DataFrame, max_battery_gap_s: float = 5
) -> DataFrame:
    """Summarise each log: duration, distance and maximum altitude from position fixes, and battery energy used.

    Power is integrated with the trapezoidal rule, skipping gaps over `max_battery_gap_s` and backward clock steps.
    """
    valid_time_messages = messages.where(is_valid_time(F.col("timestamp_s")))
    durations = valid_time_messages.groupBy("log_id").agg(
        (F.max("timestamp_s") - F.min("timestamp_s")).alias("duration_s")
    )

    step_distance_m = great_circle_m(
        *map(F.col, ("previous_lat", "previous_lng", "lat", "lng"))
    )
    track = BlockedSeries.by_seq(position_fixes(messages), ["log_id"]).with_previous(
        "lat", "lng"
    )

    battery_readings = point_values(
        filter_by_type(messages, "BAT"),
        volts=Field("BAT", "Volt"),
        amperes=Field("BAT", "Curr"),
    )
    power_readings = battery_readings.dropna().withColumn(
        "watts", F.col("volts") * F.col("amperes")
    )
    power_series = BlockedSeries.by_seq(
        power_readings.select("log_id", "seq", "timestamp_s", "watts"), ["log_id"]
    )
    interval_s = F.col("timestamp_s") - F.col("previous_timestamp_s")
    joules = F.when(
        interval_s.between(0, max_battery_gap_s),
        (F.col("watts") + F.col("previous_watts")) / 2 * interval_s,
    )

    summary = (
        union_by_name(
            durations,
            track.select("log_id", "lat", "alt", step_distance_m.alias("hop")),
            power_series.with_previous("timestamp_s", "watts").select(
                "log_id", joules.alias("joules")
            ),
        )
        .groupBy("log_id")
        .agg(
            F.max("duration_s").alias("duration_s"),
            F.count("lat").alias("fixes"),
            total("hop").alias("distance_m"),
            F.max("alt").alias("max_alt"),
            (total("joules") / SECONDS_PER_HOUR).alias("energy_wh"),
        )
    )
    return tag_logs(summary, log_files).select(
        "log_id", "vehicle", *summary.columns[1:]
    )


def segment_by_flight_mode(messages: DataFrame) -> DataFrame:
    """Split each log into segments of constant flight mode, with the RMS error between actual and desired roll."""
    points = point_values(
        messages,
        new_mode=Field("MODE", "Mode", as_integer),
        roll=Field("ATT", "Roll"),
        demand=Field("ATT", "DesRoll"),
    ).withColumn("error", F.col("roll") - F.col("demand"))
    segments = (
        BlockedSeries.by_seq(
            materialize(
                points.select("log_id", "seq", "raw_ns", "new_mode", "error"), "points"
            ),
            ["log_id"],
        )
        .holding("flight_mode", F.col("new_mode"))
        .where(F.col("flight_mode").isNotNull())
        .runs(
            "flight_mode",
            marks=["raw_ns"],
            att_points=MergeableAggregate(
                F.sum, F.col("error").isNotNull().cast("int")
            ),
            squares=MergeableAggregate(F.sum, F.col("error") * F.col("error")),
        )
    )
    return segments.select(
        "log_id",
        F.col("first.seq").alias("start_seq"),
        "flight_mode",
        F.col("first.raw_ns").alias("start_ns"),
        F.col("next.raw_ns").alias("end_ns"),
        F.col("length").alias("points"),
        "att_points",
        F.sqrt(F.try_divide("squares", "att_points")).alias("roll_rms"),
    )


def summarise_pre_error_conditions(
    messages: DataFrame, lookback_ns: int = 5 * SECOND
) -> DataFrame:
    """Return each error with the min voltage, max vibration and min satellite count in its lookback window."""
    error_fields = {
        "subsystem": Field("ERR", "Subsys", as_integer),
        "error_code": Field("ERR", "ECode", as_integer),
    }
    errors = point_values(filter_by_type(messages, "ERR"), **error_fields)
    context_fields = {
        "volt": Field("BAT", "Volt"),
        "vibe": Field("VIBE", "VibeZ"),
        "sats": Field("GPS", "NSats"),
    }
    context_points = point_values(
        messages.where(F.col("msg_type") != "ERR"), **context_fields
    )
    aggregates = {
        "context_points": MergeableAggregate(F.sum, F.lit(1)),
        "min_volt": MergeableAggregate(F.min, F.col("volt")),
        "max_vibe": MergeableAggregate(F.max, F.col("vibe")),
        "min_sats": MergeableAggregate(F.min, F.col("sats")),
    }
    error_points = deduplicated_points(filter_by_type(messages, "ERR"))
    conditions = aggregate_before(
        error_points, context_points, ["log_id"], "raw_ns", lookback_ns, **aggregates
    ).fillna(0, "context_points")
    return join_summary(errors, conditions, ["log_id", "raw_ns"]).select(
        "log_id", "seq", "raw_ns", *error_fields, *aggregates
    )


def build_parameter_history(messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tagged vehicle's parameters, with one row per validity interval."""
    param_values = point_values(
        filter_by_type(messages, "PARM"),
        param_name=Field("PARM", "Name", as_string),
        param_value=Field("PARM", "Value"),
    )
    keys = ("vehicle", "param_name")
    order_columns = ("raw_ns", "log_id", "seq")
    versions = (
        BlockedSeries.by_time(
            tag_logs(param_values, log_files)
            .select(*keys, *order_columns, "param_value")
            .dropna(),
            keys,
            order_columns,
        )
        .runs("param_value")
        .select(
            *keys,
            "first.*",
            "param_value",
            F.col("next.raw_ns").alias("valid_to_ns"),
            "length",
        )
    )
    numbered_versions = BlockedSeries.by_time(
        materialize(versions, "versions"), keys, order_columns
    ).numbered("version_no")
    return numbered_versions.rows.select(
        *keys,
        "version_no",
        "param_value",
        F.col("raw_ns").alias("valid_from_ns"),
        "valid_to_ns",
        F.col("length").alias("reports"),
    )


def find_operating_areas(
    messages: DataFrame, cells_per_degree: int = 1000
) -> DataFrame:
    """Assign each visited grid cell to an operating area: a connected component of adjacent cells."""
    cell_keys = ["cell_y", "cell_x"]
    area_keys = ["area_y", "area_x"]
    visits = materialize(
        position_fixes(messages)
        .groupBy(
            F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_y"),
            F.floor(F.col("lng") * cells_per_degree).cast("int").alias("cell_x"),
            "log_id",
        )
        .agg(F.count("*").alias("fixes")),
        "visits",
    )
    components = materialize(
        label_patches(visits.select(*cell_keys).distinct()), "patches"
    )
    labelled_visits = visits.join(components, cell_keys)
    cell_counts = labelled_visits.groupBy(*cell_keys, *area_keys).agg(
        F.sum("fixes").alias("fixes")
    )
    area_counts = labelled_visits.groupBy(*area_keys).agg(
        F.count_distinct(*cell_keys).alias("area_cells"),
        F.count_distinct("log_id").alias("area_logs"),
    )
    return join_summary(cell_counts, area_counts, area_keys).select(
        *cell_keys, "fixes", *area_keys, "area_cells", "area_logs"
    )
