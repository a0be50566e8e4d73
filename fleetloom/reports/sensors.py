"""Sensor time series reports: smoothing, resampling, compression, geotagging, fault detection and signal analysis."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetloom.functions.columns import evaluate_once
from fleetloom.functions.spectrum import dominant_bin
from fleetloom.functions.times import MILLISECOND, SECOND, floor_div, floor_to
from fleetloom.operators.correlation import correlate, pair_moments
from fleetloom.operators.deadband import filter_by_deadband
from fleetloom.operators.flights import position_fixes
from fleetloom.operators.lookback import join_as_of
from fleetloom.operators.segmentation import segment_by_change_points
from fleetloom.operators.series import BLOCK_COLUMN, MergeableAggregate, BlockedSeries
from fleetloom.operators.smoothing import DEFAULT_ALPHA, with_moving_average
from fleetloom.operators.tags import tag_logs
from fleetloom.operators.topics import (
    CHANNEL_KEY,
    MESSAGE_COLUMNS,
    NOMINAL_HZ,
    SENSOR_TOPIC_PREFIX,
    build_channel_series,
    extract_sensor_readings,
    get_latest_sensor_samples,
    extract_sensor_values,
)
from fleetloom.workspace import materialize


def smooth_readings(messages: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Return each sensor message with the exponential moving average of its channel's `value_raw`."""
    series = build_channel_series(
        extract_sensor_values(messages, "value_raw").distinct()
    )
    return with_moving_average(series, "value_raw", alpha).select(
        *MESSAGE_COLUMNS, "value_raw", "ema"
    )


def resample(
    messages: DataFrame, step_ns: int = 250 * MILLISECOND, max_gap_ns: int = SECOND
) -> DataFrame:
    """Resample each channel at multiples of `step_ns`, interpolating linearly across gaps of at most `max_gap_ns`."""
    current_ns = F.col("publish_time_ns")
    previous_ns = F.col("previous_publish_time_ns")
    value = F.col("value_raw")
    previous_value = F.col("previous_value_raw")
    grid_ns = F.col("grid_ns")
    # Each reading generates the grid points in (previous, current]. After a long gap it covers only its own timestamp.
    lower_bound_ns = F.when(
        current_ns - previous_ns <= max_gap_ns, previous_ns
    ).otherwise(current_ns - 1)
    grid_start = floor_to(lower_bound_ns, step_ns) + step_ns
    grid_end = floor_to(current_ns, step_ns)
    interpolated = previous_value + (value - previous_value) * (
        (grid_ns - previous_ns) / (current_ns - previous_ns)
    )
    return (
        BlockedSeries.by_time(
            get_latest_sensor_samples(messages), CHANNEL_KEY, ["publish_time_ns"]
        )
        .with_previous("publish_time_ns", "value_raw")
        .withColumn(
            "grid_ns",
            F.explode(
                F.when(
                    grid_start <= grid_end,
                    F.sequence(grid_start, grid_end, F.lit(step_ns)),
                )
            ),
        )
        .select(
            *CHANNEL_KEY,
            grid_ns,
            F.when(grid_ns == current_ns, value)
            .otherwise(interpolated)
            .alias("resampled"),
        )
    )


def apply_deadband_compression(messages: DataFrame, tolerance: float = 5) -> DataFrame:
    """Keep only the readings needed to reconstruct each channel within `tolerance` by forward filling."""
    compressed = filter_by_deadband(
        build_channel_series(extract_sensor_readings(messages)), "value_raw", tolerance
    )
    return compressed.select(*MESSAGE_COLUMNS, "value_raw")


def geotag(
    messages: DataFrame,
    flight_messages: DataFrame,
    log_files: DataFrame,
    max_age_ns: int = 2 * SECOND,
) -> DataFrame:
    """As-of join each reading to its vehicle's latest position fix, if there is one at most `max_age_ns` old."""
    fixes = tag_logs(position_fixes(flight_messages), log_files).dropna(
        subset="vehicle"
    )
    order_cols = ["publish_time_ns", "log_id", "seq"]
    time_cols = {"publish_time_ns": F.col("raw_ns"), "fix_ns": F.col("raw_ns")}
    positions = fixes.withColumns(time_cols).select(
        "vehicle", *order_cols, "fix_ns", "lat", "lng"
    )
    geotagged = join_as_of(
        tag_logs(extract_sensor_readings(messages), log_files),
        positions,
        ["vehicle"],
        order_cols,
        max_age_ns,
    )
    return geotagged.select(
        "log_id", "seq", "vehicle", "value_raw", "fix_ns", "lat", "lng"
    )


def find_stuck_runs(messages: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of at least `min_readings` consecutive readings with exactly the same value."""
    runs = build_channel_series(extract_sensor_readings(messages)).runs(
        "value_raw",
        min_length=min_readings,
        end_ns=MergeableAggregate(F.max, F.col("publish_time_ns")),
    )
    return runs.select(
        *CHANNEL_KEY,
        F.col("first.seq").alias("start_seq"),
        F.col("first.publish_time_ns").alias("start_ns"),
        "end_ns",
        F.col("length").alias("readings"),
        F.col("value_raw").alias("stuck_value"),
    )


def detect_spikes(
    messages: DataFrame, half_window: int = 5, threshold: float = 6
) -> DataFrame:
    """Find readings more than `threshold` median absolute deviations from the rolling median.

    This is a Hampel filter over `half_window` readings on either side. Readings at the ends of a series
    are skipped because their window is incomplete.
    """

    def collect_window_values(window: WindowSpec) -> dict[str, Column]:
        return {
            "around": F.array(
                *(
                    F.lag("value_raw", offset).over(window)
                    for offset in range(-half_window, half_window + 1)
                )
            )
        }

    def array_median(values: Column) -> Column:
        return F.get(F.sort_array(values), half_window)

    window_values = F.col("around")
    median = F.col("local_median")
    mad = F.col("local_mad")
    windowed = build_channel_series(extract_sensor_readings(messages)).neighbours(
        collect_window_values, before=half_window, after=half_window
    )
    full_windows = windowed.where(
        window_values[0].isNotNull() & window_values[2 * half_window].isNotNull()
    )
    deviations = F.array(
        *(F.abs(window_values[i] - median) for i in range(2 * half_window + 1))
    )
    return (
        evaluate_once(
            evaluate_once(full_windows, local_median=array_median(window_values)),
            local_mad=array_median(deviations),
        )
        .where((mad > 0) & (F.abs(F.col("value_raw") - median) > threshold * mad))
        .select(*MESSAGE_COLUMNS, "value_raw", median, mad)
    )


def segment_by_level(
    messages: DataFrame, min_readings: int = 10, min_gain: float = 1000
) -> DataFrame:
    """Split each channel at its change points into segments with a stable mean."""
    segments = segment_by_change_points(
        extract_sensor_readings(messages),
        CHANNEL_KEY,
        "value_raw",
        min_readings,
        min_gain,
    )
    return segments.withColumnsRenamed({"length": "readings", "mean": "mean_value"})


def compute_correlations(
    messages: DataFrame, log_files: DataFrame, min_samples: int = 10
) -> DataFrame:
    """Compute the Pearson correlation per vehicle and sensor pair, using samples that share a log and timestamp."""
    sensors = F.sort_array(F.collect_list(F.struct("topic", "value_raw")))
    blocks = BlockedSeries.by_time(
        get_latest_sensor_samples(messages), ["log_id"], ["publish_time_ns"]
    ).rows.repartition("log_id", BLOCK_COLUMN)
    samples_by_time = blocks.groupBy("log_id", BLOCK_COLUMN, "publish_time_ns").agg(
        sensors["topic"].alias("names"), sensors["value_raw"].alias("values")
    )
    moments = tag_logs(pair_moments(samples_by_time), log_files)
    coefficients = correlate(moments, "vehicle").where(F.col("samples") >= min_samples)
    return coefficients.withColumnsRenamed({"name_a": "topic_a", "name_b": "topic_b"})


def find_dominant_frequencies(messages: DataFrame, block_length: int = 32) -> DataFrame:
    """Find the dominant frequency and its amplitude in each full block of readings, assuming uniform sampling."""
    samples = materialize(get_latest_sensor_samples(messages), "samples")
    numbered = (
        BlockedSeries.by_time(samples, CHANNEL_KEY, ["publish_time_ns"])
        .numbered("place")
        .rows
    )
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("publish_time_ns", "value_raw"))
    )
    times = F.col("readings.publish_time_ns")
    values = F.col("readings.value_raw")
    return (
        numbered.groupBy(
            *CHANNEL_KEY, floor_div(F.col("place") - 1, block_length).alias("block_no")
        )
        .agg(sorted_readings.alias("readings"))
        .where(
            (F.size("readings") == block_length)
            & (F.array_min(values) != F.array_max(values))
        )
        .withColumn("peak", dominant_bin(values))
        .select(
            *CHANNEL_KEY,
            "block_no",
            times[0].alias("start_ns"),
            (times[block_length - 1] - times[0]).alias("span_ns"),
            (F.col("peak.bin") * NOMINAL_HZ[SENSOR_TOPIC_PREFIX] / block_length).alias(
                "peak_hz"
            ),
            F.col("peak.amplitude").alias("amplitude"),
        )
    )
