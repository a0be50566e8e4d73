"""Queries over the sensor series of topic logs."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.reports import sensor_filters, sensors
from fleetloom.sources.tables import read_table, read_tables


def sensor_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth every sensor series with an exponential moving average (alpha 0.1)."""
    return sensors.smooth_readings(read_table(spark, data_dir, "topic_messages"))


def sensor_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sensor series onto a common 250 ms grid, without filling gaps longer than a second."""
    return sensors.resample(read_table(spark, data_dir, "topic_messages"))


def sensor_deadband_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deadband compression to sensor series, so that forward-filled values stay within 5 of every reading."""
    return sensors.apply_deadband_compression(
        read_table(spark, data_dir, "topic_messages")
    )


def sensor_geotag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotag each sensor reading with its vehicle's position from the flight logs."""
    return sensors.geotag(
        *read_tables(spark, data_dir, "topic_messages", "flight_messages", "log_files")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor keeps reporting exactly the same value."""
    return sensors.find_stuck_runs(read_table(spark, data_dir, "topic_messages"))


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single readings that are outliers among their neighbours, with a robust replacement value."""
    return sensors.detect_spikes(read_table(spark, data_dir, "topic_messages"))


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every sensor series at its change points into segments of steady level."""
    return sensors.segment_by_level(read_table(spark, data_dir, "topic_messages"))


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between a vehicle's sensors, to find redundant or decoupled ones."""
    return sensors.compute_correlations(
        *read_tables(spark, data_dir, "topic_messages", "log_files")
    )


def sensor_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the dominant frequency of every sensor over time."""
    return sensors.find_dominant_frequencies(
        read_table(spark, data_dir, "topic_messages")
    )


def sensor_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sensor's reported filtered value follows an exponential moving average (alpha 0.1)."""
    return sensor_filters.audit_filters(read_table(spark, data_dir, "topic_messages"))


def filter_alpha_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the actual smoothing factor of each sensor's filter, to find misconfigured devices."""
    return sensor_filters.fit_filter_factors(
        read_table(spark, data_dir, "topic_messages")
    )


def sensor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a short-term forecast for each sensor topic and compare it with a naive last-value baseline."""
    return sensor_filters.fit_forecasts(read_table(spark, data_dir, "topic_messages"))
