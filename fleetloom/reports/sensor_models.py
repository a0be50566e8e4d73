"""Multivariate models of the core sensors, which are present on every vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import is_finite
from fleetloom.operators.clustering import cluster
from fleetloom.operators.moments import LinearModel, Moments
from fleetloom.operators.series import BlockedSeries
from fleetloom.workspace import materialize

CORE_SENSORS = [f"sensor{number}_value_raw" for number in range(1, 7)]
SAMPLE_KEY = ("log_id", "publish_time")


def extract_core_samples(wide_df: DataFrame) -> DataFrame:
    """Return one row per log and timestamp at which every core sensor has a finite value.

    If a sensor has several such values, the latest by `seq` is used. The result is materialized because
    the models read it more than once.
    """
    finite_cols = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in CORE_SENSORS
    }
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("seq"))).alias(name)
        for name in CORE_SENSORS
    )
    samples = (
        wide_df.where(
            F.col("publish_time").isNotNull() & F.coalesce(*CORE_SENSORS).isNotNull()
        )
        .withColumns(finite_cols)
        .groupBy(*SAMPLE_KEY)
        .agg(*latest_values)
    )
    return materialize(samples.dropna(), "core-samples")


def cluster_operating_modes(wide_df: DataFrame, num_modes: int = 4) -> DataFrame:
    """Assign each sample an operating mode using k-means, with its distance to the centroid in standard deviations."""
    samples = extract_core_samples(wide_df)
    standardised = samples.withColumns(
        dict(zip(CORE_SENSORS, Moments.of(samples, CORE_SENSORS).standardised()))
    )
    return cluster(standardised, CORE_SENSORS, num_modes).select(
        *SAMPLE_KEY, "cluster_no", "distance"
    )


def score_anomalies(
    wide_df: DataFrame, num_components: int = 3, threshold: float = 10
) -> DataFrame:
    """Score each sample by its reconstruction error from the leading principal components.

    A sample is anomalous if its score exceeds `threshold` times the mean score.
    """
    samples = extract_core_samples(wide_df)
    score = Moments.of(samples, CORE_SENSORS).distance_from_components(num_components)
    scored = samples.select(*SAMPLE_KEY, score.alias("score"))
    return scored.withColumn(
        "anomalous", F.col("score") > threshold * scored.select(F.avg("score")).scalar()
    )


def train_virtual_sensor(
    wide_df: DataFrame,
    model_path: str,
    target: str = CORE_SENSORS[-1],
    test_every: int = 3,
) -> DataFrame:
    """Fit and save a linear model of `target` on the other core sensors, and return its test set predictions.

    One log in every `test_every`, ordered by id, is held out. The split is by log because neighbouring
    samples are too similar to form an independent test set.
    """
    samples = extract_core_samples(wide_df)
    logs = (
        BlockedSeries.by_quantile(samples.select("log_id").distinct(), [], "log_id")
        .numbered("log_no")
        .rows
    )
    holdout_flags = logs.select(
        "log_id", (F.col("log_no") % test_every == 0).alias("held_out")
    )
    split_samples = samples.join(materialize(holdout_flags, "log-roles"), "log_id")

    model = LinearModel.fit(
        split_samples.where("NOT held_out"),
        [name for name in CORE_SENSORS if name != target],
        target,
    )
    model.save(wide_df.sparkSession, model_path)
    output_cols = (F.col(target).alias("actual"), model.prediction().alias("predicted"))
    return split_samples.where("held_out").select(*SAMPLE_KEY, *output_cols)
