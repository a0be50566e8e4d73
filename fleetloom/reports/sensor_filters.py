"""Sensor time-series reports: on-device filter validation and short-term autoregressive forecasts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetloom.functions.times import MILLISECOND
from fleetloom.operators.series import BlockedSeries
from fleetloom.operators.smoothing import DEFAULT_ALPHA
from fleetloom.operators.topics import (
    CHANNEL_KEY,
    build_channel_series,
    get_latest_sensor_samples,
    extract_sensor_values,
)

# Readings whose interval is within this range are consecutive samples, with none dropped in between.
MIN_STEP_NS = 50 * MILLISECOND
MAX_STEP_NS = 150 * MILLISECOND

# Two predictors are treated as collinear when the fraction of one not explained by the other is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def _with_previous_filtered_value(messages: DataFrame) -> DataFrame:
    """Pair messages that have raw and filtered values with the filtered value of the immediately preceding sample."""
    complete_samples = (
        extract_sensor_values(messages, "value_raw", "value_filtered")
        .dropna()
        .distinct()
    )
    interval_ns = F.col("publish_time_ns") - F.col("previous_publish_time_ns")
    sample_pairs = build_channel_series(complete_samples).with_previous(
        "publish_time_ns", "value_filtered"
    )
    return sample_pairs.where(interval_ns.between(MIN_STEP_NS, MAX_STEP_NS))


def audit_filters(
    messages: DataFrame, alpha: float = DEFAULT_ALPHA, tolerance: float = 0.001
) -> DataFrame:
    """Summarise mismatches between filtered values and the expected exponential moving average, per channel."""
    expected = alpha * F.col("value_raw") + (1 - alpha) * F.col(
        "previous_value_filtered"
    )
    error = F.abs(F.col("value_filtered") - expected)
    is_mismatch = error > tolerance
    return (
        _with_previous_filtered_value(messages)
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(is_mismatch).alias("mismatches"),
            F.max(F.when(is_mismatch, error)).alias("max_error"),
            F.min(F.when(is_mismatch, F.col("publish_time_ns"))).alias(
                "first_mismatch_ns"
            ),
        )
    )


def fit_filter_factors(
    messages: DataFrame,
    expected_alpha: float = DEFAULT_ALPHA,
    tolerance: float = 0.01,
    min_pairs: int = 5,
) -> DataFrame:
    """Estimate each channel's actual smoothing factor by least squares through the origin."""
    innovation = F.col("value_raw") - F.col("previous_value_filtered")
    filtered_delta = F.col("value_filtered") - F.col("previous_value_filtered")
    return (
        _with_previous_filtered_value(messages)
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("pairs"),
            F.try_divide(
                F.sum(innovation * filtered_delta), F.sum(innovation * innovation)
            ).alias("alpha"),
        )
        .where((F.col("pairs") >= min_pairs) & F.col("alpha").isNotNull())
        .withColumn("misconfigured", F.abs(F.col("alpha") - expected_alpha) > tolerance)
    )


def fit_forecasts(messages: DataFrame, min_examples: int = 20) -> DataFrame:
    """Fit a least-squares AR(2) model per topic that predicts a sensor's next change from its previous two.

    `naive_rmse` is the error of a no-change baseline. The sums for the normal equations are computed in one pass.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def lagged_diff(column: str, offset: int) -> Column:
            return F.lag(column, offset).over(window) - F.lag(column, offset + 1).over(
                window
            )

        max_interval_ns = F.greatest(
            *(lagged_diff("publish_time_ns", offset) for offset in range(3))
        )
        value_diffs = {
            name: lagged_diff("value_raw", offset)
            for offset, name in enumerate(("coming", "recent", "older"))
        }
        return {"longest_step_ns": max_interval_ns, **value_diffs}

    examples = (
        BlockedSeries.by_time(
            get_latest_sensor_samples(messages), CHANNEL_KEY, ["publish_time_ns"]
        )
        .neighbours(build_lag_features, before=3)
        .where(F.col("older").isNotNull() & (F.col("longest_step_ns") <= MAX_STEP_NS))
    )

    def dot(left: str, right: str) -> Column:
        return F.sum(F.col(left) * F.col(right))

    diagonal_product = dot("recent", "recent") * dot("older", "older")
    determinant = diagonal_product - dot("recent", "older") * dot("recent", "older")

    def solve_weight(feature: str, other_feature: str) -> Column:
        numerator = dot(feature, "coming") * dot(other_feature, other_feature) - dot(
            other_feature, "coming"
        ) * dot("recent", "older")
        return F.try_divide(numerator, determinant)

    weight_recent = solve_weight("recent", "older")
    weight_older = solve_weight("older", "recent")
    example_count = F.count("*")
    residual_sum_squares = (
        dot("coming", "coming")
        - weight_recent * dot("recent", "coming")
        - weight_older * dot("older", "coming")
    )
    return (
        examples.groupBy("topic")
        .agg(
            example_count.alias("examples"),
            weight_recent.alias("weight_recent"),
            weight_older.alias("weight_older"),
            F.sqrt(F.greatest(residual_sum_squares, F.lit(0.0)) / example_count).alias(
                "rmse"
            ),
            F.sqrt(dot("coming", "coming") / example_count).alias("naive_rmse"),
            (determinant > _COLLINEARITY_TOLERANCE * diagonal_product).alias("unique"),
        )
        .where(F.col("unique") & (F.col("examples") >= min_examples))
        .drop("unique")
    )
