"""Single-pass means and covariances for a small set of columns, and linear models derived from them."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom import files

# Components with less than this fraction of the variance are treated as rounding error.
NEGLIGIBLE_VARIANCE = 1e-13


def weighted_sum(columns: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(
        (float(weight) * column for column, weight in zip(columns, weights)), F.lit(0.0)
    )


@dataclass(frozen=True)
class Moments:
    """Population moments of `names`. Constant columns have zero standard deviation (`spread`) and correlation."""

    names: Sequence[str]
    mean: np.ndarray
    spread: np.ndarray
    correlation: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, names: Sequence[str]) -> Self:
        mean, has_variance, pair_covariances = df.agg(
            F.array(*(F.zeroifnull(F.avg(name)) for name in names)),
            F.array(*(F.min(name) < F.max(name) for name in names)),
            F.array(
                *(
                    F.zeroifnull(F.covar_pop(*pair))
                    for pair in combinations_with_replacement(names, 2)
                )
            ),
        ).first()
        covariance = np.zeros((len(names), len(names)))
        upper_indices = np.triu_indices(len(names))
        covariance[upper_indices] = covariance.T[upper_indices] = pair_covariances
        stddev = np.sqrt(covariance.diagonal()) * np.array(has_variance, bool)
        return cls(
            names,
            np.array(mean),
            stddev,
            covariance * np.outer(_safe_reciprocal(stddev), _safe_reciprocal(stddev)),
        )

    def standardised(self) -> list[Column]:
        """Return the z-score of each column, or 0 for constant columns."""
        factors = _safe_reciprocal(self.spread).tolist()
        return [
            (F.col(name) - mean) * factor
            for name, mean, factor in zip(self.names, self.mean.tolist(), factors)
        ]

    def distance_from_components(self, num_components: int) -> Column:
        """Return a standardised row's squared PCA reconstruction error using the top `num_components` components."""
        variances, eigenvectors = np.linalg.eigh(self.correlation)
        minor_components = zip(variances[:-num_components], eigenvectors.T)
        z_scores = self.standardised()
        residuals = [
            weighted_sum(z_scores, axis)
            for variance, axis in minor_components
            if variance > NEGLIGIBLE_VARIANCE
        ]
        return sum((residual * residual for residual in residuals), F.lit(0.0))


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros_like(values), where=values > 0)


@dataclass(frozen=True)
class LinearModel:
    """A linear regression model that predicts a target as an intercept plus a weighted sum of features."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> Self:
        """Fit by ordinary least squares. Perfectly collinear features share their weight."""
        moments = Moments.of(df, [*features, target])
        feature_corr = moments.correlation[:-1, :-1]
        target_corr = moments.correlation[:-1, -1]
        standardised_weights = (
            np.linalg.pinv(feature_corr, NEGLIGIBLE_VARIANCE, hermitian=True)
            @ target_corr
        )
        weights = (
            standardised_weights
            * moments.spread[-1]
            * _safe_reciprocal(moments.spread[:-1])
        )
        return cls(
            dict(zip(features, weights.tolist())),
            float(moments.mean[-1] - weights @ moments.mean[:-1]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            **json.loads(files.read_text(spark, files.require_path(spark, path)))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.publish_text(spark, path, json.dumps(asdict(self), indent=2))

    def prediction(self) -> Column:
        return self.intercept + weighted_sum(
            [F.col(name) for name in self.weights], list(self.weights.values())
        )
