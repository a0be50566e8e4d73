"""K-means clustering on a small number of standardised columns, using MLlib."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.session import TASK_ROWS

# Use several random initialisations, since a single run can easily converge to a poor local optimum.
STARTS = 12
MAX_PASSES = 100

# Convergence threshold: the maximum fraction of rows that another iteration may reassign.
SETTLED_SHARE = 0.005

Centres = Sequence[Sequence[float]]


class ConvergenceError(RuntimeError):
    """Raised when k-means cluster assignments have not converged after the final iteration."""


def cluster(
    rows: DataFrame, columns: Sequence[str], n_clusters: int, seed: int = 0
) -> DataFrame:
    """Add `cluster_no` and `distance`, the Euclidean distance to the mean of the row's cluster.

    Produces fewer than `n_clusters` clusters if there are fewer distinct rows. `rows` is evaluated several times.
    """
    if not (n_rows := rows.count()):
        return rows.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})
    centres = _fit_centres(
        rows.select(*columns),
        n_rows // TASK_ROWS.get(rows.sparkSession) + 1,
        n_clusters,
        seed,
    )
    cluster_stats = sorted(
        rows.groupBy(_nearest_centre(columns, centres))
        .agg(F.array(*map(F.avg, columns)))
        .collect()
    )
    nonempty_ids, means = zip(*cluster_stats)
    cluster_no = (
        F.array_position(F.lit(list(nonempty_ids)), _nearest_centre(columns, centres))
        - 1
    ).cast("int")
    clustered = rows.withColumn("cluster_no", cluster_no)
    if (
        n_reassigned := clustered.where(
            F.col("cluster_no") != _nearest_centre(columns, means)
        ).count()
    ) > SETTLED_SHARE * n_rows:
        raise ConvergenceError(
            f"After {MAX_PASSES} passes, {n_reassigned:,} of {n_rows:,} rows would still change their cluster."
        )
    return clustered.withColumn(
        "distance", F.sqrt(_squared_distances(columns, means)[F.col("cluster_no")])
    )


def _fit_centres(
    points: DataFrame, partitions: int, n_clusters: int, seed: int
) -> Centres:
    # MLlib samples initial centres by row position, so fix the partitioning and sort order for reproducibility.
    weighted = points.groupBy(F.array(*points.columns).alias("point")).agg(
        F.count("*").alias("weight")
    )
    ordered = weighted.repartition(partitions, "point").sortWithinPartitions("point")
    features = ordered.select(
        array_to_vector(F.col("point")).alias("features"), "weight"
    ).persist()

    def fit(run: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            weightCol="weight",
            maxIter=MAX_PASSES,
            tol=1e-3,
            seed=seed + run,
        ).fit(features)

    try:
        features.count()
        with ThreadPoolExecutor(STARTS) as pool:
            best_model = min(
                pool.map(fit, range(STARTS)),
                key=lambda model: model.summary.trainingCost,
            )
    finally:
        features.unpersist()
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _squared_distances(columns: Sequence[str], centres: Centres) -> Column:
    """Return an array column of the row's squared distance to each centre."""
    exprs = (
        " + ".join(
            f"pow({name} - ({coord!r}D), 2)" for name, coord in zip(columns, centre)
        )
        for centre in centres
    )
    return F.expr(f"array({', '.join(exprs)})")


def _nearest_centre(columns: Sequence[str], centres: Centres) -> Column:
    distances = _squared_distances(columns, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
