"""Resample the sources of a corpus to target weights, with a cap on the number of epochs per source."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.llm.frames import column, stage, unique_column_name
from fleetloom.llm.texts import word_count
from fleetloom.operators.keyed import join_null_safe
from fleetloom.workspace import collect_at_most

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 200_000
"""Sources are planned one by one on the driver and the plan is broadcast, so exceeding this limit raises an error."""

# The sampling hash (`draw`) has 63 bits. The cutoff search uses its top 10 bits, then the top 20, then all of them.
_SEARCH_SHIFTS = (53, 43, 0)


def repeating_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Weights that follow `pattern` again and again over the sources in their order."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_budget(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size and redistributing the excess.

    Sources with a zero or missing weight get nothing. If all others are capped, the remainder is left unallocated.
    """
    if any(weight < 0 for weight in weights.values()) or budget < 0 or max_epochs < 0:
        raise ValueError("Weights, budget and max_epochs must not be negative.")
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while active_weights:
        scale = budget / sum(active_weights.values())
        capped = [
            source
            for source, weight in active_weights.items()
            if scale * weight > max_epochs * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in active_weights.items()
            }
        for source in capped:
            targets[source] = Fraction(max_epochs * sizes[source])
            budget -= targets[source]
            del active_weights[source]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add size, source_size, target (per source) and copies (the row's count in the mix) to `documents`.

    `allocate_budget` splits `budget_share` of the total size across the sources. `weights` may be a callable, which
    receives the sources sorted by code point, nulls last. Each document is repeated once per full epoch of its
    source's target. For the partial epoch, documents are sampled in order of a hash of `seed` and their id until the
    total is closest to the target, so each source is off by at most half a document, regardless of partitioning.

    `size` defaults to the word count of `text`; null counts as 0, and rows of size 0 get no copies. A null source is
    treated like any other. Duplicate rows each count, and rows with the same id, including null, are sampled together.
    Empty input returns an empty result. The documents themselves are never shuffled.
    """
    source = column(source_column).cast("string")
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), column(id_column)), 1)
    hashed = stage(
        documents.select(
            source.alias("source"), sample_hash.alias("draw"), size.alias("size")
        ),
        "draws",
    )

    sizes = dict(
        collect_at_most(hashed.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    sources = sorted(sizes, key=lambda name: (name is None, name))
    budget = Fraction(budget_share) * sum(sizes.values())
    targets = allocate_budget(
        sizes, weights(sources) if callable(weights) else weights, budget, max_epochs
    )
    epochs = [divmod(round(targets[name]), sizes[name] or 1) for name in sources]
    allocations = {
        "source": pa.array(sources, pa.string()),
        "source_size": pa.array([sizes[name] for name in sources], pa.int64()),
        "target": pa.array([float(targets[name]) for name in sources], pa.float64()),
        "epochs": pa.array([full_epochs for full_epochs, _ in epochs], pa.int32()),
        "wanted": pa.array([remainder for _, remainder in epochs], pa.int64()),
    }
    allocations = documents.sparkSession.createDataFrame(pa.table(allocations))
    plans = join_null_safe(
        allocations, _find_cutoffs(hashed, allocations), ["source"], "left"
    )

    plan_column = unique_column_name(documents, "plan")
    size_column = unique_column_name(documents, "measured")
    plan = F.col(plan_column)
    doc_size = F.col(size_column)
    plans = F.broadcast(
        stage(plans.select(F.struct("*").alias(plan_column)), "mix-plan")
    )
    planned = documents.withColumn(size_column, size).join(
        plans, source.eqNullSafe(plan["source"]), "left"
    )
    extra_copy = F.coalesce(sample_hash <= plan["cutoff"], F.lit(False)).cast("int")
    copies = F.when(doc_size > 0, plan["epochs"] + extra_copy).otherwise(0)
    new_columns = {
        "size": doc_size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return planned.withColumns(new_columns).drop(plan_column, size_column)


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    **options,
) -> DataFrame:
    """Return each row of `documents` unchanged, repeated the number of times that `plan_mix` assigns to it."""
    row_column = unique_column_name(documents, "row")
    planned = plan_mix(
        documents.withColumn(row_column, F.struct("*")), weights, **options
    )
    return planned.select(F.inline(F.array_repeat(row_column, F.col("copies"))))


def _find_cutoffs(hashed: DataFrame, allocations: DataFrame) -> DataFrame:
    """Find the hash cutoff for each source at which the cumulative document size is closest to `wanted`.

    Each pass sums sizes by hash prefix and narrows the search to the bucket where the running total reaches `wanted`,
    so no task has to sort an entire source.
    """
    window = Window.partitionBy("source").orderBy("prefix")
    candidates = allocations.where("wanted > 0").select(
        "source", "wanted", F.lit(0).alias("prefix")
    )
    prev_shift = 63
    for shift in _SEARCH_SHIFTS:
        bucket_rows = join_null_safe(hashed, F.broadcast(candidates), ["source"])
        bucket_rows = bucket_rows.where(
            F.shiftright("draw", prev_shift) == F.col("prefix")
        )
        buckets = bucket_rows.groupBy(
            "source", "wanted", F.shiftright("draw", shift).alias("prefix")
        )
        buckets = buckets.agg(F.sum("size").alias("held"))
        buckets = buckets.withColumn(
            "wanted", F.col("wanted") - F.sum("held").over(window) + F.col("held")
        )
        candidates = buckets.where("wanted >= 0 AND wanted < held")
        prev_shift = shift
    return candidates.select(
        "source", F.expr("prefix - int(2 * wanted < held)").alias("cutoff")
    )
