"""Tests for water-filling budget allocation and the seeded resampling that meets its targets."""

import random
from collections import Counter
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st

from fleetloom.llm.mixing import (
    allocate_budget,
    mix_sources,
    plan_mix,
    repeating_weights,
)
from fleetloom.llm.queries import source_mix
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.samples import DOCUMENT_SCHEMA, with_conflicting_columns


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 9)), max_size=8),
    st.integers(0, 999),
)
def test_targets_are_proportional_to_weights_up_to_caps(sources, budget):
    sizes, weights = (
        {str(i): source[field] for i, source in enumerate(sources)} for field in (0, 1)
    )
    targets = allocate_budget(sizes, weights, Fraction(budget), 2)
    level = max(
        (targets[name] / weights[name] for name in sizes if weights[name]), default=0
    )
    assert targets == {
        name: min(level * weights[name], 2 * sizes[name]) for name in sizes
    }
    assert sum(targets.values()) == min(
        budget, sum(2 * sizes[name] for name in sizes if weights[name])
    )


def test_each_source_is_within_half_a_document_of_its_target(spark):
    rng = random.Random(4)
    counts = {"Z": 30, "a": 6000, "é": 900, None: 700}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * rng.randint(1, 20), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, None, "a"), (-2, " \n", None, "a"), (-3, "", None, "empty")]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)

    def collect_plan(documents, seed: int = 0) -> list[tuple]:
        plan_df = plan_mix(
            documents, repeating_weights(5, 2, 1), budget_share=0.75, seed=seed
        )
        return collect_rows(
            plan_df.select(
                "doc_id", "source", "size", "source_size", "target", "copies"
            )
        )

    plan_rows = collect_plan(with_conflicting_columns(df))
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = allocate_budget(
        sizes,
        {"Z": 5, "a": 2, "empty": 1, "é": 5, None: 2},
        Fraction(3, 4) * sizes.total(),
        2,
    )
    for _, source, size, source_size, target, copies in plan_rows:
        assert (source_size, target) == (sizes[source], float(targets[source]))
        assert 0 <= copies <= (2 if size else 0)
        sampled_sizes[source] += size * copies
    assert 0 < targets["a"] < sizes["a"] and targets["Z"] == 2 * sizes["Z"]
    assert all(abs(sampled_sizes[source] - targets[source]) <= 10.5 for source in sizes)
    assert_same_rows(collect_plan(df.repartition(3)), plan_rows)
    assert set(collect_plan(df, seed=1)) != set(plan_rows)


def test_mix_upsamples_rows_without_modifying_them(spark):
    rows = [
        (1, "a b", None, "small"),
        (1, "a b", None, "small"),
        (None, "c " * 200_000, None, "small"),
    ]
    rows += [(2, None, None, "small"), (3, "left out", None, "unweighted")]
    df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    mixed = mix_sources(df, {"small": 1}, budget_share=9, max_epochs=3)
    assert mixed.columns == df.columns
    assert_same_rows(mixed, df.collect()[:3] * 3)


def test_production_mix_is_150_percent_of_corpus_size(spark, corpus_dir):
    mix = source_mix(spark, corpus_dir).toPandas()
    assert (mix["taken"] <= 2 * mix["size"]).all()
    assert abs(mix["taken"].sum() / mix["size"].sum() - 1.5) < 0.02
