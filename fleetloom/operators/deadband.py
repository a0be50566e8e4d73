"""Deadband filtering: keep a reading only if it differs from the last kept value by more than a tolerance.

Resetting the filter on each page could keep any number of redundant readings, so the reference (the last kept
value) is carried across pages exactly. For any incoming reference, the first reading kept on a page is a new
running minimum or maximum of that page, and it determines the rest of the page's result. A page is therefore
summarised by its range and its first few such *entry points*, each with the resulting reference at the end of
the page. The page is only reread if its range exceeds the deadband but none of them is kept, as on a slow ramp.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.chains import follow_chain, find_chain_ends
from fleetloom.operators.keyed import join_null_safe
from fleetloom.operators.pages import PAGE_ROWS, PagedValues, Pages
from fleetloom.operators.series import BlockedSeries

SUMMARY_ENTRIES = 32


def filter_by_deadband(
    series: BlockedSeries, value_col: str, tolerance: float
) -> DataFrame:
    """Keep each series' first and last row, and every row more than `tolerance` from the last one kept."""
    pages = Pages(series, value_col)

    def compute_page_references(paged: PagedValues) -> Iterator[dict]:
        refs = [paged.page(0)[0]]
        for page_no, summary in enumerate(paged.summaries[:-1]):
            entries, end_refs = summary[2:].reshape(2, -1)
            if (
                _exceeds_tolerance(summary[:2], refs[-1], tolerance).any()
                and not _exceeds_tolerance(entries, refs[-1], tolerance).any()
            ):
                entries, end_refs = _summary_entries(paged.page(page_no), tolerance)
            refs.append(
                next(
                    iter(end_refs[_exceeds_tolerance(entries, refs[-1], tolerance)]),
                    refs[-1],
                )
            )
        yield {
            "page_no": np.arange(len(refs)),
            "held": refs,
            "goes_on": np.arange(len(refs)) < len(refs) - 1,
        }

    def find_kept_indices(lists: pa.Array) -> pa.Array:
        starts = np.flatnonzero(
            np.diff(lists.offsets.to_numpy()[:-1] // PAGE_ROWS, prepend=-1)
        ).tolist()
        return pa.concat_arrays(
            [
                _kept_indices(lists[a:b], tolerance)
                for a, b in pairwise([*starts, len(lists)])
            ]
        )

    references_df = pages.walk_long_series(
        lambda values: summarise_page(values, tolerance),
        compute_page_references,
        "page_no long, held double, goes_on boolean",
    )
    # The reference value is prepended at index 0, so reading indices are 1-based.
    seeded_values = F.array_prepend(pages.values, F.coalesce("held", pages.values[0]))
    endpoint_indices = F.array(
        F.when(F.col("page_no") == 0, 1),
        F.when(~F.col("goes_on").eqNullSafe(True), F.size("readings")),
    )
    pages_df = join_null_safe(
        pages.rows, references_df, [*pages.keys, "page_no"], "left"
    )
    pages_df = pages_df.withColumn(
        "moves", F.arrow_udf(find_kept_indices, "array<int>")(seeded_values)
    )
    kept_indices = F.array_union(
        F.array_remove("moves", 0), F.array_compact(endpoint_indices)
    )
    kept_readings = F.transform(
        kept_indices, lambda index: F.element_at("readings", index)
    )
    return pages_df.select(*pages.keys, F.inline(kept_readings)).drop("_place")


def summarise_page(values: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the page's minimum, maximum, first entry points and their end-of-page references as a flat array."""
    return np.append(
        [values.min(), values.max()],
        _summary_entries(values, tolerance)[:, :SUMMARY_ENTRIES],
    )


def _kept_indices(lists: pa.ListArray, tolerance: float) -> pa.ListArray:
    """Return the indices to keep in each list, using its first value as the initial reference."""
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    list_ends = np.repeat(offsets[1:], np.diff(offsets))
    flat_indices = follow_chain(
        np.minimum(
            _next_change_indices(lists.flatten().to_numpy(), tolerance), list_ends
        ),
        0,
    )
    output_offsets = flat_indices.searchsorted(offsets)
    return pa.ListArray.from_arrays(
        output_offsets,
        (flat_indices - np.repeat(offsets[:-1], np.diff(output_offsets))).astype(
            np.int32
        ),
    )


def _exceeds_tolerance(
    values: np.ndarray, reference: np.ndarray | float, tolerance: float
) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        return np.abs(values - reference) > tolerance


def _summary_entries(values: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a two-row array: each new running minimum or maximum, and the final reference if that value is kept."""
    running_max = np.maximum.accumulate(values)
    running_min = np.minimum.accumulate(values)
    is_entry = np.append(
        True, (values[1:] > running_max[:-1]) | (values[1:] < running_min[:-1])
    )
    return np.array(
        [values, values[find_chain_ends(_next_change_indices(values, tolerance))]]
    )[:, is_entry]


def _next_change_indices(values: np.ndarray, tolerance: float) -> np.ndarray:
    """For each value, return the index of the next one outside its deadband, or `len(values)` if there is none.

    Runs a vectorised search of a min/max segment tree: move up and right while a node's range is within
    tolerance, then descend into the first node that exceeds it.
    """
    num_leaves = 1 << len(values).bit_length()
    min_tree = np.pad(values, (num_leaves, num_leaves - len(values)), "edge")
    max_tree = min_tree.copy()
    for level in (num_leaves >> depth for depth in range(1, num_leaves.bit_length())):
        min_tree[level : 2 * level] = np.minimum(
            *min_tree[2 * level : 4 * level].reshape(-1, 2).T
        )
        max_tree[level : 2 * level] = np.maximum(
            *max_tree[2 * level : 4 * level].reshape(-1, 2).T
        )

    next_indices = np.full(len(values), len(values))
    pending = np.arange(len(values))
    nodes = pending + num_leaves + 1
    while len(pending):
        exceeded = _exceeds_tolerance(
            min_tree[nodes], values[pending], tolerance
        ) | _exceeds_tolerance(max_tree[nodes], values[pending], tolerance)
        found = exceeded & (nodes >= num_leaves)
        at_end = ~exceeded & (nodes & nodes + 1 == 0)
        next_indices[pending[found]] = nodes[found] - num_leaves
        nodes = np.where(exceeded, 2 * nodes, nodes + 1 >> nodes % 2)
        pending = pending[~found & ~at_end]
        nodes = nodes[~found & ~at_end]
    return next_indices
