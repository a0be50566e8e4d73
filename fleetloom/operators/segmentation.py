"""Change point detection by binary segmentation: split series into segments of constant mean.

A segment's cost is the sum of squared deviations from its mean. If `cusum` is the cumulative sum of the
deviations over the first k of n values, splitting after k reduces the cost by
cusum^2 * n / (k * (n - k)), so one running sum scores every split. Each segment is scored using only its own
values, so an extreme outlier cannot distort the rest of its series.

Multi-page series are first split using their page summaries, until each segment is final or fits in a page. The
segments that fit and all single-page series are then fully segmented in parallel.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetloom.functions.times import floor_div
from fleetloom.operators.keyed import join_null_safe, union_by_name
from fleetloom.operators.pages import PagedValues, Pages
from fleetloom.operators.series import BlockedSeries

ORDER = ("publish_time_ns", "seq")

# Costs within this relative tolerance are tied, and ties resolve to the earliest split.
_TIE_TOLERANCE = 1e-9
_CHUNK_SIZE = 128
_MAX_CACHED_PAGES = 8

_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "stop": pa.int32(), "mean": pa.float64()})
)


def segment_by_change_points(
    df: DataFrame, keys: Sequence[str], value_col: str, min_length: int, min_gain: float
) -> DataFrame:
    """Recursively split each series at its best change point while that reduces the cost by more than `min_gain`.

    Series are ordered by (publish_time_ns, seq), and each side of a split has at least `min_length` rows.
    Returns one row per final segment with the keys, start_seq, start_ns, end_ns, length and mean.
    """
    pages = Pages(
        BlockedSeries.by_time(
            df.select(*keys, *ORDER, F.col(value_col).alias("value")), keys, ORDER
        ),
        "value",
    )
    page_rows = pages.size

    def split_to_page_size(series: PagedValues) -> Iterator[dict]:
        for segments in batched(
            _BinarySegmenter(series, min_length, min_gain).stretches(
                longer_than=page_rows
            ),
            10_000,
        ):
            yield dict(zip(("start", "stop"), np.array(segments).T))

    slices_df = _slice_pages_by_segment(
        pages,
        pages.walk_long_series(
            _compute_segment_stats, split_to_page_size, "start long, stop long"
        ),
    )
    readings = F.flatten(
        F.sort_array(F.collect_list(F.struct("page_no", "readings")))["readings"]
    )
    small_segments_df = (
        slices_df.where(F.col("length") <= page_rows)
        .groupBy(*keys, "start")
        .agg(readings.alias("readings"))
    )
    first = F.element_at("readings", 1)
    last = F.element_at("readings", -1)
    page_sum = F.aggregate(pages.values, F.lit(0.0), lambda acc, x: acc + x)
    large_segments_df = (
        slices_df.where(F.col("length") > page_rows)
        .groupBy(*keys, "start", "length")
        .agg(
            F.min_by(first["seq"], "page_no").alias("start_seq"),
            F.min(first["publish_time_ns"]).alias("start_ns"),
            F.max(last["publish_time_ns"]).alias("end_ns"),
            (F.sum(page_sum) / F.col("length")).alias("mean"),
        )
    )
    segmented_df = _split_small_segments(
        union_by_name(pages.of_short_series(), small_segments_df),
        keys,
        min_length,
        min_gain,
    )
    return union_by_name(segmented_df, large_segments_df.drop("start"))


def _slice_pages_by_segment(pages: Pages, segments: DataFrame) -> DataFrame:
    """Return one row per segment and page, with the segment's `start`, `length` and `readings` on that page."""
    page_numbers = F.sequence(
        floor_div(F.col("start"), pages.size), floor_div(F.col("stop") - 1, pages.size)
    )
    page_keys = [*pages.keys, "page_no"]
    segments_by_page = segments.withColumn("page_no", F.explode(page_numbers)).groupBy(
        *page_keys
    )
    segments_by_page = segments_by_page.agg(
        F.collect_list(F.struct("start", "stop")).alias("stretches")
    )

    def slice_page(segment: Column) -> Column:
        page_start = F.col("page_no") * pages.size
        start = F.greatest(segment["start"] - page_start, F.lit(0))
        stop = F.least(segment["stop"] - page_start, F.lit(pages.size))
        return F.struct(
            segment["start"].alias("start"),
            (segment["stop"] - segment["start"]).alias("length"),
            F.slice(
                "readings", (start + 1).cast("int"), (stop - start).cast("int")
            ).alias("readings"),
        )

    return join_null_safe(pages.rows, segments_by_page, page_keys).select(
        *page_keys, F.inline(F.transform("stretches", slice_page))
    )


def _compute_segment_stats(values: np.ndarray) -> np.ndarray:
    """Return the count, mean, cost and maximum absolute CUSUM along the last axis."""
    offsets = values - values[..., :1]
    mean = offsets.mean(axis=-1)
    centred = offsets - mean[..., None]
    count = np.full_like(mean, values.shape[-1])
    max_cusum = np.abs(centred.cumsum(axis=-1)).max(axis=-1)
    return np.array(
        [count, values[..., 0] + mean, np.square(centred).sum(axis=-1), max_cusum]
    )


class _BinarySegmenter:
    """Segments one series using a branch-and-bound search for each split.

    On an oscillating series each split removes one short segment, so rescoring the remainder every time would take
    quadratic time. A segment is therefore represented as a sequence of spans: whole pages, whole chunks of a page and
    single values. Within a span, the CUSUM deviates from the line between its endpoints by at most the span's own
    maximum absolute CUSUM, so a span is expanded only if it could contain the best split.
    """

    def __init__(self, series: PagedValues, min_length: int, min_gain: float):
        self._page = series.page
        self._min_length = min_length
        self._min_gain = min_gain
        self._pages = np.array(series.summaries).T
        self._page_rows = int(self._pages[0, 0])

        @lru_cache(_MAX_CACHED_PAGES)
        def compute_chunk_stats(page_no: int) -> np.ndarray:
            values = series.page(page_no)
            return _compute_segment_stats(
                values[: len(values) // _CHUNK_SIZE * _CHUNK_SIZE].reshape(
                    -1, _CHUNK_SIZE
                )
            )

        self._chunks = compute_chunk_stats

    def stretches(self, longer_than: int = 0) -> Iterator[tuple[int, int]]:
        """Yield (start, stop) for each segment that cannot be split further or has at most `longer_than` values."""
        pending = [(0, int(self._pages[0].sum()))]
        while pending:
            start, stop = pending.pop()
            if stop - start > max(longer_than, 2 * self._min_length - 1) and (
                split := self._best_cut(start, stop)
            ):
                pending += sorted(
                    [(start, split), (split, stop)],
                    key=lambda segment: segment[0] - segment[1],
                )
            else:
                yield start, stop

    def _pieces(self, start: int, stop: int, max_span_size: int) -> np.ndarray:
        """Return statistics for consecutive spans covering [start, stop), each with at most `max_span_size` values."""
        page_size = self._page_rows
        span_stats = [np.empty((4, 0))]
        while start < stop:
            page_no, offset = divmod(start, page_size)
            rows_on_page = min(stop - start, page_size - offset)
            if rows_on_page == page_size <= max_span_size:
                span_stats.append(self._pages[:, page_no : stop // page_size])
            elif offset % _CHUNK_SIZE == 0 and _CHUNK_SIZE <= min(
                rows_on_page, max_span_size
            ):
                span_stats.append(
                    self._chunks(page_no)[
                        :,
                        offset // _CHUNK_SIZE : (offset + rows_on_page) // _CHUNK_SIZE,
                    ]
                )
            else:
                value_stats = np.zeros(
                    (4, min(rows_on_page, _CHUNK_SIZE - offset % _CHUNK_SIZE))
                )
                value_stats[0], value_stats[1] = (
                    1,
                    self._page(page_no)[offset : offset + value_stats.shape[1]],
                )
                span_stats.append(value_stats)
            start += int(span_stats[-1][0].sum())
        return np.concatenate(span_stats, axis=1)

    def _best_cut(self, start: int, stop: int) -> int | None:
        low, high, length = (
            start + self._min_length,
            stop - self._min_length,
            stop - start,
        )
        head, middle, tail = (
            self._pieces(*bounds, length)
            for bounds in ((start, low), (low, high), (high, stop))
        )
        counts, means, costs, _ = np.concatenate([head, middle, tail], axis=1)
        origin = means[0]
        mean_offset = counts @ (means - origin) / length
        cost = costs.sum() + counts @ np.square(means - origin - mean_offset)
        best_gain, candidates = self._min_gain, []

        def compute_gain(cusum: np.ndarray, split: np.ndarray) -> np.ndarray:
            return cusum * cusum / (split - start) * length / (stop - split)

        def get_tie_threshold() -> float:
            return best_gain - _TIE_TOLERANCE * abs(cost - best_gain)

        def score_splits(
            span_stats: np.ndarray, first_split: float, first_cusum: float
        ) -> None:
            nonlocal best_gain
            counts, means, _, max_cusums = span_stats
            splits = np.concatenate([[first_split], counts]).cumsum()
            cusums = np.concatenate(
                [[first_cusum], counts * (means - origin - mean_offset)]
            ).cumsum()
            gains = compute_gain(cusums, splits)
            best_gain = max(best_gain, gains.max())
            candidates.append(
                np.array([splits, gains])[:, gains >= get_tie_threshold()]
            )
            cusum_bounds = (
                np.maximum(np.abs(cusums[:-1]), np.abs(cusums[1:])) + max_cusums
            )
            gain_bounds = np.maximum(
                compute_gain(cusum_bounds, splits[:-1]),
                compute_gain(cusum_bounds, splits[1:]),
            ) * (1 + _TIE_TOLERANCE)
            for i in sorted(
                np.flatnonzero((counts > 1) & (gain_bounds >= get_tie_threshold())),
                key=(-gain_bounds).item,
            ):
                if gain_bounds[i] >= get_tie_threshold():
                    subspan_stats = self._pieces(
                        int(splits[i]), int(splits[i + 1]), counts[i] - 1
                    )
                    score_splits(subspan_stats, splits[i], cusums[i])

        if np.isfinite(cost) and cost > self._min_gain:
            score_splits(middle, low, head[0] @ (head[1] - origin - mean_offset))
        if not self._min_gain < best_gain < np.inf:
            return None
        splits, gains = np.concatenate(candidates, axis=1)
        return int(splits[gains >= get_tie_threshold()].min())


def _split_small_segments(
    segments: DataFrame, keys: Sequence[str], min_length: int, min_gain: float
) -> DataFrame:
    """Fully split segments whose `readings` fit in a page. Using arrays fits thousands of short ones in one batch."""

    def segment_values(values: np.ndarray) -> list[tuple[int, int, float]]:
        segmenter = _BinarySegmenter(
            PagedValues([_compute_segment_stats(values)], lambda _: values),
            min_length,
            min_gain,
        )
        return [
            (start, stop, values[start:stop].mean())
            for start, stop in segmenter.stretches()
        ]

    def segment_batch(lists: pa.Array) -> pa.Array:
        return pa.array(
            [segment_values(values.values.to_numpy()) for values in lists],
            _SEGMENTS_TYPE,
        )

    def summarise_segment(segment: Column) -> Column:
        first = F.get("readings", segment["start"])
        last = F.get("readings", segment["stop"] - 1)
        return F.struct(
            first["seq"].alias("start_seq"),
            first["publish_time_ns"].alias("start_ns"),
            last["publish_time_ns"].alias("end_ns"),
            (segment["stop"] - segment["start"]).cast("bigint").alias("length"),
            segment["mean"].alias("mean"),
        )

    subsegments = F.arrow_udf(segment_batch, from_arrow_type(_SEGMENTS_TYPE))(
        "readings.value"
    )
    return segments.withColumn("parts", subsegments).select(
        *keys, F.inline(F.transform("parts", summarise_segment))
    )
