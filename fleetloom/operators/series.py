"""Window computations over ordered series of any length.

A plain window sends a whole series to one task, which causes skew: a single test rig log can be a
third of a table. `BlockedSeries` splits every series into consecutive blocks, processes the blocks
in parallel, and propagates only a few rows per block across block boundaries. The results equal
those of the plain window, regardless of where the boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from fleetloom import files
from fleetloom.functions.times import MILLISECOND
from fleetloom.operators.ranges import quantile_boundaries, range_index
from fleetloom.session import (
    BLOCK_MESSAGES,
    BLOCK_MILLIS,
    TASK_ROWS,
    shuffle_partitions,
)
from fleetloom.workspace import collect_at_most, materialize

BLOCK_COLUMN = "_block"

# Inputs smaller than this many bytes times the rows per task cannot contain an oversized block.
_MIN_ROW_BYTES = 8
_FILE_COUNT_THRESHOLD = 128
_SAMPLES_PER_TASK = 32
_SAMPLES_PER_BOUNDARY = 6
_MAX_BOUNDARIES = 2_000_000
_BOUNDARIES_PER_PARTITION = 4


class MergeableAggregate(NamedTuple):
    """An aggregate that can be applied to its own partial results, such as sum, min or max."""

    aggregate: Callable[[str], Column]
    column: Column


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class BlockedSeries:
    """Rows that form one series per value of `keys`, each split into blocks.

    `order` must be unique within a series, and its first column never null. `rows` includes the
    block number, so operations can be chained without another shuffle.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_width(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], width: int
    ) -> Self:
        """Split into blocks at multiples of `width` in the first order column."""
        block = F.call_function("div", F.col(order[0]), F.lit(width))
        return cls(df.withColumn(BLOCK_COLUMN, block), keys, order)

    @classmethod
    def by_time(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Split into blocks by time. The order columns must be integers, the first a time in nanoseconds.

        Triggers a lightweight Spark job unless the input is small.
        """
        spark = df.sparkSession
        series = cls.by_width(df, keys, order, BLOCK_MILLIS.get(spark) * MILLISECOND)
        input_files = df.inputFiles()
        task_bytes = TASK_ROWS.get(spark) * _MIN_ROW_BYTES
        is_small = (
            0 < len(input_files) <= _FILE_COUNT_THRESHOLD
            and files.total_bytes(spark, input_files) <= task_bytes
        )
        return series if is_small else series.with_crowded_blocks_split()

    @classmethod
    def by_seq(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Split into blocks by `seq`, the message order within a log file."""
        return cls.by_width(df, keys, ["seq"], BLOCK_MESSAGES.get(df.sparkSession))

    @classmethod
    def by_prefix(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Use all order columns except the last as the block key, such as a file and one of its splits."""
        return cls(df.withColumn(BLOCK_COLUMN, F.struct(*order[:-1])), keys, order)

    @classmethod
    def by_quantile(cls, df: DataFrame, keys: Sequence[str], column: str) -> Self:
        """Split at quantiles of an integer column with no natural spacing, such as an id. Triggers a Spark job."""
        df = materialize(df, "series")
        boundaries = quantile_boundaries(
            df,
            F.col(column),
            _BOUNDARIES_PER_PARTITION * shuffle_partitions(df.sparkSession),
        )
        return cls(
            df.withColumn(BLOCK_COLUMN, range_index(F.col(column), boundaries)),
            keys,
            [column],
        )

    @property
    def in_block(self) -> WindowSpec:
        return Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """A window for DataFrames with one row per block."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def per_block(self) -> GroupedData:
        return self.rows.groupBy(BLOCK_COLUMN, *self.keys)

    def with_columns(self, **columns: Column) -> Self:
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def with_crowded_blocks_split(self) -> Self:
        """Split blocks that are too large for one task, as when a stuck clock gives a whole log one timestamp.

        Rows are sampled by hash. A block with many samples is oversized, and its samples supply the new
        boundaries. Spark applies the hash filter at the scan, so only sampled rows are parsed.
        """
        spark = self.rows.sparkSession
        row_hash = F.xxhash64(*self.order)
        sort_key = F.array(*(F.col(name).cast("bigint") for name in self.order))
        sample_interval = max(TASK_ROWS.get(spark) // _SAMPLES_PER_TASK, 1)

        def is_sampled(interval: int) -> Column:
            return row_hash <= -(2**63) + (2**64 - 1) // interval

        oversized_samples_df = (
            self.rows.where(is_sampled(sample_interval))
            .withColumn(
                "_landmarks",
                F.count("*").over(Window.partitionBy(BLOCK_COLUMN, *self.keys)),
            )
            .where(F.col("_landmarks") > _SAMPLES_PER_TASK)
        )
        boundaries_df = oversized_samples_df.where(
            is_sampled(sample_interval * _SAMPLES_PER_BOUNDARY)
        ).select(sort_key)
        boundaries = sorted(
            boundary
            for (boundary,) in collect_at_most(
                boundaries_df, _MAX_BOUNDARIES, "places to cut crowded blocks at"
            )
        )
        return (
            self.with_columns(
                **{
                    BLOCK_COLUMN: F.col(BLOCK_COLUMN)
                    + range_index(sort_key, boundaries)
                }
            )
            if boundaries
            else self
        )

    def with_seeds(self, seeds_df: DataFrame) -> Self:
        """Prepend to each block a seed row that summarises all earlier blocks.

        `seeds_df` omits the order columns, so seed rows are null in them and sort first.
        """
        return replace(
            self, rows=self.rows.unionByName(seeds_df, allowMissingColumns=True)
        )

    def without_seeds(self) -> Self:
        return self.where(
            F.col(
                next(name for name in self.order if name not in self.keys)
            ).isNotNull()
        )

    def neighbours(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that look at most `before` rows back and `after` rows ahead.

        Rows whose frame crosses a block boundary are recomputed using only the rows near block edges.
        """

        def is_near_edge(preceding: int, following: int) -> Column:
            window = self.in_block
            return (
                F.lag(BLOCK_COLUMN, preceding).over(window).isNull()
                | F.lead(BLOCK_COLUMN, following).over(window).isNull()
            )

        margin = before + after
        flagged_df = self.rows.withColumns(
            {
                "_cut_off": is_near_edge(before, after),
                "_edge": is_near_edge(margin, margin),
                **build_columns(self.in_block),
            }
        )
        edge_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        recomputed_df = (
            flagged_df.where("_edge")
            .withColumns(build_columns(edge_window))
            .where("_cut_off")
        )
        return (
            flagged_df.where("NOT _cut_off")
            .unionByName(recomputed_df)
            .drop("_cut_off", "_edge", BLOCK_COLUMN)
        )

    def with_previous(self, *names: str) -> DataFrame:
        """Add `previous_<name>` for each column: its value in the previous row, or null on the first row."""
        return self.neighbours(
            lambda window: {
                f"previous_{name}": F.lag(name).over(window) for name in names
            },
            before=1,
        )

    def running(self, **aggregates: MergeableAggregate) -> Self:
        """Add cumulative aggregates from the start of the series to the current row."""

        def aggregate_over(frame: WindowSpec) -> dict[str, Column]:
            return {
                name: agg.aggregate(name).over(frame)
                for name, agg in aggregates.items()
            }

        series = self.with_columns(
            **{name: agg.column for name, agg in aggregates.items()}
        )
        totals_df = series.per_block().agg(
            *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
        )
        seeds_df = totals_df.withColumns(
            aggregate_over(
                self.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        return (
            series.with_seeds(seeds_df)
            .with_columns(**aggregate_over(cumulative_window(self.in_block)))
            .without_seeds()
        )

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each series."""
        return self.running(**{name: MergeableAggregate(F.sum, F.lit(1))})

    def holding(self, name: str, value: Column) -> Self:
        """Add a forward-filled column: the latest non-null `value` up to the current row."""
        ordered_value = F.when(
            value.isNotNull(), F.struct(*self.order, value.alias("held"))
        )
        return self.running(
            **{name: MergeableAggregate(F.max, ordered_value)}
        ).with_columns(**{name: F.col(name)["held"]})

    def runs(
        self,
        label: str,
        marks: Sequence[str] = (),
        min_length: int = 1,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same non-null `label` (gaps and islands).

        Besides the keys, the label and the aggregates, each row has `length`, `first` (a struct of the order
        columns and `marks` of the run's first row) and `next` (the same for the row after the run).
        """

        def assign_run_ids(
            df: DataFrame, name: str, continues_run: Column, window: WindowSpec
        ) -> DataFrame:
            flagged_df = df.withColumn(name, F.when(continues_run, 0).otherwise(1))
            return flagged_df.withColumn(
                name, F.sum(name).over(cumulative_window(window))
            )

        def has_same_label(window: WindowSpec) -> Column:
            return F.col(label) == F.lag(label).over(window)

        aggregates |= {
            "length": MergeableAggregate(F.sum, F.lit(1)),
            "first": MergeableAggregate(F.min, F.struct(*self.order, *marks)),
        }
        agg_exprs = [
            agg.aggregate(name).alias(name) for name, agg in aggregates.items()
        ]
        partial_runs_df = (
            assign_run_ids(
                self.rows, "_piece", has_same_label(self.in_block), self.in_block
            )
            .withColumns({name: agg.column for name, agg in aggregates.items()})
            .groupBy(BLOCK_COLUMN, *self.keys, "_piece", label)
            .agg(*agg_exprs)
            .withColumn(
                "next",
                F.lead("first").over(
                    Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy("_piece")
                ),
            )
        )

        # Only a block's first and last partial runs can belong to a longer run. They are merged in the
        # null `_lane` partition of their series, while the others stay partitioned by block.
        is_at_edge = (F.col("_piece") == 1) | F.col("next").isNull()
        meets_min_length = F.col("length") >= min_length
        candidates_df = partial_runs_df.where(is_at_edge | meets_min_length).withColumn(
            "_lane", F.when(~is_at_edge, F.col(BLOCK_COLUMN))
        )
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy(
            BLOCK_COLUMN, "_piece"
        )
        return (
            assign_run_ids(
                candidates_df,
                "_run",
                (F.col("_piece") == 1) & has_same_label(merge_window),
                merge_window,
            )
            .withColumn("next", F.coalesce("next", F.lead("first").over(merge_window)))
            .groupBy(*self.keys, "_lane", "_run", label)
            .agg(*agg_exprs, F.max_by("next", "first").alias("next"))
            .where(meets_min_length)
            .drop("_lane", "_run")
        )
