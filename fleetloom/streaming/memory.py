"""Table-backed state that streaming jobs persist between micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.times import HOUR, floor_div
from fleetloom.operators.keyed import join_summary, get_latest_records, union_by_name
from fleetloom.operators.ranges import estimate_num_partitions
from fleetloom.store.table import MAX_PARTITIONS, VersionedTable, partition_by_hour
from fleetloom.streaming.job import cached
from fleetloom.workspace import collect_at_most

_Transform = Callable[[DataFrame], DataFrame]

_UNPACKED_ROW_WEIGHT = 20


def get_hourly_time_ranges(
    batch: DataFrame, time_col: str, margin_ns: int = 0
) -> list[tuple[int, int]]:
    """Return the min and max timestamp for each hour present in `batch`, padded by `margin_ns` on both sides."""
    bounds_df = batch.groupBy(floor_div(F.col(time_col), HOUR)).agg(
        F.min(time_col), F.max(time_col)
    )
    bounds = collect_at_most(bounds_df, MAX_PARTITIONS, "hours in one batch")
    return [
        (start_ns - margin_ns, end_ns + margin_ns) for _, start_ns, end_ns in bounds
    ]


class StreamDeduplicator:
    """Deduplicates rows across micro-batches, with no time limit.

    A duplicate has the same timestamp as the original, so a batch is checked only against matching hourly partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dedup_keys: Sequence[str],
        time_col: str,
    ):
        self.table = VersionedTable(
            spark, path, schema, period=partition_by_hour(time_col)
        )
        self._identity = list(dedup_keys)
        self._time = time_col

    def near(self, batch: DataFrame, margin_ns: int = 0) -> DataFrame:
        """Read the stored rows that may be within `margin_ns` of a row in `batch`."""
        if not self.table.partitions():
            return self.table.read()
        return self.table.read(
            self.table.partitions_between(
                get_hourly_time_ranges(batch, self._time, margin_ns)
            )
        )

    def unseen(
        self,
        batch: DataFrame,
        stored: DataFrame | None = None,
        outline: DataFrame | None = None,
    ) -> DataFrame:
        """Return the new rows of `batch`, deduplicated, in partitions small enough to unpack and cache.

        Pass `stored` to reuse a result of `near`. If given, the cheaper `outline` is counted instead of `batch`.
        """
        stored = self.near(batch) if stored is None else stored
        num_partitions = estimate_num_partitions(
            batch if outline is None else outline, _UNPACKED_ROW_WEIGHT
        )
        repartitioned = batch.repartition(num_partitions, *self._identity)
        return repartitioned.dropDuplicates(self._identity).join(
            stored.select(*self._identity), self._identity, "anti"
        )

    def remember(self, df: DataFrame, batch_id: int) -> None:
        self.table.append(df.select(*self.table.columns()), batch_id)


class SeriesStateStore:
    """Stores the last row of each message series so that a stateful transform can continue across micro-batches.

    Earlier rows cannot be reprocessed, so a message first seen after its series has passed its `seq` is routed to the
    `late` table, to be counted or loaded later with its complete log.
    """

    # State rows are appended every batch; superseded rows are compacted away after this many batches.
    TIDY_AFTER = 32

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        time_col: str,
    ):
        self.table = VersionedTable(spark, f"{folder}/tails", schema)
        self.late = VersionedTable(spark, f"{folder}/late", schema)
        dedup_schema = f"log_id bigint, seq bigint, {time_col} bigint"
        self.seen = StreamDeduplicator(
            spark, f"{folder}/seen", dedup_schema, ["log_id", "seq"], time_col
        )
        self._keys = list(keys)

    def advance(
        self, batch: DataFrame, batch_id: int, transform: _Transform, emit: _Transform
    ) -> None:
        """Apply `transform` to each series' state row and the rows that follow it, which are flagged `is_new`.

        `emit` writes the new output rows and returns them in the form to be stored as state.
        """
        keys = self._keys
        with cached(self.seen.unseen(batch)) as unseen:
            state = get_latest_records(
                self.table.read().join(unseen.select(*keys).distinct(), keys, "semi"),
                keys,
                ["seq"],
            )
            with_last_seq = join_summary(
                unseen,
                state.select(*keys, F.col("seq").alias("_reached")),
                keys,
                "left",
            )
            in_order = with_last_seq.where("_reached IS NULL OR seq > _reached").drop(
                "_reached"
            )
            input_df = union_by_name(
                in_order.withColumn("is_new", F.lit(True)),
                state.withColumn("is_new", F.lit(False)),
            )
            self.late.append(
                with_last_seq.where("seq <= _reached").select(*self.late.columns()),
                batch_id,
            )
            with cached(transform(input_df).where("is_new")) as output_df:
                self._remember(emit(output_df).select(*self.table.columns()), batch_id)
            self.seen.remember(unseen, batch_id)

    def _remember(self, df: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % self.TIDY_AFTER:
            self.table.append(get_latest_records(df, self._keys, ["seq"]), batch_id)
        else:
            self.table.merge(
                df,
                lambda old, new: get_latest_records(
                    union_by_name(old, new), self._keys, ["seq"]
                ),
                batch_id,
            )
