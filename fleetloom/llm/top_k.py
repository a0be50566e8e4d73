"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

The index and the queries are both partitioned into blocks of bounded size, and each pair of blocks is one work unit,
so neither side is broadcast or collected. A work unit sums the attribute slices with bitmap arithmetic, selects the
top rows starting from the most significant slice, and emits at most k rows per query.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetloom.functions.columns import is_finite
from fleetloom.llm import arrays, bit_slices
from fleetloom.llm.frames import column, stage
from fleetloom.session import shuffle_partitions

# Number of bitmap words that a task sums per step, sized to fit in the CPU cache.
_STEP_WORDS = 1 << 19
_LARGEST_COMPONENT = 2.0**62


class _IndexBlock(NamedTuple):
    """A block of index rows sorted by id. Component d of a row is `floors[d]` plus its value in `slices`."""

    ids: np.ndarray
    floors: np.ndarray
    slices: np.ndarray


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: int = 256,
    block_rows: int = 8192,
    block_queries: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to k top-scoring `vectors` for each query, as query_id, rank (1-based), vec_id and score.

    Each component x is quantised to floor(scale * x), and the score is the integer inner product. Ties are broken by
    ascending id, and the row with the query's own id is excluded. Block sizes affect only how the work is partitioned.

    Rows are dropped if the id or vector is null, or if any component is null, non-finite or at least 2^62 in magnitude
    after scaling. A score that overflows 64 bits is ranked exactly but returned as null. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if min(k, block_rows, block_queries) < 1:
        raise ValueError("k and the block sizes must be positive.")
    vector_groups, n_blocks = _group_into_blocks(
        _quantise(vectors, scale, id_column, vector_column), block_rows
    )
    query_groups, n_batches = _group_into_blocks(
        _quantise(queries, scale, id_column, vector_column), block_queries
    )
    index = vector_groups.applyInArrow(
        _build_block, "block long, ids array<long>, floors array<long>, slices binary"
    )
    batches = query_groups.agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")
    ).withColumnRenamed("block", "batch")

    def replicate(df: DataFrame, key_column: str, n_copies: int) -> DataFrame:
        replicated = df.withColumn(
            key_column,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_copies - 1))),
        )
        # An explicit partition count stops AQE from coalescing work units that are small but expensive.
        return replicated.repartition(
            shuffle_partitions(vectors.sparkSession), "block", "batch"
        )

    work_units = replicate(index, "batch", n_batches).join(
        replicate(batches, "block", n_blocks).hint("merge"), ["block", "batch"]
    )
    candidates = work_units.mapInArrow(
        partial(_search_units, k),
        "query_id long, vec_id long, score long, order binary",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("order"), "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _quantise(
    vectors: DataFrame, scale: int, id_column: str, vector_column: str
) -> DataFrame:
    scaled = F.transform(column(vector_column), lambda x: x.cast("double") * scale)
    rows = vectors.select(
        column(id_column).cast("long").alias("id"), scaled.alias("vector")
    )
    is_valid = F.col("id").isNotNull() & F.forall(
        "vector", lambda x: is_finite(x) & (F.abs(x) < _LARGEST_COMPONENT)
    )
    quantised = F.transform("vector", lambda x: F.floor(x))
    return stage(
        rows.where(is_valid).groupBy("id").agg(F.min(quantised).alias("vector")),
        "quantised",
    )


def _group_into_blocks(rows: DataFrame, block_size: int) -> tuple[GroupedData, int]:
    n_blocks = max(1, -(-rows.count() // block_size))
    return (
        rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))).groupBy(
            "block"
        ),
        n_blocks,
    )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `width` (by default, the longest vector's length)."""
    components, bounds = arrays.flatten_lists(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(vectors), max(width or 1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix[:, :width]


def _build_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    values = _to_matrix(rows["vector"].combine_chunks())
    floors = values.min(axis=0)
    ids = rows["id"].to_numpy()
    slices = bit_slices.slice_attributes(values - floors).tobytes()
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [ids],
            "floors": [floors],
            "slices": [slices],
        }
    )


def _search_units(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, floors, slices, queries in zip(
            batch["ids"], batch["floors"], batch["slices"], batch["queries"]
        ):
            bitmap_words = np.frombuffer(slices.as_py(), "<u8").reshape(
                -1, len(floors), -(-len(ids) // 64)
            )
            block = _IndexBlock(
                ids.values.to_numpy(), floors.values.to_numpy(), bitmap_words
            )
            query_ids, vectors = queries.values.flatten()
            query_ids = query_ids.to_numpy()
            weights = _to_matrix(vectors, len(floors))
            for chunk in arrays.chunk_slices(
                np.full(len(weights), bitmap_words.size), _STEP_WORDS
            ):
                yield _search_block(block, query_ids[chunk], weights[chunk], k)


def _search_block(
    block: _IndexBlock, query_ids: np.ndarray, weights: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top k rows in one block. `order` is a sort key that keeps score order beyond 64 bits."""
    candidates = bit_slices.pack(block.ids != query_ids[:, None])
    top_bitmaps = bit_slices.select_top(
        bit_slices.weighted_sums(block.slices, weights), candidates, k
    )
    is_selected, is_tied = (
        bit_slices.unpack(bitmap, len(block.ids)) for bitmap in top_bitmaps
    )
    remaining_slots = k - is_selected.sum(axis=1, keepdims=True)
    query_indices, row_indices = np.nonzero(
        is_selected | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots)
    )
    components = bit_slices.read_rows(block.slices, row_indices) + block.floors
    scores = (components.astype(object) * weights[query_indices]).sum(axis=1).tolist()
    columns = {
        "query_id": query_ids[query_indices],
        "vec_id": block.ids[row_indices],
        "score": pa.array(
            [score if -(2**63) <= score < 2**63 else None for score in scores],
            pa.int64(),
        ),
        "order": pa.array(
            [(score + 2**159).to_bytes(20) for score in scores], pa.binary()
        ),
    }
    return pa.record_batch(columns)
