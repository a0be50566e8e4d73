"""Text utilities: Spark column expressions and executor-side operations on word and character arrays."""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm import arrays
from fleetloom.llm.frames import column

WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 21
"""Target number of text bytes that a task processes at once. A longer text is not split."""


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(column_name).cast("string"), F.lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes texts sharing an id and avoids skew from duplicate texts."""
    return F.struct(
        column(id_column).alias("id"), F.xxhash64(column(text_column)).alias("text")
    )


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return arrays.chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def chunks_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    """Group each batch of (label, text) rows by label and yield (label, texts) chunks. Labels may be null."""
    for batch in batches:
        labels = batch[0].dictionary_encode(null_encoding="encode")
        for label_index, label in enumerate(labels.dictionary):
            texts = batch[1].filter(pc.equal(labels.indices, label_index))
            for chunk in text_chunk_slices(texts):
                yield label, texts[chunk]


def training_weights(texts: pa.Array) -> np.ndarray:
    """Return each text's per-word training weight, reduced above 8 KB so that no single text dominates a language.

    The weights are integers, so their sum does not depend on aggregation order.
    """
    return np.maximum(2**23 // np.maximum(pc.binary_length(texts).to_numpy(), 2**13), 1)


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value. A plain broadcast would require this package on the executors."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `kernel` to chunks of `text` in an Arrow UDF. `text` must not contain nulls.

    The kernel is broadcast, so any state it captures must be bounded in size. Workers reuse it across tasks.
    """
    broadcast_kernel = SparkSession.active().sparkContext.broadcast(
        _PickleByValue(kernel)
    )

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunk_slices(texts):
                yield broadcast_kernel.value(texts[chunk])

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for each filter on its result.
    return apply.asNondeterministic()(text)


def word_count(column_name: str) -> Column:
    """Count the matches of WORD by scanning bytes, which is many times faster than Spark's regular expressions."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, bounds = arrays.flatten_bytes(texts)
        is_space = (data == 0x20) | (data - 0x09 <= 4)
        follows_space = np.append(True, is_space)
        follows_space[bounds] = True
        return pa.array(
            np.diff(np.flatnonzero(follows_space[:-1] & ~is_space).searchsorted(bounds))
        )

    return apply_text_kernel(count_words, "long", sanitize_text(column_name))


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, dictionary-encoded as indices into a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace, which is equivalent to matching WORD."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    bounds = arrays.bounds_of(word_lists.value_lengths().fill_null(0).to_numpy())
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def window_hashes(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's `width`-word shingles, in order.

    A text with fewer than `width` words produces one shingle, or none if it has no words.
    """
    word_hashes = arrays.hash_bytes(arrays.as_bytes(words.vocabulary))[words.codes]
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], width - 1), 0)
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        windows = arrays.mix_hashes(windows + padded[offset : offset + len(windows)])
    starts = arrays.bounds_of(words.counts + width - 1)[:-1]
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [windows[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts as a flat array, along with each text's offsets into it."""
    data, _ = arrays.flatten_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, arrays.bounds_of(pc.utf8_length(texts).to_numpy())


def map_characters(points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map code points through `func`, calling it once per distinct character."""
    lookup = np.bincount(points)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [func(chr(point)) for point in distinct_points.tolist()]
    return lookup[points]
