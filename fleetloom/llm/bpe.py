"""Byte-level BPE encoding and decoding from a rank file, producing the same token ids as tiktoken.

Lookup has two tiers. A minimal perfect hash resolves pre-tokens that exactly match a token. The rest are
merged from single bytes, using a linked list of parts and a heap of candidate merge pairs.
"""

import base64
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom import files
from fleetloom.llm import arrays
from fleetloom.llm.frames import column, with_fields
from fleetloom.llm.perfect_hash import PerfectHash
from fleetloom.llm.pieces import SPLIT_PATTERN, PieceCache, build_safe_split_table
from fleetloom.llm.texts import apply_text_kernel, sanitize_text

_MERGED_AWAY = -1


class Vocabulary:
    """BPE vocabulary ordered by rank. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or sum(len(token) == 1 for token in tokens) < 256
        ):
            raise ValueError(
                "Ranks must count from 0 without a gap and cover every single byte."
            )
        self.tokens = pa.array(tokens, pa.large_binary())
        self._whole = PerfectHash(tokens)
        self._byte_ids = [ranks[bytes([value])] for value in range(256)]
        self._merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in files.read_text(
                spark, files.require_path(spark, path)
            ).splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each text."""
        matches = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        pre_tokens = [
            match.encode() for text_matches in matches for match in text_matches
        ]
        lookups = zip(pre_tokens, self._whole.find(pre_tokens).tolist())
        for text_matches in matches:
            ids = []
            for _, (pre_token, token_id) in zip(text_matches, lookups):
                ids += [token_id] if token_id >= 0 else self._merge(pre_token)
            yield ids

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge the lowest-rank pair, leftmost on ties, until no merges remain. Runs in O(n log n) for n bytes."""
        get_merge_rank = self._merges.get
        ids = [self._byte_ids[value] for value in pre_token]
        heap = [
            (rank, left)
            for left, rank in enumerate(map(get_merge_rank, pairwise(ids)))
            if rank is not None
        ]
        heapify(heap)
        # A sentinel node that never merges follows the last part and precedes the first.
        ids.append(_MERGED_AWAY)
        next_index = list(range(1, len(ids)))
        prev_index = list(range(-1, len(ids)))
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_merge_rank((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = rank, _MERGED_AWAY
            successor = next_index[left] = next_index[right]
            prev_index[successor] = left
            if (next_rank := get_merge_rank((rank, ids[successor]))) is not None:
                heappush(heap, (next_rank, left))
            if (next_rank := get_merge_rank((ids[prev_index[left]], rank))) is not None:
                heappush(heap, (next_rank, prev_index[left]))
        return [token_id for token_id in ids if token_id != _MERGED_AWAY]


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize `documents` into an `ids` column. With `round_trip`, also add `decoded`, the ids decoded to bytes.

    There are no special tokens. Null or empty text yields no ids, and long texts or words are never truncated.
    Every row is returned, including duplicates, and empty input produces empty output. No shuffle is required.
    """
    cached_encoder = PieceCache(vocabulary.encode, build_safe_split_table())

    def encode(texts: pa.Array) -> pa.Array:
        ids, bounds = cached_encoder(texts)
        decoded = (
            {"decoded": _decode(vocabulary.tokens, ids, bounds)} if round_trip else {}
        )
        return arrays.struct_array(ids=arrays.list_array(ids, bounds), **decoded)

    output_schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_fields(
        documents, apply_text_kernel(encode, output_schema, sanitize_text(text_column))
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, which may contain incomplete UTF-8 characters.

    A null list decodes to empty bytes and null ids are skipped. An out-of-vocabulary id fails the job.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(tokens, *arrays.flatten_lists(ids))

    return df.withColumn("decoded", decode(F.array_compact(column(ids_column))))


def _decode(tokens: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    data, token_bounds = arrays.flatten_bytes(tokens.take(ids))
    return arrays.binary_array(data, token_bounds[bounds])
