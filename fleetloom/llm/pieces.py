"""Cache token ids for each distinct piece of text, for tokenizers that pre-tokenize with SPLIT_PATTERN."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, pairwise
from struct import pack

import numpy as np
import pyarrow as pa

from fleetloom.llm import arrays
from fleetloom.llm.memo import BinaryCache

# Byte-level BPE pre-tokenization: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MEMO_BYTES = 88 << 20
_PIECES_PER_TEXT = 32

# The UTF-8 encoding of each non-ASCII whitespace character, as a big-endian integer.
_WIDE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def build_safe_split_table(
    protected_strings: Iterable[bytes] = (), tokens: Iterable[bytes] | None = None
) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can be split without changing its token ids.

    The table does not apply when the first byte ends a whitespace character. A SPLIT_PATTERN match always ends where
    an ASCII alphanumeric is followed by an ASCII non-alphanumeric, and where whitespace begins. If `tokens` lists
    every token that merges can produce, a match can also be split next to a non-ASCII character, between two bytes
    that are not adjacent in any token. `protected_strings` are never split.
    """
    byte = np.arange(256)
    split_table = np.zeros((256, 256), bool)
    if tokens is not None:
        # Splitting an apostrophe from the preceding symbols could turn it into the start of a contraction.
        is_char_start = (byte >> 6 != 0b10) & (byte != ord("'"))
        split_table[np.ix_(byte >= 0x80, is_char_start)] = True
        split_table[np.ix_(byte > 0x20, byte >= 0xC0)] = True
        split_table &= ~_adjacent_byte_pairs(tokens)
    is_alphanumeric = np.array([bytes([value]).isalnum() for value in byte])
    split_table[np.ix_(is_alphanumeric, (byte < 0x80) & ~is_alphanumeric)] = True
    split_table[np.ix_(byte > 0x20, list(b" \t\n\r"))] = True
    return split_table & ~_adjacent_byte_pairs(protected_strings)


def _adjacent_byte_pairs(strings: Iterable[bytes]) -> np.ndarray:
    is_adjacent = np.zeros((256, 256), bool)
    for pair in set(chain.from_iterable(map(pairwise, strings))):
        is_adjacent[pair] = True
    return is_adjacent


def _unicode_space_ends(data: np.ndarray) -> np.ndarray:
    """Return the end offsets of non-ASCII whitespace in UTF-8 `data`. Its last byte alone also matches many letters."""
    ends = []
    for length, is_lead_byte in ((2, data == 0xC2), (3, data - 0xE1 <= 2)):
        starts = np.flatnonzero(is_lead_byte)
        packed = np.int32(0)
        for offset in range(length):
            packed = packed << 8 | data[starts + offset]
        ends.append(starts[np.isin(packed, _WIDE_SPACES)] + length)
    return np.concatenate(ends)


class PieceCache:
    """Splits texts into pieces and caches their token ids in bounded memory, calling `encode` only on cache misses.

    If `token_bytes` (the byte length of each token id) is given, uncached pieces are concatenated for encoding.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        split_table: np.ndarray,
        token_bytes: np.ndarray | None = None,
    ):
        self._encode = encode
        self._cuts = split_table.ravel()
        self._token_bytes = token_bytes
        self._known = BinaryCache(MEMO_BYTES)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and the offsets that delimit each text."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = self._may_cut(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = arrays.binary_array(data, boundaries).dictionary_encode()
        encode = (
            self._encode_singly if self._token_bytes is None else self._encode_joined
        )
        ids, piece_offsets = arrays.flatten_bytes(
            self._known.values_of(pieces.dictionary, encode).take(pieces.indices)
        )
        return ids.view("<i4"), piece_offsets[boundaries.searchsorted(offsets)] // 4

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the safe split offsets in `data`, including its start and end."""
        is_safe = np.empty(len(data) + 1, bool)
        is_safe[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_safe[_unicode_space_ends(data)] = False
        is_safe[[0, -1]] = True
        return is_safe

    def _encode_singly(self, pieces: pa.Array) -> pa.Array:
        encoded = self._encode([piece.decode() for piece in arrays.as_bytes(pieces)])
        return pa.array(
            [pack(f"<{len(ids)}i", *ids) for ids in encoded], pa.large_binary()
        )

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces joined only at safe split points, which preserves their ids, then split ids by byte length."""
        data, offsets = arrays.flatten_bytes(pieces)
        is_boundary = ~self._may_cut(data)[offsets]
        is_boundary[::_PIECES_PER_TEXT] = is_boundary[-1] = True
        texts = [
            text.decode()
            for text in arrays.as_bytes(arrays.binary_array(data, offsets[is_boundary]))
        ]
        ids = np.fromiter(chain.from_iterable(self._encode(texts)), "<i4")
        return arrays.binary_array(
            ids, arrays.bounds_of(self._token_bytes[ids]).searchsorted(offsets)
        )
