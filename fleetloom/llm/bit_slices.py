"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).

A bitmap has one bit per row, packed into the 64-bit words of the last axis. A bit-sliced number is a stack of
bitmaps along the first axis, least significant first. Any axes in between are batch dimensions.
"""

import numpy as np


def pack(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into bitmaps."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def unpack(bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
    return np.unpackbits(
        bitmaps.view(np.uint8), axis=-1, count=n_rows, bitorder="little"
    ).view(bool)


def slice_attributes(values: np.ndarray) -> np.ndarray:
    """Bit-slice non-negative integers of shape (rows, attributes) into shape (slices, attributes, words)."""
    return np.stack(
        [
            pack(values.T >> bit & 1)
            for bit in range(max(1, int(values.max()).bit_length()))
        ]
    )


def read_rows(slices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Reconstruct the original values of the given rows from the output of `slice_attributes`."""
    bits = (
        slices[:, :, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
    ).astype(np.int64)
    return (bits << np.arange(len(slices))[:, None, None]).sum(axis=0).T


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers with ripple carry. The result has one more slice than the longer operand."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), left.dtype)
    carry = total[-1]
    carry[...] = 0
    for position, bits in enumerate(left):
        partial_sum = bits ^ right[position] if position < len(right) else bits
        np.bitwise_xor(partial_sum, carry, out=total[position])
        carry &= partial_sum
        if position < len(right):
            carry |= bits & right[position]
    return total


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's dot product with each weight vector, plus a per-vector constant, as (slices, vectors, words).

    A negative weight uses the attribute's complement, which is its negation plus a constant. For each weight bit,
    most significant first, the running sum is doubled and the attributes whose weight has that bit set are added.
    """
    n_attributes = slices.shape[1]
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    operand_indices = np.arange(n_attributes) + n_attributes * (weights < 0)
    zero_index = 2 * n_attributes
    zero = total = np.zeros((1, len(weights), slices.shape[2]), slices.dtype)
    for bit in reversed(range(int(np.abs(weights).max()).bit_length())):
        bit_is_set = np.abs(weights) >> bit & 1
        term_indices = np.sort(np.where(bit_is_set, operand_indices, zero_index))[
            :, : bit_is_set.sum(axis=1).max()
        ]
        total = _add_all(
            np.concatenate([zero, total]), operands.take(term_indices.T, axis=1)
        )
    return total


def _add_all(total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Add the numbers along the second axis of `terms` to `total` using pairwise summation."""
    while count := terms.shape[1]:
        if count % 2:
            total = add(total, terms[:, -1])
        terms = add(terms[:, : count // 2], terms[:, count // 2 : count // 2 * 2])
    while len(total) > 1 and not total[-1].any():
        total = total[:-1]
    return total


def select_top(
    numbers: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of the candidates guaranteed to be in the top k and of those tied for the remaining slots."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bits in numbers[::-1]:
        tentative = selected | tied & bits
        within_k = np.bitwise_count(tentative).sum(axis=-1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        tied = tied & np.where(within_k, ~bits, bits)
    return selected, tied
