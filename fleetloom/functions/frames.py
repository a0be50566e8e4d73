"""Byte-level decoding of CAN and serial frames.

A CAN frame's eight bytes are packed into one big-endian 64-bit `word`, which is much cheaper to
shuffle than an array and reduces signal extraction to a shift and a mask.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_BYTES = 8


def is_byte_list(values: Column) -> Column:
    """Check that a non-empty integer array contains only values from 0 to 255 and no nulls."""
    # array_min and array_max skip nulls, but array_contains returns null if there is a null and no match.
    return (
        (F.array_min(values) >= 0)
        & (F.array_max(values) <= 255)
        & ~F.array_contains(values, -1)
    )


def pack_word(frame_bytes: Column) -> Column:
    """Pack eight bytes into a big-endian 64-bit word."""
    shifted = (
        F.shiftleft(F.get(frame_bytes, i), 8 * (FRAME_BYTES - 1 - i))
        for i in range(FRAME_BYTES)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)


def big_endian(
    word: Column, offset: Column | int, num_bytes: Column | int = 1
) -> Column:
    """Extract an unsigned integer of `num_bytes` bytes (at most seven), starting at byte `offset` of `word`."""
    aligned = F.call_function("shiftleft", word, F.lit(8 * offset))
    return F.call_function(
        "shiftrightunsigned", aligned, F.lit(8 * (FRAME_BYTES - num_bytes))
    )


def rpm(word: Column) -> Column:
    """Decode engine speed from an engine topic frame."""
    return big_endian(word, 0, 2).cast("int")


def load_pct(word: Column) -> Column:
    """Decode engine load from an engine topic frame."""
    return big_endian(word, 2).cast("int")


def temperature(word: Column) -> Column:
    """Decode temperature from a tick topic frame."""
    return big_endian(word, 2).cast("int")


def word_hex(word: Column) -> Column:
    return F.lpad(F.hex(word), 2 * FRAME_BYTES, "0")


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp `value` to [`low`, `high`], applying the upper bound first. Null bounds are ignored."""
    return F.greatest(F.least(value, high), low)


def additive_checksum(frame_bytes: Column) -> Column:
    """Return the sum of all bytes except the last, modulo 256."""
    body = F.slice(frame_bytes, 1, F.size(frame_bytes) - 1)
    return F.aggregate(body, F.lit(0).cast("bigint"), lambda acc, x: acc + x) % 256
