"""Parse an Arrow batch of JSON documents by deduplicating their shapes.

Spark expressions cannot recurse or observe key order, and traversing every value of a variant is
slow. Telemetry is repetitive, though: with numbers masked, thousands of messages reduce to a few
dozen *shapes*. Each distinct shape is parsed once, and the numbers are converted in bulk.
"""

import json
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Shapes:
    """A batch of JSON documents, split into distinct shapes and numeric values."""

    documents: list[dict | None]
    """Parsed shapes, with each number replaced by its index among the document's numbers; None if invalid."""
    shape_no: np.ndarray
    """Index into `documents` for each row."""
    first_number: np.ndarray
    """Start offset into `integers` and `doubles` for each row."""
    integers: pa.Array
    doubles: pa.Array

    def __init__(self, texts: pa.Array):
        # Copy the array to reset its buffer offset, in case it is a slice of a larger batch.
        texts = pa.concat_arrays([texts])
        objects = pc.if_else(
            pc.match_substring_regex(texts, r"^\s*\{"), texts, None
        ).fill_null(b"?")
        shapes, numbers, self.first_number = _mask_numbers(
            objects.cast(pa.large_binary())
        )
        self.integers, self.doubles = _convert_numbers(numbers)

        malformed_indices = pc.indices_nonzero(
            pc.and_(self.integers.is_null(), self.doubles.is_null())
        ).to_numpy()
        has_malformed = (
            np.diff(np.searchsorted(malformed_indices, self.first_number)) > 0
        )
        encoded_shapes = shapes.dictionary_encode()
        self.documents = [*map(_parse, encoded_shapes.dictionary.to_pylist()), None]
        self.shape_no = np.where(
            has_malformed, len(self.documents) - 1, encoded_shapes.indices.to_numpy()
        )

    def number_types(self) -> pa.Array:
        """Return a type signature for each row, with one byte per number: 1 for a double, otherwise 0."""
        is_double = self.doubles.is_valid().cast(pa.uint8()).to_numpy()
        buffers = [None, pa.py_buffer(self.first_number), pa.py_buffer(is_double)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.shape_no), buffers
        ).cast(pa.binary())


def reject_constant(name: str):
    """Make Python's JSON decoder reject NaN and Infinity, which are not standard JSON."""
    raise ValueError(f"{name} is not JSON")


def _parse(shape: bytes) -> dict | None:
    def deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        """Keep the value and position of each key's last occurrence."""
        members = {}
        for key, value in pairs:
            members.pop(key, None)
            members[key] = value
        return members

    counter = count()
    hooks = {
        "object_pairs_hook": deduplicate_keys,
        "parse_int": lambda _: next(counter),
        "parse_constant": reject_constant,
    }
    try:
        return json.loads(shape.decode(), **hooks)
    except (ValueError, RecursionError):
        return None


def _mask_numbers(texts: pa.LargeBinaryArray) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the documents with numbers replaced by 0, the numeric literals, and each row's offset into the literals."""

    def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            texts.type,
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def get_data_buffer(array: pa.Array) -> np.ndarray:
        return np.frombuffer(array.buffers()[2], np.uint8, offsets[-1])

    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = get_data_buffer(texts)
    escapes_masked = (
        get_data_buffer(pc.replace_substring_regex(texts, r"\\.", "__"))
        if ord("\\") in data
        else data
    )
    in_string = np.logical_xor.accumulate(escapes_masked == ord('"'))
    # Reset the quote state at each row, so an unterminated string does not affect later rows.
    in_string ^= np.repeat(in_string[offsets[:-1]], np.diff(offsets))

    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_exponent = ((data == ord("e")) | (data == ord("E"))) & np.roll(is_digit, 1)
    in_number = (
        is_digit
        | is_exponent
        | (data == ord("-"))
        | (data == ord("+"))
        | (data == ord("."))
    ) & ~in_string
    is_number_start = in_number & ~np.roll(in_number, 1)

    literal_offsets = np.append(
        np.flatnonzero(is_number_start[in_number]), np.count_nonzero(in_number)
    )
    first_number = np.searchsorted(np.flatnonzero(is_number_start), offsets)
    masked_data = np.where(is_number_start, np.uint8(ord("0")), data)[
        is_number_start | ~in_number
    ]
    shapes = to_binary_array(
        masked_data, offsets - literal_offsets[first_number] + first_number
    )
    return (
        shapes,
        to_binary_array(data[in_number], literal_offsets).cast(pa.string()),
        first_number,
    )


def _convert_numbers(numbers: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Parse numeric literals into integer and double arrays. Invalid JSON numbers are null in both."""
    is_valid = pc.match_substring_regex(
        numbers, r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"
    )
    digits = pc.ascii_ltrim(numbers, "-")
    int64_max = str(2**63 - 1)
    fits_int64 = pc.less_equal(
        pc.ascii_lpad(digits, len(int64_max) + 1, "0"), f"0{int64_max}"
    )
    is_integer = pc.or_(
        pc.and_(pc.ascii_is_decimal(digits), fits_int64),
        pc.equal(numbers, str(-(2**63))),
    )
    integers = pc.if_else(pc.and_(is_valid, is_integer), numbers, None).cast(pa.int64())
    return integers, pc.if_else(pc.and_not(is_valid, is_integer), numbers, None).cast(
        pa.float64()
    )
