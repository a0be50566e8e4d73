"""Vectorized scanning and decoding of records in the self-describing DataFlash format.

A record consists of a two-byte sync marker, a type number and packed fields. FMT records define each type's layout.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetloom.functions.chains import follow_chain
from fleetloom.functions.json_leaves import LEAF_TYPE

# The record sync marker, the NumPy dtype for each field code, and the divisors for scaled fields.
SYNC_MARKER = b"\xa3\x95"
FIELD_TYPES = {
    "a": "(32,)<i2",
    "b": "i1",
    "B": "u1",
    "c": "<i2",
    "C": "<u2",
    "d": "<f8",
    "e": "<i4",
    "E": "<u4",
    "f": "<f4",
    "h": "<i2",
    "H": "<u2",
    "i": "<i4",
    "I": "<u4",
    "L": "<i4",
    "M": "u1",
    "n": "S4",
    "N": "S16",
    "q": "<i8",
    "Q": "<u8",
    "Z": "S64",
}
DIVISORS = {"c": 100, "C": 100, "e": 100, "E": 100, "L": 10_000_000}

HEADER_BYTES = len(SYNC_MARKER) + 1
MAX_RECORD_BYTES = 255
_ERASED_BYTE = 0xFF
FIELD_STRUCT = pa.struct([*LEAF_TYPE, ("value_list", pa.list_(pa.int16()))])


@dataclass(frozen=True)
class RecordLayout:
    """The layout that the FMT record at `offset` defines for subsequent records of type `type_no`."""

    offset: int
    type_no: int
    name: str
    codes: str
    columns: str

    @property
    def body(self) -> np.dtype:
        return np.dtype(
            [(f"f{index}", FIELD_TYPES[code]) for index, code in enumerate(self.codes)]
        )

    def is_sound(self, length: int) -> bool:
        names = self.columns.split(",")
        has_valid_type = (
            self.type_no != FMT.type_no
            and self.name
            and set(self.codes) <= FIELD_TYPES.keys()
        )
        has_valid_names = len(self.codes) == len(names) == len(set(names) - {""})
        return bool(
            has_valid_type
            and has_valid_names
            and HEADER_BYTES + self.body.itemsize == length
        )


FMT = RecordLayout(-1, 0x80, "FMT", "BBnNZ", "Type,Length,Name,Format,Columns")


class ByteBuffer:
    """Bytes read from file offset `base`, which may start mid-record and contain corrupt data."""

    def __init__(self, data: bytes, base: int):
        self.data = np.frombuffer(data, np.uint8)
        self.base = base
        self.marks = np.flatnonzero(
            (self.data[:-2] == SYNC_MARKER[0]) & (self.data[1:-1] == SYNC_MARKER[1])
        )

    def bodies(self, starts: np.ndarray, layout: RecordLayout) -> np.ndarray:
        body_dtype = layout.body
        return (
            sliding_window_view(self.data, body_dtype.itemsize)[starts + HEADER_BYTES]
            .view(body_dtype)
            .ravel()
        )

    def layouts(self) -> list[RecordLayout]:
        """Return the layouts defined by valid FMT records in the buffer.

        FMT records can be identified without context because their field sizes must match the declared length.
        """
        is_complete = self.marks + HEADER_BYTES + FMT.body.itemsize <= len(self.data)
        starts = self.marks[
            is_complete & (self.data[self.marks + len(SYNC_MARKER)] == FMT.type_no)
        ]
        fmt_records = zip(
            (self.base + starts).tolist(),
            self.bodies(starts, FMT).tolist() if len(starts) else [],
        )
        candidates = (
            (RecordLayout(offset, type_no, *map(_decode_text, text_fields)), length)
            for offset, (type_no, length, *text_fields) in fmt_records
        )
        return [layout for layout, length in candidates if layout.is_sound(length)]


class RecordScanner:
    """Identify which sync markers in a buffer start records, given the file's `layouts` in file order.

    A record is trusted if another follows it immediately. A record followed by corrupt data is accepted only if it
    directly follows an accepted record, no trusted record starts inside it (which would indicate truncation), and
    it does not end in erased flash bytes.
    """

    def __init__(self, buffer: ByteBuffer, layouts: list[RecordLayout]):
        data, markers = buffer.data, buffer.marks
        type_nos = data[markers + len(SYNC_MARKER)].astype(np.int64)
        layout_keys = np.array(
            [(layout.type_no << 48) + layout.offset + 1 for layout in layouts]
        )
        sort_order = layout_keys.argsort()
        self.layout_no = sort_order[
            layout_keys[sort_order].searchsorted(
                (type_nos << 48) + buffer.base + markers, "right"
            )
            - 1
        ]
        valid_from = layout_keys[self.layout_no] - (type_nos << 48)
        self.lengths = np.array(
            [HEADER_BYTES + layout.body.itemsize for layout in layouts]
        )[self.layout_no]
        ends = markers + self.lengths
        is_decodable = (
            (valid_from >= 0)
            & (valid_from <= buffer.base + markers)
            & (ends <= len(data))
        )
        next_marker_matches = [
            (ends + i >= len(data))
            | (data.take(ends + i, mode="clip") == SYNC_MARKER[i])
            for i in range(2)
        ]
        self._trusted = np.append(
            np.flatnonzero(
                is_decodable & next_marker_matches[0] & next_marker_matches[1]
            ),
            len(markers),
        )
        is_erased = np.all(
            [data.take(ends + i, mode="clip") == _ERASED_BYTE for i in (-1, 0, 1)],
            axis=0,
        )
        is_intact = (
            is_decodable
            & ~is_erased
            & (
                self._next_trusted(np.arange(len(markers)) + 1)
                >= markers.searchsorted(ends)
            )
        )
        self._marks = markers
        self._intact = np.append(np.where(is_intact, markers, -1), -1)
        self._successors = self._first_from(ends)

    def from_byte(self, offset: int) -> np.ndarray:
        """Return the indices of the sync markers that start records when scanning from `offset`."""
        return follow_chain(self._successors, int(self._first_from(offset)))

    def _next_trusted(self, marker_index: np.ndarray) -> np.ndarray:
        return self._trusted[self._trusted.searchsorted(marker_index)]

    def _first_from(self, offset: np.ndarray | int) -> np.ndarray:
        marker_index = self._marks.searchsorted(offset)
        return np.where(
            self._intact[marker_index] == offset,
            marker_index,
            self._next_trusted(marker_index),
        )


def decode_fields(
    bodies: np.ndarray, layout: RecordLayout
) -> dict[str, pa.StructArray]:
    """Decode record bodies that share a layout into one `FIELD_STRUCT` array per field."""
    fields = {}
    for name, code, dtype_field in zip(
        layout.columns.split(","), layout.codes, bodies.dtype.names
    ):
        values = {"path": pa.repeat(name, len(bodies))} | _values(
            code, bodies[dtype_field].copy()
        )
        columns = [
            (
                values[field.name]
                if field.name in values
                else pa.nulls(len(bodies), field.type)
            )
            for field in FIELD_STRUCT
        ]
        fields[name] = pa.StructArray.from_arrays(columns, type=FIELD_STRUCT)
    return fields


def _values(code: str, raw: np.ndarray) -> dict[str, pa.Array]:
    if code == "a":
        return {
            "value_list": pa.FixedSizeListArray.from_arrays(
                raw.ravel(), raw.shape[1]
            ).cast(pa.list_(pa.int16()))
        }
    if raw.dtype.kind == "S":
        unique_values, inverse_indices = np.unique(raw, return_inverse=True)
        return {
            "value_text": pa.array(
                list(map(_decode_text, unique_values.tolist())), pa.string()
            ).take(inverse_indices)
        }
    if code in DIVISORS or raw.dtype.kind == "f":
        with np.errstate(invalid="ignore"):
            return {
                "value_double": pa.array(raw.astype(np.float64) / DIVISORS.get(code, 1))
            }
    overflows_int64 = raw >= 2**63
    return {
        "value_int": pa.array(raw.astype(np.int64), mask=overflows_int64),
        "value_double": pa.array(raw * 1.0, mask=~overflows_int64),
    }


def _decode_text(raw: bytes) -> str:
    raw = raw.partition(b"\0")[0]
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode("latin-1")
