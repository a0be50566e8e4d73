"""Memoize an expensive function of byte strings without allocating a Python object per entry."""

from array import array
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetloom.llm import arrays

_EMPTY_SLOT = -1
# Per-entry overhead: the key and value offsets, plus the entry's share of the slot array.
_ENTRY_BYTES = 28
# Must be less than _ENTRY_BYTES so that a full cache still has empty slots and probing always terminates.
_BYTES_PER_SLOT = 22


class _BinaryBuffer:
    """A contiguous buffer of byte strings that supports appending and truncation."""

    def __init__(self):
        self.data = bytearray()
        self._bounds = array("q", [0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def extend(self, values: pa.Array) -> None:
        data, offsets = arrays.flatten_bytes(values)
        self._bounds.frombytes((offsets[1:] + len(self.data)).tobytes())
        self.data.extend(data)

    def keep_first(self, count: int) -> None:
        del self.data[self._bounds[count] :], self._bounds[count + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class BinaryCache:
    """A hash table with vectorized lookups, limited to roughly `max_bytes`. Keys are compared byte for byte.

    Frequent keys tend to appear early, so a full cache evicts the most recently inserted entries.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._keys = _BinaryBuffer()
        self._values = _BinaryBuffer()
        self._lasting = 0

    @cached_property
    def _slots(self) -> np.ndarray:
        """The entry index for each slot. Allocated lazily so that an empty cache is cheap to broadcast."""
        return np.full(self._max_bytes // _BYTES_PER_SLOT + 1, _EMPTY_SLOT, np.int32)

    def values_of(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each key, calling `compute` on cache misses. Keys and values must not be null."""
        self._make_room()
        slots, entries = self._find(keys.cast(pa.large_binary()))
        if len(misses := np.flatnonzero(entries == _EMPTY_SLOT)):
            new_keys = keys.take(misses)
            self._values.extend(compute(new_keys))
            # If new keys collide on a slot, only one is indexed; the others are recomputed on their next lookup.
            self._slots[slots[misses]] = entries[misses] = len(self._keys) + np.arange(
                len(new_keys)
            )
            self._keys.extend(new_keys)
        return self._values.take(entries)

    def _find(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's matching or first empty slot by linear probing, and return the slots and their entries."""
        slots = (arrays.hash_bytes(arrays.as_bytes(keys)) % len(self._slots)).astype(
            np.int64
        )
        entries = self._slots[slots]
        pending = np.flatnonzero(entries != _EMPTY_SLOT)
        while len(pending):
            is_collision = pc.not_equal(
                self._keys.take(entries[pending]), keys.take(pending)
            )
            pending = pending[is_collision.to_numpy(zero_copy_only=False)]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            entries[pending] = self._slots[slots[pending]]
            pending = pending[entries[pending] != _EMPTY_SLOT]
        return slots, entries

    def _make_room(self) -> None:
        used_bytes = (
            _ENTRY_BYTES * len(self._keys)
            + len(self._keys.data)
            + len(self._values.data)
        )
        if used_bytes <= self._max_bytes * 3 // 4:
            self._lasting = len(self._keys)
        elif used_bytes > self._max_bytes:
            self._slots[self._slots >= self._lasting] = _EMPTY_SLOT
            self._keys.keep_first(self._lasting)
            self._values.keep_first(self._lasting)
