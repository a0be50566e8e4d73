"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Sequence
from itertools import count

import numpy as np

from fleetloom.llm import arrays

_PILOT_BATCH_SIZE = 64


class PerfectHash:
    """Maps n distinct byte strings to n slots without collisions.

    Keys are hashed into small buckets. Each bucket has a pilot, a hash seed chosen so that its keys map to free slots.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = arrays.hash_bytes(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "A perfect hash needs one or more keys, all with different hashes."
            )
        self._keys = np.array(keys, object)
        self._pilots = np.zeros(len(keys) // 2 + 1, np.uint32)
        self._key_in_slot = np.full(len(keys), -1, np.int32)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)
        members = np.split(np.argsort(buckets), np.cumsum(bucket_sizes))
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes)
        ]:
            self._pilots[bucket] = self._find_pilot(hashes[members[bucket]])
            self._key_in_slot[
                self._slots(hashes[members[bucket]], self._pilots[bucket])
            ] = members[bucket]

    def find(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's index in the original key sequence, or -1 if it is not present."""
        hashes = arrays.hash_bytes(keys)
        indices = self._key_in_slot[
            self._slots(hashes, self._pilots[self._buckets(hashes)])
        ]
        return np.where(self._keys[indices] == np.array(keys, object), indices, -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._pilots))).astype(np.int64)

    def _slots(self, hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return arrays.mix_hashes(arrays.mix_hashes(hashes + pilots)) % np.uint64(
            len(self._keys)
        )

    def _find_pilot(self, hashes: np.ndarray) -> int:
        for start in count(0, _PILOT_BATCH_SIZE):
            slots = np.sort(
                self._slots(
                    hashes,
                    np.arange(start, start + _PILOT_BATCH_SIZE, dtype=np.uint32)[
                        :, None
                    ],
                )
            )
            is_valid = (self._key_in_slot[slots] < 0).all(axis=1) & (
                slots[:, 1:] != slots[:, :-1]
            ).all(axis=1)
            if is_valid.any():
                return start + int(is_valid.argmax())
