"""Tests for the bounded byte-string cache."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetloom.llm import arrays
from fleetloom.llm.memo import BinaryCache


def lookup_and_get_misses(cache: BinaryCache, keys: list[bytes]) -> list[bytes]:
    """Look up `keys`, assert that each maps to `key * 2`, and return the cache misses."""
    misses = []

    def compute_values(missing_keys: pa.Array) -> pa.Array:
        misses.extend(missing_keys.to_pylist())
        return pa.array([key * 2 for key in missing_keys.to_pylist()])

    assert cache.values_of(pa.array(keys, pa.binary()), compute_values).to_pylist() == [
        key * 2 for key in keys
    ]
    return misses


def test_returns_correct_values_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        arrays, "hash_bytes", lambda keys: np.zeros(len(keys), np.uint64)
    )
    cache = BinaryCache(1000)
    keys = [b"", b"a", b"a\0", b"ab", b"b"]
    assert lookup_and_get_misses(cache, []) == []
    assert [len(lookup_and_get_misses(cache, keys)) for _ in range(6)] == [
        5,
        4,
        3,
        2,
        1,
        0,
    ]


@pytest.mark.parametrize("at_once", [7, 3000])
def test_full_cache_evicts_newest_keys_and_retains_oldest(at_once):
    cache, rng = BinaryCache(4000), random.Random(4)
    keys = [b"%d" % i for i in range(3000)]
    lookup_and_get_misses(cache, [b"first"])
    for _ in range(100):
        lookup_and_get_misses(cache, rng.sample(keys, at_once))
    assert lookup_and_get_misses(cache, [b"first"]) == []
    assert len(lookup_and_get_misses(cache, keys)) > 2850
