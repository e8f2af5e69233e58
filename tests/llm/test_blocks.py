"""Blocks of parity sketches: similar sets always meet, unrelated ones hardly ever do."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from aqmart.llm.parity_join import Bands, block_keys


def keys_of(bands: Bands, found: np.ndarray, larger: bool = False) -> set[int]:
    band = bands.band(len(found)) - larger
    return set(block_keys(np.sort(found), band, bands.differing(band)).tolist()) if band >= 0 else set()


def hashes(rng: np.random.Generator, n: int) -> np.ndarray:
    return rng.integers(0, 2**64, n, dtype=np.uint64)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_meet(percent):
    rng, bands = np.random.default_rng(2), Bands(percent)
    for _ in range(4000):
        n = int(rng.integers(5, 100))
        shared, union = n, n * 100 // percent  # as different as the limit allows
        mine = int(rng.integers(0, union - shared + 1))
        base, extra = hashes(rng, shared), hashes(rng, union - shared)
        a, b = np.concatenate([base, extra[:mine]]), np.concatenate([base, extra[mine:]])
        a, b = sorted((a, b), key=len)
        assert (keys_of(bands, a) & keys_of(bands, b)) | (keys_of(bands, a) & keys_of(bands, b, larger=True))


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_share_no_key(percent):
    rng, bands = np.random.default_rng(3), Bands(percent)
    for n in (12, 20, 30, 60, 100, 200):
        held = Counter(k for _ in range(3000) for k in keys_of(bands, hashes(rng, n)))
        assert max(held.values()) <= 3
