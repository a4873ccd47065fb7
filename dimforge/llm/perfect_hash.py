"""A minimal perfect hash table: as many slots as keys, and one probe for every look-up."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_KEYS = 4
MAX_SEED = 1 << 40
MIX = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def _slot(digest: int, seed: int, size: int) -> int:
    x = ((digest ^ (seed * MIX & MASK)) * MIX) & MASK
    return (x >> 32) % size


class PerfectHash:
    """Numbers for a fixed set of byte strings.

    Keys are dealt into small buckets by hash. From the fullest bucket on, each gets the first seed that sends its keys
    to free slots; buckets of one key name their slot directly, as a negative seed.
    """

    def __init__(self, numbers: dict[bytes, int]) -> None:
        self.size = len(numbers)
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [0] * self.size
        n_buckets = max(1, self.size // BUCKET_KEYS)
        self.seeds = [0] * n_buckets
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(n_buckets)]
        for key in numbers:
            digest = xxh3_64_intdigest(key)
            buckets[digest % n_buckets].append((digest, key))
        taken = np.zeros(self.size, bool)
        free: list[int] = []
        for b in sorted(range(n_buckets), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) > 1:
                self.seeds[b], slots = self._free_slots([d for d, _ in buckets[b]], taken)
                taken[slots] = True
            elif buckets[b]:
                free = free or np.flatnonzero(~taken).tolist()
                slots = [free.pop()]
                self.seeds[b] = -1 - slots[0]
            else:
                break
            for (_, key), slot in zip(buckets[b], slots):
                self.keys[slot], self.values[slot] = key, numbers[key]

    def _free_slots(self, digests: list[int], taken: np.ndarray) -> tuple[int, list[int]]:
        mix, column = np.uint64(MIX), np.array(digests, np.uint64)[:, None]
        first, tries = 0, 8
        while first < MAX_SEED:
            seeds = np.arange(first, first + tries, dtype=np.uint64)
            slots = (((column ^ (seeds * mix)) * mix) >> np.uint64(32)) % np.uint64(self.size)
            good = ~taken[slots].any(axis=0)
            ordered = np.sort(slots, axis=0)
            good &= (ordered[1:] != ordered[:-1]).all(axis=0)
            if good.any():
                i = int(np.argmax(good))
                return first + i, [int(s) for s in slots[:, i]]
            first, tries = first + tries, min(2 * tries, 4096)
        raise ValueError("two keys have the same hash")

    def get(self, key: bytes) -> int | None:
        digest = xxh3_64_intdigest(key)
        seed = self.seeds[digest % len(self.seeds)]
        slot = -1 - seed if seed < 0 else _slot(digest, seed, self.size)
        return self.values[slot] if self.keys[slot] == key else None
