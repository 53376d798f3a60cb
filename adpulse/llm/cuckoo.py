"""A cuckoo filter (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", CoNEXT 2014).

It answers whether a key may be in a set, without false negatives, and unlike a Bloom
filter it can also forget a key. Keys are 16-byte digests.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4  # fingerprints in a bucket
MOST_MOVES = 500


class CuckooFilter:
    """``table`` has a row of ``SLOTS`` 16-bit fingerprints for each bucket, 0 for a free slot.

    A fingerprint that finds no place after ``MOST_MOVES`` moves goes to ``spare``, so
    an overfull filter gets slower but never forgets.
    """

    def __init__(self, table: np.ndarray, spare: list[int] | None = None):
        self.table, self.spare = table, list(spare or ())
        self.mask = len(table) - 1

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` keys at a load of at most three quarters."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(n, 1) / (SLOTS * 0.75)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key (rows of two 64-bit halves)."""
        prints = (keys[:, 1] % np.uint64(65535)).astype(np.int64) + 1
        first = (keys[:, 0] & np.uint64(self.mask)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995)) & self.mask

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(keys)
        found = (self.table[first] == prints[:, None]).any(1) | (self.table[second] == prints[:, None]).any(1)
        if self.spare:
            found |= np.isin(np.minimum(first, second) * 65536 + prints, self.spare)
        return found

    def insert(self, keys: np.ndarray) -> None:
        for fingerprint, *buckets in zip(*(x.tolist() for x in self.places(keys)), strict=True):
            for bucket in buckets:
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = fingerprint
                    break
            else:
                self._make_room(fingerprint, buckets[0])

    def _make_room(self, fingerprint: int, bucket: int) -> None:
        for move in range(MOST_MOVES):
            slot = move % SLOTS
            fingerprint, self.table[bucket, slot] = int(self.table[bucket, slot]), fingerprint
            bucket = self._other(bucket, fingerprint)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = fingerprint
                return
        self.spare.append(min(bucket, self._other(bucket, fingerprint)) * 65536 + fingerprint)

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were inserted before."""
        for fingerprint, *buckets in zip(*(x.tolist() for x in self.places(keys)), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == fingerprint)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
            else:
                self.spare.remove(min(buckets) * 65536 + fingerprint)
