"""Numbers in few bytes, any of which can be read without decoding the others.

Each number is cut into bytes. Level 0 holds the lowest byte of every number, level 1 the next byte of those that need
one, and so on. A bitmap for each level tells which numbers go on, and a directory of running counts for each word of
the bitmap tells where in the next level they do. Both are stored, so opening codes reads nothing but their sizes.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


class DirectCodes:
    def __init__(self, levels: list[np.ndarray], bitmaps: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """``counts`` has, for each word of a bitmap, the bits set in all words before it."""
        self.levels, self.bitmaps, self.counts = levels, bitmaps, counts

    @classmethod
    def encode(cls, numbers: np.ndarray) -> DirectCodes:
        levels, bitmaps, counts, rest = [], [], [], np.asarray(numbers, np.uint64)
        while True:
            levels.append(rest.astype(np.uint8))
            rest = rest >> np.uint64(8)
            more = rest > 0
            if not more.any():
                return cls(levels, bitmaps, counts)
            bits = np.zeros(-(-len(more) // WORD_BITS) * WORD_BITS, np.uint8)
            bits[: len(more)] = more
            bitmaps.append(np.packbits(bits, bitorder="little").view("<u8"))
            set_bits = np.bitwise_count(bitmaps[-1])
            counts.append((np.cumsum(set_bits, dtype=np.uint64) - set_bits).astype("<u8"))
            rest = rest[more]

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<u8")
        return b"".join(part.tobytes() for part in (sizes, *self.bitmaps, *self.counts, *self.levels))

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        n = int(np.frombuffer(data, "<u8", 1)[0])
        sizes = [int(x) for x in np.frombuffer(data, "<u8", n, 8)]
        at, words, levels = 8 * (n + 1), [], []
        for size in 2 * sizes[:-1]:
            words.append(np.frombuffer(data, "<u8", -(-size // WORD_BITS), at))
            at += 8 * len(words[-1])
        for size in sizes:
            levels.append(np.frombuffer(data, np.uint8, size, at))
            at += size
        return cls(levels, words[: n - 1], words[n - 1 :])

    def __len__(self) -> int:
        return len(self.levels[0])

    def __getitem__(self, i: int) -> int:
        return int(self.take(np.array([i]))[0])

    def take(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places: of each a byte from every level that it reaches, and nothing else is read."""
        if len(places) and not 0 <= places.min() <= places.max() < len(self):
            raise IndexError("no such place")
        numbers, going, at = self.levels[0][places].astype(np.uint64), np.arange(len(places)), np.asarray(places, np.int64)
        for depth, (bits, counts) in enumerate(zip(self.bitmaps, self.counts), start=1):
            word, bit = at // WORD_BITS, (at % WORD_BITS).astype(np.uint64)
            more = bits[word] >> bit & np.uint64(1) > 0
            going, word, bit = going[more], word[more], bit[more]
            before = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = (counts[word] + before).astype(np.int64)
            numbers[going] |= self.levels[depth][at].astype(np.uint64) << np.uint64(8 * depth)
        return numbers

    def decode(self) -> np.ndarray:
        """All numbers, from the last level back to the first."""
        numbers = self.levels[-1].astype(np.uint64)
        for level, bits in zip(reversed(self.levels[:-1]), reversed(self.bitmaps)):
            more = np.unpackbits(bits.view(np.uint8), count=len(level), bitorder="little").astype(bool)
            longer = level.astype(np.uint64)
            longer[more] |= numbers << np.uint64(8)
            numbers = longer
        return numbers
