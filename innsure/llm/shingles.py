"""Word shingles of many texts at once, as 64-bit hashes computed over whole byte arrays."""

from __future__ import annotations

import numpy as np

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
LOWER = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))
BYTE_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class ShingleHasher:
    """Hashes every run of `size` words. A text of fewer words is one shingle; one without
    words, or NULL, has none. Words are separated by ASCII white space, A-Z lower-cased."""

    def __init__(self, size: int = 5):
        self.size = size
        self.powers = self.inverse = np.empty(0, np.uint64)

    def sets(self, text: str | None) -> np.ndarray:
        """The distinct shingle hashes of a text, ascending."""
        words = (text or "").encode().translate(LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        if len(joined) >= len(self.powers):
            self.powers = _powers(BASE, 2 * len(joined))
            self.inverse = _powers(pow(BASE, -1, 2**64), 2 * len(joined))
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(BYTE_CODES[joined] * self.powers[: len(joined)], out=sums[1:])
        ends = np.flatnonzero(joined == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = ends[min(self.size, len(ends)) - 1 :]
        first = starts[: len(last)]
        hashes = np.sort(mix((sums[last] - sums[first]) * self.inverse[first]))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]
