"""Hashes of words and of runs of words or bytes, for many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_P = 0x9E3779B97F4A7C15
_INVERSE = pow(_P, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Runs:
    """Hashes of any run of ``values``, from one pass over them."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, _P, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self.sums[1:])
        self.back = np.full(n + 1, _INVERSE, np.uint64)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


class Texts:
    """Texts as one array of UTF-8 bytes; text ``i`` has the bytes from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: list[str | None]):
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.bytes = np.frombuffer(b"".join(encoded), np.uint8)
        self.bounds = np.cumsum([0] + [len(e) for e in encoded])

    def byte_runs(self) -> Runs:
        return Runs(_BYTE[self.bytes])

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of all words, which ASCII white space parts: hashes, starts and ends in bytes; and each text's first word."""
        data = self.bytes
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        inside = np.r_[False, ~_SPACE[data], False]
        cut = np.zeros(len(data) + 1, bool)
        cut[self.bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        return Runs(_BYTE[data]).hashes(starts, ends), starts, ends, np.searchsorted(starts, self.bounds)


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` items can start without leaving their text, and the text of each."""
    room = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    return np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + bounds[:-1][text], text
