"""Array operations on whole columns of texts, for use inside tasks.

Words are hashed without making a Python object for each: a text's bytes are
one polynomial whose prefix sums give the hash of any stretch, and the same is
done over word hashes for runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def chunks(texts: pa.Array, limit: int = 1_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows of a string column, a few at a time: first row, their UTF-8 bytes, and where each text starts and the last ends.

    A chunk has at most ``limit`` bytes unless one text alone is longer.  NULL is an empty text.
    """
    whole = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = whole.buffers()
    at = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(whole):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHasher:
    """64-bit hashes of stretches of an array; equal stretches have equal hashes wherever they stand."""

    def __init__(self):
        self._powers = self._inverses = np.ones(1, np.uint64)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values)
        if len(self._powers) < n:
            size = max(n, 1_000_000)
            factors = np.ones((2, size), np.uint64)
            factors[:, 1:] = np.array([[_BASE], [_INVERSE]], np.uint64)
            self._powers, self._inverses = np.cumprod(factors, axis=1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self._powers[:n], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._inverses[np.minimum(starts, max(n - 1, 0))])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words in a chunk, and the number of words before each text and in all."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    starts = ~space[1:-1] & space[:-2]
    ends = ~space[1:-1] & space[2:]
    # Texts end words even where no white space stands between them.
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] = ~space[1:-1][inner]
    ends[inner - 1] = ~space[1:-1][inner - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)
