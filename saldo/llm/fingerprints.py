"""Document fingerprints by consistent weighted sampling.

A text's terms are its runs of five words, weighted by how often they occur.
For each of many samples, every term gets random numbers of its own (two gamma
draws and a uniform one, all derived from the term's hash), which make its
weight a waiting time; the sample is the term that comes first.  Two texts
agree on a sample with a probability that equals their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.llm.common import text_udf
from saldo.llm.texts import RunHasher, chunks, mixed, word_bounds

SAMPLES = 64
SHINGLE_WORDS = 5
_DIGITS = 4  # hex digits per sample


def _gamma_quantiles(steps: int = 1 << 16) -> np.ndarray:
    """Evenly spaced quantiles of the gamma distribution with shape 2, by inverting 1 - (1 + x) exp(-x)."""
    share = (np.arange(steps) + 0.5) / steps
    x = np.linspace(0, 30, 1 << 20)
    return np.interp(share, 1 - (1 + x) * np.exp(-x), x)


class Sampler:
    """Draws the samples of one text from its term hashes and weights."""

    def __init__(self, samples: int):
        gamma = _gamma_quantiles()
        self._rate, self._log_scale = gamma.astype(np.float32), np.log(gamma).astype(np.float32)
        seeds = mixed(np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self._seeds = (seeds & np.uint64(0xFFFFFFFF)).astype(np.uint32)[:, None], (seeds >> np.uint64(32)).astype(np.uint32)[:, None]

    def _draws(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def spread(x, seed):
            x = (x ^ seed) * np.uint32(0x85EBCA6B)
            x = (x ^ (x >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            return x ^ (x >> np.uint32(16))

        one = spread((terms & np.uint64(0xFFFFFFFF)).astype(np.uint32), self._seeds[0])
        two = spread((terms >> np.uint64(32)).astype(np.uint32), self._seeds[1])
        return self._rate[one >> np.uint32(16)], self._log_scale[one & np.uint32(0xFFFF)], two * np.float32(2.0**-32)

    def __call__(self, terms: np.ndarray, weights: np.ndarray, block: int = 8192) -> bytes:
        """The chosen terms as hex digits; terms must be distinct and in a fixed order."""
        best = np.full(len(self._seeds[0]), np.inf, np.float32)
        chosen = np.zeros(len(best), np.uint64)
        for at in range(0, len(terms), block):
            part = terms[at : at + block]
            rate, log_scale, shift = self._draws(part)
            # The weight is rounded down to a step of a grid that the draws lay over log weights.
            step = np.zeros(1, np.float32)
            if (weights[at : at + block] > 1).any():
                step = np.floor(np.log(weights[at : at + block]).astype(np.float32) / rate + shift)
            wait = log_scale - rate * (step - shift + 1)
            first = wait.argmin(axis=1)
            rows = np.arange(len(best))
            better = wait[rows, first] < best
            best = np.where(better, wait[rows, first], best)
            steps = np.broadcast_to(step, wait.shape)[rows, first].astype(np.uint64)
            chosen = np.where(better, mixed(part[first] + steps), chosen)
        return (chosen >> np.uint64(48)).astype(">u2").tobytes()


def fingerprint(text: Column, samples: int = SAMPLES, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a whole text as a string of hex digits, four per sample.

    Equal texts have equal fingerprints.  White space counts only as a
    separator.  Texts with fewer words than a shingle are one term; NULL, empty
    and wordless texts have the fingerprint of all zeros.
    """

    @text_udf("string")
    def sample(texts: pa.Array) -> pa.Array:
        draw, hasher, out = Sampler(samples), RunHasher(), []
        for _, data, offsets in chunks(texts):
            starts, ends, bounds = word_bounds(data, offsets)
            words = hasher(data, starts, ends)
            first = np.arange(len(words))
            text_end = np.repeat(bounds[1:], np.diff(bounds))
            runs = hasher(words, first, np.minimum(first + shingle_words, text_end))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if a == b:
                    out.append("0" * (samples * _DIGITS))
                    continue
                terms, counts = np.unique(runs[a : max(a + 1, b - shingle_words + 1)], return_counts=True)
                out.append(draw(terms, counts).hex())
        return pa.array(out, pa.string())

    return sample(text)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of samples on which two fingerprints agree: an estimate of their texts' similarity, 0 to 1."""
    places = F.sequence(F.lit(0), F.lit(samples - 1))
    same = F.filter(places, lambda i: F.substring(a, i * _DIGITS + 1, F.lit(_DIGITS)) == F.substring(b, i * _DIGITS + 1, F.lit(_DIGITS)))
    return F.size(same) / F.lit(samples)
