"""Shingle sets and their bottom-k sketches, both stored as sorted arrays of 64-bit hashes."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import Words, extend_hashes, offsets, positions_within_runs

_UNLIMITED = 1 << 40


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes.

    A text with at least one word but fewer than ``shingle_size`` yields a single shingle.
    """
    words = Words.spaced(texts)
    hashes = words.hashes()
    positions = positions_within_runs(words.lengths)
    words_remaining = words.lengths[words.rows] - positions
    shingles = np.zeros(len(hashes), np.uint64)
    for shift in range(shingle_size):
        shingles = extend_hashes(
            shingles, np.roll(hashes, -shift) * (words_remaining > shift)
        )
    shingles = shingles.view(np.int64)

    sets = []
    for start, length in zip(offsets(words.lengths).tolist(), words.lengths.tolist()):
        values = np.sort(
            shingles[start : start + max(length - shingle_size + 1, min(length, 1))]
        )
        sets.append(np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]]))
    return sets


@dataclass(frozen=True)
class Resemblance:
    """A Jaccard similarity threshold test on the ``sample`` smallest values of two sets' union.

    With an unlimited sample, the similarity is exact. The k smallest values of the union are all
    contained in the two bottom-k sketches, so the sketches are sufficient for a sample size of k.

    Attributes:
        enough: Overlap count at which a pair passes even if its ratio is below the threshold.
    """

    threshold: Fraction
    sample: int = _UNLIMITED
    enough: int = _UNLIMITED

    @classmethod
    def estimated(
        cls, threshold: Fraction, k: int, false_negative_rate: float
    ) -> "Resemblance":
        """Build a sketch-based test with at most ``false_negative_rate`` for pairs at the threshold.

        The binomial bound is conservative, as sampling without replacement has thinner tails.
        """
        p = float(threshold)
        cdf = accumulate(math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        sufficient_overlap = sum(
            probability <= false_negative_rate for probability in cdf
        )
        if not sufficient_overlap:
            raise ValueError(
                f"Sketches of {k} values are too small for a threshold of {p}"
            )
        return cls(threshold, k, sufficient_overlap)

    def needed(self, union_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required to pass, which is non-decreasing in ``union_size``."""
        sample_size = np.minimum(union_size, self.sample)
        min_overlap = -(
            -sample_size * self.threshold.numerator // self.threshold.denominator
        )
        return np.minimum(min_overlap, self.enough)

    def holds(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidates similar to ``query``. All arrays must be non-empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        starts = offsets(sizes)[:-1]
        candidate_values = np.concatenate(candidates)
        query_ranks = np.searchsorted(query, candidate_values)
        is_shared = query[np.minimum(query_ranks, len(query) - 1)] == candidate_values
        shared_before = np.cumsum(is_shared) - is_shared
        shared_before -= np.repeat(shared_before[starts], sizes)
        is_sampled = (
            query_ranks + positions_within_runs(sizes) - shared_before < self.sample
        )
        union_sizes = (
            len(query) + sizes - np.add.reduceat(is_shared, starts, dtype=np.int64)
        )
        overlaps = np.add.reduceat(is_shared & is_sampled, starts, dtype=np.int64)
        return overlaps >= self.needed(union_sizes)
