"""MinHash signatures, LSH band tuning, and pairwise comparison of a bounded block of texts within one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np

from lanecast.errors import JobError
from lanecast.llm.words import HASH_MULTIPLIER, Shingles

SIGNATURE_TYPE = np.dtype("<u2")
MAX_BANDS = 256


@dataclass(frozen=True)
class Banding:
    """LSH banding: two texts are candidates if their signatures match in all ``rows`` values of any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, miss_probability: float, max_hashes: int
    ) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that meets ``miss_probability`` at ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, MAX_BANDS) + 1):
                if cls(bands, rows).miss_probability(similarity) <= miss_probability:
                    return cls(bands, rows)
        raise JobError(
            f"{max_hashes} hashes cannot reach a miss probability of {miss_probability}"
        )

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity collide in no band."""
        return (1 - similarity**self.rows) ** self.bands

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Compute one row of 16-bit MinHash values per text. Texts without shingles get all zeros."""
        has_shingles = np.diff(shingles.bounds) > 0
        starts = shingles.bounds[:-1][has_shingles]
        hashes = (shingles.hashes >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(hashes)
        min_hashes = np.empty((self.n_hashes, len(starts)), np.uint32)
        odd_multipliers = (
            np.random.RandomState(0).randint(0, 2**32, self.n_hashes, np.uint32) | 1
        )
        for multiplier, min_hash_row in zip(odd_multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=min_hash_row
            )
        signatures = np.zeros((len(has_shingles), self.n_hashes), SIGNATURE_TYPE)
        signatures[has_shingles] = (min_hashes ^ (min_hashes >> 16)).T
        return signatures

    def collisions(
        self, signatures: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the colliding index pairs allowed by the square ``pair_mask``, and each pair's first matching band."""
        weights = np.cumprod(np.full(self.rows, HASH_MULTIPLIER))
        band_keys = (
            signatures.reshape(len(signatures), self.bands, self.rows).astype(np.uint64)
            @ weights
        )
        band_matches = band_keys[:, None] == band_keys[None, :]
        pairs = np.argwhere(band_matches.any(axis=2) & pair_mask)
        pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        return pairs, band_matches[pairs[:, 0], pairs[:, 1]].argmax(axis=1)


@dataclass(frozen=True)
class SequentialTest:
    """Compares signatures in batches, pruning a pair once it is almost certainly below the similarity threshold.

    With a uniform prior on the similarity, the posterior after m matches in n values is Beta(m + 1, n - m + 1). A pair
    is pruned when the posterior mass at or above the threshold is below the per-batch share of ``miss_probability``.
    """

    miss_probability: float = 1e-6
    batch_hashes: int = 32

    def survivors(
        self, signatures: np.ndarray, pairs: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the pairs that pass the test after every batch."""
        n_hashes = signatures.shape[1]
        starts = range(0, n_hashes, self.batch_hashes)
        n_matches = np.zeros(len(pairs), np.int64)
        for start in starts:
            batch = signatures[:, start : start + self.batch_hashes]
            n_matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            min_matches = _min_required_matches(
                start + batch.shape[1], threshold, self.miss_probability / len(starts)
            )
            pairs = pairs[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return pairs


@cache
def _min_required_matches(n_compared: int, threshold: float, tail: float) -> int:
    # P(Beta(m + 1, n - m + 1) >= t) equals P(Binomial(n + 1, t) <= m).
    n = n_compared + 1
    pmf = (
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        for m in range(n_compared)
    )
    return sum(posterior < tail for posterior in accumulate(pmf))


@dataclass(frozen=True)
class MinHashConfig:
    """The match criteria and candidate search settings for near-duplicate texts.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Two texts match if their sets of
    ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold_percent``. Texts with no words, or
    fewer than ``min_words``, never match.
    """

    shingle_words: int
    threshold_percent: int
    banding: Banding
    test: SequentialTest | None = None
    min_words: int = 1

    def promising(
        self,
        signatures: np.ndarray,
        pair_mask: np.ndarray,
        first_band: int | None = None,
    ) -> np.ndarray:
        """Return the pairs in ``pair_mask`` that collide (first in ``first_band``, if given) and pass ``test``, if set."""
        pairs, first_bands = self.banding.collisions(signatures, pair_mask)
        if first_band is not None:
            pairs = pairs[first_bands == first_band]
        return (
            self.test.survivors(signatures, pairs, self.threshold_percent / 100)
            if self.test
            else pairs
        )

    def merge(
        self, signatures: np.ndarray, texts: Sequence[bytes], labels: np.ndarray
    ) -> np.ndarray:
        """Return new labels, giving texts connected by matches or equal labels the minimum label of their component.

        Candidates are verified by exact Jaccard similarity. Pairs already in the same component are skipped.
        """
        shingle_ids: dict[tuple[bytes, ...], int] = {}

        @cache
        def build_shingle_bitset(index: int) -> tuple[int, int]:
            words = texts[index].lower().split()
            shingles = zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
            ids = [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in shingles
            ]
            bitset = int.from_bytes(
                np.packbits(np.bincount(ids) > 0, bitorder="little"), "little"
            )
            return bitset, bitset.bit_count()

        pairs = self.promising(signatures, labels[:, None] != labels[None, :])
        merged_labels = labels.tolist()
        for left, right in pairs.tolist():
            if merged_labels[left] == merged_labels[right]:
                continue
            (left_bits, left_size), (right_bits, right_size) = build_shingle_bitset(
                left
            ), build_shingle_bitset(right)
            intersection_size = (left_bits & right_bits).bit_count()
            if 100 * intersection_size >= self.threshold_percent * (
                left_size + right_size - intersection_size
            ):
                min_label, max_label = sorted(
                    (merged_labels[left], merged_labels[right])
                )
                merged_labels = [
                    min_label if label == max_label else label
                    for label in merged_labels
                ]
        return np.array(merged_labels, np.int64)
