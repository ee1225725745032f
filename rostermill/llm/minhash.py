"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", VLDB 2012, using the variant that verifies the remaining pairs exactly.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import xxhash
from pyspark.sql import Column

from rostermill.llm.tasks import map_texts

# Each batch has 64 MinHash values. Four bits of each are stored, as four 64-bit planes.
BATCH_SIZE = 64
NUM_BIT_PLANES = 4

_SHINGLES_PER_BATCH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return text.lower().split()


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and similarity checks for near-duplicate detection.

    Attributes:
        shingle_words: the number of consecutive words per shingle. A text with fewer words
            forms a single shingle.
        threshold: the minimum Jaccard similarity between the shingle sets of near duplicates.
        miss_probability: an upper bound on both the probability that a pair at the threshold
            shares no band and the posterior probability that a pruned pair meets the threshold.
        batches: the signature length, in batches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    batches: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1 <= self.shingle_words
        ):
            raise ValueError(f"A parameter is out of range in {self}")

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest bands that satisfy ``miss_probability``."""
        num_hashes = self.batches * BATCH_SIZE
        for rows in range(BATCH_SIZE, 0, -1):
            bands = math.ceil(
                math.log(self.miss_probability) / math.log1p(-(self.threshold**rows))
            )
            if bands * rows <= num_hashes:
                return bands, rows
        raise ValueError(f"{self.batches} batches are too few for so low a threshold")

    def posterior(self, matches: int, compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold (uniform prior)."""
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) / 2**NUM_BIT_PLANES
        log_likelihood = matches * np.log(match_prob) + (compared - matches) * np.log1p(
            -match_prob
        )
        density = np.exp(log_likelihood - log_likelihood.max())
        return float(density[similarity >= self.threshold].sum() / density.sum())

    @cached_property
    def mismatch_limits(self) -> list[int]:
        """The maximum cumulative mismatches a pair can have after each batch and not be pruned."""

        def max_mismatches(compared: int) -> int:
            posterior = partial(self.posterior, compared=compared)
            return compared - bisect_left(
                range(compared), self.miss_probability, key=posterior
            )

        return [
            max_mismatches((batch + 1) * BATCH_SIZE) for batch in range(self.batches)
        ]

    def survivors(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs ``a[i], b[i]`` that pass the test on every signature batch.

        Once a pair is pruned, it is skipped in later batches.
        """
        batches = signatures.view(np.uint64).T.reshape(self.batches, NUM_BIT_PLANES, -1)
        mismatches = np.zeros(len(a), np.int32)
        for planes, limit in zip(batches, self.mismatch_limits):
            diff_bits = planes.take(a, axis=1) ^ planes.take(b, axis=1)
            mismatches += np.bitwise_count(np.bitwise_or.reduce(diff_bits))
            within_limit = mismatches <= limit
            a = a[within_limit]
            b = b[within_limit]
            mismatches = mismatches[within_limit]
            if not len(a):
                break
        return a, b

    def may_be_similar(self, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
        """Check whether sets of these sizes would meet the threshold if one contained the other."""
        return self._reaches(np.minimum(sizes_a, sizes_b), np.maximum(sizes_a, sizes_b))

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the text's full set of word shingles."""
        words = split_words(text)
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[i:] for i in range(width)))))

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using exact arithmetic."""
        overlap = len(left & right)
        return overlap > 0 and self._reaches(overlap, len(left) + len(right) - overlap)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, the words' ``digest``, ``bands`` and ``signature``."""
        bands, rows = self.banding()
        rng = np.random.default_rng(self.seed)
        permutations = (
            rng.integers(2**32, size=self.batches * BATCH_SIZE, dtype=np.uint32) | 1
        )
        multipliers = rng.integers(
            2**64, size=len(permutations), dtype=np.uint64
        ) | np.uint64(1)
        plane_shifts = np.arange(64 - NUM_BIT_PLANES, 64, dtype=np.uint64)[:, None]
        width = self.shingle_words
        band_bits = bands.bit_length()

        def compute_sketch(text: str) -> tuple:
            words = split_words(text.encode())
            hashes = _hash_shingles(words, width)
            rehashed = _compute_min_hashes(hashes, permutations) * multipliers
            keys = (
                rehashed[: bands * rows].reshape(bands, rows).sum(axis=1).view(np.int64)
            )
            # Store the band index in the low bits so keys from different bands cannot collide.
            keys = keys >> band_bits << band_bits | np.arange(bands)
            bits = (rehashed.reshape(-1, 1, BATCH_SIZE) >> plane_shifts).astype(
                np.uint8
            ) & 1
            signature = np.packbits(bits).view(np.int64)
            return (
                len(hashes),
                xxhash.xxh3_128_digest(b" ".join(words)),
                keys,
                signature,
            )

        schema = (
            "n_shingles long, digest binary, bands array<long>, signature array<long>"
        )
        return map_texts(text, lambda texts: map(compute_sketch, texts), schema)

    def _reaches(
        self, overlap: int | np.ndarray, union: int | np.ndarray
    ) -> bool | np.ndarray:
        return overlap * 10**6 >= union * round(self.threshold * 10**6)


def _hash_shingles(words: list[bytes], width: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = max(1, min(width, len(words)))
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        hashes = (hashes ^ word_hashes[i : i + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_min_hashes(hashes: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the minimum hash per permutation. Odd multipliers permute the odd 32-bit integers."""
    values = hashes.astype(np.uint32)[:, None] | 1
    min_hashes = np.full(len(permutations), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        permuted = values[start : start + _SHINGLES_PER_BATCH] * permutations
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return min_hashes.astype(np.uint64)
