"""MinHash signatures, LSH bands and odd sketches over word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) hashes each MinHash value to a bit and flips it.
Values shared by two texts cancel when their sketches are XORed, so the remaining bits reflect only
the values that differ. This makes a small sketch accurate for highly similar pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_SHINGLES_PER_BATCH = 1 << 10
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A pair at the threshold is screened out only if underestimated by this many standard deviations.
_MARGIN_STDDEVS = 5.5


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _GOLDEN_RATIO_MULTIPLIER
    return (values ^ values >> 29) * _GOLDEN_RATIO_MULTIPLIER


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares text sketches for a given similarity threshold and sketch size.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle has
    ``shingle_words`` words; a shorter text becomes a single shingle. With the default bands, the
    probability that a pair with similarity 0.8 shares no band is 3 in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    samples_per_band: int = 6
    sketch_words: int = 16

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.bands * self.samples_per_band + 1, dtype=np.uint64)
        return (_mix_hash(seeds) >> 32).astype(np.uint32) | 1

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of word shingles in ``text``."""
        words = text.lower().split()
        shifts = range(min(self.shingle_words, len(words)))
        return set(map(b" ".join, zip(*(words[shift:] for shift in shifts))))

    def are_linked(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        numerator, denominator = self._exact_threshold
        shared = len(left & right)
        return (
            shared > 0
            and shared * denominator >= (len(left) + len(right) - shared) * numerator
        )

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = _mix_hash(hashes[:-1]) + word_hashes[shift:]
        return np.unique_counts(_mix_hash(hashes)).values

    def summarise(self, text: bytes) -> tuple[int, np.ndarray, bytes]:
        """Return the distinct shingle count, LSH band keys and odd sketch of ``text``."""
        hashes = self._shingle_hashes(text)
        if not len(hashes):
            return 0, np.empty(0, np.int64), b""
        seeds = (hashes >> 32).astype(np.uint32) | 1
        signature = np.full_like(self._multipliers, 0xFFFFFFFF)
        for start in range(0, len(seeds), _SHINGLES_PER_BATCH):
            permuted = (
                self._multipliers[:, None] * seeds[start : start + _SHINGLES_PER_BATCH]
            )
            signature = np.minimum(signature, permuted.min(axis=1))
        sample_hashes = _mix_hash(self._multipliers.astype(np.uint64) << 32 | signature)
        band_keys = sample_hashes.reshape(self.bands, -1).sum(axis=1).view(np.int64)
        num_bits = 64 * self.sketch_words
        flips = np.bincount(
            (sample_hashes >> 32).astype(np.int64) % num_bits, minlength=num_bits
        )
        return len(hashes), band_keys, np.packbits(flips & 1).tobytes()

    def estimates(self, sketches: list[bytes]) -> np.ndarray:
        """Estimate pairwise Jaccard similarities from the Hamming distances between sketches."""
        words = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
        distances = np.bitwise_count(words[:, None] ^ words).sum(axis=-1)
        num_bits = 64 * self.sketch_words
        diff_sizes = (
            -num_bits
            / 2
            * np.log(np.maximum(1 - 2 * distances / num_bits, 1 / num_bits))
        )
        return np.maximum(1 - diff_sizes / (2 * len(self._multipliers)), 0)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be worth verifying exactly."""
        num_hashes = len(self._multipliers)
        num_bits = 64 * self.sketch_words
        load = 8 * num_hashes * (1 - self.threshold) / num_bits
        sampling_variance = self.threshold * (1 - self.threshold) / num_hashes
        collision_variance = num_bits * (np.expm1(load) - load) / (4 * num_hashes) ** 2
        return (
            self.threshold
            - _MARGIN_STDDEVS * (sampling_variance + collision_variance) ** 0.5
        )
