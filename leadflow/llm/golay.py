"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of
4,096 codewords, its nearest codeword (flagged as `home`). If two words differ in `e` bits, each
word's nearest codeword is within `3 + e` bits of the other word. A word is therefore indexed under
its nearest codeword and also probes the others in that radius, at most five for a one-bit error.

Applying the pigeonhole principle twice extends this to fingerprints that differ in up to 3 bits. At
least one of the four 16-bit blocks matches exactly. The other 48 bits contain two 23-bit segments,
one of which has at most one error. Each key combines a block value with a segment's codeword index
(28 bits), and two close fingerprints are guaranteed to share one in one of the eight combinations.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from leadflow.llm.batches import expand_counts

WORD_BITS = 23
MAX_DISTANCE = 5

_CHECK_BITS = 11
_INDEX_BITS = WORD_BITS - _CHECK_BITS
_COVERING_RADIUS = 3
_MIN_BLOCKS = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


class ListDecoder:
    """Finds all codewords within `radius` bits of a word using a syndrome lookup table."""

    def __init__(self, radius: int):
        error_patterns = np.array(
            [
                sum(1 << bit for bit in bits)
                for weight in range(radius + 1)
                for bits in combinations(range(WORD_BITS), weight)
            ]
        )
        syndromes = _syndromes(error_patterns)
        self._errors = error_patterns[np.argsort(syndromes, kind="stable")]
        self._counts = np.bincount(syndromes, minlength=2**_CHECK_BITS)
        self._firsts = np.cumsum(self._counts) - self._counts

    def decode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input word index, codeword index and nearest-codeword flag for each match."""
        syndromes = _syndromes(words)
        word_indices, ranks = expand_counts(self._counts[syndromes])
        codewords = (
            words[word_indices]
            ^ self._errors[self._firsts[syndromes][word_indices] + ranks]
        )
        return word_indices, codewords >> _CHECK_BITS, ranks == 0


class FuzzyKeys:
    """Generates join keys; two fingerprints within `max_distance` each emit a `home` key of the other."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
        self._blocks = max(_MIN_BLOCKS, max_distance + 1)
        self._decoder = ListDecoder(_COVERING_RADIUS + max_distance // 2)

    def of(self, fingerprints: np.ndarray) -> dict[str, np.ndarray]:
        """Return the `key`, `fingerprint` and `home` columns, with one row per key."""
        block_bits = 64 // self._blocks
        parts = []
        for block in range(self._blocks):
            block_values = _extract_bit_field(
                fingerprints, block * block_bits, block_bits
            )
            for segment in range(2):
                start = (block + 1) * block_bits + segment * WORD_BITS
                rows, codeword_indices, is_nearest = self._decoder.decode(
                    _extract_bit_field(fingerprints, start, WORD_BITS)
                )
                prefix = (2 * block + segment) << block_bits | block_values[rows]
                parts.append(
                    (
                        prefix << _INDEX_BITS | codeword_indices,
                        fingerprints[rows],
                        is_nearest,
                    )
                )
        columns = map(np.concatenate, zip(*parts, strict=True))
        return dict(zip(("key", "fingerprint", "home"), columns, strict=True))


def _extract_bit_field(fingerprints: np.ndarray, start: int, width: int) -> np.ndarray:
    """Extract `width` bits starting at bit `start`, wrapping around from bit 63 to bit 0."""
    unsigned = fingerprints.view(np.uint64)
    rotated = unsigned >> np.uint64(start % 64) | unsigned << np.uint64(-start % 64)
    return rotated.view(np.int64) & (2**width - 1)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for codewords)."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
