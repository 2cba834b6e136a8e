"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords, its nearest codeword. A word's nearby codewords are its own nearest codeword and those
of its one-bit neighbours, either one or six in total. Words at distance 1 therefore have each
other's nearest codeword nearby, and words at distance 2 share that of a word between them.

Each fingerprint is split into three segments. If two differ in at most four bits, then either

- one segment is identical, and at least one of the other two differs in at most two bits; or
- two segments differ in one bit each, and the third in one or two.

The first key family combines one exact segment with a nearby codeword of another. The second
combines a nearby codeword of each segment, at least one of which is the nearest. Close fingerprints
thus always share a key, while 33- to 36-bit keys keep random collisions rare among billions.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# Golay generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each segment. Segments are zero-padded to the word length.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
NEARBY = 6


def bit_masks(width: int, max_set_bits: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_set_bits` bits set."""
    bit_combinations = (
        bits
        for count in range(max_set_bits + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    remainders = words.copy()
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        remainders ^= (remainders >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return remainders


class GolayKeys:
    """Key generator using a decoding table that maps syndromes to XOR masks for nearby codewords."""

    def __init__(self) -> None:
        error_patterns = bit_masks(WORD_BITS, 3)
        corrections = error_patterns[np.argsort(compute_syndromes(error_patterns))]
        neighbour_masks = bit_masks(WORD_BITS, 1)
        nearby_masks = (
            neighbour_masks
            ^ corrections[compute_syndromes(corrections[:, None] ^ neighbour_masks)]
        )
        distinct_masks = (list(dict.fromkeys(row)) for row in nearby_masks.tolist())
        self._flips = np.array([(masks * NEARBY)[:NEARBY] for masks in distinct_masks])

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices per word, nearest first, repeated if there is only one."""
        return (words[:, None] ^ self._flips[compute_syndromes(words)]) >> CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel key and fingerprint arrays, with up to 127 distinct keys per fingerprint."""
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS
        ]
        first, second, third = codewords = [
            self.nearby(segment) for segment in segments
        ]
        exact_segment_keys = [
            prefix << 3 * INDEX_BITS
            | segments[exact_idx][:, None] << INDEX_BITS
            | codewords[fuzzy_idx]
            for prefix, (exact_idx, fuzzy_idx) in enumerate(
                permutations(range(3), 2), start=1
            )
        ]
        a, b, c = np.array(
            [indices for indices in product(range(NEARBY), repeat=3) if 0 in indices]
        ).T
        codeword_keys = (
            first[:, a] << 2 * INDEX_BITS | second[:, b] << INDEX_BITS | third[:, c]
        )
        keys = np.sort(np.hstack([*exact_segment_keys, codeword_keys]))
        is_first_occurrence = np.diff(keys, prepend=-1) != 0
        return keys[is_first_occurrence], fingerprints.repeat(
            is_first_occurrence.sum(axis=1)
        )
