"""A covering code for 64-bit fingerprints: the direct sum of three binary Golay codes.

The Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its
4,096 codewords. A fingerprint padded to three words thus decodes to exactly one of 2^36 *anchors*,
enough to keep the anchor buckets sparse even with tens of billions of documents.
"""

from functools import cache
from itertools import combinations

import numpy as np

from starcast.llm.arrays import enumerate_runs

# Length, check bits, covering radius and generator polynomial of the binary Golay code.
_LENGTH = 23
_CHECK_BITS = 11
_RADIUS = 3
_GENERATOR = 0b110001110101


def anchors_within(
    fingerprints: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find every anchor that a value within Hamming `distance` of a fingerprint can decode to.

    These lie within the covering radius plus `distance` in each of the three words. The words
    share the distance budget, since each differing bit belongs to only one of them. Returns
    fingerprint indices and anchors; a distance of 0 yields only each fingerprint's own anchor.
    """
    errors, excess, offsets, counts = _build_syndrome_table(distance)
    indices = np.arange(len(fingerprints))
    anchors = np.zeros(len(fingerprints), np.int64)
    budget = np.full(len(fingerprints), distance)
    for shift in range(0, 64, _LENGTH):
        words = (fingerprints.view(np.uint64) >> shift).view(np.int64) & (
            (1 << _LENGTH) - 1
        )
        syndromes = _syndromes(words)[indices]
        source_idx, position = enumerate_runs(counts[syndromes, budget])
        indices = indices[source_idx]
        pattern_idx = offsets[syndromes[source_idx]] + position
        message = (words[indices] ^ errors[pattern_idx]) >> _CHECK_BITS
        anchors = anchors[source_idx] << (_LENGTH - _CHECK_BITS) | message
        budget = budget[source_idx] - excess[pattern_idx]
    return indices, anchors


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator. Words with equal syndromes differ by a codeword."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


@cache
def _build_syndrome_table(distance: int) -> tuple[np.ndarray, ...]:
    """Return low-weight error patterns sorted by syndrome, then by `excess` weight over the radius.

    Also returns each syndrome's start offset and its cumulative pattern count per excess.
    """
    bits = [1 << bit for bit in range(_LENGTH)]
    weights = range(_RADIUS + distance + 1)
    errors = np.array(
        [sum(subset) for weight in weights for subset in combinations(bits, weight)]
    )
    excess = np.maximum(sum((errors >> bit) & 1 for bit in range(_LENGTH)) - _RADIUS, 0)
    syndromes = _syndromes(errors)
    order = np.lexsort([excess, syndromes])
    counts = np.zeros((1 << _CHECK_BITS, distance + 1), np.int64)
    np.add.at(counts, (syndromes, excess), 1)
    offsets = np.searchsorted(syndromes[order], np.arange(1 << _CHECK_BITS))
    return errors[order], excess[order], offsets, counts.cumsum(axis=1)
