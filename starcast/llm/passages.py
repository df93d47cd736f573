"""Compact MinHash windows and Jaccard similarity for near-duplicate passage detection.

A *passage* is a fixed-length window of words, identified by its start position.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    WHITE_SPACE,
    Tokens,
    enumerate_runs,
    mix64,
    counts_to_offsets,
    previous_occurrence_distances,
)

# Words are compared by a hash of this type.
WORD_TYPE = np.dtype("<u4")

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE))

# Invertible hash of 32-bit positions: the multiplier is odd, so it has a modular inverse.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def hash_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace and hash each word without normalizing it."""
    tokens = Tokens.of(texts, _IS_WORD_BYTE)
    return Tokens(tokens.hashes.astype(WORD_TYPE), tokens.offsets)


@dataclass(frozen=True)
class PassageRule:
    """Matches passages of `words` words whose shingle sets reach a Jaccard `similarity` threshold.

    Passages are candidates when at least `agreeing_hashes` of their `hashes` MinHashes are equal.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    agreeing_hashes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.words
            and 1 <= self.agreeing_hashes <= self.hashes
        ):
            raise ValueError(
                "a passage needs a shingle, and no more hashes can agree than exist"
            )

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1

    def compact_windows(self, words: Tokens) -> list[np.ndarray]:
        """Return all passage MinHashes as columns: text, hash function, MinHash, first and last.

        All passages starting between `first` and `last` in that text share that MinHash. These
        passages contain a node of the Cartesian tree of the hashed shingles and lie within its
        subtree (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language
        Model Memorization Evaluation", 2023). Each hash function yields about two windows per
        passage length of text.
        """
        shingles = self.hash_shingles(np.pad(words.hashes, (0, self.shingle_words)))
        _, positions = enumerate_runs(np.append(np.diff(words.offsets), 1))
        # Break ties by hashed position so that repetitive text does not produce deep trees.
        tie_breaks = (
            positions.astype(np.uint64) * _HASH_MULTIPLIER
        ) & _LOW_32_BITS_MASK
        windows = []
        for hash_id, seed in enumerate(
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        ):
            hashes = mix64(shingles ^ seed)
            text, centre, first, last = self._wide_nodes(
                hashes << 32 | tie_breaks, words.offsets
            )
            hash_ids = np.full(len(text), hash_id)
            windows.append([text, hash_ids, hashes[centre].view(np.int64), first, last])
        columns = [np.concatenate(column) for column in zip(*windows)]
        sort_order = np.argsort(columns[3], kind="stable")
        text, hash_ids, hashes, first, last = (column[sort_order] for column in columns)
        return [
            text,
            hash_ids,
            hashes,
            first - words.offsets[text],
            last - words.offsets[text],
        ]

    def _wide_nodes(self, ranks: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Build all Cartesian trees breadth-first, pruning subtrees shorter than a passage."""
        text_index = np.arange(len(offsets) - 1)
        low = offsets[:-1]
        high = offsets[1:] - (self.shingle_words - 1)
        nodes = [[text_index[:0]] * 4]
        while (fits_passage := high - low >= self.shingles).any():
            text_index = text_index[fits_passage]
            low = low[fits_passage]
            high = high[fits_passage]
            min_rank = np.minimum.reduceat(
                ranks[: high[-1] + 1], _interleave(low, high)
            )[::2]
            centre = offsets[text_index] + (
                (min_rank * _HASH_MULTIPLIER_INVERSE) & _LOW_32_BITS_MASK
            ).view(np.int64)
            first = np.maximum(low, centre - self.shingles + 1)
            nodes.append(
                [text_index, centre, first, np.minimum(centre, high - self.shingles)]
            )
            text_index = np.repeat(text_index, 2)
            low = _interleave(low, centre + 1)
            high = _interleave(centre, high)
        return [np.concatenate(column) for column in zip(*nodes)]

    def fingerprints(self, words: np.ndarray) -> np.ndarray:
        """Return an order-independent hash of each passage's shingles."""
        return self.passage_sums(self.hash_shingles(words)).view(np.int64)

    def copied_spans(
        self, words: np.ndarray, source: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the spans of `words` covered by near-duplicates of passages in `source`.

        Each span starts and ends with shingles found in the source and is at least a passage long.
        Shorter spans are first extended to include matching words past an edit at their boundary.
        """
        return self.spans_between(Shingled(words, self), Shingled(source, self))

    def spans_between(
        self, query: "Shingled", source: "Shingled"
    ) -> list[tuple[int, int]]:
        """Compute `copied_spans` for two `Shingled` texts, which can be reused across calls."""
        words, source_words = query.words, source.words
        if np.array_equal(words, source_words):
            return [(0, len(words))]
        source_pos, is_shared = source.find(query.shingles)
        shared = is_shared.nonzero()[0]
        prefix_counts = counts_to_offsets(is_shared)
        first = prefix_counts[: -self.shingles]
        stop = prefix_counts[self.shingles :]
        is_candidate = stop - first >= self.similarity * self.shingles
        if is_candidate.any() and query.has_repeats:
            intersection = self.distinct_shingles(shared, query.gaps)
            union = query.sizes + np.maximum(source.sizes.min() - intersection, 0)
            is_candidate &= intersection / union >= self.similarity
        if not is_candidate.any():
            return []

        source_sums = np.sort(source.sums)
        is_match = (
            source_sums.take(source_sums.searchsorted(query.sums), mode="clip")
            == query.sums
        )
        unverified = (is_candidate & ~is_match).nonzero()[0]
        if len(unverified):
            anchor = shared[first[unverified]]
            source_starts = source_pos[anchor] - (anchor - unverified)
            source_starts = np.minimum(
                np.maximum(source_starts, 0), len(source_words) - self.words
            )
            similarities = self._similarities(query, unverified, source, source_starts)
            is_match[unverified] = similarities >= self.similarity
        if not is_match.any():
            return []

        starts, stops = (
            shared[first[is_match]],
            shared[stop[is_match] - 1] + self.shingle_words,
        )
        is_gap = starts[1:] > stops[:-1]
        starts = np.append(starts[:1], starts[1:][is_gap])
        stops = np.append(stops[:-1][is_gap], stops[-1:])
        matches = np.flatnonzero(is_match)
        for span in np.flatnonzero(stops - starts < self.words):
            start, stop = starts[span], stops[span]
            passages = matches[counts_to_offsets(is_gap) == span]
            before = words[passages[0] : start]
            after = words[stop : passages[-1] + self.words]
            source_stop = source_pos[stop - self.shingle_words] + self.shingle_words
            starts[span] -= _skip_leading_edit(
                before[::-1], source_words[: source_pos[start]][::-1]
            )
            stops[span] += _skip_leading_edit(after, source_words[source_stop:])
        return [
            (a, b)
            for a, b in zip(starts.tolist(), stops.tolist())
            if b - a >= self.words
        ]

    def _similarities(
        self,
        left: "Shingled",
        left_starts: np.ndarray,
        right: "Shingled",
        right_starts: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of passages."""
        union = _count_distinct_per_row(
            np.hstack([left.rows(left_starts), right.rows(right_starts)])
        )
        return (left.sizes[left_starts] + right.sizes[right_starts] - union) / union

    def distinct_shingles(self, positions: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Count, per passage, the distinct shingles that first occur in it at `positions`."""
        starts = np.maximum(positions + 1 - gaps[positions], 0)
        stops = positions + 1
        size = len(gaps) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            stops, minlength=size
        )
        return deltas.cumsum()[: size - self.shingles]

    def hash_shingles(self, words: np.ndarray) -> np.ndarray:
        count = len(words) - self.shingle_words + 1
        combined = np.zeros(count, np.uint64)
        for offset in range(self.shingle_words):
            combined += words[offset : offset + count]
            combined *= GOLDEN_GAMMA
        return mix64(combined)

    def passage_sums(self, shingles: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
        shingles.cumsum(out=prefix_sums[1:])
        return prefix_sums[self.shingles :] - prefix_sums[: -self.shingles]


class Shingled:
    """A text's word hashes, with lazily computed and cached shingle data for comparisons."""

    def __init__(self, words: np.ndarray, rule: PassageRule):
        self.words, self._rule = words, rule

    @cached_property
    def shingles(self) -> np.ndarray:
        return self._rule.hash_shingles(self.words)

    @cached_property
    def sums(self) -> np.ndarray:
        return self._rule.passage_sums(self.shingles)

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        order = self.shingles.argsort(kind="stable")
        return order, self.shingles[order]

    @cached_property
    def has_repeats(self) -> bool:
        _, sorted_shingles = self._sorted
        return (sorted_shingles[1:] == sorted_shingles[:-1]).any()

    @cached_property
    def gaps(self) -> np.ndarray:
        return previous_occurrence_distances(self.shingles, self._rule.shingles)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each passage."""
        if not self.has_repeats:
            return np.full(len(self.words) - self._rule.words + 1, self._rule.shingles)
        return self._rule.distinct_shingles(np.arange(len(self.gaps)), self.gaps)

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's first position in this text and a mask of those found."""
        order, sorted_shingles = self._sorted
        positions = order.take(sorted_shingles.searchsorted(shingles), mode="clip")
        return positions, self.shingles[positions] == shingles

    def rows(self, starts: np.ndarray) -> np.ndarray:
        """Return one row of shingles for each passage start position."""
        shape = len(self.words) - self._rule.words + 1, self._rule.shingles
        return np.ndarray(shape, np.uint64, self.shingles, strides=(8, 8))[starts]


def _skip_leading_edit(query: np.ndarray, source: np.ndarray) -> int:
    """Count the `query` words in a leading edit plus the matching run after it (0 if no match).

    The edit substitutes words and may insert or delete one. Single words often match by chance, so
    an edit that shifts the alignment must be no longer than the matching run.
    """
    max_length = 0
    for skip in range(len(query)):
        for source_skip in range(max(skip - 1, 0), skip + 2):
            is_equal = [a == b for a, b in zip(query[skip:], source[source_skip:])]
            run_length = [*is_equal, False].index(False)
            if run_length >= (1 if skip == source_skip else max(skip, source_skip)):
                max_length = max(max_length, skip + run_length)
    return max_length


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)
