"""Vectorized interval joins over the compact windows of a batch of texts.

Both joins yield columns matching the `REQUEST_FIELDS` schema. Each row either requests a word span
from the text `holder_id` for a candidate match, or carries a `band` whose first occurrence has yet
to be looked up.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import mix64
from starcast.llm.passages import PassageRule

REQUEST_FIELDS = (
    "doc_id bigint, text_hash bigint, first_word int, stop_word int, band bigint, "
    "candidate int, is_source boolean, holder_id bigint, holder_hash bigint"
)

_BOUND_AGGREGATORS = {
    "first": np.minimum,
    "last": np.maximum,
    "source_first": np.minimum,
    "source_last": np.maximum,
}


class Matches(NamedTuple):
    """Passage ranges (`first` to `last`), each paired with its MinHash value's first occurrence."""

    doc_id: np.ndarray
    text_hash: np.ndarray
    first: np.ndarray
    last: np.ndarray
    function: np.ndarray
    source_id: np.ndarray
    source_hash: np.ndarray
    source_first: np.ndarray
    source_last: np.ndarray

    def take(self, rows: np.ndarray) -> "Matches":
        return Matches(*(column[rows] for column in self))

    def previous(self) -> "Matches":
        return self.take(np.arange(len(self.first)) - 1)

    def in_text_of(self, other: "Matches") -> np.ndarray:
        return (self.doc_id == other.doc_id) & (self.text_hash == other.text_hash)

    def leads(self) -> np.ndarray:
        """Return whether each window is the first occurrence of its MinHash value."""
        is_same_text = (self.source_id == self.doc_id) & (
            self.source_hash == self.text_hash
        )
        return is_same_text & (self.source_first == self.first)

    def meets(self, other: "Matches", gap: int = 0) -> np.ndarray:
        """Return whether both rows have the same source, with ranges at most `gap` apart."""
        return (
            (self.source_id == other.source_id)
            & (self.source_hash == other.source_hash)
            & (self.source_first <= other.source_last + gap)
            & (other.source_first <= self.source_last + gap)
        )

    def widened(self, others: "Matches") -> "Matches":
        """Return each row with bounds that cover the corresponding column of `others`."""
        bounds = {
            name: agg.reduce(getattr(others, name))
            for name, agg in _BOUND_AGGREGATORS.items()
        }
        return self._replace(**bounds)

    def joined(self, is_continuation: np.ndarray) -> "Matches":
        """Merge each row flagged by `is_continuation` into the preceding row's interval."""
        starts = np.flatnonzero(
            ~is_continuation | (np.arange(len(is_continuation)) == 0)
        )
        bounds = {
            name: agg.reduceat(getattr(self, name), starts)
            for name, agg in _BOUND_AGGREGATORS.items()
        }
        return self.take(starts)._replace(**bounds)


def rebatch_by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[Matches]:
    """Rebatch matches so that no text is split across batches. Input must be sorted by text."""
    buffer = np.empty((len(Matches._fields), 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_text_start = np.argmax((buffer[:2] == buffer[:2, -1:]).all(axis=0))
        yield Matches(*buffer[:, :last_text_start])
        buffer = buffer[:, last_text_start:]
    yield Matches(*buffer)


def join_windows(matches: Matches, rule: PassageRule) -> Iterator[list]:
    """Yield candidates, ambiguous spans and bands from windows sorted by text and `first`.

    Each hash function has one window per position, so only its latest can overlap a new window.
    """
    row_idx = np.arange(len(matches.first))
    function_mask = matches.function == np.arange(rule.hashes)[:, None]
    latest_idx = np.maximum.accumulate(np.where(function_mask, row_idx, -1), axis=1)
    latest = matches.take(latest_idx)
    overlaps = (
        (latest_idx >= 0) & latest.in_text_of(matches) & (latest.last >= matches.first)
    )
    same_source = overlaps & latest.meets(matches)

    expanded = matches.widened(matches.take(np.where(same_source, latest_idx, row_idx)))
    yield from _merge_matches_into_candidates(
        expanded.take(same_source.sum(axis=0) >= rule.agreeing_hashes), row_idx, rule
    )

    # A passage is unambiguous only if it is the first occurrence of enough MinHash values to be
    # identified as a source, and too few of its values occur earlier to form a band.
    min_first_seen = max(rule.agreeing_hashes, rule.hashes - rule.agreeing_hashes + 1)
    repeat_ends = np.where(overlaps & ~latest.leads(), latest.last, -1)
    ambiguous_ends = np.sort(repeat_ends, axis=0)[min_first_seen - 1]
    ambiguous = matches._replace(last=ambiguous_ends).take(ambiguous_ends >= 0)
    prev = ambiguous.previous()
    ambiguous = ambiguous.joined(
        ambiguous.in_text_of(prev) & (ambiguous.first <= prev.last + 1)
    )
    yield _build_request(ambiguous, len(row_idx) + row_idx, False, rule)

    # If all of a band's windows share a source, it is the first occurrence and already a candidate.
    for hash_idx in map(list, combinations(range(rule.hashes), rule.agreeing_hashes)):
        completes_band = function_mask[hash_idx].any(axis=0) & overlaps[hash_idx].all(
            axis=0
        )
        needs_lookup = completes_band & ~same_source[hash_idx].all(axis=0)
        yield _compute_bands(matches.take(latest_idx[hash_idx][:, needs_lookup]), rule)


def join_bands(matches: Matches, rule: PassageRule) -> Iterator[list]:
    """Yield candidates that share at least one band, using negative ids to avoid collisions."""
    return _merge_matches_into_candidates(
        matches, -1 - np.arange(len(matches.first)), rule
    )


def _compute_bands(windows: Matches, rule: PassageRule) -> list:
    """Hash each column of windows into a band, identifying MinHash values by first occurrence."""
    hashes = np.zeros(windows.first.shape, np.uint64)
    for field in (
        windows.function,
        windows.source_id,
        windows.source_hash,
        windows.source_first,
    ):
        hashes = mix64(hashes + field.astype(np.uint64))
    span = windows.first.min(axis=0), windows.last.max(axis=0) + rule.words
    band = hashes.sum(axis=0).view(np.int64)
    return [
        windows.doc_id[0],
        windows.text_hash[0],
        *span,
        band,
        *[pa.nulls(len(band))] * 4,
    ]


def _merge_matches_into_candidates(
    matches: Matches, candidate_ids: np.ndarray, rule: PassageRule
) -> Iterator[list]:
    """Merge matches that are adjacent in both texts and yield span requests for both sides."""
    matches = matches.take(matches.source_id != matches.doc_id)
    matches = matches.take(
        np.lexsort([matches.source_id, matches.text_hash, matches.doc_id])
    )
    prev = matches.previous()
    is_adjacent = matches.in_text_of(prev) & (matches.first <= prev.last + rule.words)
    candidates = matches.joined(is_adjacent & matches.meets(prev, gap=rule.words))
    yield _build_request(candidates, candidate_ids, False, rule)
    yield _build_request(candidates, candidate_ids, True, rule)


def _build_request(
    spans: Matches, candidate_ids: np.ndarray, is_source: bool, rule: PassageRule
) -> list:
    doc_cols = spans.doc_id, spans.text_hash, spans.first, spans.last
    source_cols = (
        spans.source_id,
        spans.source_hash,
        spans.source_first,
        spans.source_last,
    )
    *lookup_key, first, last = source_cols if is_source else doc_cols
    candidate_cols = candidate_ids[: len(first)], np.full(len(first), is_source)
    return [
        *doc_cols[:2],
        first,
        last + rule.words,
        pa.nulls(len(first)),
        *candidate_cols,
        *lookup_key,
    ]
