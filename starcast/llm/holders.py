"""Compare probes with the sources containing their shingles, without materializing the pairs.

Both sides carry the words surrounding the shingle and are grouped into blocks of bounded size.
Each source block is indexed once. The index identifies the sources that could remove a retained
word from a probe, and only those are verified. For each shingle, every probe block is compared
with every source block.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starcast.llm.arrays import enumerate_runs, counts_to_offsets, range_sums
from starcast.llm.passages import WORD_TYPE, PassageRule, Shingled
from starcast.llm.tables import TEXT_KEY
from starcast.llm.tasks import map_groups
from starcast.operators.joins import lookup_join
from starcast.storage.scratch import WorkingTables

BLOCK_ROWS = 1024

# Up to this many sources, direct verification costs no more than building an index.
_FEW_SOURCES_THRESHOLD = 4


def find_repeated_spans(
    probes: DataFrame, sources: DataFrame, rule: PassageRule, tables: WorkingTables
) -> DataFrame:
    """Materialize the probe spans that duplicate earlier sources with the same `shingle`.

    Both inputs have `words` starting at `first_word`. Probes also mark retained words in `stays`.
    """
    df = probes.unionByName(sources, allowMissingColumns=True)
    is_probe = col("stays").isNotNull()
    block_counts = df.groupBy("shingle").agg(
        ceil(count_if(is_probe) / BLOCK_ROWS).alias("probe_blocks"),
        ceil(count_if(~is_probe) / BLOCK_ROWS).alias("holder_blocks"),
    )
    hot_keys = tables.write(
        block_counts.filter("greatest(probe_blocks, holder_blocks) > 1"), "crowded"
    )
    df = lookup_join(df, hot_keys, "shingle")
    salt = xxhash64(*TEXT_KEY, "first_word")
    for name, is_same_side in (("probe_block", is_probe), ("holder_block", ~is_probe)):
        n_blocks = greatest(f"{name}s", lit(1))
        salted_block = array(pmod(salt, n_blocks))
        all_blocks = sequence(lit(0), n_blocks - 1)
        df = df.withColumn(
            name, explode(when(is_same_side, salted_block).otherwise(all_blocks))
        )

    block_key = ["shingle", "probe_block", "holder_block"]
    spans = map_groups(
        df.select(*block_key, *TEXT_KEY, "first_word", "words", "stays"),
        block_key,
        [*TEXT_KEY, "first_word"],
        partial(_compare_block, rule=rule),
        "doc_id bigint, text_hash bigint, first_word int, stop_word int, source_id bigint",
    )
    return tables.write(spans, "hidden-repeats")


def _compare_block(_: tuple, rows: list[tuple], rule: PassageRule) -> Iterator[tuple]:
    source_ids = [doc_id for doc_id, *_, keep_mask in rows if keep_mask is None]
    sources = [
        np.frombuffer(words, WORD_TYPE)
        for *_, words, keep_mask in rows
        if keep_mask is None
    ]
    index = (
        InvertedShingleIndex(sources, rule)
        if len(sources) > _FEW_SOURCES_THRESHOLD
        else None
    )
    unindexed_sources = [] if index else [Shingled(source, rule) for source in sources]
    for doc_id, text_hash, offset, word_bytes, keep_mask in rows:
        if keep_mask is None or not (n_earlier := bisect_left(source_ids, doc_id)):
            continue
        words = np.frombuffer(word_bytes, WORD_TYPE)
        if index:
            matches = index.copied_spans(
                words, np.frombuffer(keep_mask, bool), n_earlier
            )
        else:
            probe, candidates = Shingled(words, rule), enumerate(
                unindexed_sources[:n_earlier]
            )
            matches = (
                (*span, i)
                for i, source in candidates
                for span in rule.spans_between(probe, source)
            )
        for start, stop, source_idx in matches:
            yield doc_id, text_hash, offset + start, offset + stop, source_ids[
                source_idx
            ]


class InvertedShingleIndex:
    """Maps each shingle to the `sources` containing it and its first position in each."""

    def __init__(self, sources: Sequence[np.ndarray], rule: PassageRule):
        self._rule = rule
        self._words = np.concatenate(sources)
        self._sources = [Shingled(words, rule) for words in sources]
        lengths = np.array([len(words) for words in sources])
        shingle_counts = lengths - rule.shingle_words + 1
        source_idx, position = enumerate_runs(shingle_counts)
        position += counts_to_offsets(lengths)[source_idx]
        shingles = rule.hash_shingles(self._words)[position]
        order = np.argsort(shingles, kind="stable")
        is_first = (np.diff(shingles[order]) != 0) | (np.diff(source_idx[order]) != 0)
        first_idx = order[np.append(True, is_first)]
        self._shingles = shingles[first_idx]
        self._holder = source_idx[first_idx]
        self._place = position[first_idx]

        gaps = np.full(len(shingles), rule.shingles)
        gaps[order[1:][~is_first]] = np.minimum(
            np.diff(order)[~is_first], rule.shingles
        )
        sizes = rule.distinct_shingles(np.arange(len(gaps)), gaps)
        sizes[source_idx[: len(sizes)] != source_idx[rule.shingles - 1 :]] = (
            rule.shingles
        )
        # Per-source lower bound on the number of distinct shingles in a passage.
        self._least_sizes = np.minimum.reduceat(
            sizes, counts_to_offsets(shingle_counts)[:-1]
        )

    def copied_spans(
        self, words: np.ndarray, keep_mask: np.ndarray, n_sources: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, stop, source index) for spans duplicated from the first `n_sources`.

        Only sources that could remove a word still set in `keep_mask` are verified.
        """
        probe = Shingled(words, self._rule)
        keep_mask = keep_mask.copy()
        source_idx, first, stop = self._possible_spans(probe, n_sources)
        while (has_retained := range_sums(keep_mask, first, stop) > 0).any():
            source_idx, first, stop = (
                source_idx[has_retained],
                first[has_retained],
                stop[has_retained],
            )
            for candidate in np.unique(source_idx).tolist():
                if spans := self._rule.spans_between(probe, self._sources[candidate]):
                    break
            for span in spans:
                keep_mask[slice(*span)] = False
                yield *span, candidate
            source_idx, first, stop = (
                column[source_idx > candidate] for column in (source_idx, first, stop)
            )

    def _possible_spans(self, probe: Shingled, n_sources: int) -> list[np.ndarray]:
        """Return the source index and start and stop word offsets of each candidate span."""
        rule = self._rule
        words = probe.words
        shingles = probe.shingles
        source_idx, source_positions = self._places_of(shingles, n_sources)
        if not len(source_idx):
            return [source_idx] * 3

        position = np.arange(len(shingles), dtype=np.int32)
        passage_offset = position[:, None] - position[: len(probe.sizes)]
        is_first = (passage_offset >= 0) & (
            passage_offset < probe.gaps.astype(np.int32)[:, None]
        )
        overlap = (source_positions >= 0).astype(np.float32) @ is_first.astype(
            np.float32
        )
        union = probe.sizes + np.maximum(
            self._least_sizes[source_idx, None] - overlap, 0
        )
        row, start = np.nonzero(overlap / union >= rule.similarity)
        if not len(row):
            return [row] * 3

        hits = np.flatnonzero(source_positions >= 0)
        hit_offsets = counts_to_offsets(source_positions.ravel() >= 0)
        base = row * len(shingles)
        first = hits[hit_offsets[base + start]] - base
        stop = (
            hits[hit_offsets[base + start + rule.shingles] - 1]
            - base
            + rule.shingle_words
        )
        run_starts = np.flatnonzero(
            np.append(True, (row[1:] > row[:-1]) | (first[1:] > stop[:-1]))
        )
        run_ends = np.append(run_starts[1:], len(row)) - 1
        row, first, stop = row[run_starts], first[run_starts], stop[run_ends]
        if len(short_idx := np.flatnonzero(stop - first < rule.words)):
            bounds = np.array(
                [start[run_starts], first, stop, start[run_ends] + rule.words]
            )[:, short_idx]
            first[short_idx], stop[short_idx] = self._extended(
                words, source_positions[row[short_idx]], bounds
            )
        return [
            column[stop - first >= rule.words]
            for column in (source_idx[row], first, stop)
        ]

    def _places_of(
        self, shingles: np.ndarray, n_sources: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sources sharing enough shingles and the positions in each (-1 if absent)."""
        low, high = (
            np.searchsorted(self._shingles, shingles, side)
            for side in ("left", "right")
        )
        position, posting_idx = enumerate_runs(high - low)
        posting_idx += low[position]
        source_positions = np.full((len(self._sources), len(shingles)), -1, np.int32)
        source_positions[self._holder[posting_idx], position] = self._place[posting_idx]
        hit_counts = np.count_nonzero(source_positions[:n_sources] >= 0, axis=1)
        source_idx = np.flatnonzero(
            hit_counts >= self._rule.similarity * self._rule.shingles
        )
        return source_idx, source_positions[source_idx]

    def _extended(
        self, words: np.ndarray, source_positions: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the widest bounds of short spans when extended over matching words past an edit.

        A contiguous match in the source determines the alignment. Otherwise, the span may extend
        to the boundaries of its passages.
        """
        low, first, stop, high = bounds[:, :, None]
        position = np.arange(source_positions.shape[1])
        shift = np.take_along_axis(source_positions, first, axis=1) - first
        in_span = (position >= first) & (position <= stop - self._rule.shingle_words)
        is_misaligned = (
            in_span & (source_positions >= 0) & (source_positions != position + shift)
        ).any(axis=1)

        steps = np.arange(1, np.max([first - low, high - stop]) + 1)
        extensions = []
        for word_idx in (first - steps, stop - 1 + steps):
            probe_words = words.take(word_idx, mode="clip")
            source_words = [
                self._words.take(word_idx + shift + delta, mode="clip")
                for delta in (-1, 0, 1)
            ]
            is_equal = (
                (probe_words == source_words).any(axis=0)
                & (word_idx >= low)
                & (word_idx < high)
            )
            extensions.append((is_equal * steps).max(axis=1, initial=0))
        return np.where(
            is_misaligned,
            bounds[[0, 3]],
            [bounds[1] - extensions[0], bounds[2] + extensions[1]],
        )
