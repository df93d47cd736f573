"""Recover sources that are missed when a MinHash value first occurs in an unrelated text.

An *excerpt* is a run of passages whose MinHash values occur in earlier text. A missed source and
its duplicate both fall within excerpts, so shingle frequencies are counted across all excerpts.
Most passages have too few shared shingles to match any other. The rest emit *probes* to look up
the texts that contain their rarest shingles.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    contains,
    count,
    expr,
    inline,
    lit,
    pmod,
    size,
    struct,
    substring,
    when,
)

from starcast.llm.arrays import (
    to_byte_buffers,
    enumerate_runs,
    counts_to_offsets,
    range_sums,
    previous_occurrence_distances,
)
from starcast.llm.passages import WORD_TYPE, PassageRule
from starcast.llm.sieve import Sieve
from starcast.llm.tables import TEXT_KEY
from starcast.llm.tasks import map_batches, iter_slices
from starcast.operators.joins import lookup_join
from starcast.storage.scratch import WorkingTables

_EXCERPT_KEY = [*TEXT_KEY, "first_word"]
_KEY_FIELDS = "doc_id bigint, text_hash bigint"
_POSITION_COLUMN_TYPES = {
    "doc_id": "bigint",
    "text_hash": "bigint",
    "first_word": "int",
    "place": "int",
    "shingle": "bigint",
    "is_open": "boolean",
    "is_repetitive": "boolean",
    "first": "int",
    "last": "int",
    "context": "bigint",
}


class _CountedExcerpt(NamedTuple):
    """An excerpt with shingle counts. `words` and `stays` are per word, other arrays per shingle."""

    first_word: int
    words: np.ndarray
    stays: np.ndarray
    holders: np.ndarray
    is_old: np.ndarray
    is_repetitive: np.ndarray


def explode_shingles(
    excerpts: DataFrame,
    rule: PassageRule,
    column_names: Sequence[str],
    prefilter: Sieve | None = None,
) -> DataFrame:
    """Return one row of `column_names` per shingle, optionally restricted by `prefilter`.

    `first` and `last` bound the surrounding passages, and `context` is their hash. `is_open` is
    true if the shingle shares a passage with a retained word. `is_repetitive` is true if a passage
    containing it may have duplicate shingles.
    """

    def hash_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = to_byte_buffers(batch["words"])
        words = np.pad(data.view(WORD_TYPE), (0, rule.shingle_words - 1))
        return rule.hash_shingles(words), byte_offsets // WORD_TYPE.itemsize

    def build_columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        shingles, offsets = hash_batch(batch)
        excerpt_idx, position = enumerate_runs(
            np.diff(offsets) - rule.shingle_words + 1
        )
        low = offsets[excerpt_idx]
        high = offsets[excerpt_idx + 1] - rule.words

        def get_passage_bounds(margin: int) -> list[np.ndarray]:
            deltas = (1 - rule.shingles - margin, margin)
            return [(low + position + delta).clip(low, high) for delta in deltas]

        first, last = get_passage_bounds(0)
        is_open = (
            range_sums(to_byte_buffers(batch["stays"])[0], first, last + rule.words) > 0
        )
        word_to_excerpt, _ = enumerate_runs(np.diff(offsets))
        is_repeat = (
            previous_occurrence_distances(
                shingles + word_to_excerpt.astype(np.uint64), rule.shingles
            )
            < rule.shingles
        )
        is_repetitive = range_sums(is_repeat, first, last + rule.shingles) > 0
        # A passage that is too short after trimming still counts if an adjacent one extends it.
        first, last = get_passage_bounds(rule.words)
        context = range_sums(shingles, first, last + rule.shingles).view(np.int64)
        key = [batch[name].to_numpy()[excerpt_idx] for name in _EXCERPT_KEY]
        context_cols = first - low + key[-1], last - low + key[-1], context
        shingle = shingles[low + position].view(np.int64)
        return dict(
            zip(
                _POSITION_COLUMN_TYPES,
                [*key, position, shingle, is_open, is_repetitive, *context_cols],
            )
        )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["words"])
        ):
            if prefilter:
                shingles, offsets = hash_batch(batch)
                match_offsets = np.searchsorted(
                    prefilter.passes(shingles.view(np.int64)), offsets
                )
                batch = batch.take(np.flatnonzero(np.diff(match_offsets)))
            if batch.num_rows:
                columns = build_columns(batch)
                selected = (
                    prefilter.passes(columns["shingle"]) if prefilter else slice(None)
                )
                yield [columns[name][selected] for name in column_names]

    schema = ", ".join(
        f"{name} {_POSITION_COLUMN_TYPES[name]}" for name in column_names
    )
    return map_batches(excerpts, explode_batches, schema)


def count_shingles(
    excerpts: DataFrame, rule: PassageRule, tables: WorkingTables
) -> DataFrame:
    """Return the excerpts that may still have words to remove, with their `shared` shingles."""
    counts = explode_shingles(
        excerpts, rule, ["shingle", "doc_id", "is_open", "is_repetitive"]
    )
    counts = counts.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("first_id"),
        F.max(when(col("is_open"), col("doc_id"))).alias("last_id"),
        F.max("is_repetitive").alias("is_repetitive"),
    )
    shared_df = tables.write(
        counts.filter("first_id < last_id").drop("last_id"), "shared-shingles"
    )
    remaining_df = excerpts.filter(contains("stays", lit(b"\x01")))
    occurrences = explode_shingles(
        remaining_df, rule, [*_EXCERPT_KEY, "place", "shingle", "is_open"]
    )
    occurrences = tables.write(
        occurrences.filter("is_open").drop("is_open"), "open-shingles"
    )
    stats = struct(
        "place", "holders", expr("first_id < doc_id AS is_old"), "is_repetitive"
    )
    by_excerpt = lookup_join(occurrences, shared_df, "shingle", "inner").groupBy(
        *_EXCERPT_KEY
    )
    by_excerpt = by_excerpt.agg(collect_list(stats).alias("shared"))
    by_excerpt = by_excerpt.filter(size("shared") >= rule.similarity * rule.shingles)
    counted_excerpts = tables.write(
        remaining_df.drop("stays").join(by_excerpt, _EXCERPT_KEY), "counted-excerpts"
    )
    tables.release(shared_df, occurrences)
    return counted_excerpts


def fingerprint_remaining_passages(
    counted_excerpts: DataFrame, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Fingerprint passages that may be exact duplicates and are not fully covered by `spans`."""

    def fingerprint_excerpt(excerpt: _CountedExcerpt) -> list[np.ndarray]:
        starts = np.arange(len(excerpt.words) - rule.words + 1)
        starts = starts[
            range_sums(excerpt.holders == 0, starts, starts + rule.shingles) == 0
        ]
        starts = starts[range_sums(excerpt.stays, starts, starts + rule.words) > 0]
        first_words = excerpt.first_word + starts
        return [
            first_words,
            first_words + rule.words,
            rule.fingerprints(excerpt.words)[starts],
        ]

    fields = "first_word int, stop_word int, fingerprint bigint"
    return _map_excerpts(counted_excerpts, spans, fingerprint_excerpt, fields)


def probes(
    counted_excerpts: DataFrame, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return probe shingles and their surrounding `words`. A source must match one to add a span.

    Repetitive sources need fewer shared shingles. Probes targeting only those are bitwise inverted.
    """

    def build_probes(excerpt: _CountedExcerpt) -> list[np.ndarray]:
        shingles = rule.hash_shingles(excerpt.words).view(np.int64)
        gaps = previous_occurrence_distances(shingles, rule.shingles)
        sizes = rule.distinct_shingles(np.arange(len(gaps)), gaps)
        repetitive_overlap = rule.similarity * sizes
        # A source with no duplicate shingles yields a larger union, so it needs a larger overlap.
        regular_overlap = (
            rule.similarity * (sizes + rule.shingles) / (1 + rule.similarity)
        )
        regular_idx = _select_probe_shingles(
            excerpt, excerpt.is_old, regular_overlap, gaps, rule
        )
        repetitive_idx = _select_probe_shingles(
            excerpt,
            excerpt.is_old & excerpt.is_repetitive,
            repetitive_overlap,
            gaps,
            rule,
        )
        keys = np.append(shingles[regular_idx], ~shingles[repetitive_idx])
        probe_bounds = {}
        for key, position in zip(
            keys.tolist(), np.append(regular_idx, repetitive_idx).tolist()
        ):
            first = max(position + 1 - rule.shingles - rule.words, 0)
            # Nearby occurrences of the same shingle, as in repetitive text, share one probe.
            probe_bounds.setdefault(
                (key, first // (2 * rule.words)), [first, position]
            )[1] = position
        rows = np.empty((len(probe_bounds), 5), object)
        for row, ((key, _), (first, position)) in zip(rows, probe_bounds.items()):
            context = slice(first, position + 2 * rule.words)
            row[:3] = key, int(excerpt.holders[position]), excerpt.first_word + first
            row[3], row[4] = (
                excerpt.words[context].tobytes(),
                excerpt.stays[context].tobytes(),
            )
        return list(rows.T)

    fields = (
        "shingle bigint, holders bigint, first_word int, words binary, stays binary"
    )
    return _map_excerpts(counted_excerpts, spans, build_probes, fields)


def find_shingle_sources(
    probes_df: DataFrame,
    excerpts: DataFrame,
    n_salts: int | None,
    rule: PassageRule,
    tables: WorkingTables,
) -> DataFrame:
    """Return the earliest occurrence of each probed shingle per context.

    If `n_salts` is set, contexts are grouped into that many buckets. Each row includes the `words`
    surrounding the shingle, starting at `first_word`.
    """
    shingles = tables.write(probes_df.select("shingle").distinct(), "probed-shingles")
    prefilter = Sieve.of(shingles.selectExpr("explode(array(shingle, ~shingle))"))
    source_cols = [*TEXT_KEY, "first", "last", "first_word"]
    occurrences = explode_shingles(
        excerpts, rule, [*source_cols, "shingle", "is_repetitive", "context"], prefilter
    )
    join_keys = expr(
        "explode(if(is_repetitive, array(shingle, ~shingle), array(shingle)))"
    )
    prefiltered_df = tables.write(
        occurrences.withColumn("shingle", join_keys), "sifted-shingles"
    )
    occurrences = lookup_join(prefiltered_df, shingles, "shingle", "left_semi")
    groups = occurrences.groupBy(
        "shingle", pmod("context", lit(n_salts)) if n_salts else "context"
    )
    earliest_df = groups.agg(F.min(struct(*source_cols)).alias("source")).select(
        "shingle", "source.*"
    )

    position_bin = expr(f"first div {2 * rule.words}")
    by_bin = earliest_df.repartition(*_EXCERPT_KEY).groupBy(
        *_EXCERPT_KEY, "shingle", position_bin
    )
    merged_spans = by_bin.agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    by_excerpt = merged_spans.groupBy(*_EXCERPT_KEY).agg(
        collect_list(struct("shingle", "first", "last")).alias("held")
    )
    matched_df = excerpts.join(by_excerpt.hint("shuffle_hash"), _EXCERPT_KEY).select(
        "*", inline("held")
    )
    offset = expr("first - first_word")
    length = expr("last - first") + rule.words
    words = substring(
        "words", offset * WORD_TYPE.itemsize + 1, length * WORD_TYPE.itemsize
    )
    sources = matched_df.withColumns({"first_word": col("first"), "words": words})
    sources = tables.write(sources.select(*_EXCERPT_KEY, "shingle", "words"), "holders")
    tables.release(shingles, prefiltered_df)
    return sources


def _select_probe_shingles(
    excerpt: _CountedExcerpt,
    is_candidate: np.ndarray,
    min_overlap: np.ndarray,
    gaps: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Greedily select rare shingles until matching all the others could remove no retained word.

    `min_overlap` is the number of distinct shingles a source must share with each passage.
    """
    starts = np.arange(len(min_overlap))
    is_remaining = is_candidate.copy()
    min_overlap = min_overlap.round(9).clip(min=1)
    while True:
        remaining = np.flatnonzero(is_remaining)
        offsets = counts_to_offsets(is_remaining)
        starts = starts[
            rule.distinct_shingles(remaining, gaps)[starts] >= min_overlap[starts]
        ]
        first = remaining[offsets[starts]]
        last = remaining[offsets[starts + rule.shingles] - 1]
        starts = starts[range_sums(excerpt.stays, first, last + rule.shingle_words) > 0]
        if not len(starts):
            return np.flatnonzero(is_candidate & ~is_remaining)
        n_ended, n_started = np.searchsorted(
            starts, [remaining - rule.shingles, remaining], "right"
        )
        eligible = remaining[n_started > n_ended]
        rare = eligible[
            excerpt.holders[eligible] <= 2 * excerpt.holders[eligible].min()
        ]
        is_remaining[rare[np.diff(rare // rule.shingles, prepend=-1) > 0]] = False


def _map_excerpts(
    counted_excerpts: DataFrame,
    spans: DataFrame,
    func: Callable[[_CountedExcerpt], list],
    fields: str,
) -> DataFrame:
    """Apply `func` to each excerpt, with the words outside `spans` marked as retained."""

    def process_rows(batch: pa.RecordBatch) -> Iterator[list]:
        rows = batch.select([*_EXCERPT_KEY, "words", "cuts"]).to_pylist()
        for row, shared in zip(rows, batch["shared"]):
            offset = row["first_word"]
            words = np.frombuffer(row["words"], WORD_TYPE)
            keep_mask = np.ones(len(words), bool)
            for start, stop in row["cuts"] or []:
                keep_mask[max(start - offset, 0) : stop - offset] = False
            positions, *stats = (np.asarray(field) for field in shared.values.flatten())
            dense_stats = np.zeros((len(stats), len(words)), np.int64)
            dense_stats[:, positions] = stats
            columns = func(
                _CountedExcerpt(
                    offset, words, keep_mask, dense_stats[0], *(dense_stats[1:] > 0)
                )
            )
            yield [
                *(np.full(len(columns[0]), row[name]) for name in TEXT_KEY),
                *columns,
            ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [np.concatenate(column) for column in zip(*process_rows(batch))]

    removed_spans = collect_set(array("first_word", "stop_word")).alias("cuts")
    joined_df = counted_excerpts.join(
        spans.groupBy(*TEXT_KEY).agg(removed_spans), TEXT_KEY, "left"
    )
    overlapping_spans = expr(
        "filter(cuts, cut -> cut[0] < stop_word AND cut[1] > first_word)"
    )
    return map_batches(
        joined_df.withColumn("cuts", overlapping_spans),
        process_batches,
        f"{_KEY_FIELDS}, {fields}",
    )
