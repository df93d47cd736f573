"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compute the min-hashes of all passages as compact windows.
2. Pair each window with the earliest window that has the same min-hash. This keeps the number of
   pairs linear rather than quadratic in the number of documents that share a passage.
3. Use an interval join to find passages for which enough hash functions agree on the source.
4. A common phrase's earliest window is in unrelated text. Where overlapping windows point to
   different sources, combine their min-hashes into a *band* and pair it with its first occurrence.
5. Fetch the words of both sides in blocks and verify the candidate passages.
6. Even a band's first occurrence may be unrelated and mask matches between later ones. Match these
   unresolved passages against each other, starting with exact fingerprints.
7. Compare the remaining near-duplicate candidates with a few texts that contain their rarest
   shingles. If none match, retry with more, and finally with all earlier texts that contain them.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starcast.llm.arrays import binary_array, enumerate_runs, counts_to_offsets
from starcast.llm.columns import let, utf8
from starcast.llm.excerpts import (
    count_shingles,
    find_shingle_sources,
    probes,
    fingerprint_remaining_passages,
)
from starcast.llm.holders import find_repeated_spans
from starcast.llm.intervals import (
    REQUEST_FIELDS,
    Matches,
    join_bands,
    join_windows,
    rebatch_by_text,
)
from starcast.llm.passages import WORD_TYPE, PassageRule, hash_words
from starcast.llm.tables import (
    TEXT_KEY,
    select_keyed_texts,
    join_on_text_key,
    working_tables,
)
from starcast.llm.tasks import map_batches, map_groups, split_batches_by_text_size
from starcast.operators.joins import lookup_join
from starcast.storage.scratch import WorkingTables

# Words are fetched in blocks of this size, so a frequently matched text is read only once.
_BLOCK_WORDS = 256

# Source texts to try per shingle in each pass. A few resolve most passages; None means no limit.
_SOURCE_LIMITS = (4, 64, None)

_KEY_FIELDS = "doc_id bigint, text_hash bigint"
_HOLDER_KEY = ["holder_id", "holder_hash"]
_SOURCE_COLUMNS = ["source_id", "source_hash", "source_first", "source_last"]
_SPAN_COLUMNS = [*TEXT_KEY, "first_word", "stop_word", "source_id"]


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages that are exact or near duplicates of one in a document with a smaller id.

    Adds `n_removed_words` and `removed`, the list of removed spans. Each span has a zero-based
    `first_word`, its length `n_words` and the `source_id` of a document that it duplicates.

    No sequence of `rule.words` words remains intact in two documents. Recall at the similarity
    threshold is the probability that enough min-hashes agree, 97% by default. Duplicates within a
    single document are kept, as are texts shorter than a passage, including null and empty ones.
    """
    texts = select_keyed_texts(documents).withColumn("text", utf8("text"))
    with working_tables(documents.sparkSession) as tables:
        results = _verify_candidates(
            _find_candidate_spans(texts, rule, tables), texts, rule, tables
        )
        verified = results.filter(col("source_id").isNotNull()).select(*_SPAN_COLUMNS)
        unresolved = results.filter(col("source_id").isNull()).drop("source_id")
        spans = _add_missed_duplicates(verified, unresolved, rule, tables)
        removed = tables.keep(tables.write(_merge_spans_by_text(spans), "removed"))
    return _cut(join_on_text_key(documents, removed, "removed"))


def _compact_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    def compute_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_text_size(batches):
            text_indices, *windows = rule.compact_windows(hash_words(batch["text"]))
            yield [*(batch[name].take(text_indices) for name in TEXT_KEY), *windows]

    schema = f"{_KEY_FIELDS}, function int, min_hash bigint, first int, last int"
    return map_batches(texts, compute_windows, schema)


def _find_candidate_spans(
    texts: DataFrame, rule: PassageRule, tables: WorkingTables
) -> DataFrame:
    """Return the word spans needed to verify each text, from both the text and its sources."""
    windows = tables.write(_compact_windows(texts, rule), "windows")
    joined = _sweep_matches(windows, partial(join_windows, rule=rule), tables)
    tables.release(windows)
    is_band = col("band").isNotNull()
    bands = joined.filter(is_band).select(
        *TEXT_KEY, lit(0), "band", "first_word", col("stop_word") - rule.words
    )
    by_band = _sweep_matches(
        bands.toDF(*windows.columns), partial(join_bands, rule=rule), tables
    )
    return joined.filter(~is_band).union(by_band).drop("band")


def _sweep_matches(
    windows: DataFrame, sweep: Callable, tables: WorkingTables
) -> DataFrame:
    """Join windows shared across documents to their first occurrence, then `sweep` each text."""
    earliest = windows.groupBy("min_hash").agg(
        F.min(struct(*TEXT_KEY, "first", "last")).alias("source"),
        F.max("doc_id").alias("last_id"),
    )
    shared = earliest.filter(col("source.doc_id") < col("last_id"))
    sources = shared.select("min_hash", "source.*").toDF("min_hash", *_SOURCE_COLUMNS)
    sources = tables.write(sources, "sources")
    requests = _sweep_texts(
        lookup_join(windows, sources, "min_hash", "inner"), sweep, tables
    )
    tables.release(sources)
    return requests


def _sweep_texts(
    window_pairs: DataFrame, sweep: Callable, tables: WorkingTables
) -> DataFrame:
    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for matches in rebatch_by_text(batches):
            yield from sweep(matches)

    by_text = window_pairs.select(*Matches._fields).repartition(*TEXT_KEY)
    by_text = by_text.sortWithinPartitions(*Matches._fields)
    return tables.write(
        map_batches(by_text, sweep_partition, REQUEST_FIELDS), "requests"
    )


def _add_missed_duplicates(
    spans: DataFrame, excerpts: DataFrame, rule: PassageRule, tables: WorkingTables
) -> DataFrame:
    """Extend the verified `spans` with duplicates found among the unresolved `excerpts`."""
    counted = count_shingles(excerpts, rule, tables)
    passages = tables.write(
        fingerprint_remaining_passages(counted, spans, rule), "passages"
    )
    spans = spans.union(
        tables.write(
            _find_exact_duplicates(passages, tables).select(*_SPAN_COLUMNS), "exact"
        )
    )
    tables.release(passages)

    unresolved = counted
    for source_limit in _SOURCE_LIMITS:
        probe_df = tables.write(probes(unresolved, spans, rule), "probes")
        if not (max_sources := probe_df.agg(F.max("holders")).first()[0]):
            break
        num_salts = (
            source_limit if source_limit and max_sources > source_limit else None
        )
        sources = find_shingle_sources(probe_df, excerpts, num_salts, rule, tables)
        spans = spans.union(find_repeated_spans(probe_df, sources, rule, tables))
        tables.release(sources)
        if not num_salts:
            break
        # Words are only ever removed, so a text with no probes cannot gain any in a later pass.
        unresolved = counted.join(
            probe_df.select(*TEXT_KEY).hint("shuffle_hash"), TEXT_KEY, "semi"
        )
    return spans


def _verify_candidates(
    requests: DataFrame, texts: DataFrame, rule: PassageRule, tables: WorkingTables
) -> DataFrame:
    """Return verified spans with a `source_id`, and unresolved ones with `words` and `stays`.

    `stays` is a mask of the words that have not been removed.
    """
    fields = (
        "first_word int, stop_word int, source_id bigint, words binary, stays binary"
    )
    with WorkingTables(texts.sparkSession) as word_tables:
        results = map_groups(
            _with_words(requests, texts, word_tables),
            TEXT_KEY,
            ["candidate", "is_source", "first_word"],
            partial(_verify_text, rule=rule),
            f"{_KEY_FIELDS}, {fields}",
        )
        return tables.write(results, "findings")


def _with_words(
    requests: DataFrame, texts: DataFrame, tables: WorkingTables
) -> DataFrame:
    """Split the requested spans at block boundaries and attach each part's hashed `words`."""

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_text_size(batches):
            words = hash_words(batch["text"])
            blocks = batch["blocks"].flatten().to_numpy()
            text_indices, _ = enumerate_runs(batch["blocks"].value_lengths().to_numpy())
            starts = words.offsets[text_indices] + blocks * _BLOCK_WORDS
            lengths = np.minimum(words.offsets[text_indices + 1] - starts, _BLOCK_WORDS)
            block_indices, positions = enumerate_runs(lengths)
            word_hashes = words.hashes[starts[block_indices] + positions]
            content = binary_array(
                word_hashes, counts_to_offsets(lengths) * WORD_TYPE.itemsize
            )
            yield [
                *(batch[name].take(text_indices) for name in TEXT_KEY),
                blocks,
                content,
            ]

    block_ids = expr(
        f"sequence(first_word div {_BLOCK_WORDS}, (stop_word - 1) div {_BLOCK_WORDS})"
    )
    parts = requests.withColumn("block", explode(block_ids))
    blocks_by_text = (
        parts.groupBy(*_HOLDER_KEY).agg(collect_set("block")).toDF(*TEXT_KEY, "blocks")
    )
    schema = "holder_id bigint, holder_hash bigint, block bigint, words binary"
    requested_texts = texts.join(blocks_by_text.hint("shuffle_hash"), TEXT_KEY)
    blocks = map_batches(requested_texts, read_blocks, schema).distinct()

    block_start = col("block") * _BLOCK_WORDS
    first_word = greatest("first_word", block_start)
    offset = first_word - block_start
    length = col("stop_word") - first_word
    words = substring(
        "words", offset * WORD_TYPE.itemsize + 1, length * WORD_TYPE.itemsize
    )
    return lookup_join(
        parts, tables.write(blocks, "words"), [*_HOLDER_KEY, "block"], "inner"
    ).select(
        *TEXT_KEY,
        "candidate",
        "is_source",
        "holder_id",
        first_word.alias("first_word"),
        words.alias("words"),
    )


class _Excerpt(NamedTuple):
    holder_id: int
    first_word: int
    words: np.ndarray


def _verify_text(key: tuple, rows: list[tuple], rule: PassageRule) -> Iterator[tuple]:
    """Yield one text's verified spans with their source ids, then its unresolved excerpts."""
    targets: dict[int, _Excerpt] = {}
    sources: dict[int, _Excerpt] = {}
    for (candidate, is_source), parts in groupby(rows, lambda row: row[:2]):
        *_, doc_ids, first_words, contents = zip(*parts)
        words = np.frombuffer(b"".join(contents), WORD_TYPE)
        (sources if is_source else targets)[candidate] = _Excerpt(
            doc_ids[0], first_words[0], words
        )

    keep_mask = np.ones(
        max(part.first_word + len(part.words) for part in targets.values()), bool
    )
    # Verify the longest candidates first, so those already fully removed can be skipped.
    for candidate in sorted(
        sources, key=lambda candidate_id: -len(targets[candidate_id].words)
    ):
        source, (_, offset, words) = sources[candidate], targets.pop(candidate)
        if not keep_mask[offset : offset + len(words)].any():
            continue
        for start, stop in rule.copied_spans(words, source.words):
            keep_mask[offset + start : offset + stop] = False
            yield *key, offset + start, offset + stop, source.holder_id, None, None

    for _, offset, words in targets.values():
        stop = offset + len(words)
        yield *key, offset, stop, None, words.tobytes(), keep_mask[
            offset:stop
        ].tobytes()


def _find_exact_duplicates(passages: DataFrame, tables: WorkingTables) -> DataFrame:
    id_ranges = passages.groupBy("fingerprint").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared = id_ranges.filter(col("source_id") < col("last_id")).drop("last_id")
    matches = lookup_join(
        passages, tables.write(shared, "shared-passages"), "fingerprint", "inner"
    )
    return matches.filter(col("source_id") < col("doc_id"))


def _merge_spans_by_text(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per text."""
    window = Window.partitionBy(*TEXT_KEY).orderBy("first_word")
    previous_max_stop = F.max("stop_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", col("first_word") > previous_max_stop)
    numbered = flagged.withColumn("span", count_if("after_gap").over(window))
    span = struct(
        F.min("first_word").alias("first_word"),
        (F.max("stop_word") - F.min("first_word")).alias("n_words"),
        F.min("source_id").alias("source_id"),
    )
    merged = numbered.groupBy(*TEXT_KEY, "span").agg(span.alias("joined"))
    return merged.groupBy(*TEXT_KEY).agg(
        sort_array(collect_list("joined")).alias("removed")
    )


def _cut(documents: DataFrame) -> DataFrame:
    """Delete the words in the `removed` spans from `text`, along with their trailing whitespace."""
    removed = col("removed")

    def remove_spans(words: Column) -> Column:
        span_ends = transform(
            removed, lambda span: span["first_word"] + span["n_words"]
        )
        segments = zip_with(
            array_prepend(span_ends, 0),
            array_append(removed["first_word"], size(words)),
            lambda start, stop: array_join(F.slice(words, start + 1, stop - start), ""),
        )
        return array_join(segments, "")

    deduplicated = let(regexp_extract_all("text", lit(r"\s*\S+\s*"), 0), remove_spans)
    spans = coalesce(removed, array())
    total = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span["n_words"]
    )
    text = when(removed.isNull(), col("text")).otherwise(deduplicated)
    return documents.withColumns(
        {"text": text, "removed": spans, "n_removed_words": total}
    )
