import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starcast.llm.intervals import Matches, rebatch_by_text
from starcast.llm.passages import PassageRule, hash_words
from starcast.llm.queries import deduplicated_passages
from starcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_rows,
    create_documents_df,
    generate_text,
    read_sample_texts,
    words,
    write_documents,
)
from tests.support import collect_sorted_rows

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def get_ngrams(tokens: list[str], length: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def compute_minhash_signatures(rule: PassageRule, texts: list[str]) -> dict[tuple, int]:
    """Expand compact windows into a MinHash per (text index, passage start, hash index)."""
    minhashes = {}
    windows = rule.compact_windows(hash_words(pa.array(texts)))
    for text_idx, hash_idx, value, first, last in zip(*windows):
        for start in range(first, last + 1):
            assert minhashes.setdefault((text_idx, start, hash_idx), value) is value
    return minhashes


def test_compact_windows_give_each_passage_one_signature_determined_by_its_shingles():
    rule = PassageRule(words=9, shingle_words=2, hashes=3)
    rng = random.Random(1)
    texts = ["", "a " * 8, "a " * 9, "a " * 300, generate_text(200, 1), "short"]
    texts += [" ".join(rng.choices("abc", k=120)) for _ in range(10)]
    minhashes = compute_minhash_signatures(rule, texts)
    by_shingles = {}
    for text_idx, text in enumerate(texts):
        for start, passage in enumerate(get_ngrams(text.split(), 9)):
            signature = [
                minhashes.pop((text_idx, start, hash_idx)) for hash_idx in range(3)
            ]
            assert (
                by_shingles.setdefault(frozenset(get_ngrams(passage, 2)), signature)
                == signature
            )
    assert not minhashes


def test_minhash_match_rate_approximates_jaccard_similarity():
    tokens = words(60, 2)
    minhashes = compute_minhash_signatures(PassageRule(hashes=600), [" ".join(tokens)])
    match_rate = np.mean(
        [
            minhashes[0, 0, hash_idx] == minhashes[0, 10, hash_idx]
            for hash_idx in range(600)
        ]
    )
    assert match_rate == pytest.approx(36 / 56, abs=0.06)


@pytest.mark.parametrize(
    "text", [generate_text(20_000, 3), "again " * 20_000], ids=["prose", "one word"]
)
def test_compact_window_count_is_bounded(text):
    windows, *_ = PassageRule().compact_windows(hash_words(pa.array([text])))
    assert len(windows) < 4 * 2.2 * 20_000 / 47


def test_rebatching_keeps_each_document_in_one_batch():
    doc_ids = [1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4]
    table = pa.table(dict.fromkeys(Matches._fields, doc_ids))
    batches = [
        matches.doc_id.tolist() for matches in rebatch_by_text(table.to_batches(3))
    ]
    assert [batch for batch in batches if batch] == [[1, 1], [*[2] * 7, 3], [4]]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = words(130, "shared")
    edited = [*passage[:30], "changed", *passage[31:90], "inserted", *passage[90:]]
    rewritten = [word if n % 12 else "changed" for n, word in enumerate(passage)]
    variants = [passage, passage, edited, passage[20:70], passage[20:69], rewritten]
    texts = [
        f"{generate_text(70, n)} start{n}\n{' '.join(variant)}  end{n} {generate_text(70, -n - 1)}"
        for n, variant in enumerate(variants)
    ]
    deduped_rows = sorted(
        remove_repeated_passages(create_documents_df(spark, texts)).collect()
    )
    assert [row.n_removed_words for row in deduped_rows] == [0, 130, 131, 50, 0, 0]
    for n, row in enumerate(deduped_rows):
        if row.n_removed_words:
            assert [tuple(span) for span in row.removed] == [(71, len(variants[n]), 0)]
            assert (
                row.text
                == f"{generate_text(70, n)} start{n}\nend{n} {generate_text(70, -n - 1)}"
            )
        else:
            assert row.text == texts[n]


def test_high_recall_for_min_length_passages_at_similarity_threshold(spark):
    originals = [words(50, n) for n in range(400)]
    edited = [[*passage[:25], "changed", *passage[26:]] for passage in originals]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, map(" ".join, originals + edited))
    )
    duplicate_ids = [
        row.doc_id for row in deduped_df.filter("n_removed_words = 50").collect()
    ]
    assert min(duplicate_ids) >= 400
    assert len(duplicate_ids) >= 0.95 * 400


@pytest.mark.parametrize("length", [50, 52, 54])
def test_match_reaches_min_length_despite_edit_near_boundary(length):
    passage = np.arange(1, length + 1, dtype=np.uint32)
    rule = PassageRule()
    for pos in [*range(1, 5), *range(length - 5, length - 1)]:
        edited = np.where(passage == passage[pos], 0, passage)
        for target, source in [
            (edited, passage),
            (passage, np.insert(passage, pos, 0)),
        ]:
            [(start, stop)] = rule.copied_spans(target, source)
            assert stop - start >= 50
        assert rule.copied_spans(np.insert(passage, pos, 0), passage)
    assert rule.copied_spans(np.where(passage > 49, 0, passage), passage) == []


def test_high_recall_for_min_length_passages_with_any_interior_word_changed(spark):
    originals = [words(50, n) for n in range(480)]
    edited = [
        [*p[: 1 + n % 48], "changed", *p[2 + n % 48 :]] for n, p in enumerate(originals)
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, map(" ".join, originals + edited))
    )
    duplicate_ids = [
        row.doc_id for row in deduped_df.filter("n_removed_words = 50").collect()
    ]
    assert min(duplicate_ids) >= 480
    assert len(duplicate_ids) >= 0.95 * 480


def test_detects_duplicate_when_earlier_documents_share_all_its_minhashes(spark):
    passage = words(60, "hidden")
    distractors = [" ".join(passage[start : start + 5] * 12) for start in range(56)]
    distractors += [
        f"{generate_text(3, n)} {' '.join(passage[n : n + 47])}" for n in (0, 13)
    ]
    texts = [
        *distractors,
        *(f"{generate_text(30, -n)} a{n} {' '.join(passage)} z{n}" for n in (1, 2)),
    ]
    *_, original, duplicate = sorted(
        remove_repeated_passages(create_documents_df(spark, texts)).collect()
    )
    assert original.removed == []
    assert [tuple(span) for span in duplicate.removed] == [(31, 60, original.doc_id)]


@pytest.mark.parametrize("step", [1, 2], ids=["every phrase", "every other phrase"])
def test_detects_near_duplicates_when_earlier_documents_share_their_shingles(
    spark, step
):
    originals = [words(50, n) for n in range(400)]
    shingles = [
        shingle for passage in originals for shingle in get_ngrams(passage, 5)[::step]
    ]
    distractors = [[*shingle, f"filler{n}"] * 9 for n, shingle in enumerate(shingles)]
    edited = [[*passage[:25], "changed", *passage[26:]] for passage in originals]
    corpus_df = create_documents_df(
        spark, map(" ".join, distractors + originals + edited)
    )
    duplicates = (
        remove_repeated_passages(corpus_df).filter("n_removed_words > 0").collect()
    )
    assert len(duplicates) >= 0.95 * 400
    assert all(
        [tuple(span) for span in row.removed] == [(0, 50, row.doc_id - 400)]
        for row in duplicates
    )


def test_detects_near_duplicates_when_earlier_documents_largely_overlap_them(spark):
    originals = [words(50, n) for n in range(400)]
    distractors = [
        [
            *passage[: 40 + n % 6],
            *(f"other{copy_idx}-{pos}" for pos in range(10 - n % 6)),
        ]
        for copy_idx in range(3)
        for n, passage in enumerate(originals)
    ]
    distractors += [
        [*words(10, -n - 1), "other", *passage[8:]]
        for n, passage in enumerate(originals)
    ]
    edited = [[*passage[:25], "changed", *passage[26:]] for passage in originals]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, map(" ".join, distractors + originals + edited))
    )
    duplicates = deduped_df.filter(
        f"n_removed_words > 0 AND doc_id >= {len(distractors)}"
    ).collect()
    assert len(duplicates) >= 0.95 * 400
    assert all(
        [tuple(span) for span in row.removed] == [(0, 50, row.doc_id - 400)]
        for row in duplicates
    )


def test_removed_passage_is_still_a_source_for_later_duplicates(spark):
    originals = [words(50, n) for n in range(400)]
    edited_once = [[*passage[:15], "changed", *passage[16:]] for passage in originals]
    edited_twice = [
        [*passage[:35], "changed", *passage[36:]] for passage in edited_once
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(
            spark, map(" ".join, originals + edited_once + edited_twice)
        )
    )
    duplicates = deduped_df.filter("n_removed_words > 0 AND doc_id >= 800").collect()
    assert len(duplicates) >= 0.95 * 400
    assert all(
        [tuple(span) for span in row.removed] == [(0, 50, row.doc_id - 400)]
        for row in duplicates
    )


def test_deduplication_passes_brute_force_ngram_check(spark, tmp_path, either_plan):
    overlapping_texts = [
        f"{generate_text(20, n)} {generate_text(70, 'common')} {generate_text(20, -n)}"
        for n in range(1, 300)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *read_sample_texts("sf0.01"),
        *overlapping_texts,
        "la " * 400,
        "la " * 90,
    ]
    texts += [
        generate_text(30_000, "long"),
        f"{generate_text(40, 0)} {generate_text(25_000, 'long')}",
    ]
    tokenized = [WORD_PATTERN.findall(text or "") for text in texts]
    rows = sorted(
        deduplicated_passages(spark, write_documents(tmp_path, texts)).collect()
    )
    assert [row.doc_id for row in rows] == list(range(len(texts)))

    doc_id_by_ngram_hash = {}
    for row, tokens in zip(rows, tokenized):
        removed_mask = np.zeros(len(tokens), bool)
        for first, count, source_id in row.removed:
            removed_mask[first : first + count] = True
            shingles, source_shingles = get_ngrams(
                tokens[first : first + count], 5
            ), set(get_ngrams(tokenized[source_id], 5))
            assert count >= 50 and source_id < row.doc_id
            assert sum(shingle in source_shingles for shingle in shingles) >= 0.8 * 46
        assert WORD_PATTERN.findall(row.text or "") == [
            word for word, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        for start, ngram in enumerate(get_ngrams(tokens, 50)):
            if not removed_mask[start : start + 50].any():
                assert (
                    doc_id_by_ngram_hash.setdefault(hash(ngram), row.doc_id)
                    == row.doc_id
                )


def test_handles_null_or_duplicate_ids_and_column_name_collisions(spark):
    passage = generate_text(60, "odd")
    rows = [
        (1, passage),
        (1, passage),
        (2, f"a {passage}"),
        (2, f"{passage} b"),
        (None, passage),
    ]
    rows += [
        (3, None),
        (4, f"c {passage}"),
        (4, f"c {passage}"),
        (5, f"{generate_text(60, 5)} " * 2),
    ]
    corpus_df = create_documents_df_from_rows(spark, rows).withColumns(
        {"removed": lit(1), "first": lit(2)}
    )
    deduped_rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, "a "),
        (2, "b"),
        (3, None),
    ]
    expected = [(*row, 2) for row in (*deduped_rows, (4, "c "), (4, "c "), rows[-1])]
    assert (
        collect_sorted_rows(
            remove_repeated_passages(corpus_df).select("doc_id", "text", "first")
        )
        == expected
    )
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
