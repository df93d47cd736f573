"""Tests that indexing and blocking find every repeat of hot shingles without enumerating pairs."""

import numpy as np
import pytest

from starcast.llm.holders import InvertedShingleIndex, find_repeated_spans
from starcast.llm.passages import WORD_TYPE, PassageRule
from starcast.llm.substring_dedup import remove_repeated_passages
from starcast.session import create_local_dataframe
from starcast.storage.scratch import WorkingTables
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import collect_sorted_rows, shuffled_rows


@pytest.mark.parametrize("vocabulary", [2, 6, 1000])
@pytest.mark.parametrize("length", [47, 52, 110])
def test_index_has_no_false_negatives(vocabulary, length):
    rng = np.random.default_rng(length)
    rule = PassageRule()
    match_count = 0

    def make_variant(passage: np.ndarray) -> np.ndarray:
        for position in rng.integers(length - 3, size=rng.integers(2)):
            inserted = rng.integers(vocabulary, size=rng.integers(2))
            passage = np.r_[
                passage[:position], inserted, passage[position + rng.integers(2) :]
            ]
        prefix, suffix = (
            rng.integers(vocabulary, size=rng.integers(2, 12)) % 8 for _ in "ab"
        )
        return np.r_[prefix, passage, suffix].astype(WORD_TYPE)

    for _ in range(200):
        passage = rng.integers(vocabulary, size=length)
        probe, source, later_variant = (
            make_variant(passage),
            make_variant(passage),
            make_variant(passage),
        )
        actual = InvertedShingleIndex([source, later_variant], rule).copied_spans(
            probe, np.ones(len(probe), bool), 1
        )
        expected = [(*span, 0) for span in rule.copied_spans(probe, source)]
        assert list(actual) == expected
        match_count += bool(expected)
    assert match_count > 10


def test_probes_are_matched_against_candidates_in_every_block(spark, monkeypatch):
    monkeypatch.setattr("starcast.llm.holders.BLOCK_ROWS", 8)

    def make_passage(passage_id: int) -> bytes:
        return (
            np.r_[:40, 100 * passage_id : 100 * passage_id + 20]
            .astype(WORD_TYPE)
            .tobytes()
        )

    schema = (
        "doc_id bigint, text_hash bigint, first_word int, shingle bigint, words binary"
    )
    candidates_df = create_local_dataframe(
        spark, [(n, 0, 0, 7, make_passage(n)) for n in range(1, 41)], schema
    )
    rows = [(100 + n, 0, 3, 7, make_passage(n), b"\x01" * 60) for n in range(1, 51)]
    probes_df = create_local_dataframe(spark, rows, f"{schema}, stays binary")
    with WorkingTables(spark) as tables:
        spans_df = find_repeated_spans(probes_df, candidates_df, PassageRule(), tables)
        assert collect_sorted_rows(spans_df) == [
            (100 + n, 0, 3, 63, n) for n in range(1, 41)
        ]


def test_boilerplate_just_below_min_length_avoids_quadratic_shuffle(spark):
    def make_unique_text(doc_id: int, prefix: str) -> str:
        return " ".join(f"{prefix}{doc_id}-{position}" for position in range(6))

    texts = [
        f"{make_unique_text(n, 'a')} {generate_text(47, 'notice')} {make_unique_text(n, 'z')}"
        for n in range(500)
    ]
    texts.append(
        f"{make_unique_text(500, 'a')} {generate_text(47, 'notice')} changed z321-1 z321-2"
    )
    with shuffled_rows(spark) as shuffle_counts:
        cleaned_df = remove_repeated_passages(create_documents_df(spark, texts))
    [modified_row] = cleaned_df.filter("n_removed_words > 0").collect()
    assert (modified_row.doc_id, [tuple(span) for span in modified_row.removed]) == (
        500,
        [(6, 50, 321)],
    )
    assert sum(shuffle_counts) < 500 * 499 / 2


def test_repetitive_near_misses_are_pruned_before_verification(monkeypatch):
    rule = PassageRule()
    pattern = np.arange(30, dtype=WORD_TYPE)
    probe = np.tile(pattern, 5)
    variants = [np.tile(np.where(pattern == n, 99, pattern), 5) for n in range(6)]
    index = InvertedShingleIndex([*variants, probe], rule)
    assert list(index.copied_spans(probe, np.ones(150, bool), 7)) == [(0, 150, 6)]

    monkeypatch.setattr(
        PassageRule, "_similarities", lambda *_: pytest.fail("passages compared")
    )
    assert rule.copied_spans(probe, variants[0]) == []
    monkeypatch.setattr(
        PassageRule, "spans_between", lambda *_: pytest.fail("holder tried")
    )
    assert list(index.copied_spans(probe, np.ones(150, bool), 6)) == []
