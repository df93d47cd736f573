import os
import tracemalloc
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from starcast.llm.queries import PIECE_MODEL, sentence_piece_digests
from starcast.llm.sentence_pieces import (
    LibraryMismatch,
    PieceVocabulary,
    SentencePieces,
    merge_symbols,
)
from starcast.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_texts,
    write_documents,
)
from tests.support import collect_sorted_rows

MODEL = Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
VOCABULARY = PieceVocabulary(MODEL)

FRAGMENTS = [
    " ",
    "  ",
    "     ",
    "▁",
    "\n",
    "\r",
    "a",
    "aa",
    "the",
    "ing",
    "é",
    "1",
    ");",
    "漢",
    "😀",
]


def test_merges_highest_priority_pair_first_with_leftmost_tie_break():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 1, "cd": 3, "abcd": 0, "bc": 2}) == ["abcd"]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3))))
def test_encode_matches_reference_tokenizer(fragments):
    texts = ["".join(parts) for parts in fragments]
    encoded = VOCABULARY.encode(pa.array(texts, pa.string()), checked_texts=0)
    assert encoded.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_reference_tokenizer(rows):
    decoded = VOCABULARY.decode(pa.array(rows, pa.list_(pa.int32())), checked_texts=0)
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(token_ids) for token_ids in rows
    ]


def test_encode_raises_on_reference_mismatch(monkeypatch):
    monkeypatch.setattr(
        "starcast.llm.sentence_pieces.merge_symbols", lambda text, _: list(text)
    )
    with pytest.raises(LibraryMismatch):
        PieceVocabulary(MODEL).encode(pa.array(["unmerged words"]), checked_texts=0)


def test_full_validation_does_not_retain_python_object_per_token():
    encoded = VOCABULARY.encode(
        pa.array([generate_text(1000, "checked")] * 200), checked_texts=0
    )
    peak_bytes = []
    for checked_texts in (0, None):
        tracemalloc.start()
        VOCABULARY.decode(encoded, checked_texts)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.25 * peak_bytes[0]


def test_query_computes_digests_over_full_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(),
        generate_text(60_000, "long"),
        "twice",
        "twice",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = REFERENCE_TOKENIZER.encode(text or "")
        contents = ",".join(map(str, token_ids)), REFERENCE_TOKENIZER.decode(token_ids)
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(c.encode()).hexdigest() for c in contents),
            )
        )
    assert (
        collect_sorted_rows(
            sentence_piece_digests(spark, write_documents(tmp_path, texts))
        )
        == expected
    )


def test_query_validates_every_text_against_reference(spark, tmp_path, monkeypatch):
    class FaultySentencePieces(SentencePieces):
        def _decode(self, token_ids):
            # Inject a fault: corrupt the decoding of a word that appears only in the last text.
            vocabulary = PieceVocabulary(self._model.value)
            token_bytes = vocabulary._spellings.to_pylist()
            vocabulary._spellings = pa.array(
                [s.replace(b"last", b"lost") for s in token_bytes]
            )
            return vocabulary.decode(token_ids, self._checked_texts)

    monkeypatch.setattr("starcast.llm.queries.SentencePieces", FaultySentencePieces)
    data_dir = write_documents(tmp_path, ["the first", "the second", "the last"])
    with pytest.raises(PythonException, match="LibraryMismatch"):
        sentence_piece_digests(spark, data_dir).collect()


def test_encoding_and_decoding_work_as_separate_columns(spark):
    tokenizer = SentencePieces(spark, PIECE_MODEL, checked_texts=None)
    encoded_df = create_documents_df(spark, ["Hello  wörld\n", None]).select(
        tokenizer.encode("text").alias("ids")
    )
    token_ids_df = create_local_dataframe(
        spark, [(None,), ([1, None, 264, 2],)], "ids array<int>"
    )
    decoded_df = encoded_df.union(token_ids_df).select(tokenizer.decode("ids"))
    assert collect_sorted_rows(decoded_df) == [
        ("",),
        ("",),
        ("Hello  wörld\n",),
        ("a",),
    ]
    assert (
        create_documents_df(spark, []).select(tokenizer.round_trip("text")).collect()
        == []
    )
