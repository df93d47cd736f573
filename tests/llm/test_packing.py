import os
import random
import zlib
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starcast.llm.byte_bpe import ByteBpe, byte_bpe
from starcast.llm.chunks import ChunkCache
from starcast.llm.packing import ID_TYPE, CapacityTree, SequencePacker
from starcast.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_rows,
    create_documents_df,
    generate_text,
    read_sample_texts,
    write_documents,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / "byte_bpe_50k.json").read_bytes()
REFERENCE_TOKENIZER = Tokenizer.from_buffer(TOKENIZER_JSON)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "a",
    "The",
    "'s",
    "é",
    "7",
    "!",
    "漢",
]


def encode_with_reference(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2))
    )
)
def test_chunked_encoding_matches_reference_tokenizer(fragments):
    texts = ["".join(parts) for parts in fragments]
    encoded = byte_bpe(TOKENIZER_JSON).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_with_reference(text) for text in texts]


def test_encoding_is_correct_when_cache_is_full():
    def encode_as_bytes(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [list(chunk) for chunk in chunks.to_pylist()], pa.list_(pa.int32())
        )

    cache = ChunkCache(encode_as_bytes, capacity=20)
    for seed in range(5):
        text = generate_text(200, seed)
        assert cache.encode(pa.array([text, ""])).to_pylist() == [
            list(text.encode()),
            [],
        ]


def test_rejects_tokenizer_that_modifies_input():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe((TOKENIZER_DIR / "word_bpe_49k.json").read_bytes())


def test_capacity_tree_matches_linear_first_fit():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    tree = CapacityTree(len(lengths), 100)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 100
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length
    with pytest.raises(ValueError, match="room"):
        tree.place(101)


def test_packs_every_token_exactly_once_with_little_padding(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts("sf0.01"),
        generate_text(60_000, "long"),
    ]
    pieces = packed_pieces(spark, write_documents(tmp_path, texts)).collect()

    pieces_by_doc = {
        key: list(rows) for key, rows in groupby(sorted(pieces), lambda row: row.doc_id)
    }
    for doc_id, text in enumerate(texts):
        token_ids = np.array([*encode_with_reference(text), 1], ID_TYPE)
        offset = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (offset, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[offset : (offset := offset + piece.length)]
            )
        assert offset == len(token_ids)

    sequence_lengths = {}
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


def test_groups_use_disjoint_sequences_and_edge_case_rows_are_packed(spark):
    rows = [(n, generate_text(n % 40, n)) for n in range(120)] + [
        (7, generate_text(7, 7)),
        (None, "no id"),
    ]
    packer = SequencePacker(
        "byte_bpe_50k.json", end_id=50256, sequence_length=32, group_bytes=2000
    )
    colliding_columns_df = create_documents_df_from_rows(spark, rows).withColumns(
        {"offset": lit("x"), "ids": lit(1)}
    )
    assert packer.group_count(colliding_columns_df) > 5

    packed_ids = []
    for sequence in packer.sequences(
        packer.pack(colliding_columns_df), pad_id=9
    ).collect():
        token_ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        num_tokens = sum(sequence.lengths)
        assert token_ids[num_tokens:] == [9] * (32 - num_tokens)
        packed_ids += token_ids[:num_tokens]
    assert sorted(packed_ids) == sorted(
        i for _, text in rows for i in [*encode_with_reference(text), 50256]
    )


def test_empty_input_produces_no_pieces(spark):
    assert (
        SequencePacker("byte_bpe_50k.json", end_id=1)
        .pack(create_documents_df(spark, []))
        .collect()
        == []
    )
