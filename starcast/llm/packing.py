"""Packing documents into fixed-length training sequences with little padding.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into
groups of bounded size, and each group is packed by first-fit decreasing, so per-task memory does
not grow with the corpus and every sequence mixes documents from across it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starcast.llm.arrays import binary_array, enumerate_runs, counts_to_offsets
from starcast.llm.byte_bpe import byte_bpe
from starcast.llm.chunks import TOKENIZER_SLICE_BYTES, broadcast_vocabulary
from starcast.llm.columns import utf8
from starcast.llm.tasks import map_batches, iter_slices

# Token ids are serialized as little-endian uint32, readable with `numpy.frombuffer`.
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_ROW_BYTES = 32


class CapacityTree:
    """A tournament tree in which each node stores the maximum free capacity of its bins."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in; return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if remaining[node] < length:
            raise ValueError(f"no sequence has room for a piece of {length} tokens")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most `sequence_length` tokens.

    `tokenizer` is a byte-level BPE file, and `end_id` is appended to each document's token ids.
    Each group contains about `group_bytes` of text; larger groups need slightly less padding.

    A null or empty text encodes to just `end_id`. Rows are not deduplicated by id, so duplicates
    are packed again. Pieces of equal length are placed in `doc_id` order.
    """

    tokenizer: str
    end_id: int
    sequence_length: int = 2048
    group_bytes: int = 2**22
    seed: int = 0

    def pack(self, documents: DataFrame) -> DataFrame:
        """Split documents into `pieces` and assign each a `sequence_id` and an `offset` in it."""
        return self.place(self.pieces(documents), self.group_count(documents))

    def pieces(self, documents: DataFrame) -> DataFrame:
        """Tokenize documents and split them into pieces of at most `sequence_length` tokens.

        Each row has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (as `ID_TYPE` bytes).
        """
        vocabulary = broadcast_vocabulary(documents.sparkSession, self.tokenizer)

        def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"], TOKENIZER_SLICE_BYTES):
                    encoded = byte_bpe(vocabulary.value).encode(
                        batch["text"][row_slice]
                    )
                    yield self._cut(batch["doc_id"][row_slice], encoded)

        text = utf8(make_valid_utf8("text")).alias("text")
        return map_batches(
            documents.select(col("doc_id").cast("bigint"), text),
            tokenize_and_split,
            _PIECES_SCHEMA,
        )

    def _cut(self, doc_ids: pa.Array, encoded: pa.ListArray) -> list:
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], self.end_id
        )
        doc_tokens = np.diff(offsets).astype(np.int64) + 1
        doc_index, piece_index = enumerate_runs(-(-doc_tokens // self.sequence_length))
        start = piece_index * self.sequence_length
        length = np.minimum(doc_tokens[doc_index] - start, self.sequence_length)
        id_bytes = binary_array(ids, counts_to_offsets(length) * ID_TYPE.itemsize)
        return [doc_ids.take(doc_index), start, length, doc_tokens[doc_index], id_bytes]

    def group_count(self, documents: DataFrame) -> int:
        """Return the number of packing groups needed for the documents' total size."""
        total_bytes = documents.agg(
            F.sum(octet_length(utf8("text")) + _ROW_BYTES)
        ).first()[0]
        return (total_bytes or 0) // self.group_bytes + 1

    def place(self, pieces: DataFrame, n_groups: int) -> DataFrame:
        """Add `sequence_id` and `offset` to rows that have a `doc_id`, `start` and `length`."""
        pieces = pieces.drop("sequence_id", "offset")
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]

        def first_fit_decreasing(
            key: tuple[pa.Scalar, ...], group: pa.Table
        ) -> pa.Table:
            group = group.drop_columns("sequence_id").sort_by(sort_keys)
            tree = CapacityTree(group.num_rows, self.sequence_length)
            bins, offsets = np.array(
                [tree.place(n) for n in group["length"].to_pylist()]
            ).T
            packed = group.append_column(
                "sequence_id", pa.array(bins * n_groups + key[0].as_py())
            )
            return packed.append_column("offset", pa.array(offsets))

        piece_hash = xxhash64(lit(self.seed), "doc_id", "start", "length")
        bucketed = pieces.withColumn("sequence_id", pmod(piece_hash, lit(n_groups)))
        schema = (
            StructType([*pieces.schema])
            .add("sequence_id", "long")
            .add("offset", "long")
        )
        return bucketed.groupBy("sequence_id").applyInArrow(
            first_fit_decreasing, schema
        )

    def sequences(self, packed: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per `sequence_id` with padded `ids` and piece `lengths` for masking."""
        pieces = sort_array(collect_list(struct("offset", "length", "ids")))
        concatenated = aggregate(
            "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
        )
        padding = lit(np.array(pad_id, ID_TYPE).tobytes())
        padded = rpad(concatenated, self.sequence_length * ID_TYPE.itemsize, padding)
        grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
        return grouped.select(
            "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
        )
