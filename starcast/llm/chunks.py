"""Tokenization cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from starcast.llm.arrays import binary_array, to_byte_buffers

# Larger slices contain more repeated words, so tokenizers use larger slices than other operators.
TOKENIZER_SLICE_BYTES = 2**22

_SPACE = 0x20

# Lookup table of UTF-8 lead bytes that may start a whitespace or control character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file. A bare filename is resolved against `$TOKENIZER_DIR`."""
    base_dir = "" if os.path.dirname(path) else os.environ["TOKENIZER_DIR"]
    return spark.sparkContext.broadcast(Path(base_dir, path).read_bytes())


class ChunkCache:
    """Encodes texts in chunks and caches the token ids of up to `capacity` chunks.

    A chunk starts at a single space before a visible character. Neither byte-level BPE nor
    SentencePiece merges across that boundary, so a text's ids are its chunks' ids concatenated.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], pa.ListArray],
        capacity: int = 1_500_000,
        capacity_bytes: int = 2**26,
    ):
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self._capacity_bytes = capacity_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-2] = (
            (data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & ~_MAY_BE_SPACE[data[2:]]
        )
        is_split[offsets] = True
        chunk_offsets = np.flatnonzero(is_split)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        token_offsets = ids.offsets.take(np.searchsorted(chunk_offsets, offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        query_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[query_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            new_chunks = distinct_chunks.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_chunks(new_chunks)])
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        ids = self._ids.take(cache_indices)
        self._make_room()
        return ids

    def _make_room(self) -> None:
        """Evict the newest entries first, since frequent words tend to be cached early."""
        while (
            len(self._chunks) > self._capacity
            or self._ids.nbytes > self._capacity_bytes
        ):
            new_size = len(self._chunks) * 3 // 4
            self._chunks, self._ids = self._chunks[:new_size], self._ids[:new_size]
