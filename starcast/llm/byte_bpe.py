"""Byte-level BPE encoding backed by the `tokenizers` library."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starcast.llm.arrays import binary_array, to_byte_buffers, counts_to_offsets
from starcast.llm.chunks import ChunkCache

_CHUNKS_PER_CALL = 256


class ByteBpe:
    """Matches the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster."""

    def __init__(self, definition: bytes):
        _validate_byte_level_bpe(json.loads(definition))
        self._library = Tokenizer.from_buffer(definition)
        self._library.no_padding()
        self._library.no_truncation()
        # Vocabulary tokens use one character per byte, whereas added tokens are plain text.
        self._token_bytes = np.zeros(
            max(self._library.get_vocab().values()) + 1, np.int64
        )
        for token, token_id in self._library.get_vocab(with_added_tokens=False).items():
            self._token_bytes[token_id] = len(token)
        for token_id, added_token in self._library.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self.encode = ChunkCache(self._encode_chunks).encode

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks in batches, then split the ids by chunk using token byte lengths."""
        data, offsets = to_byte_buffers(chunks)
        starts = offsets[:-1]
        can_concat = (
            (data[starts] == 0x20)
            & (data[starts - 1] > 0x20)
            & (data[starts - 1] < 0x7F)
        )
        can_concat[::_CHUNKS_PER_CALL] = False
        joined = binary_array(data, np.append(starts[~can_concat], len(data))).cast(
            pa.string()
        )
        encodings = (
            self._library.encode(text, add_special_tokens=False).ids
            for text in joined.to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)


@lru_cache(maxsize=1)
def byte_bpe(definition: bytes) -> ByteBpe:
    """Return one shared encoder per worker process, so its chunk cache is reused across tasks."""
    return ByteBpe(definition)


def _validate_byte_level_bpe(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves its input unchanged"
        )
