"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) model.

Encoding starts from single characters and keeps a priority queue of adjacent pairs that form a
vocabulary piece. It always merges the highest-scoring pair, taking the leftmost on ties.
"""

from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from starcast.llm.arrays import binary_array, to_byte_buffers, counts_to_offsets
from starcast.llm.chunks import TOKENIZER_SLICE_BYTES, ChunkCache, broadcast_vocabulary
from starcast.llm.columns import utf8
from starcast.llm.tasks import make_batch_udf

# The marker that SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Python escapes each invalid UTF-8 byte as a surrogate; SentencePiece replaces each with U+FFFD.
_REPLACE_ESCAPES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class LibraryMismatch(ValueError):
    """Raised when output differs from `sentencepiece`, meaning the model is not plain BPE."""


def merge_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges to `text`, lowest cost first, and return the resulting symbols."""
    length, get_cost = len(text), costs.get
    # Symbols are indexed by start offset. An end of 0 marks one merged into its left neighbour.
    ends = [*range(1, length + 1), 0]
    previous = list(range(-1, length))
    heap = [
        (cost, start, start + 2)
        for start in range(length - 1)
        if (cost := get_cost(text[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, stop = heappop(heap)
        right = ends[left]
        if not right or ends[right] != stop:
            continue
        ends[left], ends[right], previous[stop] = stop, 0, left
        if left and (cost := get_cost(text[previous[left] : stop])) is not None:
            heappush(heap, (cost, previous[left], stop))
        if stop < length and (cost := get_cost(text[left : ends[stop]])) is not None:
            heappush(heap, (cost, left, ends[stop]))
    return [text[start:stop] for start, stop in enumerate(ends) if stop]


class PieceVocabulary:
    """A SentencePiece vocabulary that encodes and decodes Arrow batches.

    The `sentencepiece` library parses the model and normalises the text. It also validates the
    output for every newly encoded word and for the first `checked_texts` full texts of each batch.
    """

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._added_spaces = len(processor.normalize("a")) - 1
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        decoded_pieces, initial_pieces = [], []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                piece_bytes = initial_bytes = bytes([int(piece[1:-1], 16)])
                self._byte_ids[piece_bytes[0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes = initial_bytes = processor.decode([piece_id]).encode()
            else:
                piece_bytes = piece.encode()
                initial_bytes = piece_bytes.removeprefix(b" " * self._added_spaces)
                self._ids[piece] = piece_id
            decoded_pieces.append(piece_bytes)
            initial_pieces.append(initial_bytes)
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError("the model has pieces that span words")
        self._costs = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        self._is_silent = np.array([not piece_bytes for piece_bytes in decoded_pieces])
        self._spellings = pa.array(decoded_pieces + initial_pieces, pa.binary())
        self._cache = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array, checked_texts: int | None) -> pa.ListArray:
        raw_texts = texts.cast(pa.string()).to_pylist()
        normalised = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in raw_texts
        ]
        ids = self._cache.encode(pa.array(normalised, pa.string()))
        self._check_ids(raw_texts[:checked_texts], ids[:checked_texts])
        return ids

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded_words = [
            self._ids_of(merge_symbols(word, self._costs)) for word in words
        ]
        ids = pa.array(encoded_words, pa.list_(pa.int32()))
        self._check_ids([word[self._added_spaces :] for word in words], ids)
        return ids

    def _ids_of(self, symbols: list[str]) -> list[int]:
        """Map symbols to ids. Unknown symbols use byte fallback, or else one unknown id per run."""
        ids = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids

    def _check_ids(self, texts: list[str], ids: pa.ListArray) -> None:
        if texts and not ids.equals(
            pa.array(self._library.encode(texts, num_threads=1), ids.type)
        ):
            raise LibraryMismatch(
                "merging by score does not give the ids that the library gives"
            )

    def decode(self, encoded: pa.ListArray, checked_texts: int | None) -> pa.Array:
        input_ids = encoded.flatten().to_numpy()
        ids = input_ids.astype(np.int64)
        vocab_size = len(self._is_silent)
        if ((ids < 0) | (ids >= vocab_size)).any():
            raise ValueError("an id lies outside the vocabulary")
        offsets = counts_to_offsets(encoded.value_lengths().to_numpy())

        # Strip the dummy prefix space added during encoding from each text's first non-empty piece.
        non_empty_indices = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        first_indices = non_empty_indices[
            np.searchsorted(non_empty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size

        data, piece_offsets = to_byte_buffers(self._spellings.take(ids))
        texts = _decode_utf8(binary_array(data, piece_offsets[offsets]))
        bounds = zip(offsets[:-1][:checked_texts], offsets[1:])
        expected = [
            self._library.decode(input_ids[start:stop].tolist())
            for start, stop in bounds
        ]
        if texts[:checked_texts].to_pylist() != expected:
            raise LibraryMismatch(
                "joining pieces does not give the text that the library gives"
            )
        return texts


def _decode_utf8(binary_texts: pa.Array) -> pa.Array:
    try:
        return binary_texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in binary_texts.to_pylist()
        )
        return pa.array([text.translate(_REPLACE_ESCAPES) for text in escaped])


@lru_cache(maxsize=1)
def _get_cached_vocabulary(model: bytes) -> PieceVocabulary:
    """Return one vocabulary per worker process, so its word cache is reused across tasks."""
    return PieceVocabulary(model)


class SentencePieces:
    """Tokenizer column functions for the model in `model_file`. No BOS or EOS ids are added.

    Null or empty text encodes to an empty list, and a null or empty list decodes to an empty
    string. Null ids within a list are skipped. With `checked_texts=None`, every full text is also
    validated against the `sentencepiece` library.
    """

    def __init__(
        self, spark: SparkSession, model_file: str, checked_texts: int | None = 1
    ):
        self._model = broadcast_vocabulary(spark, model_file)
        self._checked_texts = checked_texts

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        encode_udf = make_batch_udf(self._encode, "array<int>", TOKENIZER_SLICE_BYTES)
        return encode_udf(utf8(make_valid_utf8(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text."""
        return make_batch_udf(self._decode, "string")(
            coalesce(array_compact(ids), array())
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of token `ids` and `decoded` text."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        schema = "struct<ids: array<int>, decoded: string>"
        return make_batch_udf(round_trip_batch, schema, TOKENIZER_SLICE_BYTES)(
            utf8(make_valid_utf8(text))
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        return _get_cached_vocabulary(self._model.value).encode(
            texts, self._checked_texts
        )

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        return _get_cached_vocabulary(self._model.value).decode(
            ids, self._checked_texts
        )
