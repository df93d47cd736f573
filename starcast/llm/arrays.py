"""NumPy views of Arrow batches and vectorized hashing of short byte strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Word delimiter bytes: tab through carriage return, and space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def range_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum the values in each [start, stop) range, modulo 2**64."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return prefix_sums[stops] - prefix_sums[starts]


def previous_occurrence_distances(values: np.ndarray, limit: int) -> np.ndarray:
    """Return the distance to each value's previous occurrence, or `limit` if none is closer."""
    order = np.argsort(values, kind="stable")
    distances = np.full(len(values), limit)
    is_equal = values[order[1:]] == values[order[:-1]]
    distances[order[1:][is_equal]] = np.diff(order)[is_equal].clip(max=limit)
    return distances


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Tokens:
    """Flattened token hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: np.ndarray) -> "Tokens":
        """Tokenize texts into maximal runs of same-class bytes. Class 0 marks delimiters."""
        data, offsets = to_byte_buffers(texts)
        classes = byte_classes[data]
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(classes[bounds[:-1]])
        starts = bounds[runs]
        return cls(
            _hash_spans(data, starts, bounds[runs + 1]),
            np.searchsorted(starts, offsets),
        )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)]

    lengths = ends - starts
    hashes = mix64(read_block(starts, ends) + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = enumerate_runs((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    tail_blocks = read_block(starts[span_idx] + 8 * (block_idx + 1), ends[span_idx])
    np.add.at(
        hashes,
        span_idx,
        mix64(tail_blocks - block_idx.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes
