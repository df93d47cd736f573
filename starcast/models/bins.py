"""Bin training features and bit-pack the indices so that features with few bins share a byte."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starcast.features.store import FeatureStore
from starcast.operators.joins import PAIR_KEYS, join_user_and_business
from starcast.session import create_local_dataframe
from starcast.storage.scratch import materialize
from starcast.storage.shipping import ship_library

CODES = 256
BLOCK_ROWS = 50_000
BYTES_PER_TASK = 64 * 2**20

# Per-row cache overhead in addition to the packed codes: a residual and two markers.
_OTHER_BYTES = 10

# Approximate sample size for computing bin edges, as in Spark ML. All rows are then binned.
_ROWS_FOR_THRESHOLDS = 10_000


@dataclass(frozen=True)
class Packing:
    """A bit-packing layout: the byte index, bit offset and bit width of each feature."""

    fields: list[tuple[int, int, int]]
    n_bytes: int

    @classmethod
    def of(cls, *edge_groups: list[np.ndarray]) -> "Packing":
        """Build a layout from the bin edges of each feature group. Groups never share a byte."""
        fields, n_bytes = [], 0
        for thresholds in edge_groups:
            widths, layout, usage = (
                [len(edges).bit_length() for edges in thresholds],
                {},
                [],
            )
            for feature, bits in sorted(enumerate(widths), key=lambda entry: -entry[1]):
                byte = next(
                    (i for i, used in enumerate(usage) if used + bits <= 8), len(usage)
                )
                if byte == len(usage):
                    usage.append(0)
                layout[feature] = n_bytes + byte, usage[byte], bits
                usage[byte] += bits
            fields += [layout[feature] for feature in range(len(widths))]
            n_bytes += len(usage)
        return cls(fields, n_bytes)

    def pack(self, vectors: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
        """Bin each feature vector and pack it into a row of byte codes."""
        if not np.isfinite(vectors).all():
            raise ValueError("features must be finite")
        codes = np.zeros((self.n_bytes, len(vectors)), np.uint8)
        for values, edges, (byte, shift, _) in zip(
            vectors.T.copy(), thresholds, self.fields
        ):
            codes[byte] |= (values > edges[:, None]).view(np.uint8).sum(
                0, np.uint8
            ) << shift
        return codes.T.copy()

    def is_above(self, codes: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
        """Test whether a feature's bin exceeds `split_bin`. `codes` has shape (bytes, rows)."""
        byte, shift, bits = self.fields[feature]
        return (codes[byte] & (2**bits - 1) * 2**shift) > split_bin * 2**shift

    def by_bin(self, code_totals: np.ndarray) -> np.ndarray:
        """Convert (byte, node, code) totals to one row of concatenated histograms per node."""
        n_nodes = code_totals.shape[1]
        nodes_last = code_totals.transpose(0, 2, 1).copy()
        histograms = [
            nodes_last[byte].reshape(-1, 2**bits, 2**shift, n_nodes).sum(axis=(0, 2))
            for byte, shift, bits in self.fields
        ]
        return np.vstack(histograms).T

    def bin_offsets(self) -> np.ndarray:
        """Return each feature's start offset in a `by_bin` row, followed by the row length."""
        return np.cumsum([0, *(2**bits for *_, bits in self.fields)])

    def compacted(self) -> tuple["Packing", list[int]]:
        """Return the layout without unused bytes, and the original indices of the bytes in use."""
        used = sorted({byte for byte, *_ in self.fields})
        return (
            Packing(
                [(used.index(byte), *bits) for byte, *bits in self.fields], len(used)
            ),
            used,
        )


@dataclass(frozen=True)
class PackedExamples:
    """Materialized training data with `size`, `codes`, `stars` and `held_out` flags per `block`."""

    blocks: DataFrame
    packing: Packing
    thresholds: list[np.ndarray]

    def with_only(self, feature_indices: Sequence[int]) -> "PackedExamples":
        """Select a subset of the features without rereading or rebinning the data."""
        packing = replace(
            self.packing, fields=[self.packing.fields[i] for i in feature_indices]
        )
        return PackedExamples(
            self.blocks, packing, [self.thresholds[i] for i in feature_indices]
        )

    def in_even_tasks(self) -> DataFrame:
        """Return the blocks with `compacted` codes, in sorted partitions of bounded size."""
        spark, (_, used) = self.blocks.sparkSession, self.packing.compacted()
        ids, sizes = np.array(sorted(self.blocks.select("block", "size").collect())).T
        cores = spark.sparkContext.defaultParallelism
        n_tasks = cores * math.ceil(
            sizes.sum() * (len(used) + _OTHER_BYTES) / BYTES_PER_TASK / cores
        )
        task_ids = (sizes.cumsum() - sizes // 2 - 1) * n_tasks // sizes.sum()
        lookup = create_local_dataframe(
            spark, zip(ids.tolist(), task_ids.tolist()), "block bigint, task int"
        )
        slices = ", ".join(
            f"substring(codes, {byte} * size + 1, size)" for byte in used
        )
        blocks = self.blocks.withColumn("codes", expr(f"concat({slices})"))
        partitioned = blocks.join(broadcast(lookup), "block").repartitionById(
            n_tasks, "task"
        )
        return partitioned.sortWithinPartitions("block")


@dataclass(frozen=True)
class Binning:
    """Binning and holdout settings for tree training. Duplicate rows fall in the same split."""

    max_bins: int
    held_out_share: float
    seed: int

    def is_held_out(self, *columns: str) -> Column:
        if not self.held_out_share:
            return lit(False)
        return pmod(xxhash64(*columns), 2**32) < self.held_out_share * 2**32

    def pack_table(self, table: DataFrame) -> PackedExamples:
        """Bin and pack a materialized table with `stars` and `features` columns."""
        thresholds = self._thresholds(self._drawn(table, "features"))
        codes = _bin_features("features", thresholds)
        held_out = self.is_held_out("features")
        return _pack_blocks(table, codes, held_out, [thresholds])

    def pack_ratings(
        self, store: FeatureStore, ratings: DataFrame, extra_columns: Sequence[str] = ()
    ) -> PackedExamples:
        """Pack the ratings with all store features, binning them once per user or business.

        The `extra_columns` of `ratings` are appended as additional features.
        """
        ratings = ratings.select(*PAIR_KEYS, "stars", *extra_columns)
        sample = materialize(self._drawn(ratings.drop("stars"), *PAIR_KEYS), "drawn")
        features = concat("features", F.array(*extra_columns)).alias("features")
        thresholds = iter(self._thresholds(store.with_vectors(sample).select(features)))
        edge_groups, tables, code_columns = [], [], []
        for table, name, fallbacks in store.halves():
            edge_groups.append(group := [next(thresholds) for _ in fallbacks])
            tables.append(table.withColumn(name, _bin_features(name, group)))
            fallback_codes = Packing.of(group).pack(np.array([fallbacks], float), group)
            code_columns.append(coalesce(name, lit(fallback_codes.tobytes())))
        if extra_columns:
            edge_groups.append(group := list(thresholds))
            codes = _bin_features(F.array(*extra_columns), group).alias("extra_codes")
            ratings = ratings.select(*PAIR_KEYS, "stars", codes)
            code_columns.append(col("extra_codes"))
        ship_library(ratings.sparkSession.sparkContext)
        joined = join_user_and_business(ratings, *tables)
        return _pack_blocks(
            joined, concat(*code_columns), self.is_held_out(*PAIR_KEYS), edge_groups
        )

    def _drawn(self, df: DataFrame, *key_columns: str) -> DataFrame:
        fraction = min(1.0, max(_ROWS_FOR_THRESHOLDS, self.max_bins**2) / df.count())
        return df.sample(fraction, self.seed).filter(~self.is_held_out(*key_columns))

    def _thresholds(self, df: DataFrame) -> list[np.ndarray]:
        vectors = _to_matrix(
            df.select("features").toArrow()["features"].combine_chunks()
        )
        return [_compute_bin_edges(values, self.max_bins) for values in vectors.T]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute equal-frequency bin edges, using one bin per distinct value if `max_bins` allows."""
    distinct, counts = np.unique(values, return_counts=True)
    edge_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        steps = np.arange(1, max_bins)
        midranks = counts.cumsum() - counts / 2
        nearest = np.searchsorted(midranks[1:], steps * len(values) / max_bins, "right")
        # When a frequent value spans several quantiles, shift the duplicate edges to later values.
        edge_indices = np.intersect1d(
            edge_indices, np.maximum.accumulate(nearest - steps) + steps
        )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), len(vectors[0]))


def _bin_features(features: Column | str, thresholds: list[np.ndarray]) -> Column:
    packing = Packing.of(thresholds)

    @arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = packing.pack(_to_matrix(vectors), thresholds)
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * packing.n_bytes
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
        return pa.Array.from_buffers(pa.binary(), len(codes), buffers)

    return encode(features)


def _pack_blocks(
    df: DataFrame, codes: Column, held_out: Column, edge_groups: list[list[np.ndarray]]
) -> PackedExamples:
    packing = Packing.of(*edge_groups)
    block_rows = min(BLOCK_ROWS, BYTES_PER_TASK // (packing.n_bytes + _OTHER_BYTES))

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            while sum(map(len, buffered)) >= block_rows:
                combined = pa.concat_batches(buffered)
                yield combined[:block_rows]
                buffered = [combined[block_rows:]]
        if any(map(len, buffered)):
            yield pa.concat_batches(buffered)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            rebatch(batches), TaskContext.get().partitionId() << 32
        ):
            if not np.isfinite(stars := np.asarray(batch["stars"])).all():
                raise ValueError("stars must be finite")
            codes = np.ndarray(
                (len(batch), packing.n_bytes), np.uint8, batch["codes"].buffers()[2]
            )
            arrays = {
                "codes": codes.T,
                "stars": stars,
                "held_out": np.asarray(batch["held_out"]),
            }
            serialized = {name: [array.tobytes()] for name, array in arrays.items()}
            yield pa.record_batch(
                {"block": [block_id], "size": [len(batch)], **serialized}
            )

    ship_library(df.sparkSession.sparkContext)
    columns = (
        codes.alias("codes"),
        col("stars").cast("double"),
        held_out.alias("held_out"),
    )
    schema = "block bigint, size bigint, codes binary, stars binary, held_out binary"
    blocks = materialize(df.select(*columns).mapInArrow(encode_blocks, schema), "bins")
    return PackedExamples(
        blocks, packing, [edges for group in edge_groups for edges in group]
    )
