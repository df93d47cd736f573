"""Vectorized operations on sparse feature maps (traits).

Spark map lookups scan the keys linearly, and the keys are shuffled with every row. This module
instead identifies each trait by its index in a list of names and encodes a map as a binary sparse
vector of (index, value) entries. Concatenating two encoded vectors is equivalent to adding them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, map_keys, map_values

from starcast.operators.joins import repartition_by_key, lookup_join
from starcast.operators.sizing import increase_parallelism
from starcast.storage.shipping import settle_worker, ship_library

_SPARSE_ENTRY_DTYPE = np.dtype([("place", "<i4"), ("value", "<f8")])
_CELLS_PER_BATCH = 2**20


def to_dense_vector(traits_col: str, names: Sequence[str]) -> Column:
    """Convert a trait map to a dense array ordered by `names`, with 0 for missing keys."""
    n_traits = len(names)
    chunk_size = max(1, _CELLS_PER_BATCH // n_traits)

    @arrow_udf("array<double>")
    def densify(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary = pa.array(names, pa.string())
        for batch in batches:
            for start in range(0, len(batch[0]), chunk_size):
                keys, values = (column[start : start + chunk_size] for column in batch)
                row_indices = np.repeat(
                    np.arange(len(keys)), keys.value_lengths().fill_null(0)
                )
                col_indices = (
                    pc.index_in(keys.flatten(), vocabulary)
                    .fill_null(n_traits)
                    .to_numpy()
                )
                matrix = np.zeros((len(keys), n_traits + 1))
                matrix[row_indices, col_indices] = (
                    values.flatten().fill_null(0).to_numpy()
                )
                offsets = np.arange(len(keys) + 1) * n_traits
                yield pa.ListArray.from_arrays(offsets, matrix[:, :n_traits].ravel())

    return densify(map_keys(traits_col), map_values(traits_col))


def mean_traits(
    history: DataFrame, traits: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Average business traits over each user's ratings into a `means` map keyed by `user:<trait>`.

    `traits` must have a `business_id` column and a `traits` map whose keys are all in `names`.
    `means` is null if none of the businesses a user rated has any traits.
    """
    n_traits = len(names)

    @arrow_udf("binary")
    def encode_traits(keys: pa.Array, values: pa.Array) -> pa.Array:
        indices = pc.index_in(keys.flatten(), pa.array(names, pa.string())).to_numpy()
        counts = keys.value_lengths().fill_null(0).to_numpy()
        return _encode_sparse_vectors(
            counts, indices, values.flatten().fill_null(0).to_numpy()
        )

    def sum_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in filter(len, batches):
            users = batch["user_id"].dictionary_encode(null_encoding="encode")
            group_ids = users.indices.to_numpy()
            totals = _encode_sparse_vectors(
                *_sum_sparse_vectors(
                    batch["entries"], group_ids, len(users.dictionary), n_traits
                )
            )
            columns = [users.dictionary, np.bincount(group_ids), totals]
            yield pa.record_batch(columns, ["user_id", "n_rated", "totals"])

    @arrow_udf("map<string, double>")
    def compute_means(partial_sums: pa.Array, n_rated: pa.Array) -> pa.Array:
        group_ids = np.repeat(
            np.arange(len(partial_sums)), partial_sums.value_lengths()
        )
        counts, indices, totals = _sum_sparse_vectors(
            partial_sums.flatten(), group_ids, len(partial_sums), n_traits
        )
        keys = pa.array([f"user:{name}" for name in names], pa.string()).take(indices)
        means = totals / np.repeat(n_rated.to_numpy(), counts)
        offsets = np.append(0, counts.cumsum())
        return pa.MapArray.from_arrays(offsets, keys, means, mask=pa.array(counts == 0))

    ship_library(history.sparkSession.sparkContext)
    entries = encode_traits(map_keys("traits"), map_values("traits")).alias("entries")
    pairs = increase_parallelism(history.select("user_id", "business_id"))
    joined = lookup_join(
        pairs, traits.select("business_id", entries), "business_id", keys_from=history
    )
    by_user = repartition_by_key(joined, "user_id", history).drop("business_id")
    schema = "user_id string, n_rated bigint, totals binary"
    partial_sums = by_user.sortWithinPartitions("user_id").mapInArrow(
        sum_by_user, schema
    )
    user_totals = partial_sums.groupBy("user_id").agg(
        collect_list("totals").alias("parts"), F.sum("n_rated").alias("n_rated")
    )
    return user_totals.select(
        "user_id", compute_means("parts", "n_rated").alias("means")
    )


def _encode_sparse_vectors(
    counts: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Encode flat indices and values as binary vectors, with `counts[i]` entries in vector i."""
    entries = np.empty(len(indices), _SPARSE_ENTRY_DTYPE)
    entries["place"], entries["value"] = indices, values
    offsets = np.append(0, counts.cumsum(dtype=np.int64)) * _SPARSE_ENTRY_DTYPE.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def _sum_sparse_vectors(
    vectors: pa.Array, group_ids: np.ndarray, n_groups: int, n_traits: int
) -> list[np.ndarray]:
    """Sum vectors by group, returning entry counts, trait indices and totals in group order."""
    vectors = vectors.fill_null(b"")
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vectors)], vectors), b""
    )
    entries = np.frombuffer(concatenated[0].as_buffer(), _SPARSE_ENTRY_DTYPE)
    counts = pc.binary_length(vectors).to_numpy() // _SPARSE_ENTRY_DTYPE.itemsize
    flat_indices = (
        np.repeat(group_ids.astype(np.int64) * n_traits, counts) + entries["place"]
    )
    encoded = pa.array(flat_indices).dictionary_encode()
    order = np.argsort(unique_indices := encoded.dictionary.to_numpy())
    totals = np.bincount(encoded.indices.to_numpy(), entries["value"])[order]
    group_indices, trait_indices = np.divmod(unique_indices[order], n_traits)
    return [np.bincount(group_indices, minlength=n_groups), trait_indices, totals]
