"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.storage.shipping import settle_worker, ship_library

# Process texts in slices of about this size to keep NumPy's temporary arrays in the CPU cache.
SLICE_BYTES = 2**19

_ROWS_PER_BATCH = 8192


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `slice_size` text bytes or list items, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(ends // slice_size)) + 1).tolist(),
        len(values),
    ]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if start < stop
    )


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a binary or list column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (
                func(values[row_slice]) for row_slice in iter_slices(values, slice_size)
            )

    ship_library(SparkSession.active().sparkContext)
    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield column lists matching `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(apply, schema)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `SLICE_BYTES` of `text`."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_slices(batch["text"]))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func(key, rows)` per group, with the non-key columns as tuples sorted by `order_by`.

    Groups must be of bounded size. Many groups share one Arrow batch, which makes this much cheaper
    than `applyInArrow` when most groups have only a few rows.
    """
    num_keys = len(keys)

    def iter_keyed_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, tuple]]:
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ]
            yield from zip(zip(*columns[:num_keys]), zip(*columns[num_keys:]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        groups = groupby(iter_keyed_rows(batches), lambda keyed_row: keyed_row[0])
        results = (
            out for key, group in groups for out in func(key, [row for _, row in group])
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield list(zip(*output_rows))

    value_cols = [name for name in df.columns if name not in keys]
    sorted_df = (
        df.select(*keys, *value_cols)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )
    return map_batches(sorted_df, apply, schema)
