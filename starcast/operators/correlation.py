"""Pearson correlations between many columns, using pairwise-complete observations."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from starcast.functions.numbers import clip, snap_to_zero, is_non_constant

# Per-partition moments of a column pair. Squares and products are centered on the partition means.
_MOMENTS_SCHEMA = (
    "name_a string, name_b string, n double, products double, "
    "mean_a double, squares_a double, min_a double, max_a double, "
    "mean_b double, squares_b double, min_b double, max_b double"
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and `correlation` for each unordered column pair in a single pass.

    The correlation is null if either column is constant on the pair's complete rows. Thousands of
    `corr` aggregates would not compile, so each partition is reduced to one row per pair using
    matrix products, and Spark merges those partial aggregates.
    """
    names = sorted(columns)
    numeric_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in names))
    moments = numeric_df.mapInArrow(_make_partition_moments_fn(names), _MOMENTS_SCHEMA)
    n = col("n")
    window = Window.partitionBy("name_a", "name_b")

    def center_mean(mean: str) -> Column:
        return col(mean) - try_divide(
            F.sum(n * col(mean)).over(window), F.sum(n).over(window)
        )

    def merge_moments(moment_col: str, left: str, right: str) -> Column:
        return F.sum(col(moment_col) + n * col(f"gap_{left}") * col(f"gap_{right}"))

    denom = sqrt(
        merge_moments("squares_a", "a", "a") * merge_moments("squares_b", "b", "b")
    )
    correlation = when(
        is_non_constant(F.min("min_a"), F.max("max_a"))
        & is_non_constant(F.min("min_b"), F.max("max_b")),
        snap_to_zero(
            clip(try_divide(merge_moments("products", "a", "b"), denom), -1.0, 1.0)
        ),
    )
    return (
        moments.withColumns(
            {"gap_a": center_mean("mean_a"), "gap_b": center_mean("mean_b")}
        )
        .groupBy("name_a", "name_b")
        .agg(F.sum(n).cast("bigint").alias("n_rows"), correlation.alias("correlation"))
    )


def _make_partition_moments_fn(names: list[str]) -> Callable:
    """Build a function that reduces a partition's batches to `_MOMENTS_SCHEMA` rows.

    The function is a closure so that it is serialized by value when sent to the executors.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry [i, j] of each matrix describes column i on the rows where column j has a value.
        n, products, sums, squares = np.zeros((4, len(names), len(names)))
        mins = np.full_like(n, np.inf)
        maxs = np.full_like(n, -np.inf)
        # Shift values by the first batch's means to avoid catastrophic cancellation.
        shift = np.zeros(len(names))
        for batch in batches:
            values = np.column_stack(
                [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            )
            has_value = ~np.isnan(values)
            if not n.any():
                shift = np.nansum(values, axis=0) / np.maximum(has_value.sum(axis=0), 1)
            mask = has_value.astype(float)
            shifted = np.where(has_value, values - shift, 0.0)
            n += mask.T @ mask
            products += shifted.T @ shifted
            sums += shifted.T @ mask
            squares += (shifted**2).T @ mask

            is_complete = has_value.all(axis=0)
            subsets = [(np.flatnonzero(is_complete), values)]
            subsets += [
                ([j], values[has_value[:, j]]) for j in np.flatnonzero(~is_complete)
            ]
            for col_indices, subset in subsets:
                batch_min = np.fmin.reduce(subset, axis=0, initial=np.inf)
                batch_max = np.fmax.reduce(subset, axis=0, initial=-np.inf)
                mins[:, col_indices] = np.minimum(
                    mins[:, col_indices], batch_min[:, None]
                )
                maxs[:, col_indices] = np.maximum(
                    maxs[:, col_indices], batch_max[:, None]
                )

        means = sums / np.maximum(n, 1)
        stats = {
            "mean": shift[:, None] + means,
            "squares": squares - sums * means,
            "min": mins,
            "max": maxs,
        }
        a, b = np.triu_indices(len(names), 1)
        output = {
            "name_a": np.take(names, a),
            "name_b": np.take(names, b),
            "n": n[a, b],
        }
        output["products"] = (products - sums * means.T)[a, b]
        for side, indices in (("a", (a, b)), ("b", (b, a))):
            output |= {
                f"{stat}_{side}": matrix[indices] for stat, matrix in stats.items()
            }
        yield pa.RecordBatch.from_pydict(output)

    return compute_moments
