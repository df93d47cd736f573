"""Per-group deduplication, running totals and ranks that never put a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from starcast.session import get_shuffle_partitions
from starcast.storage.scratch import materialize


def get_latest_records(
    records: DataFrame, key: str, order_by: str = "line_no"
) -> DataFrame:
    """Return the latest record for each key, according to `order_by`.

    This uses an aggregation, so each task shuffles at most one record per key.
    """
    value_cols = [name for name in records.columns if name != key]
    latest = records.groupBy(key).agg(
        max_by(struct(*value_cols), order_by).alias("record")
    )
    return latest.select(key, "record.*")


def with_running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a column per weight with its running total within the group, including the current row.

    `group_col` must not be null, and ties in `order_by` are broken arbitrarily. The input is
    range-partitioned into roughly equal parts. Totals are computed within each partition and then
    offset by the group's totals from preceding partitions.
    """
    # The source partition ID acts as a tiebreaker, so exact duplicates don't all land in one range.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    with_partition_id = df.withColumn("_range", spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(
        num_partitions, group_col, *order_by, "_range"
    )
    # Range boundaries are sampled, so materialize the assignment before reading it twice.
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )

    totals = partitioned.groupBy(group_col, "_range").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    preceding = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = struct(*(F.sum(name).over(preceding).alias(name) for name in weights))
    has_preceding = count("*").over(preceding) > 0
    offsets = totals.select(
        group_col, "_range", when(has_preceding, offset).alias("_carried")
    )
    # At most one row per range, since only its first group can continue from a preceding range.
    offsets = broadcast(offsets.filter(col("_carried").isNotNull()))

    partition_window = Window.partitionBy("_range", group_col).orderBy(*order_by)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = (
        (
            F.sum(weight).over(running_window) + coalesce(col("_carried")[name], lit(0))
        ).alias(name)
        for name, weight in weights.items()
    )
    repartitioned = partitioned.repartitionById(num_partitions, "_range")
    return repartitioned.join(offsets, [group_col, "_range"], "left").select(
        *df.columns, *running_totals
    )


def with_group_rank(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group."""
    return with_running_totals(df, group_col, order_by, {output_col: lit(1)})
