"""Partition ordered rows into shards, minimising the size of the largest shard.

Binary search finds the smallest capacity at which greedy packing fits the requested shard count.
Group sizes stay in a Spark table as running totals. A greedy pass needs only the groups near its
split points, so the search fetches a bounded number of them at a time until the result is exact.
All row-level processing uses built-in DataFrame operations.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
)

from starcast.llm.columns import digest
from starcast.llm.tables import working_tables
from starcast.operators.ordering import with_running_totals

# Storage overhead per document in bytes, in addition to its text.
RECORD_OVERHEAD = 16

# Maximum number of groups per lookup, unless the shard count exceeds a third of this value.
PROBES = 2**12


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus `RECORD_OVERHEAD`."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD


def shard_documents(documents: DataFrame, num_shards: int) -> DataFrame:
    """Shard by `stored_size` in deterministic hash order, keeping identical texts together."""
    return assign_shards(
        documents, num_shards, stored_size("text"), digest("text"), col("doc_id")
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    order: Column,
    probes: int = PROBES,
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    Shards are contiguous in `group` order and never split a group. Within a group, slots follow
    `order`, with ties broken arbitrarily. Null is treated as a regular group, and a size that is
    null or below 1 counts as 1. Among the splits that achieve the minimum capacity, a balanced one
    is chosen to avoid undersized trailing shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sized = df.select(
        struct(*(df[f"`{name}`"] for name in df.drop("shard", "slot").columns)).alias(
            "row"
        ),
        lit(0).alias("corpus"),
        group.alias("group"),
        order.alias("order"),
        greatest(size.cast("bigint"), lit(1)).alias("size"),
    )
    totals = {"end": col("size"), "rows_to_end": lit(1)}
    indexed = with_running_totals(
        sized, "corpus", ["group", "order"], totals
    ).withColumns(
        {"start": col("end") - col("size"), "rows_before": col("rows_to_end") - 1}
    )
    with working_tables(df.sparkSession) as tables:
        indexed = tables.keep(
            tables.write(indexed.drop("corpus", "order", "size"), "placed")
        )
        bounds = indexed.groupBy("group").agg(
            *(F.min(name).alias(name) for name in ("start", "rows_before")),
            *(F.max(name).alias(name) for name in ("end", "rows_to_end")),
        )
        search = _CapacitySearch(
            tables.write(bounds.drop("group"), "groups"), num_shards, probes
        )
        return _join_shard_ranges(indexed, search.first_rows())


class _CapacitySearch:
    """Finds shard split points from a table of each group's `start` and `end` offsets."""

    def __init__(self, groups: DataFrame, num_shards: int, probes: int):
        self._groups = groups
        self._shards = num_shards
        self._probes = probes
        total_size, row_count = groups.agg(F.max("end"), F.max("rows_to_end")).first()
        self._total = total_size or 0
        # Cache the group boundaries fetched so far. `_settled` holds those whose following group
        # is fully known.
        self._rows_before = {0: 0, self._total: row_count or 0}
        self._known = sorted(self._rows_before)
        self._settled = {self._total}

    def first_rows(self) -> list[int]:
        """Return the starting row offset of each shard, followed by the total row count."""
        low, high = -(-self._total // self._shards), self._total
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self._fits(middle) else (middle + 1, high)
        return [self._rows_before[split] for split in self._even_cuts(high)]

    def _fits(self, capacity: int) -> bool:
        """Return whether greedy packing fits all groups into shards of `capacity`.

        Splitting only at known boundaries gives lower bounds on the true split points, and
        splitting at any possible boundary gives upper bounds. Each lookup resolves at least the
        first uncertain split point.
        """
        while True:
            lower_bounds = self._greedy_cuts(capacity, self._known_boundary)
            upper_bounds = self._greedy_cuts(capacity, self._possible_boundary)
            if lower_bounds[-1] == self._total or upper_bounds[-1] < self._total:
                return lower_bounds[-1] == self._total
            max_gap = max(
                upper - lower for lower, upper in zip(lower_bounds, upper_bounds)
            )
            self._look_up(sorted(set(upper_bounds)), min(max_gap, capacity))

    def _greedy_cuts(
        self, capacity: int, floor_boundary: Callable[[int], int]
    ) -> list[int]:
        splits = [0]
        for _ in range(self._shards):
            splits.append(floor_boundary(splits[-1] + capacity))
        return splits[1:]

    def _known_boundary(self, position: int) -> int:
        return self._known[bisect_right(self._known, position) - 1]

    def _possible_boundary(self, position: int) -> int:
        boundary = self._known_boundary(position)
        return boundary if boundary in self._settled else position

    def _look_up(self, centres: list[int], radius: int) -> None:
        """Fetch and cache the groups at `centres` and at evenly spaced positions around them."""
        probes_per_side = max(1, (self._probes // len(centres) - 1) // 2)
        step = lit(-(-radius // probes_per_side)).cast("bigint")
        centre = col("centre")
        max_offset = step * probes_per_side
        positions = sequence(centre - max_offset, centre + max_offset, step)
        probes = _literal_rows(self._groups.sparkSession, centre=centres).select(
            explode(positions).alias("position")
        )
        width = self._total // (4 * self._probes) + 1
        ranges = _explode_range_bins(self._groups, width)
        probes = _with_range_bin(probes, width)
        matched_groups = ranges.join(
            broadcast(probes), _range_join_condition(), "left_semi"
        )
        for group in matched_groups.collect():
            self._rows_before |= {
                group.start: group.rows_before,
                group.end: group.rows_to_end,
            }
            self._settled.add(group.start)
        self._known = sorted(self._rows_before)

    def _even_cuts(self, capacity: int) -> list[int]:
        """Return split points that divide the remaining size as evenly as `capacity` allows."""
        bounds, last = self._known, len(self._known) - 1
        # Greedy packing from the end gives the earliest possible start of the last n shards.
        earliest_starts = [last]
        for _ in range(self._shards):
            earliest_starts.append(
                bisect_left(bounds, bounds[earliest_starts[-1]] - capacity)
            )
        splits = [0]
        for remaining_shards in reversed(range(self._shards)):
            start = bounds[splits[-1]]
            next_index = min(splits[-1] + 1, last)
            low = max(earliest_starts[remaining_shards], next_index)
            high = min(
                bisect_right(bounds, start + capacity) - 1, last - remaining_shards
            )
            target = start + (self._total - start) // (remaining_shards + 1)
            upper = bisect_left(bounds, target, low, max(high, low))
            splits.append(
                min(max(upper - 1, low), upper, key=lambda i: abs(bounds[i] - target))
            )
        return [bounds[split] for split in splits]


def _join_shard_ranges(df: DataFrame, row_offsets: list[int]) -> DataFrame:
    num_shards = len(row_offsets) - 1
    ranges = _literal_rows(
        df.sparkSession,
        shard=range(num_shards),
        start=row_offsets[:-1],
        end=row_offsets[1:],
    )
    width = row_offsets[-1] // num_shards + 1
    binned_ranges = _explode_range_bins(ranges.filter(col("start") < col("end")), width)
    binned_rows = _with_range_bin(
        df.select("row", col("rows_before").alias("position")), width
    )
    return binned_rows.join(broadcast(binned_ranges), _range_join_condition()).select(
        "row.*",
        col("shard").cast("int"),
        (col("position") - col("start")).alias("slot"),
    )


def _explode_range_bins(ranges: DataFrame, width: int) -> DataFrame:
    """Explode ranges into the bins of `width` they overlap, so a range join can use an equi-join."""
    bins = expr(f"sequence(`start` div {width}, (`end` - 1) div {width})")
    return ranges.withColumn("span_stretch", explode(bins))


def _with_range_bin(points: DataFrame, width: int) -> DataFrame:
    return points.withColumn("stretch", expr(f"position div {width}"))


def _range_join_condition() -> Column:
    in_range = (col("start") <= col("position")) & (col("position") < col("end"))
    return (col("span_stretch") == col("stretch")) & in_range


def _literal_rows(spark: SparkSession, **columns: Sequence[int]) -> DataFrame:
    """Build a small DataFrame of integers from a single literal in the query plan."""
    rows_json = json.dumps(
        [dict(zip(columns, values)) for values in zip(*columns.values())]
    )
    fields = ", ".join(f"`{name}`: bigint" for name in columns)
    rows_literal = from_json(lit(rows_json), f"array<struct<{fields}>>")
    return spark.sql("SELECT 1").select(inline(rows_literal))
