"""Skew-resistant lookup joins.

A side that passes the size check is broadcast. Otherwise both sides are shuffled and hot keys are
salted: their rows are spread over several tasks, and the matching lookup rows are replicated. AQE
skew handling alone is not enough, as it skips joins whose other side comes from an aggregation.

All other joins use an explicit strategy hint. Spark estimates size from the source files, so it
would otherwise broadcast data that was expanded after the scan or that just compresses well.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import IntegralType, StringType

from starcast.operators.sizing import (
    estimate_input_bytes,
    is_broadcastable,
    once_per_plan,
)
from starcast.session import get_shuffle_partitions

PAIR_KEYS = ["user_id", "business_id"]

# A key is hot when its row count exceeds this fraction of an average partition. It is split into
# salt buckets of that size, which are small enough that a few can safely hash to the same task.
HOT_KEY_SHARE = 0.125

# Input bytes sampled per shuffle partition to detect skew, and the minimum sampling fraction.
# Sampling affects only how rows are distributed, never the join result.
_SKEW_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_FRACTION = 0.001

_TARGET_ROWS_PER_PARTITION = 200_000


class Salting:
    """Detect the hot keys in `rows` and salt both sides of a join on them."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._on = list(on)
        hot_keys = _find_hot_keys(
            rows.select(*on), get_shuffle_partitions(rows.sparkSession)
        )
        self._hot = (
            rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )
        self.keys = self._on if self._hot is None else [*self._on, "_salt"]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of that key's salt buckets."""
        if self._hot is None:
            return rows
        # The salt must be deterministic across task retries, so use a hash and exclude doubles,
        # whose last digits can vary. Adding the partition ID separates exact duplicates.
        stable_cols = [
            f.name
            for f in rows.schema
            if isinstance(f.dataType, (StringType, IntegralType))
        ]
        row_hash = F.hash(struct(*stable_cols)).cast("bigint") + spark_partition_id()
        salt = pmod(row_hash, col("_salts"))
        return self._with_salts(rows).withColumn("_salt", salt).drop("_salts")

    def join(self, salted: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join salted rows to `lookup`, replicating its hot-key rows once per salt."""
        if self._hot is not None:
            exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
            lookup = (
                self._with_salts(lookup)
                .withColumn("_salt", exploded_salts)
                .drop("_salts")
            )
        return salted.join(lookup.hint("merge"), self.keys, how).drop("_salt")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        """Add the bucket count `_salts`. Keys are compared as structs, so null can be hot too."""
        keyed = df.withColumn("_key", struct(*self._on))
        return (
            keyed.join(broadcast(self._hot), "_key", "left")
            .drop("_key")
            .fillna({"_salts": 1})
        )


@once_per_plan
def _find_hot_keys(keys: DataFrame, partitions: int) -> pa.Table:
    """Return the hot keys and the number of salt buckets for each.

    Each hot key exceeds a fixed share of the sampled rows, so there are always fewer than
    `partitions / HOT_KEY_SHARE` of them, which makes them safe to collect and broadcast.
    """
    fraction = max(
        _MIN_SAMPLE_FRACTION,
        min(1.0, partitions * _SKEW_SAMPLE_BYTES / (estimate_input_bytes(keys) + 1)),
    )
    counts = (
        keys.sample(fraction, seed=0)
        .groupBy(keys.columns)
        .agg(count("*").alias("_rows"))
    )
    rows_per_salt = counts.select(
        ceil(F.sum("_rows") * HOT_KEY_SHARE / partitions)
    ).scalar()
    salt_counts = counts.select(
        struct(keys.columns).alias("_key"),
        ceil(col("_rows") / rows_per_salt).alias("_salts"),
    )
    return salt_counts.filter(col("_salts") > 1).toArrow()


def find_hot_key_values(rows: DataFrame, key: str, partitions: int) -> list:
    """Return the sorted values of `key` that are hot for the given number of partitions."""
    return sorted(
        hot_key[key]
        for hot_key in _find_hot_keys(rows.select(key), partitions)["_key"].to_pylist()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that has one or a few rows per join key.

    `how` is 'left', 'inner', 'left_semi' or 'left_anti'. If `rows` is expensive to compute, pass
    as `keys_from` a cheaper DataFrame that contains all its keys with a similar distribution.
    """
    on = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), on, how)
    keys = (rows if keys_from is None else keys_from).select(*on)
    if is_broadcastable(keys):
        # For a small input such as a micro-batch, pre-filter the lookup to avoid shuffling it all.
        filtered_lookup = lookup.join(broadcast(keys.distinct()), on, "left_semi")
        return rows.join(filtered_lookup.hint("merge"), on, how)
    salting = Salting(keys, on)
    return salting.join(salting.scatter(rows), lookup, how)


def join_user_and_business(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Left-join user and business columns onto each pair, leaving nulls for unknown IDs.

    Columns added by the first join are shuffled once per pair, so the wider table is joined last.
    """
    joined = pairs
    lookups = [(users, "user_id"), (businesses, "business_id")]
    for lookup, key in sorted(lookups, key=lambda entry: len(entry[0].columns)):
        joined = lookup_join(joined, lookup, key, keys_from=pairs)
    return joined.select(
        *dict.fromkeys([*pairs.columns, *users.columns, *businesses.columns])
    )


def repartition_by_key(rows: DataFrame, key: str, keys_from: DataFrame) -> DataFrame:
    """Repartition by `key` into partitions of bounded size, splitting hot keys across several.

    Use this before an aggregation whose state is larger than its input rows. Rows with the same key
    are rarely co-located, so Spark would otherwise shuffle partial aggregates for nearly every row.
    """
    keys = keys_from.select(key)
    salting = Salting(keys, [key])
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        _count_rows(keys) // _TARGET_ROWS_PER_PARTITION,
    )
    return (
        salting.scatter(rows).repartition(num_partitions, *salting.keys).drop("_salt")
    )


@once_per_plan
def _count_rows(rows: DataFrame) -> int:
    return rows.count()


class RepeatedLookup:
    """Repeated inner joins of the same rows to a changing lookup table, for iterative solvers.

    If the table is too large to broadcast, the rows are salted, shuffled and cached once, so
    later joins shuffle only the table. Use as a context manager to unpersist the cache on exit.
    """

    def __init__(self, rows: DataFrame, on: str):
        self._rows = rows
        self._on = on
        self._salting: Salting | None = None
        self._placed: DataFrame | None = None

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *_) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        if is_broadcastable(lookup):
            return self._rows.join(broadcast(lookup), self._on)
        if self._placed is None:
            self._salting = Salting(self._rows, [self._on])
            salted = self._salting.scatter(self._rows)
            keys = self._salting.keys
            num_partitions = get_shuffle_partitions(lookup.sparkSession)
            self._placed = salted.repartition(
                num_partitions, *keys
            ).sortWithinPartitions(*keys)
            self._placed.persist()
        return self._salting.join(self._placed, lookup, "inner")
