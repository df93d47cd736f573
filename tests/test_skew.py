"""Tests that lookup joins, ranking and pagination stay correct and balanced under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, spark_partition_id
from starcast.operators.history import paginate_user_ratings
from starcast.operators.joins import RepeatedLookup, lookup_join
from starcast.operators.ordering import with_group_rank
from starcast.operators.sizing import estimate_input_bytes, is_broadcastable
from starcast.session import create_local_dataframe, session_settings
from starcast.storage.scratch import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 9000

# Disable AQE, which would coalesce the tiny test partitions and hide the row distribution.
FIXED_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return rows where a third have hot key 0 and a few keys are null or missing from `table`."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 <> 1 THEN id % 1100 END AS key"
    )
    return spark.range(0, NUM_ROWS, 1, 60).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(1000).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, table, how, either_plan):
    assert collect_sorted_rows(
        lookup_join(skewed, table, "key", how)
    ) == collect_sorted_rows(skewed.join(table, "key", how))


@pytest.mark.parametrize(
    "columns",
    [["id", "key"], ["key"], ["id", "nullif(key, 0) AS key"]],
    ids=["distinct rows", "copies", "null key"],
)
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed, table, columns
):
    df = skewed.selectExpr(*columns)
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        assert get_max_partition_fraction(df.join(table, "key", "left")) > 1 / 3
        assert get_max_partition_fraction(lookup_join(df, table, "key")) < 1 / 8


def test_broadcast_requires_known_size_below_threshold(spark, skewed, table):
    small_df = create_local_dataframe(spark, [(1,), (1,), (5000,)], "key bigint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert is_broadcastable(small_df)
        assert not is_broadcastable(table.filter("key < 3"))
        assert not is_broadcastable(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "key bigint")
        )
        joined_df = lookup_join(small_df, table, "key")
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == [(1, 2), (1, 2), (5000, None)]


@pytest.mark.parametrize("limit", ["100k", "200k"], ids=["many keys", "few keys"])
def test_rows_exploded_from_small_scan_are_not_broadcast(spark, limit):
    lookup_df = materialize(
        spark.range(0, NUM_ROWS, 1, 1).selectExpr("id AS key", "1L AS value"), "homes"
    )
    exploded_df = lookup_df.selectExpr("key", "explode(sequence(1, 60)) AS visit")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup_join(
            exploded_df, lookup_df, "key", "inner", keys_from=lookup_df
        )
        assert "BroadcastHashJoin Inner" not in get_physical_plan(joined_df)
        assert joined_df.count() == 60 * NUM_ROWS


def test_broadcast_check_uses_row_size_not_file_size(spark):
    duplicates_df = materialize(
        spark.range(0, 50_000, 1, 1).select(lit("x" * 500).alias("text")), "x"
    )
    numbers_df = materialize(spark.range(0, 50_000, 1, 1), "numbers")
    assert estimate_input_bytes(duplicates_df) < 10_000
    assert not is_broadcastable(duplicates_df)
    assert is_broadcastable(numbers_df)
    assert not is_broadcastable(
        numbers_df.selectExpr("map(id, array_repeat(id, 50)) AS widened")
    )


def test_group_rank_distributes_hot_key_in_highly_compressed_input(spark):
    rating_exprs = "'u' AS user_id", "'b' AS business_id", "4D AS stars"
    duplicates_df = materialize(
        spark.range(0, 3_000_000, 1, 8).selectExpr(*rating_exprs), "copies"
    )
    assert estimate_input_bytes(duplicates_df) < 100_000
    ranked_df = with_group_rank(
        duplicates_df, "user_id", ["business_id", "stars"], "place"
    )
    partition_stats = (
        ranked_df.groupBy(spark_partition_id())
        .agg(count("place"), F.max("place"))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) <= 3_000_000 / 4


def test_repeated_lookup_reflects_updated_table(skewed, table, scale_out):
    with RepeatedLookup(skewed, "key") as lookup:
        for lookup_df in (table, table.withColumn("value", -col("value"))):
            assert collect_sorted_rows(lookup.join(lookup_df)) == collect_sorted_rows(
                skewed.join(lookup_df, "key")
            )


def test_group_rank_matches_row_number_without_partition_skew(spark, skewed):
    df = skewed.dropna()
    expected_rank = row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        ranked_df = with_group_rank(df, "key", [desc("id")], "place")
        assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
            df.withColumn("place", expected_rank)
        )
        assert get_max_partition_fraction(ranked_df) < 1 / 6


def test_concatenated_pages_match_sorted_user_ratings(awkward, either_plan):
    ratings_by_user = {}
    for user_id, _, entries in sorted(
        paginate_user_ratings(awkward.history, page_size=40).collect()
    ):
        assert len(entries) <= 40
        ratings_by_user.setdefault(user_id, []).extend(entries)
    flattened = [
        (user_id, *entry)
        for user_id, entries in ratings_by_user.items()
        for entry in entries
    ]
    assert flattened == sorted(tuple(row) for row in awkward.history.collect())
