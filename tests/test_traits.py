"""Traits are averaged without being exploded, and category passes do not need one row per business."""

import numpy as np
import pytest

from starcast.features.traits import to_dense_vector, mean_traits
from starcast.session import create_local_dataframe, session_settings
from tests.support import get_physical_plan

TRAITS_SCHEMA = "business_id string, traits map<string, double>"
TRAIT_ROWS = [
    ("a", {"x": 1.0, "y": 0.0}),
    ("b", {"z": 6.0, "x": 4.0}),
    ("c", {}),
    ("d", None),
]


def test_mean_traits_averages_over_all_ratings_without_exploding_traits(
    spark, either_plan
):
    rating_rows = [
        ("u", "a"),
        ("u", "a"),
        ("u", "b"),
        ("v", "b"),
        ("v", "gone"),
        ("w", "c"),
        ("w", "d"),
    ]
    history_df = create_local_dataframe(
        spark, rating_rows * 3, "user_id string, business_id string"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        means_df = mean_traits(
            history_df,
            create_local_dataframe(spark, TRAIT_ROWS, TRAITS_SCHEMA),
            ["x", "y", "z"],
        )
        assert dict(means_df.collect()) == {
            "u": {"user:x": 2.0, "user:y": 0.0, "user:z": 2.0},
            "v": {"user:x": 2.0, "user:z": 3.0},
            "w": None,
        }
    assert "explode(traits" not in get_physical_plan(means_df)


def test_mean_traits_returns_null_when_there_are_no_traits(spark):
    history_df = create_local_dataframe(
        spark, [("u", "c")], "user_id string, business_id string"
    )
    means_df = mean_traits(
        history_df, create_local_dataframe(spark, TRAIT_ROWS[2:], TRAITS_SCHEMA), []
    )
    assert dict(means_df.collect()) == {"u": None}


def test_to_dense_vector_includes_only_requested_traits(spark, monkeypatch):
    monkeypatch.setattr("starcast.features.traits._CELLS_PER_BATCH", 2)
    traits_df = create_local_dataframe(spark, TRAIT_ROWS, TRAITS_SCHEMA).coalesce(1)
    vectors_df = traits_df.select("business_id", to_dense_vector("traits", ["z", "x"]))
    assert dict(vectors_df.collect()) == {
        "a": [0, 1],
        "b": [6, 4],
        "c": [0, 0],
        "d": [0, 0],
    }
