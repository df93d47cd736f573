"""End-to-end feature store tests, from raw files to hand-computed feature rows."""

import datetime
import json

import numpy as np
import pandas as pd
import pytest

from starcast.features.export import NAMES_FILE, write_feature_matrix
from starcast.features.store import FeatureStore
from starcast.sources.delivery import Delivery, load_delivery
from starcast.storage.versions import VersionedFolder
from tests.datasets import rating, write_files


def business(business_id, stars, review_count, latitude, longitude, **fields) -> dict:
    stats = {"stars": stars, "review_count": review_count}
    return {
        "business_id": business_id,
        "latitude": latitude,
        "longitude": longitude,
        **stats,
        **fields,
    }


# Synthetic input data, small enough to verify by hand.
RECORDS = {
    "business.json": [
        business("b1", 4.0, 10, 0.001, 0.001, city="A", categories="Food, Bars")
        | {"attributes": {"RestaurantsPriceRange2": "3", "HasTV": True}},
        business("b2", 2.0, 30, -0.001, -0.001, city="A", categories="Food", is_open=0),
        business("b3", 5.0, 0, 0.006, 0.001, city=None, categories="Spa", is_open=None),
        business("b4", 3.5, 20, 0.02, 0.001, city="B", categories="Food,Bars"),
        business("b5", 2.0, 40, None, None, categories=None),
    ],
    "user.json": [
        {
            "user_id": "u1",
            "average_stars": 4.0,
            "review_count": 10,
            "member_since": "2010-1-1",
        },
        {
            "user_id": "u2",
            "average_stars": 1.0,
            "review_count": 1,
            "member_since": "2010-01-31",
        },
        {"user_id": "u2", "average_stars": 3.0, "review_count": 5, "fans": 2},
        {"user_id": "u3", "average_stars": 2.6, "review_count": 1, "member_since": ""},
    ],
    "checkin.json": [
        {"business_id": "b1", "time": {"Mon-1": 2, "Tue-2": 3}},
        {"business_id": "b2", "time": {"Mon-1": 9}},
        {"business_id": "b2", "time": {"Fri-3": 1}},
    ],
    "photo.json": [{"business_id": business_id} for business_id in ("b1", "b1", "b4")],
    "tip.json": [{"business_id": business_id} for business_id in ("b2", "bX")],
}
RATINGS = {
    "train.csv": ["header", "u1,b1,5", "u1,b2,3", "u2,b5,1", "u2,bX,4", "u9,b1,2"],
    "val.csv": ["header", "u1,b1,4"],
    "test.csv": [
        "header",
        "u1,b1",
        "u2,b5",
        "u3,b3",
        "u9,bX",
        "u1,b2",
        "u1,b4",
        "uY,bY",
    ],
}

DEFAULT_USER_FEATURES = [3.2, 0, 0, 0, 3.3, 0, 2, 0, 0]
EXPECTED_USERS = {
    "u1": [4, 10, 30, 0, 10 / 3, 50 / 3, 8 / 3, 0.001 / 3, 0.001 / 3],
    "u2": [3, 5, 0, 2, 2.65, 20, 2, 0, 0],
    "u3": [2.6, 1, 0, 0, 3.3, 0, 2, 0, 0],
    "u9": DEFAULT_USER_FEATURES,
    "uY": DEFAULT_USER_FEATURES,
}
EXPECTED_BUSINESSES = {
    "b1": [4, 10, 3, 1, 3, 0.001, 0.001, 5, 2, 0, 1, 3.25, 2, 3, 4, 1, 1, 0, 0],
    "b2": [2, 30, 3, 0, 2, -0.001, -0.001, 1, 0, 1, 0, 17 / 6, 2, 3, 4, 1, 0, 0, 0],
    "b3": [5, 0, 5, None, 2, 0.006, 0.001, 0, 0, 0, 0, 3.3, 1, 3, 4, 0, 0, 1, 0],
    "b4": [3.5, 20, 3.5, 1, 2, 0.02, 0.001, 0, 1, 0, 0, 3.3, 1, 1, 4, 0, 0, 0, 1],
    "b5": [2, 40, 2, 1, 2, 0, 0, 0, 0, 0, 0, 3.3, 1.5, 3, 4, 0, 0, 0, 0],
    "bX": [3.3, 0, 2, 1, 2, 0, 0, 0, 0, 1, 0, 3.3, 1.5, 3, 4, 0, 0, 0, 0],
    "bY": [3.3, 0, 2, 1, 2, 0, 0, 0, 0, 0, 0, 3.3, 1.5, 3, 4, 0, 0, 0, 0],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by-hand")
    files = RATINGS | {
        name: list(map(json.dumps, rows)) for name, rows in RECORDS.items()
    }
    return load_delivery(
        Delivery(spark, write_files(base_dir / "in", files)), str(base_dir / "tables")
    )


@pytest.fixture(scope="module")
def store(loaded):
    return FeatureStore.fit(loaded).materialized()


def test_features_match_hand_computed_values(loaded, store):
    rows = store.with_features(loaded.test).collect()
    assert len(rows) == 7
    for row in rows:
        expected = (
            EXPECTED_USERS[row.user_id]
            + EXPECTED_BUSINESSES[row.business_id]
            + [0] * 26
        )
        assert [row[name] for name in store.feature_names] == pytest.approx(expected)


def test_vocabulary_breaks_ties_by_first_occurrence(store):
    assert store.vocabulary == ("Food", "Bars", "Spa", "Food,Bars")


def test_superseded_record_can_set_tenure_reference_date(store):
    assert store.users.reference_date == datetime.date(2010, 1, 31)


def test_unpublished_store_cannot_be_loaded(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionedFolder, "publish", lambda *_: None)
    with pytest.raises(FileNotFoundError):
        store.save(str(tmp_path))
    assert list(tmp_path.glob("data/*/*.parquet"))
    with pytest.raises(FileNotFoundError):
        FeatureStore.load(spark, str(tmp_path))


def test_feature_matrix_is_written_with_feature_names(loaded, store, tmp_path):
    matrix_df = write_feature_matrix(store, loaded.test, str(tmp_path / "matrix"))
    names = json.loads((tmp_path / "matrix" / NAMES_FILE).read_text())["feature_names"]
    features = dict(
        zip(names, matrix_df.where("business_id = 'b3'").first().features, strict=True)
    )
    assert (len(features), features["is_open"], features["business_stars"]) == (
        54,
        -1.0,
        5.0,
    )
