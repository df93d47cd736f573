"""Tests that ratings reuse binned user and business features without writing per-rating vectors."""

import numpy as np
import pytest

from starcast.features.store import FeatureStore
from starcast.models.boosting import train_and_score
from tests.support import assert_same_rows
from tests.test_packed_boosting import NO_SUBSAMPLING_SETTINGS, force_packing


def test_binned_user_and_business_features_match_unpacked_training(
    awkward, monkeypatch, scale_out
):
    store = FeatureStore.fit(awkward).materialized()
    reference_model, expected_df = train_and_score(
        store, awkward.history, NO_SUBSAMPLING_SETTINGS
    )
    force_packing(monkeypatch)
    monkeypatch.setattr("starcast.models.boosting.write_examples", pytest.fail)
    model, scored_df = train_and_score(store, awkward.history, NO_SUBSAMPLING_SETTINGS)
    assert np.count_nonzero(list(model.split_gains().values())) > 1
    assert model.training_rmse == pytest.approx(reference_model.training_rmse, abs=1e-9)
    assert_same_rows(scored_df.toArrow(), expected_df.toArrow())
