"""Tests that training on packed bins yields the same trees as Spark ML without its row cache."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from starcast.models.boosting import BoostingSettings, RatingModel
from starcast.models.explanations import with_contributions
from starcast.session import create_local_dataframe
from starcast.storage.scratch import materialize
from tests.test_lost_work import losing_cached_blocks

NO_SUBSAMPLING_SETTINGS = BoostingSettings(
    trees=3, max_depth=3, row_share=1.0, feature_share=1.0
)
FEATURE_NAMES = "abcdef"


def force_packing(monkeypatch) -> None:
    monkeypatch.setattr("starcast.models.examples.UNPACKED_BYTES", 0)
    monkeypatch.setattr("starcast.models.bins.BLOCK_ROWS", 100)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("rows were cached unpacked")
    )


@pytest.fixture(scope="module")
def table(spark):
    """Return training data with continuous, sparse, binary, discrete and constant features."""
    a, b, c, d, e, noise = np.random.default_rng(5).random((6, 2000))
    features = np.column_stack(
        [a, b * (b > 0.7), c > 0.5, d > 0.8, e // 0.2, np.ones(2000)]
    )
    stars = features @ [2, 1, 1, 1, 0.3, 0] + noise
    rows = zip(stars.tolist(), features.tolist())
    return materialize(
        create_local_dataframe(spark, rows, "stars double, features array<double>"),
        "rows",
    )


def test_packed_training_matches_spark_ml(spark, table, monkeypatch, tmp_path):
    reference_model = RatingModel.fit(table, FEATURE_NAMES, (), NO_SUBSAMPLING_SETTINGS)
    force_packing(monkeypatch)
    RatingModel.fit(table, FEATURE_NAMES, (), NO_SUBSAMPLING_SETTINGS).save(
        spark, str(tmp_path)
    )
    model = RatingModel.load(spark, str(tmp_path))
    assert model.training_rmse == pytest.approx(reference_model.training_rmse, abs=1e-9)
    assert model.rmse_by_size(table) == pytest.approx(
        reference_model.rmse_by_size(table), abs=1e-9
    )
    assert model.split_gains() == pytest.approx(reference_model.split_gains(), abs=1e-9)
    scored_df = reference_model.with_value(model.with_value(table, "ours"), "theirs")
    pdf = with_contributions(scored_df, model, str(tmp_path)).toPandas()
    assert np.allclose(pdf.ours, pdf.theirs, 0, 1e-9)
    assert np.allclose(pdf.base_value + pdf.contributions.map(sum), pdf.theirs, 0, 1e-9)


def test_subsampled_training_is_deterministic_when_cached_blocks_are_lost(
    spark, table, monkeypatch
):
    force_packing(monkeypatch)
    monkeypatch.setattr("starcast.models.histograms._TREES_PER_CHECKPOINT", 2)
    settings = BoostingSettings(trees=5, max_depth=1)
    packed = settings.binning().pack_table(table)
    reference_model = RatingModel.fit(table, FEATURE_NAMES, (), settings, packed)
    with losing_cached_blocks(spark) as dropped:
        recovered_model = RatingModel.fit(table, FEATURE_NAMES, (), settings, packed)
    assert sum(dropped) > 0
    assert recovered_model.training_rmse == reference_model.training_rmse
    assert recovered_model.rmse_by_size(table)[-1] == pytest.approx(
        recovered_model.training_rmse
    )


def test_packed_early_stopping_matches_spark_ml(table, monkeypatch):
    noise_df = table.selectExpr(
        "double(pmod(xxhash64(stars), 1000)) AS stars", "features"
    )
    settings = replace(
        NO_SUBSAMPLING_SETTINGS, trees=30, learning_rate=1.0, stopping_share=0.3
    )
    reference_model = RatingModel.fit(noise_df, FEATURE_NAMES, (), settings)
    force_packing(monkeypatch)
    monkeypatch.setattr("starcast.models.histograms._MOST_COLLECTED", 0)
    model = RatingModel.fit(noise_df, FEATURE_NAMES, (), settings)
    assert model.trees.getNumTrees == reference_model.trees.getNumTrees < 30
    assert model.training_rmse == pytest.approx(reference_model.training_rmse, abs=1e-9)
