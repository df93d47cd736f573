"""The rating model: Spark ML's gradient-boosted regression trees over named features."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.features.store import FeatureStore
from starcast.functions.metrics import prediction_error, rmse
from starcast.functions.numbers import clip
from starcast.models.bins import CODES, Binning, PackedExamples
from starcast.models.examples import limit_partition_size, should_pack, write_examples
from starcast.models.histograms import fit_histogram_gbt
from starcast.storage.scratch import resolve_checkpoint_root, materialize
from starcast.storage.versions import VersionedFolder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. The defaults match the production model.

    Spark's trees have no L1 or L2 penalty on leaf values; `min_leaf_rows` regularizes them instead.
    A nonzero `stopping_share` enables early stopping: that fraction of the pairs is held out, and
    training stops as soon as a tree fails to reduce the validation error.
    """

    trees: int = 500
    learning_rate: float = 0.1
    max_depth: int = 6
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 50
    max_bins: int = 64
    stopping_share: float = 0.0
    seed: int = 17

    def regressor(self) -> GBTRegressor:
        early_stopping_params = {
            "validationIndicatorCol": "_held_out",
            "validationTol": 0.0,
        }
        return GBTRegressor(
            featuresCol="_features",
            labelCol="stars",
            predictionCol="_value",
            lossType="squared",
            maxIter=self.trees,
            # Spark fits each tree to the gradient of the squared error, twice the residual.
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
            **(early_stopping_params if self.stopping_share else {}),
        )

    def binning(self) -> Binning:
        return Binning(self.max_bins, self.stopping_share, self.seed)

    def packs(self, df: DataFrame, feature_names: Sequence[str]) -> bool:
        """Return whether `df` is large enough to train on packed bins instead of `regressor`."""
        return self.max_bins <= CODES and should_pack(df, len(feature_names))


# The production settings with fewer trees. Spark gives the first tree full weight, so ten trees
# already come within a few percent of the production model's validation error.
QUICK_SETTINGS = BoostingSettings(trees=10)

# For comparing feature sets. Subsampling is disabled because its noise would outweigh the effect
# of a single feature, and the higher learning rate lets ten trees make use of weak features.
COMPARISON_SETTINGS = BoostingSettings(
    trees=10, learning_rate=0.3, max_depth=5, row_share=1.0, feature_share=1.0
)


class StoreMismatchError(ValueError):
    """Raised when a feature store does not match the features that a model was trained on."""


@dataclass(frozen=True)
class RatingModel:
    """Fitted trees with the feature order and the category vocabulary that they rely on."""

    trees: GBTRegressionModel
    feature_names: tuple[str, ...]
    vocabulary: tuple[str, ...]
    settings: BoostingSettings
    training_rmse: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_names: Sequence[str],
        vocabulary: Sequence[str],
        settings: BoostingSettings,
        packed: PackedExamples | None = None,
    ) -> "RatingModel":
        """Fit a model that predicts `stars` from a `features` array ordered by `feature_names`.

        `train_df` must be materialized. Boosting aligns checkpointed residuals with rows by
        position, so a lost partition must be recomputed in the same order. If `packed` is
        provided, `train_df` is not read.
        """
        if not packed and settings.packs(train_df, feature_names):
            packed = settings.binning().pack_table(train_df)
        if packed:
            trees, training_rmse = fit_histogram_gbt(packed, settings)
            _log.info("training RMSE %.4f", training_rmse)
        else:
            trees = _fit_gbt(train_df, settings)
            training_rmse = _training_rmse(
                _predict_with_trees(trees, train_df, "fitted")
            )
        return cls(
            trees, tuple(feature_names), tuple(vocabulary), settings, training_rmse
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load the latest committed model version from `path`."""
        folder = VersionedFolder(spark, path)
        manifest = folder.manifest()
        return cls(
            GBTRegressionModel.read()
            .session(spark)
            .load(folder.path_of(manifest["trees"])),
            tuple(manifest["feature_names"]),
            tuple(manifest["vocabulary"]),
            BoostingSettings(**manifest["settings"]),
            manifest["training_rmse"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version."""
        folder = VersionedFolder(spark, path)
        previous_version = folder.latest()
        trees_dir = folder.new_name("trees")
        self.trees.write().session(spark).save(folder.path_of(trees_dir))
        manifest = {
            "trees": trees_dir,
            "feature_names": self.feature_names,
            "vocabulary": self.vocabulary,
            "settings": asdict(self.settings),
            "training_rmse": self.training_rmse,
        }
        folder.publish(manifest, previous_version)

    def with_value(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the unclipped prediction for each row's `features` as `output_column`."""
        return _predict_with_trees(self.trees, df, output_column)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column computed from `features` and clipped to the star scale."""
        scored = self.with_value(df, "prediction")
        return scored.withColumn("prediction", clip(col("prediction")))

    def rmse_on(self, df: DataFrame) -> float | None:
        """Return the RMSE of the clipped predictions on labeled rows with a `features` column."""
        return self.predict(df).agg(rmse(prediction_error())).first()[0]

    def rmse_by_size(self, df: DataFrame) -> list[float]:
        """Return the unclipped RMSE on labeled rows after each boosting iteration."""
        squared_errors = self.trees.evaluateEachIteration(
            _with_ml_vector(df), "squared"
        )
        return list(map(math.sqrt, squared_errors))

    def check_store(self, store: FeatureStore) -> None:
        """Raise `StoreMismatchError` if the store's features differ from those used in training."""
        if store.feature_names != self.feature_names:
            raise StoreMismatchError(
                "the model and the store differ in their feature order"
            )
        if store.vocabulary != self.vocabulary:
            raise StoreMismatchError(
                "the model and the store differ in their category vocabulary"
            )

    def score(self, store: FeatureStore, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` for each user-business pair."""
        self.check_store(store)
        return self.predict(store.with_vectors(pairs)).select(
            *pairs.columns, "prediction"
        )

    def split_gains(self) -> dict[str, float]:
        """Return each feature's importance: its share of the reduction in training error."""
        return dict(
            zip(
                self.feature_names, self.trees.featureImportances.toArray(), strict=True
            )
        )


def train_model(
    store: FeatureStore, ratings: DataFrame, settings: BoostingSettings
) -> RatingModel:
    """Train a model on the ratings using all features in the store."""
    if settings.packs(ratings, store.feature_names):
        packed = settings.binning().pack_ratings(store, ratings)
        return RatingModel.fit(
            ratings, store.feature_names, store.vocabulary, settings, packed
        )
    train_df = write_examples(store.with_vectors(ratings).select("stars", "features"))
    return RatingModel.fit(train_df, store.feature_names, store.vocabulary, settings)


def train_and_score(
    store: FeatureStore, ratings: DataFrame, settings: BoostingSettings
) -> tuple[RatingModel, DataFrame]:
    """Train a model as `train_model` does, scoring the ratings only once.

    Return the model and the ratings with their unclipped predictions in a `fitted` column.
    """
    if settings.packs(ratings, store.feature_names):
        model = train_model(store, ratings, settings)
        fitted = model.with_value(store.with_vectors(ratings), "fitted")
        return model, materialize(fitted.drop("features"), "fitted")
    train_df = write_examples(store.with_vectors(ratings))
    trees = _fit_gbt(train_df, settings)
    fitted = materialize(
        _predict_with_trees(trees, train_df, "fitted").drop("features"), "fitted"
    )
    train_rmse = _training_rmse(fitted)
    return (
        RatingModel(trees, store.feature_names, store.vocabulary, settings, train_rmse),
        fitted,
    )


def _fit_gbt(train_df: DataFrame, settings: BoostingSettings) -> GBTRegressionModel:
    resolve_checkpoint_root(train_df.sparkSession)
    held_out = settings.binning().is_held_out("features")
    with limit_partition_size(train_df):
        return settings.regressor().fit(
            _with_ml_vector(train_df).withColumn("_held_out", held_out)
        )


def _training_rmse(fitted: DataFrame) -> float:
    train_rmse = fitted.agg(rmse(prediction_error("fitted"))).first()[0]
    _log.info("training RMSE %.4f", train_rmse)
    return train_rmse


def _with_ml_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_features", array_to_vector(col("features")))


def _predict_with_trees(
    trees: GBTRegressionModel, df: DataFrame, output_column: str
) -> DataFrame:
    scored = trees.transform(_with_ml_vector(df))
    return scored.select(*df.columns, col("_value").alias(output_column, metadata={}))
