"""Feature store that keeps features consistent between training and scoring."""

import json
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, create_map, expr, from_json, lit

from starcast.features.business import (
    BusinessFeatures,
    fit_business_features,
    fill_missing_features,
)
from starcast.features.summary import BusinessSummary
from starcast.features.traits import to_dense_vector
from starcast.features.user import UserFeatures, fit_user_features
from starcast.operators.businesses import mean_stars
from starcast.operators.joins import join_user_and_business
from starcast.operators.profiles import select_business_facts
from starcast.operators.sizing import increase_parallelism
from starcast.session import run_in_parallel
from starcast.sources.dataset import Dataset
from starcast.storage.scratch import create_scratch_folder
from starcast.storage.versions import VersionedFolder

# Sentinel passed to the model for a null feature; only `is_open` is nullable.
MISSING_VALUE = -1

# Map columns holding the sparse features (traits), which come last in each table's feature order.
USER_TRAITS = "user_traits"
BUSINESS_TRAITS = "business_traits"


@dataclass(frozen=True)
class FeatureStore:
    """User and business feature tables, joined to pairs on `user_id` and `business_id`."""

    users: UserFeatures
    businesses: BusinessFeatures

    @classmethod
    def fit(cls, dataset: Dataset, history: DataFrame | None = None) -> "FeatureStore":
        """Fit on a dataset, building user profiles from `history` (default: `dataset.history`).

        The tables are lazy. Save the store before reusing it to avoid recomputation.
        """
        history = dataset.history if history is None else history
        summary = BusinessSummary.of(
            dataset.businesses, dataset.activity_events
        ).materialized()
        facts = select_business_facts(summary.listings)
        business_mean = mean_stars(summary.listings)
        feature_sets = run_in_parallel(
            dataset.spark,
            lambda: fit_user_features(dataset.users, history, facts, business_mean),
            lambda: fit_business_features(summary, business_mean),
        )
        return cls(*feature_sets)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStore":
        """Load the latest published version of the store at `path`."""
        folder = VersionedFolder(spark, path)
        manifest = folder.manifest()
        return cls(
            UserFeatures.read(folder, manifest["users"]),
            BusinessFeatures.read(folder, manifest["businesses"]),
        )

    def save(self, path: str) -> "FeatureStore":
        """Publish all tables as a single new version, and return the store reloaded from `path`."""
        spark = self.users.table.sparkSession
        folder = VersionedFolder(spark, path)
        previous_version = folder.latest()
        users, businesses = run_in_parallel(
            spark,
            lambda: self.users.write(folder),
            lambda: self.businesses.write(folder),
        )
        folder.publish({"users": users, "businesses": businesses}, previous_version)
        return self.load(spark, path)

    def materialized(self) -> "FeatureStore":
        """Materialize the store in scratch storage, for jobs that only need it temporarily."""
        return self.save(create_scratch_folder(self.users.table.sparkSession, "store"))

    @property
    def feature_names(self) -> tuple[str, ...]:
        return (*self.users.fallbacks, *self.businesses.fallbacks)

    @property
    def vocabulary(self) -> tuple[str, ...]:
        return tuple(self.businesses.vocabulary)

    def with_only(self, names: Collection[str]) -> "FeatureStore":
        """Return a store restricted to the named features, e.g. after feature elimination."""
        feature_sets = (
            replace(
                features,
                fallbacks={k: v for k, v in features.fallbacks.items() if k in names},
            )
            for features in (self.users, self.businesses)
        )
        return FeatureStore(*feature_sets)

    def with_features(self, pairs: DataFrame) -> DataFrame:
        """Add feature columns, using fallbacks for unknown ids. Traits stay in two map columns."""
        joined = join_user_and_business(
            increase_parallelism(pairs), self.users.table, self.businesses.table
        )
        available_cols = set(joined.columns)
        fallbacks = self.users.fallbacks | self.businesses.fallbacks
        fallbacks = {
            name: value for name, value in fallbacks.items() if name in available_cols
        }
        map_cols = (
            coalesce(name, create_map()).alias(name)
            for name in (USER_TRAITS, BUSINESS_TRAITS)
            if name in available_cols
        )
        return fill_missing_features(joined, fallbacks).select(
            *pairs.columns, *fallbacks, *map_cols
        )

    def with_vectors(self, pairs: DataFrame) -> DataFrame:
        """Add a `features` array of doubles, in `feature_names` order.

        The two subvectors are assembled once per user or business rather than once per pair.
        """
        tables, vector_cols, fallbacks = zip(*self.halves())
        subvectors = map(coalesce, vector_cols, map(_literal_array, fallbacks))
        joined = join_user_and_business(increase_parallelism(pairs), *tables)
        return joined.select(*pairs.columns, concat(*subvectors).alias("features"))

    def halves(self) -> Iterator[tuple[DataFrame, str, list]]:
        """Yield (vectors by id, vector column name, fallback vector) for users, then businesses."""
        for key, traits_col, features in (
            ("user_id", USER_TRAITS, self.users),
            ("business_id", BUSINESS_TRAITS, self.businesses),
        ):
            vector = _assemble_features(
                features.table, list(features.fallbacks), traits_col
            )
            name = f"{key}_features"
            yield features.table.select(key, vector.alias(name)), name, list(
                features.fallbacks.values()
            )


def _assemble_features(table: DataFrame, names: list[str], traits_col: str) -> Column:
    columns = set(table.columns)
    exprs = [
        f"double(coalesce({name}, {MISSING_VALUE}))"
        for name in names
        if name in columns
    ]
    dense_vector = expr(f"array({', '.join(exprs)})")
    if not (trait_names := names[len(exprs) :]):
        return dense_vector
    return concat(dense_vector, to_dense_vector(traits_col, trait_names))


def _literal_array(values: Collection) -> Column:
    """Build an array literal from JSON, which takes one JVM call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")
