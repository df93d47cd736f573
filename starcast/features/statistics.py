"""Feature distribution statistics over user-business pairs.

Each feature depends on either the user or the business. Pair counts per id are therefore used as
row weights on the two feature tables, which avoids building the wide pair-level table.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from starcast.features.business import fill_missing_features
from starcast.features.store import FeatureStore
from starcast.functions.numbers import is_non_constant
from starcast.operators.ordering import with_running_totals
from starcast.session import run_in_parallel, create_local_dataframe
from starcast.storage.scratch import materialize


def weighted_values(
    store: FeatureStore, features: Sequence[str], samples: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (`feature`, `value`) rows with one weight column (the pair count) per sample."""
    tagged_pairs = reduce(
        DataFrame.unionByName,
        (
            pairs.select("user_id", "business_id", lit(name).alias("sample"))
            for name, pairs in samples.items()
        ),
    )
    weights = [count_if(col("sample") == name).alias(name) for name in samples]

    def join_weights(table: DataFrame, join_key: str) -> DataFrame:
        return (
            tagged_pairs.groupBy(join_key).agg(*weights).join(table, join_key, "left")
        )

    def unpivot(df: DataFrame) -> DataFrame:
        names = [name for name in features if name in df.columns]
        doubles = df.selectExpr(
            *samples, *(f"double({name}) AS {name}" for name in names)
        )
        return materialize(doubles, "weighted").unpivot(
            list(samples), names, "feature", "value"
        )

    users, businesses = store.users, store.businesses
    weighted_tables = (
        join_weights(users.table, "user_id").fillna(users.fallbacks),
        fill_missing_features(
            join_weights(businesses.table, "business_id"), businesses.fallbacks
        ),
    )
    selected = [df for df in weighted_tables if set(features) & set(df.columns)]
    values = run_in_parallel(
        tagged_pairs.sparkSession, *(partial(unpivot, df) for df in selected)
    )
    return reduce(DataFrame.unionByName, values)


def compute_feature_drift(
    store: FeatureStore, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return per-feature statistics and the test mean's `shift` in training standard deviations."""
    values = weighted_values(store, store.feature_names, {"train": train, "test": test})
    value = col("value")

    def count_nulls(sample: str) -> Column:
        return F.sum(when(value.isNull(), col(sample)).otherwise(0))

    def weighted_mean(column: Column, sample: str) -> Column:
        weight = when(value.isNotNull(), col(sample))
        return try_divide(F.sum(column * weight), F.sum(weight))

    # One row per feature. Mean-centring keeps the variance numerically stable for large values.
    train_means = values.groupBy("feature").agg(
        weighted_mean(value, "train").alias("centre")
    )
    train_value = when(col("train") > 0, value)
    stddev = sqrt(weighted_mean(F.pow(value - col("centre"), 2), "train"))
    is_constant = ~is_non_constant(F.min(train_value), F.max(train_value))
    stats = (
        values.join(broadcast(train_means), "feature")
        .groupBy("feature")
        .agg(
            count_nulls("train").alias("train_nulls"),
            count_nulls("test").alias("test_nulls"),
            F.min(train_value).alias("train_min"),
            F.max(train_value).alias("train_max"),
            weighted_mean(value, "train").alias("train_mean"),
            when(is_constant, 0.0).otherwise(stddev).alias("train_std"),
            weighted_mean(value, "test").alias("test_mean"),
        )
    )
    shift = try_divide(col("test_mean") - col("train_mean"), col("train_std"))
    return stats.withColumn("shift", shift)


def compute_feature_quantiles(
    store: FeatureStore,
    pairs: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the nearest-rank percentile over `pairs` for each feature and `pct`."""
    values = weighted_values(store, features, {"n": pairs}).filter(
        col("value").isNotNull()
    )
    histogram = values.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    totals = values.groupBy("feature").agg(F.sum("n").alias("n_values"))
    cumulative = with_running_totals(
        histogram, "feature", ["value"], {"n_up_to": col("n")}
    )

    def contains_percentile(pct: Column) -> Column:
        rank = pct * col("n_values")
        return ((col("n_up_to") - col("n")) * 100 < rank) & (
            rank <= col("n_up_to") * 100
        )

    # `totals` has one row per feature, so it is safe to broadcast.
    quantiles = cumulative.join(broadcast(totals), "feature").select(
        "feature",
        explode(F.filter(lit(list(percentiles)), contains_percentile)).alias("pct"),
        "n_values",
        col("value").alias("estimate"),
    )
    report_keys = [(feature, pct) for feature in features for pct in percentiles]
    report = create_local_dataframe(
        pairs.sparkSession, report_keys, "feature string, pct int"
    )
    return report.join(quantiles, ["feature", "pct"], "left").fillna({"n_values": 0})
