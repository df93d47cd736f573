"""Persisted tables that are updated incrementally from deliveries.

The first `merge` performs the initial load. Merges are idempotent: a repeated `delivery_id` is a
no-op that returns False. An interrupted merge leaves the existing table intact.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from starcast.operators import activity, profiles, users
from starcast.operators.businesses import LISTING_FIELDS, get_latest_businesses
from starcast.storage.merged import MergedTable

# Batch number of the initial load. Rows with a higher number came from incremental deliveries.
_FIRST_BATCH = 1


def _upsert_records(
    df: DataFrame, key_col: str, fields: tuple, *extra_aggs: Column
) -> DataFrame:
    """Return each key's `fields` from its latest batch, and the batch it first appeared in."""
    merged = df.groupBy(key_col).agg(
        max_by(struct(*fields, "batch_no"), "batch_no").alias("newest"),
        F.min(coalesce("first_batch_no", "batch_no")).alias("first_batch_no"),
        *extra_aggs,
    )
    return merged.select("*", "newest.*").drop("newest")


def _with_first_batch(records: DataFrame) -> DataFrame:
    """Add a null `first_batch_no` to match the merged schema. Upserts fall back to `batch_no`."""
    return records.withColumn("first_batch_no", lit(None).cast("int"))


def _key_origin() -> Column:
    """Label a key 'stored' (first batch only), 'new' (later batches only) or 'replaced' (both)."""
    return (
        when(col("batch_no") == _FIRST_BATCH, "stored")
        .when(col("first_batch_no") == _FIRST_BATCH, "replaced")
        .otherwise("new")
        .alias("origin")
    )


class StoredBusinesses:
    """Current business records. An upsert replaces the entire stored record."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, lambda df: _upsert_records(df, "business_id", LISTING_FIELDS)
        )

    def merge(self, records: DataFrame, delivery_id: str) -> bool:
        return self._table.merge(
            _with_first_batch(get_latest_businesses(records)), delivery_id
        )

    def read(self) -> DataFrame:
        """Return each business with its `origin`."""
        return self._table.read().select("business_id", *LISTING_FIELDS, _key_origin())


class StoredUsers:
    """Current user records. An upsert replaces the entire stored record.

    Tenure is computed at read time, so a newer sign-up updates every user's tenure without
    rewriting the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        def upsert_users(df: DataFrame) -> DataFrame:
            latest_sign_up = F.max("newest_sign_up").alias("newest_sign_up")
            return _upsert_records(df, "user_id", users.ACCOUNT_FIELDS, latest_sign_up)

        self._table = MergedTable(spark, path, upsert_users)

    def merge(self, records: DataFrame, delivery_id: str) -> bool:
        latest_records = (
            users.parse_accounts(records)
            .groupBy("user_id")
            .agg(
                max_by(struct(*users.ACCOUNT_FIELDS), "line_no").alias("record"),
                F.max(users.sign_up_or_default(col("member_since"))).alias(
                    "newest_sign_up"
                ),
            )
        )
        updates = latest_records.select("user_id", "record.*", "newest_sign_up")
        return self._table.merge(_with_first_batch(updates), delivery_id)

    def read(self) -> DataFrame:
        """Return each user with `origin` and `tenure_days` as of the latest sign-up ever merged."""
        reference_date = (
            self._table.uncombined().select(F.max("newest_sign_up")).scalar()
        )
        tenure = users.tenure_days(col("member_since"), reference_date).alias(
            "tenure_days"
        )
        return self._table.read().select(
            "user_id", *users.ACCOUNT_FIELDS, tenure, _key_origin()
        )


class StoredActivity:
    """Activity counts. Photos and tips accumulate; a check-in record overwrites its count."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, activity.merge_deliveries)

    def merge(self, activity_totals: DataFrame, delivery_id: str) -> bool:
        return self._table.merge(activity_totals, delivery_id)

    def read(self) -> DataFrame:
        return activity.activity_counts(self._table.read())


class StoredProfiles:
    """User profiles, stored as running totals so merges need not reread earlier ratings."""

    def __init__(self, spark: SparkSession, path: str):
        def merge_totals(df: DataFrame) -> DataFrame:
            return df.groupBy("user_id").agg(
                *profiles.build_profile_sum_exprs(),
                max_by("n_new", "batch_no").alias("n_new"),
                F.max("batch_no").alias("batch_no"),
            )

        self._table = MergedTable(spark, path, merge_totals)

    def merge(self, profile_totals: DataFrame, delivery_id: str) -> bool:
        return self._table.merge(
            profile_totals.selectExpr("*", "n_ratings AS n_new"), delivery_id
        )

    def read(self) -> DataFrame:
        """Return each rater's profile, with `n_new` counting their ratings in the last batch."""
        in_last_batch = col("batch_no") == self._table.last_batch_no()
        n_new = when(in_last_batch, col("n_new")).otherwise(0).alias("n_new")
        means = profiles.compute_profile_means(self._table.read())
        return means.select(
            "user_id", "n_ratings", n_new, *profiles.PROFILE_SOURCE_COLUMNS
        )
