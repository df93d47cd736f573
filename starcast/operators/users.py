"""Parse and deduplicate account records into one typed row per user."""

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, datediff, lit, max_by, struct

from starcast.functions.text import readable_date
from starcast.storage.scratch import materialize

# Fallback for missing or unparseable sign-up dates when computing the latest sign-up.
DEFAULT_SIGN_UP = datetime.date(2000, 1, 1)

ACCOUNT_FIELDS = ("average_stars", "review_count", "fans", "member_since")


def parse_accounts(records: DataFrame) -> DataFrame:
    """Select `line_no`, `user_id` and `ACCOUNT_FIELDS`, parsing `member_since` as a date."""
    parsed = records.withColumn("member_since", readable_date(col("member_since")))
    return parsed.select("line_no", "user_id", *ACCOUNT_FIELDS).fillna({"fans": 0})


def sign_up_or_default(member_since: Column) -> Column:
    """Return the sign-up date, or `DEFAULT_SIGN_UP` if null, for computing the latest sign-up."""
    return coalesce(member_since, lit(DEFAULT_SIGN_UP))


def tenure_days(member_since: Column, reference_date: Column) -> Column:
    """Return the days from sign-up to `reference_date`, or 0 if the sign-up date is null."""
    return coalesce(datediff(reference_date, member_since), lit(0)).cast("bigint")


class CurrentUsers(NamedTuple):
    """Features from each user's latest record, plus the global mean stars and reference date."""

    table: DataFrame
    mean_stars: float
    reference_date: datetime.date


def get_current_users(records: DataFrame) -> CurrentUsers:
    """Deduplicate the records in a single pass and derive the user features.

    Tenure is measured to the latest sign-up in any record, including superseded ones, rather than
    to today, so reruns produce the same features.
    """
    latest = (
        parse_accounts(records)
        .groupBy("user_id")
        .agg(
            max_by(struct(*ACCOUNT_FIELDS), "line_no").alias("record"),
            F.max(sign_up_or_default(col("member_since"))).alias("newest"),
        )
    )
    users = materialize(latest.select("user_id", "record.*", "newest"), "users")
    mean, reference_date = users.agg(avg("average_stars"), F.max("newest")).first()
    features = users.select(
        "user_id",
        col("average_stars").alias("user_stars"),
        col("review_count").alias("user_reviews"),
        tenure_days(col("member_since"), lit(reference_date)).alias("user_tenure_days"),
        col("fans").alias("user_fans"),
        lit(reference_date).alias("reference_date"),
    )
    return CurrentUsers(features, _require_mean(mean), reference_date)


def get_current_user_stars(records: DataFrame) -> DataFrame:
    """Return only `user_stars` from each user's latest record."""
    return records.groupBy("user_id").agg(
        max_by("average_stars", "line_no").alias("user_stars")
    )


def compute_mean_user_stars(users: DataFrame) -> float:
    """Compute the unweighted mean of `user_stars`, used as the fallback for unknown users."""
    return _require_mean(users.agg(avg("user_stars")).first()[0])


def _require_mean(mean: float | None) -> float:
    if mean is None:
        raise ValueError("there are no user records")
    return mean
