"""The nine user features."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.operators import profiles, users
from starcast.storage.versions import VersionedFolder

# User feature names, in model input order.
USER_FEATURES = (
    "user_stars",
    "user_reviews",
    "user_tenure_days",
    "user_fans",
    *profiles.PROFILE_SOURCE_COLUMNS,
)


@dataclass(frozen=True)
class UserFeatures:
    """Feature table with one row per user, plus its metadata.

    `fallbacks` maps feature names, in order, to their default values for unknown users.
    Tenure is computed as of `reference_date`.
    """

    table: DataFrame
    fallbacks: dict
    reference_date: datetime.date

    def write(self, folder: VersionedFolder) -> dict:
        """Write the table without publishing a version, and return its manifest entry."""
        return {
            "table": folder.write_table(self.table, "users"),
            "fallbacks": self.fallbacks,
            "reference_date": self.reference_date.isoformat(),
        }

    @classmethod
    def read(cls, folder: VersionedFolder, entry: dict) -> "UserFeatures":
        reference_date = datetime.date.fromisoformat(entry["reference_date"])
        return cls(
            folder.read_table(entry["table"]), entry["fallbacks"], reference_date
        )


def fit_user_features(
    accounts: DataFrame,
    history: DataFrame,
    business_facts: DataFrame,
    business_mean: float,
) -> UserFeatures:
    """Fit features for every user account. Profiles average `business_facts` over `history`."""
    current_users, user_mean, reference_date = users.get_current_users(accounts)
    default_profile = profiles.get_default_profile(business_mean)
    fallbacks = dict.fromkeys(USER_FEATURES, 0) | {
        "user_stars": user_mean,
        **default_profile,
    }
    user_profiles = profiles.build_user_profiles(history, business_facts, business_mean)
    table = current_users.join(user_profiles, "user_id", "left").fillna(default_profile)
    return UserFeatures(
        table.select("user_id", *USER_FEATURES), fallbacks, reference_date
    )
