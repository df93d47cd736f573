"""Incremental update of all stored tables from a single delivery."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.refresh import StoredBusinessFeatures
from starcast.jobs.stored import (
    StoredActivity,
    StoredBusinesses,
    StoredProfiles,
    StoredUsers,
)
from starcast.operators import profiles
from starcast.operators.activity import aggregate_activity
from starcast.operators.businesses import mean_stars
from starcast.sources.dataset import Dataset


class StoredTables:
    """The five incrementally updated tables, each in its own directory under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.businesses = StoredBusinesses(spark, f"{root}/businesses")
        self.users = StoredUsers(spark, f"{root}/users")
        self.activity = StoredActivity(spark, f"{root}/activity")
        self.profiles = StoredProfiles(spark, f"{root}/profiles")
        self.business_features = StoredBusinessFeatures(
            spark, f"{root}/business_features"
        )

    def merge(self, delivery: Dataset, delivery_id: str) -> list[str]:
        """Merge a delivery into the tables that have not applied it, and return their names.

        Retrying after an interruption updates the remaining tables. Profiles use post-merge
        business facts for new ratings; earlier ratings keep the facts they were merged with.
        """
        records = delivery.businesses
        events = delivery.activity_events
        updated = {
            "businesses": self.businesses.merge(records, delivery_id),
            "users": self.users.merge(delivery.users, delivery_id),
            "activity": self.activity.merge(
                aggregate_activity(events, records), delivery_id
            ),
            "business_features": self.business_features.refresh(
                records, events, delivery_id
            ),
        }
        businesses = self.businesses.read()
        facts = profiles.select_business_facts(businesses)
        business_mean = mean_stars(businesses)
        totals = profiles.compute_profile_totals(delivery.history, facts, business_mean)
        updated["profiles"] = self.profiles.merge(totals, delivery_id)
        return [name for name, was_updated in updated.items() if was_updated]

    def read(self) -> dict[str, DataFrame]:
        """Return the current contents of each table, keyed by table name."""
        return {
            "businesses": self.businesses.read(),
            "users": self.users.read(),
            "activity": self.activity.read(),
            "profiles": self.profiles.read(),
            "business_features": self.business_features.read().table,
        }
