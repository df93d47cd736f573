"""Incremental refresh of persisted business features.

A single changed record shifts the global business means, which affects businesses outside the
delivery, so the feature table is recomputed on every refresh. It is built from a summary stored
alongside it, into which each delivery is merged. Earlier records and events are never reread.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.features.business import BusinessFeatures, fit_business_features
from starcast.features.summary import BusinessSummary
from starcast.operators.businesses import mean_stars
from starcast.storage.versions import VersionedFolder


class StoredBusinessFeatures:
    """Business features whose table, vocabulary and fallbacks are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def refresh(self, records: DataFrame, events: DataFrame, delivery_id: str) -> bool:
        """Merge business records and `activity_events`. Return False if already applied."""
        folder = self._folder
        version = self._folder.latest()
        applied_ids = version.manifest.get("applied", [])
        if delivery_id in applied_ids:
            return False

        summary = BusinessSummary.of(records, events, batch_no=version.number + 1)
        if applied_ids:
            summary = BusinessSummary.read(
                folder, version.manifest["summary"]
            ).followed_by(summary)
        manifest = {
            "applied": [*applied_ids, delivery_id],
            "summary": summary.write(folder),
        }

        summary = BusinessSummary.read(folder, manifest["summary"])
        features = fit_business_features(summary, mean_stars(summary.listings))
        folder.publish(manifest | {"features": features.write(folder)}, version)
        return True

    def read(self) -> BusinessFeatures:
        return BusinessFeatures.read(self._folder, self._folder.manifest()["features"])
