"""Mergeable aggregates of business records and events, used to build the business features."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from starcast.operators import activity, categories, density, places
from starcast.operators.businesses import get_latest_businesses
from starcast.session import run_in_parallel
from starcast.storage.scratch import create_scratch_folder
from starcast.storage.versions import VersionedFolder


@dataclass(frozen=True)
class BusinessSummary:
    """Three tables with one row per business, followed by four tables of grouped totals.

    Summaries can be merged, and their size does not grow with the number of superseded records.
    """

    listings: DataFrame
    positions: DataFrame
    activity: DataFrame
    cities: DataFrame
    tokens: DataFrame
    categories: DataFrame
    cells: DataFrame

    @classmethod
    def of(
        cls, records: DataFrame, events: DataFrame, batch_no: int = 1
    ) -> "BusinessSummary":
        """Aggregate one batch of business records and `activity_events`."""
        batch_col = lit(batch_no).alias("batch_no")
        token_counts = categories.category_counts(records)
        return cls(
            listings=get_latest_businesses(records),
            positions=density.get_latest_positions(records),
            activity=activity.aggregate_activity(events, records).select(
                "*", batch_col
            ),
            cities=places.aggregate_stars_by_location(records, "city"),
            tokens=token_counts.withColumn(
                "first_seen", struct(batch_col, "first_seen")
            ),
            categories=categories.category_totals(records),
            cells=density.count_records_per_cell(records),
        )

    def followed_by(self, newer: "BusinessSummary") -> "BusinessSummary":
        """Merge with a newer summary, as if its source rows had been appended to this batch."""
        grouped_tokens = self.tokens.unionByName(newer.tokens).groupBy("category")
        return BusinessSummary(
            listings=_upsert_by_business_id(self.listings, newer.listings),
            positions=_upsert_by_business_id(self.positions, newer.positions),
            activity=activity.merge_deliveries(
                self.activity.unionByName(newer.activity)
            ),
            cities=_merge_totals(self.cities, newer.cities, "city"),
            tokens=grouped_tokens.agg(
                F.sum("n_listings").alias("n_listings"),
                F.min("first_seen").alias("first_seen"),
            ),
            categories=_merge_totals(self.categories, newer.categories, "category"),
            cells=_merge_totals(self.cells, newer.cells, *density.CELL_KEY),
        )

    def materialized(self) -> "BusinessSummary":
        """Materialize in scratch storage, so each table is computed once and has a known size."""
        spark = self.listings.sparkSession
        folder = VersionedFolder(spark, create_scratch_folder(spark, "summary"))
        return self.read(folder, self.write(folder))

    def write(self, folder: VersionedFolder) -> dict:
        """Write the tables without publishing a version, and return their manifest entry."""
        names = [field.name for field in fields(self)]
        write_tasks = (
            partial(folder.write_table, getattr(self, name), name) for name in names
        )
        return dict(
            zip(names, run_in_parallel(folder.spark, *write_tasks), strict=True)
        )

    @classmethod
    def read(cls, folder: VersionedFolder, entry: dict) -> "BusinessSummary":
        return cls(**{name: folder.read_table(table) for name, table in entry.items()})


def _upsert_by_business_id(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.join(updates, "business_id", "left_anti").unionByName(updates)


def _merge_totals(existing: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in existing.drop(*keys).columns)
    return existing.unionByName(updates).groupBy(*keys).agg(*totals)
