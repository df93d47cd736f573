"""Check-in, photo and tip counts per business.

The three sources are unioned into a common schema and counted in one aggregation, without a join.
The same aggregation merges counts incrementally, so the batch and streaming paths share it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from starcast.functions.attributes import slot_total

ACTIVITY_COUNTS = ("checkins", "photos", "tips")


def activity_events(
    checkins: DataFrame, photos: DataFrame, tips: DataFrame
) -> DataFrame:
    """Union the sources into count events, dropping null business IDs. Supports streaming."""
    checkin_events = checkins.select(
        "business_id",
        col("line_no").alias("checkin_line_no"),
        slot_total(col("slots")).alias("checkins"),
    )
    events = checkin_events
    for name, source_df in (("photos", photos), ("tips", tips)):
        source_events = source_df.select(
            "business_id", lit(1).cast("bigint").alias(name)
        )
        events = events.unionByName(source_events, allowMissingColumns=True)
    return events.filter(col("business_id").isNotNull())


def activity_aggregates(order_col: Column) -> list[Column]:
    """Build aggregate expressions over events or earlier totals. Counts with no rows are null.

    Photos and tips are summed. Each check-in record is a full snapshot, so only the one with the
    highest `order_col` is kept.
    """
    return [
        F.max("checkin_line_no").alias("checkin_line_no"),
        max_by("checkins", when(col("checkins").isNotNull(), order_col)).alias(
            "checkins"
        ),
        F.sum("photos").alias("photos"),
        F.sum("tips").alias("tips"),
    ]


def aggregate_activity(
    events: DataFrame, businesses: DataFrame | None = None
) -> DataFrame:
    """Compute mergeable totals for every business ID in `events` and, if given, `businesses`."""
    if businesses is not None:
        events = events.unionByName(
            businesses.select("business_id"), allowMissingColumns=True
        )
    return events.groupBy("business_id").agg(
        *activity_aggregates(col("checkin_line_no"))
    )


def merge_deliveries(totals: DataFrame) -> DataFrame:
    """Merge totals across batches, treating the highest `batch_no` as the latest."""
    latest_batch = F.max("batch_no").alias("batch_no")
    return totals.groupBy("business_id").agg(
        *activity_aggregates(col("batch_no")), latest_batch
    )


def activity_counts(totals: DataFrame) -> DataFrame:
    """Select the three activity counts per business, filling nulls with 0."""
    return totals.select("business_id", *ACTIVITY_COUNTS).fillna(0)
