"""Tables that are updated incrementally from a stream.

Keys never expire and late rows must not be dropped, so a watermark could not bound Spark's
state store. Instead, each micro-batch is reduced by the same operators as the batch jobs use and
merged into a `MergedTable` under its batch id, which makes batch replays idempotent.
"""

import uuid
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    sqrt,
    struct,
    trunc,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from starcast.functions.metrics import ERROR_BINS, error_bin_counts, prediction_error
from starcast.jobs.scoring import Workspace
from starcast.operators import activity, profiles
from starcast.operators.baseline import Baseline
from starcast.operators.businesses import (
    LISTING_FIELDS,
    mean_business_stars,
    listings_with_default_coordinates,
)
from starcast.sources.dataset import SCHEMAS
from starcast.storage.files import Location
from starcast.storage.merged import MergedTable
from starcast.storage.scratch import materialize
from starcast.streaming.job import StreamingJob


class StreamedTable(StreamingJob):
    """A table at `root` that can be read at any time and reflects every committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = MergedTable(spark, root, self.combine)

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one micro-batch."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates, regardless of their arrival order."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.merge(self.reduce(batch_df), "stream", batch_id)

        return stream.writeStream.foreachBatch(merge_batch)

    def read(self) -> DataFrame:
        return self._table.read()


class StreamedPredictions(StreamingJob):
    """Scores incoming user-business pairs with a workspace's saved feature store and model.

    Predictions are append-only, so nothing is merged or rewritten: each batch is committed to its
    own folder by a single rename, and a replayed batch is skipped if its folder already exists.
    """

    inputs = ("ratings_test",)

    def __init__(self, workspace: Workspace, root: str):
        super().__init__(workspace.spark, root)
        self._store, self._model = workspace.load()
        self._batches = Location(self.spark, f"{root}/batches")

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (batch_dir := self._batches / str(batch_id)).exists():
            staging_dir = Location(
                self.spark, f"{self.root}/unfinished/{uuid.uuid4().hex}"
            )
            self._model.score(self._store, batch_df).write.parquet(str(staging_dir))
            staging_dir.move_to(batch_dir)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._batches.make_folder()
        return stream.writeStream.foreachBatch(self.append)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(f"{SCHEMAS['ratings_test']}, prediction double")
        return reader.parquet(str(self._batches), recursiveFileLookup=True)


class StreamedBusinesses(StreamedTable):
    """The latest record for each business by `line_no`, regardless of arrival order."""

    inputs = ("businesses",)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(
            listings_with_default_coordinates(batch_df).withColumn("n_records", lit(1))
        )

    def combine(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("business_id").agg(
            F.max("line_no").alias("line_no"),
            F.sum("n_records").alias("n_records"),
            max_by(struct(*LISTING_FIELDS), "line_no").alias("record"),
        )
        return merged_df.select("business_id", "line_no", "n_records", "record.*")


class StreamedProfiles(StreamedTable):
    """User profiles built from a stream of ratings and a static table of business records."""

    inputs = ("ratings_train",)

    def __init__(self, businesses_df: DataFrame, root: str):
        super().__init__(businesses_df.sparkSession, root)
        self._facts = materialize(
            profiles.get_latest_business_facts(businesses_df), "facts"
        )
        self._business_mean = mean_business_stars(businesses_df)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return profiles.compute_profile_totals(
            batch_df, self._facts, self._business_mean
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(*profiles.build_profile_sum_exprs())

    def read(self) -> DataFrame:
        return profiles.compute_profile_means(super().read())


class StreamedActivity(StreamedTable):
    """Activity counts from three streams, read by a single query so that they commit together."""

    inputs = ("checkins", "photos", "tips")

    def writer(
        self, checkins: DataFrame, photos: DataFrame, tips: DataFrame
    ) -> DataStreamWriter:
        return super().writer(activity.activity_events(checkins, photos, tips))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return activity.aggregate_activity(df)

    def read(self) -> DataFrame:
        return activity.activity_counts(super().read())


class StreamedMonthlyTips(StreamedTable):
    """Tip counts per business and calendar month. Late tips update their event-time month."""

    inputs = ("tips",)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        day = col("tipped_at").cast("date")
        tips = batch_df.dropna(subset=["business_id", "tipped_at"]).withColumns(
            {"month_start": trunc(day, "month"), "n_tips": lit(1), "last_tip_day": day}
        )
        return self.combine(tips)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("business_id", "month_start").agg(
            F.sum("n_tips").alias("n_tips"), F.max("last_tip_day").alias("last_tip_day")
        )


class StreamedErrors(StreamedTable):
    """The baseline's running RMSE and error bins, updated as actual ratings arrive."""

    inputs = ("ratings_test",)

    _TOTALS = ("n_rows", "n_rated", "squared_error", *ERROR_BINS)

    def __init__(self, baseline: Baseline, root: str):
        super().__init__(baseline.users.sparkSession, root)
        self._baseline = baseline

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        error = prediction_error()
        agg_exprs = (
            count("*"),
            count(error),
            F.sum(F.pow(error, 2)),
            *error_bin_counts(error),
        )
        return self._baseline.predict(batch_df).agg(*agg_exprs).toDF(*self._TOTALS)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.agg(*(F.sum(name).alias(name) for name in self._TOTALS))

    def read(self) -> DataFrame:
        rmse = sqrt(try_divide("squared_error", "n_rated")).alias("rmse")
        return super().read().select("n_rows", "n_rated", rmse, *ERROR_BINS)
