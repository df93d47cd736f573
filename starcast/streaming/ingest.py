"""Streaming ingestion of raw rating lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import DataStreamWriter

from starcast.sources.lines import ACCEPTED, REJECTED, SKIPPED, filter_by_outcome
from starcast.sources.ratings_csv import FOLD_BY_FILE, TEST_FILE, parse_rating_lines
from starcast.streaming.job import StreamingJob

_SCHEMA = (
    "line_no bigint, fold string, user_id string, business_id string, stars double, "
    "file_name string, raw_line string, reason string, outcome string"
)


class RatingIngest(StreamingJob):
    """Appends accepted ratings to a table and quarantines rejected lines.

    Both are partitions of one Parquet sink, so each batch commits to both atomically, exactly once.
    """

    inputs = ("csv_lines",)

    def __init__(self, spark: SparkSession, root: str, headers: Mapping[str, str]):
        """`headers` maps each rating file name to its header line."""
        super().__init__(spark, root)
        self._headers = headers

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Build the Parquet stream writer, ignoring lines outside the three rating files."""
        name = col("file_name")
        outcome = col("outcome")

        def lookup_by_file(mapping: Mapping[str, str]) -> Column:
            return coalesce(
                *(when(name == file, mapping.get(file)) for file in FOLD_BY_FILE)
            )

        rating_lines = lines_df.filter(name.isin(*FOLD_BY_FILE))
        parsed = parse_rating_lines(
            rating_lines, lookup_by_file(self._headers), name == TEST_FILE
        )
        rejected_line = when(outcome == REJECTED, col("raw_line"))
        output_df = parsed.filter(outcome != SKIPPED).withColumns(
            {"fold": lookup_by_file(FOLD_BY_FILE), "raw_line": rejected_line}
        )
        writer = output_df.writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", f"{self.root}/lines")

    def read(self) -> DataFrame:
        return self._lines(ACCEPTED).select(
            "line_no", "fold", "user_id", "business_id", "stars"
        )

    def quarantine(self) -> DataFrame:
        return self._lines(REJECTED).select(
            "line_no", "file_name", "raw_line", "reason"
        )

    def _lines(self, outcome: str) -> DataFrame:
        lines_df = self.spark.read.schema(_SCHEMA).parquet(f"{self.root}/lines")
        return filter_by_outcome(lines_df, outcome)
