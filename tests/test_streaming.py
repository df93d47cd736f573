"""Tests for streaming failure recovery and late-arriving data. All rows are synthetic."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from starcast.operators.baseline import Baseline
from starcast.plans import deliveries_sql, streams_sql
from starcast.sources.archive import get_archived_headers
from starcast.storage import merged
from starcast.storage.merged import MergedTable
from starcast.streaming import tables
from starcast.streaming.ingest import RatingIngest
from starcast.streaming.job import replay
from tests.datasets import write_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


class TipStreamHarness:
    """Writes tips for one business and runs the monthly count stream over all available input."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def send(self, *dates: str) -> None:
        timestamps = map(datetime.datetime.fromisoformat, dates)
        tips = [
            {"business_id": "b", "tipped_at": timestamp} for timestamp in timestamps
        ]
        write_tables(self._folder / "tips" / dates[0], tips=tips)

    def catch_up(self) -> dict:
        job = tables.StreamedMonthlyTips(self._spark, str(self._folder / "table"))
        job.watch(str(self._folder)).awaitTermination()
        return {str(row.last_tip_day): row.n_tips for row in job.read().collect()}


def test_late_tip_updates_existing_monthly_aggregate(spark, tmp_path):
    harness = TipStreamHarness(spark, tmp_path)
    harness.send("2021-01-20", "2023-06-01")
    assert harness.catch_up() == {"2021-01-20": 1, "2023-06-01": 1}
    harness.send("2021-01-05")
    assert harness.catch_up() == {"2021-01-20": 2, "2023-06-01": 1}


@pytest.mark.parametrize(
    "merged_first", [False, True], ids=["before merging", "after merging"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, merged_first
):
    original_merge = MergedTable.merge

    def failing_merge(*args):
        if merged_first:
            original_merge(*args)
        raise InterruptedError

    harness = TipStreamHarness(spark, tmp_path)
    harness.send("2021-01-20")
    harness.catch_up()
    harness.send("2021-01-21")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "merge", failing_merge)
        harness.catch_up()
    assert harness.catch_up() == {"2021-01-21": 2}


def test_results_are_independent_of_batch_size(awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "LAYERS_PER_FOLD", 2)
    job = tables.StreamedBusinesses(awkward.spark, str(tmp_path))
    replay(awkward, job, portions=5)
    assert_same_rows(
        job.read().toArrow(),
        run_sql(awkward.folder, streams_sql.BUSINESSES_WITH_RECORD_COUNTS),
    )


def test_running_error_metrics_are_published_after_each_batch(sample, tmp_path):
    job = tables.StreamedErrors(
        Baseline.fit(sample.users, sample.businesses), str(tmp_path)
    )
    total_rows = 0
    for batch_df in (
        sample.test.filter("stars IS NULL"),
        sample.test.filter("stars IS NOT NULL"),
    ):
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox" / "ratings_test"))
        job.watch(str(tmp_path / "inbox")).awaitTermination()
        total_rows += batch_df.count()
        assert job.read().first().n_rows == total_rows > 0
    assert_same_rows(
        job.read().toArrow(), run_sql(sample.folder, streams_sql.ERROR_TOTALS)
    )


def test_streaming_ingest_quarantines_rejected_lines(awkward, tmp_path):
    lines_df = awkward.table("csv_lines")
    input_path = str(tmp_path / "csv_lines")
    lines_df.filter("line_no < 1e11").write.parquet(input_path)
    job = RatingIngest(
        awkward.spark, str(tmp_path / "table"), get_archived_headers(lines_df)
    )
    query = job.watch(str(tmp_path), every="100 milliseconds")
    try:
        query.processAllAvailable()
        lines_df.filter("line_no >= 1e11").write.mode("append").parquet(input_path)
        query.processAllAvailable()
    finally:
        query.stop()

    rejected_sql = (
        f"SELECT * FROM ({deliveries_sql.REJECTED_LINES}) WHERE file_name LIKE '%.csv'"
    )
    assert_same_rows(
        job.quarantine().drop("line_no").toArrow(),
        run_sql(awkward.folder, rejected_sql),
    )
    assert (
        len(collect_sorted_rows(job.read()))
        == run_sql(awkward.folder, deliveries_sql.RATINGS).num_rows
    )
