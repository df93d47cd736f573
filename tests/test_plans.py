"""Tests for table scan counts and join strategies in the plans run before a job's final write."""

import pyarrow.parquet as pq
import pytest

from starcast.operators.baseline import Baseline
from starcast.plans import businesses
from starcast.session import session_settings
from starcast.sources.dataset import RECORD_TABLES, Dataset
from tests.support import executed_plans, get_physical_plan


@pytest.fixture
def unseen(large_sample, tmp_path) -> Dataset:
    """Copy the sample tables to a new path with no statistics cached by earlier tests."""
    for table in RECORD_TABLES:
        pq.write_table(
            pq.read_table(large_sample.path_of(table)), tmp_path / f"{table}.parquet"
        )
    return Dataset(large_sample.spark, str(tmp_path))


def filter_plans_by_table(plans: list[str], table: str) -> list[str]:
    return [plan for plan in plans if f"/{table}.parquet" in plan]


@pytest.mark.parametrize(
    "query", [businesses.state_city_ratings, businesses.business_category_ratings]
)
def test_small_aggregates_of_large_table_are_broadcast(spark, unseen, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        with executed_plans(spark) as plans:
            final_plan = get_physical_plan(query(spark, unseen.folder))
    assert "BroadcastHashJoin" in final_plan
    assert "SortMergeJoin" not in final_plan
    assert not [plan for plan in plans if "Sample" in plan]


def test_baseline_and_densities_compute_each_table_once(spark, unseen):
    with executed_plans(spark) as plans:
        Baseline.fit(unseen.users, unseen.businesses).predict(unseen.test).collect()
    assert (
        len(filter_plans_by_table(plans, "user_accounts"))
        == len(filter_plans_by_table(plans, "businesses"))
        == 1
    )

    with executed_plans(spark) as plans:
        businesses.business_densities(spark, unseen.folder).collect()
    assert (
        sum(
            "partial_count" in plan
            for plan in filter_plans_by_table(plans, "businesses")
        )
        == 1
    )
