"""Tests for numeric operators that have no SQL equivalent, or have one only for simple cases."""

import random

import numpy as np
import pandas as pd
import pytest

from starcast.operators.businesses import get_latest_businesses
from starcast.operators.correlation import pairwise_correlations
from starcast.operators.radius import compute_radius_density
from starcast.plans import businesses, businesses_sql, reports, reports_sql
from starcast.session import session_settings
from starcast.sources.dataset import Dataset
from tests.datasets import write_tables
from tests.support import assert_same_rows, run_sql


def build_token_matrix(categories_df) -> pd.DataFrame:
    tokens_by_business = {
        business_id: dict.fromkeys(
            text.split(", ") if text and text.strip() else [], 1.0
        )
        for business_id, text in categories_df.collect()
    }
    return pd.DataFrame(tokens_by_business).T.fillna(0.0)


def assert_is_truncated_svd(
    matrix: np.ndarray, singular_values, coordinates: np.ndarray
):
    expected = np.linalg.svd(matrix, compute_uv=False)[
        : min(10, np.linalg.matrix_rank(matrix))
    ]
    assert list(singular_values) == pytest.approx(expected, rel=1e-6)
    assert np.allclose(coordinates.T @ coordinates, np.diag(expected**2), atol=1e-4)
    assert np.allclose(
        matrix @ matrix.T @ coordinates, coordinates * expected**2, atol=1e-2
    )


def test_category_svd_matches_dense_svd(dataset):
    matrix = build_token_matrix(get_latest_businesses(dataset.businesses, "categories"))
    svd_pdf = businesses.category_svd(dataset.spark, dataset.folder).toPandas()
    coordinates = svd_pdf.pivot(
        index="business_id", columns="component", values="coordinate"
    )
    singular_values = svd_pdf.groupby("component").singular_value.first()
    assert_is_truncated_svd(
        matrix.to_numpy(), singular_values, coordinates.loc[matrix.index].to_numpy()
    )


def test_category_svd_is_empty_without_categories(bare):
    assert businesses.category_svd(bare.spark, bare.folder).count() == 0


def test_radius_counts_are_exact_when_dense_cells_are_split(spark, tmp_path):
    uniform = random.Random(3).uniform
    positions = [(uniform(-0.006, 0.006), uniform(-0.006, 0.006)) for _ in range(500)]
    positions += [(uniform(89.994, 90), uniform(-180, 180)) for _ in range(150)]
    positions += [
        (uniform(60, 60.006), sign * uniform(179.99, 180)) for sign in (1, -1) * 75
    ]
    positions += [(0.001, 0.001)] * 400
    records = [
        {"business_id": str(i), "latitude": latitude, "longitude": longitude}
        for i, (latitude, longitude) in enumerate(positions)
    ]
    dense_dataset = Dataset(spark, write_tables(tmp_path, businesses=records))
    counts_df = compute_radius_density(dense_dataset.businesses, leaf_size=12)
    assert_same_rows(
        counts_df.toArrow(),
        run_sql(dense_dataset.folder, businesses_sql.RADIUS_DENSITY),
    )


def assert_equals_pandas(correlations_df, input_pdf: pd.DataFrame):
    expected = (input_pdf - input_pdf.mean()).corr()
    not_null = input_pdf.notna()
    rows = correlations_df.collect()
    assert len(rows) == len(expected) * (len(expected) - 1) // 2
    for a, b, n_rows, correlation in rows:
        assert a < b
        assert n_rows == (not_null[a] & not_null[b]).sum()
        actual = np.nan if correlation is None else correlation
        assert actual == pytest.approx(expected.loc[a, b], abs=1e-7, nan_ok=True)


def test_correlations_handle_nulls_constants_and_large_offsets(spark):
    df = spark.range(0, 300, 1, 7).selectExpr(
        "1e9 + id % 17 AS far",
        "if(id % 3 = 0 OR id < 60, NULL, id * id) AS gappy",
        "if(id % 3 = 0, id, 5) AS flat_where_gappy_is_given",
        "CAST(NULL AS int) AS absent",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        assert_equals_pandas(pairwise_correlations(df, df.columns), df.toPandas())


@pytest.fixture(params=["awkward", "large_sample"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_approx_error_quantiles_are_within_rank_error_bound(dataset):
    exact = run_sql(dataset.folder, reports_sql.ERRORS_BY_CITY).to_pydict()
    errors = dict(zip(exact["city"], map(np.array, exact["errors"]), strict=True))
    rows = reports.approx_error_quantiles(dataset.spark, dataset.folder).collect()
    assert {(row.city, row.pct) for row in rows} == {
        (c, p) for c in errors for p in (50, 90, 99)
    }
    for city, pct, n_rated, estimate in rows:
        tolerance = 0.005 + 1 / n_rated
        assert n_rated == len(errors[city])
        assert (errors[city] < estimate - 1e-9).mean() <= pct / 100 + tolerance
        assert (errors[city] <= estimate + 1e-9).mean() >= pct / 100 - tolerance


def test_approx_distinct_raters_are_close_to_exact_counts(dataset):
    exact = run_sql(dataset.folder, reports_sql.EXACT_DISTINCT_RATERS).to_pylist()
    rows = reports.approx_distinct_raters(dataset.spark, dataset.folder).collect()
    estimates = {(row.dimension, row.segment): row for row in rows}
    assert len(rows) == len(exact)
    for expected in exact:
        estimate = estimates[expected["dimension"], expected["segment"]]
        assert estimate.n_ratings == expected["n_ratings"]
        assert estimate.n_raters == pytest.approx(expected["n_raters"], rel=0.03, abs=1)
