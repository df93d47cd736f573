"""Tests that the feature matrix export is lossless and smaller than with the default codec."""

from pathlib import Path
from types import SimpleNamespace

from starcast.features.export import write_feature_matrix
from tests.support import assert_same_rows


def get_parquet_size_bytes(directory: Path) -> int:
    return sum(part_file.stat().st_size for part_file in directory.glob("*.parquet"))


def test_feature_matrix_is_lossless_and_smaller_than_default_parquet(spark, tmp_path):
    features_expr = "transform(sequence(1, 54), n -> if(n < 9, sqrt(id * n), id div 30 % n)) AS features"
    ratings_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "md5(string(id)) id", "1D stars", features_expr
    )
    store = SimpleNamespace(
        with_vectors=lambda ratings: ratings, feature_names=(), vocabulary=()
    )
    matrix_df = write_feature_matrix(store, ratings_df, str(tmp_path / "matrix"))
    matrix_df.write.parquet(str(tmp_path / "plain"))
    assert get_parquet_size_bytes(tmp_path / "matrix") < 0.85 * get_parquet_size_bytes(
        tmp_path / "plain"
    )
    assert_same_rows(
        matrix_df.toArrow(), ratings_df.withColumnRenamed("stars", "label").toArrow()
    )
