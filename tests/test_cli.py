"""End-to-end CLI tests. The rows in the test file are synthetic."""

import csv

import pytest

from starcast import cli
from starcast.plans import businesses_sql, features_sql, streams_sql
from starcast.plans.updates_sql import REFRESHED_PROFILES
from starcast.sources.archive import restore_delivery
from starcast.sources.dataset import Dataset
from tests.datasets import write_files
from tests.support import assert_same_rows, run_sql


def read_csv(output_dir) -> list[list[str]]:
    [part_file] = output_dir.glob("*.csv")
    return list(csv.reader(part_file.read_text().splitlines()))


def test_score_reproduces_predict_output(sample, tmp_path, capsys, caplog):
    restore_delivery(sample, str(tmp_path / "in"))
    user_id, business_id = sample.train.first()[:2]
    lines = [
        "who,where,stars",
        f"{user_id},{business_id},4",
        "broken",
        f"nobody,{business_id}",
    ]
    test_file = f"{write_files(tmp_path, {'pairs.csv': lines})}/pairs.csv"

    cli.main(
        [
            "predict",
            str(tmp_path / "in"),
            test_file,
            str(tmp_path / "out"),
            "--trees",
            "2",
        ]
    )
    stdout = capsys.readouterr().out
    assert "RMSE on training rows: 0." in stdout
    assert "test errors >=4: 0" in stdout
    assert "rejected lines are in" in caplog.text
    rows = read_csv(tmp_path / "out")
    assert [row[0] for row in rows] == ["user_id", user_id, "nobody"]

    explain_args = ["--explain", str(tmp_path / "why")]
    cli.main(
        [
            "score",
            str(tmp_path / "out.work"),
            test_file,
            str(tmp_path / "again"),
            *explain_args,
        ]
    )
    assert read_csv(tmp_path / "again") == rows
    assert (
        len(sample.spark.read.parquet(str(tmp_path / "why")).first().contributions)
        == 54
    )


def test_audit_retrain_and_score_with_serving_model(bare, tmp_path, capsys):
    input_dir = str(tmp_path / "in")
    serving_dir = str(tmp_path / "served")
    restore_delivery(bare, input_dir)
    cli.main(["audit", input_dir])
    assert "key\tuser.json\tmember_since\t0\tmissing" in capsys.readouterr().out

    cli.main(["retrain", input_dir, bare.folder, serving_dir, "june", "--trees", "1"])
    old_model_line, _ = capsys.readouterr().out.splitlines()
    assert old_model_line.startswith("old") and old_model_line.endswith(
        "rmse=None, serving=True)"
    )
    test_file = f"{write_files(tmp_path, {'pairs.csv': ['header', 'u,b']})}/pairs.csv"
    cli.main(["score", serving_dir, test_file, str(tmp_path / "out")])
    historical_mean = bare.history.toPandas().stars.mean()
    assert read_csv(tmp_path / "out")[1] == ["u", "b", str(historical_mean)]


def test_load_writes_tables_usable_by_run_and_query(sample, tmp_path):
    spark = sample.spark
    tables_dir = str(tmp_path / "tables")
    restore_delivery(sample, str(tmp_path / "in"))
    cli.main(["load", str(tmp_path / "in"), tables_dir])
    cli.main(
        [
            "run",
            tables_dir,
            str(tmp_path / "work"),
            str(tmp_path / "out"),
            "--trees",
            "1",
        ]
    )
    assert (
        len(read_csv(tmp_path / "out")) == Dataset(spark, tables_dir).test.count() + 1
    )
    cli.main(
        [
            "query",
            "state_city_ratings",
            tables_dir,
            "--output",
            str(tmp_path / "states"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "states")).where("state_code <> ''").count()
        > 0
    )


def test_merge_is_idempotent(sample, tmp_path, capsys):
    merge_args = ["merge", sample.folder, str(tmp_path / "stored"), "june"]
    cli.main(merge_args)
    cli.main([*merge_args, "--export", str(tmp_path / "copy")])
    assert capsys.readouterr().out.endswith("profiles\nmerged into: nothing\n")
    for table, reference_sql in (
        ("activity", businesses_sql.ACTIVITY_COUNTS),
        (
            "profiles",
            f"SELECT * REPLACE (n_ratings AS n_new) FROM ({REFRESHED_PROFILES})",
        ),
        ("business_features", features_sql.BUSINESS_FEATURES),
    ):
        exported_df = sample.spark.read.parquet(str(tmp_path / "copy" / table))
        assert_same_rows(exported_df.toArrow(), run_sql(sample.folder, reference_sql))


def test_stream_profiles_requires_dataset_and_matches_reference_sql(sample, tmp_path):
    sample.train.write.parquet(str(tmp_path / "ratings_train"))
    stream_args = ["stream", "profiles", str(tmp_path), str(tmp_path / "stored")]
    with pytest.raises(SystemExit, match="--dataset"):
        cli.main(stream_args)
    cli.main(
        [*stream_args, "--dataset", sample.folder, "--export", str(tmp_path / "copy")]
    )
    exported_df = sample.spark.read.parquet(str(tmp_path / "copy"))
    assert_same_rows(
        exported_df.toArrow(), run_sql(sample.folder, streams_sql.TRAINING_PROFILES)
    )
