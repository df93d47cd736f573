"""Tests that writes are atomic and never destroy existing data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starcast.storage import merged
from starcast.storage.files import Location
from starcast.storage.merged import MergedTable
from starcast.storage.outputs import (
    validate_output_path,
    resolve_output_path,
    replacing_output,
    write_output,
)
from starcast.storage.scratch import WorkingTables, resolve_checkpoint_root, materialize
from starcast.storage.versions import VersionedFolder
from tests.support import collect_sorted_rows


def test_scratch_tables_are_written_under_checkpoint_root(spark):
    root = resolve_checkpoint_root(spark).removeprefix("file:")
    assert all(
        root in file for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cleanup_deletes_only_unretained_working_tables(spark, tmp_path):
    external_df = materialize(spark.range(1), "foreign")
    with WorkingTables(spark) as tables:
        temp_df, retained_df = (
            tables.write(spark.range(0, 1, 1, 1), "pass") for _ in range(2)
        )
        tables.keep(retained_df)
        tables.release(external_df)
    assert not Location(spark, temp_df.inputFiles()[0]).exists()
    assert retained_df.count() == external_df.count() == 1
    with pytest.raises(ValueError, match="not a temporary folder"):
        Location(spark, str(tmp_path)).remove_temporary_folder()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_output(spark.range(5), path)
    assert write_output(spark.range(2), path).count() == 2
    [backup_dir] = tmp_path.glob("_out.before-*")
    assert list(backup_dir.glob("*.parquet"))


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_output(spark.range(5), path)
    with pytest.raises(InterruptedError), replacing_output(spark, path) as staging_path:
        spark.range(2).write.parquet(staging_path)
        raise InterruptedError
    assert spark.read.parquet(path).count() == 5


def test_output_is_recovered_after_crash_between_renames(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    original_move_to = Location.move_to

    def move_then_fail(source: Location, target: Location) -> None:
        original_move_to(source, target)
        raise InterruptedError

    write_output(spark.range(5), path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_then_fail)
        write_output(spark.range(2), path)
    assert spark.read.parquet(resolve_output_path(spark, path)).count() == 5
    validate_output_path(spark, path)
    assert spark.read.parquet(path).count() == 5


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_rejects_path_with_unrelated_content(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_output(spark.range(2), str(tmp_path / target))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_written_tables_are_visible_only_after_publish(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    entry = folder.write_table(spark.range(3), "numbers")
    with pytest.raises(FileNotFoundError):
        folder.manifest()
    folder.publish({"numbers": entry}, folder.latest())
    assert folder.read_table(folder.manifest()["numbers"]).count() == 3


def test_publish_advances_latest_version_and_rejects_conflicts(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(1, 21):
        base_version = folder.latest()
        folder.publish({"number": version}, base_version)
        assert folder.manifest() == {"number": version}
    with pytest.raises(FileExistsError):
        folder.publish({"number": 0}, base_version)


def add_counts(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_each_batch_is_merged_once(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), add_counts)
    batch_df = spark.range(2).selectExpr("id", "1L AS n")
    batch_keys = [("a", 0), ("a", 0), ("b", 0), ("b", 1), ("b", 0), ("a", 0)]
    assert [table.merge(batch_df, *batch_key) for batch_key in batch_keys] == [
        1,
        0,
        1,
        1,
        0,
        0,
    ]
    assert collect_sorted_rows(table.read()) == [(0, 3), (1, 3)]


def test_compaction_preserves_results_and_reduces_layers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "LAYERS_PER_FOLD", 3)
    table = MergedTable(spark, str(tmp_path), add_counts)
    for batch_id in range(10):
        table.merge(
            spark.range(0, batch_id % 2 + 1, 1, 1).selectExpr("id", "1L AS n"),
            "s",
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(0, 10), (1, 5)]
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) == 2
    unused_dirs = {
        Path(path).name for path in VersionedFolder(spark, str(tmp_path)).unused_data()
    }
    assert (
        unused_dirs
        == {path.name for path in (tmp_path / "data").iterdir()} - active_dirs
    )
