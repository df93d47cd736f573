"""Tests for reading files and writing predictions. All lines, valid or malformed, are synthetic."""

import csv
import gzip
import json

import pytest
from starcast.operators.businesses import get_latest_businesses
from starcast.session import create_local_dataframe, session_settings
from starcast.sources.archive import restore_delivery_to_scratch, restore_delivery
from starcast.sources.audit import audit_folder
from starcast.sources.dataset import Dataset
from starcast.sources.delivery import TABLE_BY_FILE, Delivery, load_delivery
from starcast.sources.lines import TextFile
from starcast.sources.predictions_csv import read_predictions, write_predictions
from tests.datasets import EDGE_CASE_IDS, rating, write_files, write_tables
from tests.support import get_physical_plan, collect_sorted_rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def collect_ordered_lines(file: TextFile) -> list[str]:
    return [raw_line for _, raw_line in sorted(file.lines().collect())]


def test_line_order_is_preserved_across_splits_and_part_files(spark, tmp_path):
    lines = [f"line {i}" for i in range(400, 0, -1)]
    parts = {"a empty": [], "b first": lines[:3], "c": lines[3:330], "d": lines[330:]}
    with session_settings(spark, SMALL_SPLITS_CONF):
        file = TextFile(spark, write_files(tmp_path / "parts", parts))
        assert file.lines().rdd.getNumPartitions() > 10
        assert collect_ordered_lines(file) == lines
        assert file.first_line() == lines[0]


def test_part_files_with_same_name_are_ordered_by_directory(spark, tmp_path):
    days = ["day=1", "day=2", "day=10", "é 100%"]
    for day in days:
        write_files(tmp_path / day, {"part-0": [f"{day} first", f"{day} second"]})
    file = TextFile(spark, str(tmp_path))
    assert collect_ordered_lines(file) == [
        f"{day} {line}" for day in days for line in ("first", "second")
    ]
    assert file.first_line() == "day=1 first"


def test_warns_about_unread_files_and_missing_keys(spark, tmp_path, caplog):
    user = {
        "user_id": "u",
        "average_stars": 3,
        "review_count": 1,
        "fans": None,
        "joined": "2010",
    }
    files = {name: [] for name in TABLE_BY_FILE if name != "val.csv"}
    files |= {
        "user.json": [json.dumps(user)] * 2,
        "held_out.csv": ["header", "u,b,4"],
        "_log": [],
    }
    folder = write_files(tmp_path / "in", files)
    expected_warnings = {
        "held_out.csv is in the folder but is not read",
        "val.csv is missing or has no lines",
        "no record of user.json has the key member_since",
    }

    load_delivery(Delivery(spark, folder), str(tmp_path / "tables"))
    load_messages = set(caplog.messages)
    assert expected_warnings < load_messages
    assert not [
        message for message in load_messages if "fans" in message or "_log" in message
    ]

    caplog.clear()
    report = collect_sorted_rows(
        audit_folder(Delivery(spark, folder)).filter("status = 'unread'")
    )
    assert set(caplog.messages) == load_messages
    expected_unread = [
        ("csv", "held_out.csv", "", 2),
        ("key", "user.json", "joined", 2),
    ]
    assert [row[:4] for row in report] == expected_unread

    caplog.clear()
    audit_folder(
        Delivery(spark, folder, {"val.csv": f"{folder}/held_out.csv"}, "joined")
    )
    assert not expected_warnings & set(caplog.messages)


def test_reads_gzip_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "lines.gz").write_bytes(gzip.compress(b"b\r\n\r\na"))
    assert collect_ordered_lines(TextFile(spark, str(tmp_path / "lines.gz"))) == [
        "b",
        "",
        "a",
    ]


def test_archived_lines_are_restored_exactly(spark, tmp_path):
    lines = [f"\N{ZERO WIDTH NO-BREAK SPACE}{i} " for i in range(50)]
    rows = [{"file_name": "tip.json", "raw_line": line} for line in lines]
    dataset = Dataset(spark, write_tables(tmp_path, json_lines=rows))
    with session_settings(spark, NO_COALESCE_CONF):
        restore_delivery(dataset, str(tmp_path), "tip.json")
    assert collect_ordered_lines(TextFile(spark, str(tmp_path / "tip.json"))) == lines


def test_only_validation_file_is_optional(spark, tmp_path):
    files = {name: [] for name in TABLE_BY_FILE if name not in ("val.csv", "tip.json")}
    delivery = Delivery(spark, write_files(tmp_path / "in", files))
    with pytest.raises(FileNotFoundError, match="tip.json"):
        load_delivery(delivery, str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()

    write_files(tmp_path / "in", {"tip.json": []})
    loaded = load_delivery(delivery, str(tmp_path / "tables"))
    assert collect_sorted_rows(loaded.report()) == sorted(
        (name, 0, 0, 0, 0) for name in TABLE_BY_FILE
    )
    assert loaded.history.count() == loaded.quarantine().count() == 0


def test_explicit_validation_path_must_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Delivery(spark, str(tmp_path), {"val.csv": str(tmp_path / "typo.csv")}).lines(
            "val.csv"
        )


def test_validation_ratings_are_optional_in_typed_tables(spark, tmp_path):
    dataset = Dataset(
        spark, write_tables(tmp_path, ratings_train=[rating("u", "b", 4.0)])
    )
    assert collect_sorted_rows(dataset.history) == [("u", "b", 4.0)]


def test_sign_up_key_is_configurable(spark, tmp_path):
    line = (
        '{"user_id": "u", "average_stars": 4, "review_count": 1, "joined": "2010-1-5"}'
    )
    delivery = Delivery(
        spark, write_files(tmp_path, {"user.json": [line]}), sign_up_key="joined"
    )
    assert delivery.accepted("user.json").first().member_since == "2010-1-5"


def test_load_is_idempotent_and_row_counts_reconcile(awkward, tmp_path):
    with session_settings(awkward.spark, NO_COALESCE_CONF):
        delivery = restore_delivery_to_scratch(awkward)

    def load_and_verify() -> dict:
        loaded = load_delivery(delivery, str(tmp_path / "tables"))
        tables = {
            name: loaded.table(table).collect() for name, table in TABLE_BY_FILE.items()
        }
        assert {row.file_name: row.n_loaded for row in loaded.report().collect()} == {
            name: len(rows) for name, rows in tables.items()
        }
        assert collect_sorted_rows(loaded.quarantine()) == rejected_rows
        return {name: sorted(map(repr, rows)) for name, rows in tables.items()}

    rejected_rows = collect_sorted_rows(delivery.rejected())
    assert load_and_verify() == load_and_verify()


def test_json_lines_are_parsed_only_once(awkward):
    accepted_df = restore_delivery_to_scratch(awkward, "business.json").accepted(
        "business.json"
    )
    assert get_physical_plan(accepted_df).count("parseJson") == 1


def test_scans_prune_unused_columns(awkward):
    plan = get_physical_plan(get_latest_businesses(awkward.businesses, "stars"))
    assert "ReadSchema: struct<line_no:bigint,business_id:string,stars:double>" in plan


def test_predictions_preserve_order_and_ids_across_part_files(spark, tmp_path):
    expected = [
        (user_id, f"b{n}", 1 + n / 300) for n, user_id in enumerate(EDGE_CASE_IDS * 20)
    ]
    scored_df = create_local_dataframe(
        spark,
        [(i * 2**31, *row) for i, row in enumerate(expected)][::-1],
        "line_no bigint, user_id string, business_id string, prediction double",
    )
    path = tmp_path / "predictions"
    write_predictions(scored_df.limit(3), str(path))
    with session_settings(spark, NO_COALESCE_CONF):
        write_predictions(scored_df, str(path))

    written_rows = []
    part_files = sorted(path.glob("*.csv"))
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["user_id", "business_id", "prediction"]
        written_rows += [
            (user_id, business_id, float(value)) for user_id, business_id, value in rows
        ]
    assert len(part_files) > 1
    assert written_rows == expected
    reloaded_rows = collect_sorted_rows(read_predictions(spark, str(path)))
    assert reloaded_rows == [
        (line_no, *row) for line_no, row in enumerate(expected, start=1)
    ]
