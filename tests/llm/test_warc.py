"""Tests for WARC I/O. All pages and archives are synthetic; some are deliberately corrupt."""

import gzip
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, octet_length
from pyspark.sql.types import StructType

from starcast.llm import queries_sql
from starcast.llm.queries import archived_pages
from starcast.llm.warc.pages import archive_pages, read_pages
from starcast.llm.warc.records import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    gzip_member,
)
from starcast.llm.warc.source import WarcReader, WarcWriter, read_warc, write_warc
from starcast.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, run_sql, read_sample_rows
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

BLOCKS = [
    b"",
    b"short",
    b"\r\n\r\nWARC/1.1\r\n\r\n",
    random.Random(0).randbytes(3 << 20),
    b"\n",
]
BLOCKS += [b"x" * size for size in range(450, 490)]
RECORDS = [
    encode_record([("WARC-Type", str(n))], block) for n, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(gzip_member(record, 1) for record in RECORDS),
    "members": b"".join(gzip.compress(record, 1) for record in RECORDS),
    "one member": gzip.compress(b"".join(RECORDS), 1),
}


def read_blocks(content: bytes, should_read=lambda index: True) -> list[bytes | None]:
    reader = RecordReader(io.BytesIO(content))
    return [
        reader.block() if should_read(int(headers["warc-type"])) else None
        for headers in reader
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("skipped", [None, 0, 1])
def test_reads_or_skips_blocks_in_every_layout(layout, skipped):
    expected = [None if n % 2 == skipped else block for n, block in enumerate(BLOCKS)]
    assert read_blocks(LAYOUTS[layout], lambda index: index % 2 != skipped) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [True, False])
def test_truncated_file_raises_corrupt_archive_error(layout, wanted):
    with pytest.raises(CorruptArchiveError):
        read_blocks(LAYOUTS[layout][: 1 << 20], lambda _: wanted)


def test_members_are_valid_gzip_and_skipped_blocks_are_not_decompressed():
    content = bytearray(LAYOUTS["members with lengths"])
    assert gzip.decompress(content) == LAYOUTS["plain"]
    content[1 << 16 : 1 << 21] = b"\xff" * ((1 << 21) - (1 << 16))
    assert read_blocks(bytes(content), lambda index: index != 3)[4:] == BLOCKS[4:]


def test_parses_folded_and_repeated_headers_from_other_writers():
    record = (
        b"WARC/1.0\nwarc-type:  a\n\tb\nX-To: 1\nx-to: 2\nContent-Length: 2\n\nhi\n\n"
    )
    headers = {"warc-type": "a b", "x-to": "1, 2", "content-length": "2"}
    assert list(RecordReader(io.BytesIO(record * 2))) == [headers, headers]


def test_partition_planning_skips_uncommitted_files_and_combines_small_files(tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "level": "0", "file_bytes": "1000"})
    batch = pa.record_batch({"payload": [b"x" * 1000] * 6})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    (tmp_path / "damaged.warc").write_bytes(RECORDS[1] + b"not a record")

    schema = StructType().add("payload", "binary")
    options = {"path": str(tmp_path), "partition_bytes": "2500"}
    reader = WarcReader(schema, options | {"skip_damaged": "true"})
    assert [
        sum(map(len, reader.read(partition))) for partition in reader.partitions()
    ] == [2, 2, 3]
    with pytest.raises(CorruptArchiveError, match="damaged.warc"):
        list(WarcReader(schema, options).read(reader.partitions()[-1]))


def make_nested_archives() -> list[bytes]:
    """Build payloads that each embed a WARC record; one exceeds the partition size."""
    rng = random.Random(1)
    sizes = [40_000] * 60 + [5 << 19] + [40_000] * 60
    return [rng.randbytes(size) + b"\r\n\r\n" + RECORDS[1] for size in sizes]


def read_payloads_by_partition(path) -> list[list[bytes]]:
    options = {"path": str(path), "partition_bytes": str(1 << 20)}
    reader = WarcReader(StructType().add("payload", "binary"), options)
    return [
        [
            payload
            for batch in reader.read(partition)
            for payload in batch["payload"].to_pylist()
        ]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize("level", ["0", "1"])
def test_splits_large_file_into_partitions_and_reads_each_record_once(tmp_path, level):
    payloads = make_nested_archives()
    writer = WarcWriter({"path": str(tmp_path), "level": level})
    writer.commit([writer.write(iter([pa.record_batch({"payload": payloads})]))])
    (archive,) = tmp_path.glob("part-*")
    for path in (tmp_path, archive):
        partitions = read_payloads_by_partition(path)
        assert sum(partitions, []) == payloads
        assert max(map(len, partitions)) <= 27

    unindexed_archive = tmp_path / f"copy-{archive.name}"
    unindexed_archive.write_bytes(archive.read_bytes())
    assert sum(read_payloads_by_partition(unindexed_archive), []) == payloads

    # Appending to the file makes its index stale.
    archive.write_bytes(archive.read_bytes() * 2)
    assert sum(read_payloads_by_partition(archive), []) == payloads * 2


def test_aborted_write_leaves_no_files(tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "level": "0"})
    batches = (
        pa.record_batch({"payload": payloads})
        for payloads in (make_nested_archives(), [b"x"])
    )
    writer.abort([None, *(writer.write(iter([batch])) for batch in batches)])
    assert list(tmp_path.iterdir()) == []


def test_header_filters_are_pushed_down_without_changing_results(spark, tmp_path):
    rows = [
        (record_type, uri, bytes(size))
        for record_type in ("request", "response", "metadata")
        for uri in ("https://a.example/x", "http://b.example/y", None)
        for size in (0, 700)
    ]
    source_df = create_local_dataframe(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(source_df.coalesce(2), warc_dir := str(tmp_path / "with space"))
    source_df = source_df.withColumn(
        "content_length", octet_length("payload").cast("bigint")
    )

    pushed_filter = (
        "record_type IN ('request', 'response') AND target_uri NOT LIKE 'https%' "
        "AND target_uri LIKE '%example%' AND content_length > 5"
    )
    assert ") Filter" not in get_physical_plan(
        read_warc(spark, warc_dir, where=pushed_filter)
    )
    for condition in (pushed_filter, "target_uri IS NULL AND length(payload) = 0"):
        warc_df = read_warc(spark, warc_dir, source_df.columns, condition)
        assert (
            collect_sorted_rows(warc_df)
            == collect_sorted_rows(source_df.filter(condition))
            != []
        )

    warc_df = read_warc(spark, warc_dir, source_df.columns)
    assert collect_sorted_rows(
        warc_df.union(warc_df.filter(pushed_filter))
    ) == collect_sorted_rows(source_df.union(source_df.filter(pushed_filter)))
    assert collect_sorted_rows(warc_df) == collect_sorted_rows(source_df)


def test_archived_pages_matches_reference_sql(spark, tmp_path, scale_out):
    htmls = [
        *EDGE_CASE_TEXTS * 2,
        *["x" * 99, "é" * 50] * 2,
        *["<p>common</p>" * 20] * 60,
        "y" * 2**23,
    ]
    htmls += [row["html"] for row in read_sample_rows("pages")]
    urls = [
        [None, "http://a.example/\r\nWARC-Type: x", ""][n % 3]
        for n in range(len(htmls))
    ]
    pages = pa.table({"page_id": range(len(htmls), 0, -1), "url": urls, "html": htmls})
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = run_sql(str(tmp_path), "pages", queries_sql.ARCHIVED_PAGES_SQL)
    assert_same_rows(archived_pages(spark, str(tmp_path)).toArrow(), expected)


def test_pages_round_trip_through_archive(spark, tmp_path):
    html = "<html>ü</html>" * 10
    schema = "page_id bigint, url string, html string"
    rows = [
        (None, "n", html),
        (1, "a", html),
        (1, "a", html),
        (2, None, html),
        (2, None, html),
    ]
    archive_pages(create_local_dataframe(spark, [], schema), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
    archive_pages(
        create_local_dataframe(spark, rows, schema).withColumn("digest", lit(0)),
        str(tmp_path),
    )
    columns = "page_id", "url", "string(payload)", "refers_to"
    pages_df = read_pages(spark, str(tmp_path)).selectExpr(*columns)
    assert collect_sorted_rows(pages_df) == [
        (*row, 1 if row[0] == 2 else None) for row in rows
    ]
