"""The `warc` data source.

Reads a file or a directory of `.warc`, `.wet` or `.wat` files, optionally gzipped. Filters on
header columns are evaluated before a record's content is read, and a schema without
`http_headers` and `payload` reads only the headers. Paths are opened with `pyarrow.fs`.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import array, inline_outer, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.warc import records, sections
from starcast.storage.files import Location
from starcast.storage.shipping import ship_library

# Header fields exposed as top-level columns, keyed by column name.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "record_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

# `headers` holds all other fields. The `payload` of an HTTP record is its body.
COLUMNS = dict.fromkeys(FIELDS, "string") | {
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_headers": "string",
    "payload": "binary",
}

_ARCHIVE_NAME = re.compile(r"[^_.].*\.(warc|wet|wat)(\.gz)?")
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**22
_RECORD_BYTES = 2**10

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the records under `path` that match `where`. Missing header fields are null.

    Only `where` is pushed down; filters on the returned DataFrame are not. Spark 4.1 caches the
    filters last pushed into a loaded source and would apply them to every other query on it.

    Options are `partition_bytes`, the approximate input size per task, and `skip_damaged`, which
    reads each section of a corrupt file up to the first error instead of failing. Only files
    written by `write_warc` have the index needed to split them across tasks.
    """
    _register_data_source(spark)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    defaults = {
        "partition_bytes": split_bytes,
        "cores": spark.sparkContext.defaultParallelism,
    }
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    df = spark.read.load(
        Location(spark, path).uri, "warc", schema, **defaults | options
    )
    return df.where(where).select(inline_outer(array(struct(*columns))))


def write_warc(df: DataFrame, path: str, **options) -> None:
    """Append a DataFrame with any subset of `COLUMNS` to `path` as new archive files.

    Missing values default to type 'resource', a random ID, the current time and empty content.
    Options are the gzip `level` (0 for uncompressed) and `file_bytes`, the file rollover size.
    """
    _register_data_source(df.sparkSession)
    projected = df.select(*(name for name in COLUMNS if name in df.columns))
    projected.write.save(
        Location(df.sparkSession, path).uri, "warc", "append", **options
    )


def _register_data_source(spark: SparkSession) -> None:
    ship_library(spark.sparkContext)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never replaced; append, or write to a new folder"
            )
        return WarcWriter(self.options)


@dataclass
class _WarcPartition(api.InputPartition):
    parts: list[sections.Section]


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self._schema = to_arrow_schema(schema)
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 2**27))
        self._cores = int(options.get("cores", 1))
        self._skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[_WarcPartition]:
        filesystem, root = _resolve_file_system(self._uri)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                f for f in entries if f.is_file and _ARCHIVE_NAME.fullmatch(f.base_name)
            ]
        task_bytes = min(
            self._partition_bytes, sum(file.size for file in files) // self._cores
        )
        return [
            _WarcPartition(parts) for parts in sections.plan_sections(files, task_bytes)
        ]

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for section in partition.parts:
            for row in self._rows_of(section):
                rows.append(row)
                if (
                    size := size + _RECORD_BYTES + len(row.get("payload", b""))
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows_of(self, section: sections.Section) -> Iterator[dict]:
        filesystem, _ = _resolve_file_system(self._uri)
        path, start, stop, _ = section.at_records(filesystem)
        if start == stop:
            return
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                yield from self._wanted_rows(records.RecordReader(file, start, stop))
            except (records.CorruptArchiveError, zlib.error) as error:
                if not self._skip_damaged:
                    raise records.CorruptArchiveError(f"{path}: {error}") from error

    def _wanted_rows(self, reader: records.RecordReader) -> Iterator[dict]:
        needs_content = not {"http_headers", "payload"}.isdisjoint(self._schema.names)
        for fields in reader:
            row = {
                column: fields.pop(name.lower(), None)
                for column, name in FIELDS.items()
            }
            row |= {
                "content_length": int(fields.pop("content-length")),
                "headers": fields,
            }
            if not all(_evaluate_filter(predicate, row) for predicate in self._filters):
                continue
            if needs_content and (row["content_type"] or "").startswith(
                "application/http"
            ):
                row["http_headers"], row["payload"] = records.split_http(reader.block())
            elif needs_content:
                row["payload"] = reader.block()
            yield row


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    supported = isinstance(
        predicate, (*_COMPARISONS, api.EqualNullSafe, api.IsNull, api.IsNotNull)
    )
    return supported and predicate.attribute[0] in (*FIELDS, "content_length")


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden staging files and renames those from successful task attempts on commit."""

    def __init__(self, options: dict):
        self._uri = options["path"]
        self._level = int(options.get("level", 3))
        self._file_bytes = int(options.get("file_bytes", 2**28))
        self._now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_file_system(self._uri)
        filesystem.create_dir(root)
        encoded = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        names = []
        while record := next(encoded, None):
            names.append(f"part-{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}")
            with filesystem.open_output_stream(
                f"{root}/_{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                offsets, size = [0], file.write(record)
                while size < self._file_bytes and (record := next(encoded, None)):
                    if size - offsets[-1] >= sections.INDEX_STEP:
                        offsets.append(size)
                    size += file.write(record)
            if len(offsets) > 1:
                sections.write_index(
                    filesystem, f"{root}/{names[-1]}", [*offsets, size]
                )
        return _WarcCommitMessage(names)

    def _encode(self, row: dict) -> bytes:
        row["record_type"] = row.get("record_type") or "resource"
        row["record_id"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        row["record_date"] = row.get("record_date") or self._now
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            row["content_type"] = row.get("content_type") or "application/http"
            block = row["http_headers"].encode() + b"\r\n\r\n" + block
        fields = [(name, row.get(column)) for column, name in FIELDS.items()]
        fields += row.get("headers") or ()
        record = records.encode_record(
            (field for field in fields if field[1] is not None), block
        )
        return records.gzip_member(record, self._level) if self._level else record

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_file_system(self._uri)
        filesystem.create_dir(root)
        for name in _get_written_file_names(messages):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_file_system(self._uri)
        for name in _get_written_file_names(messages):
            for path in (f"{root}/_{name}", sections.index_path(f"{root}/{name}")):
                if filesystem.get_file_info(path).is_file:
                    filesystem.delete_file(path)


def _get_written_file_names(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]
