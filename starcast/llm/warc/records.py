"""Encode and parse WARC records, either uncompressed or as one gzip member per record."""

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_LINE_END = b"\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTROL_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}

# A gzip header whose only extra field is "sl", the skip lengths that archive crawlers write:
# the total member size and the uncompressed content size.
_MEMBER_START = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_SIZES_STRUCT = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_START + _SKIP_FIELD) + _SIZES_STRUCT.size

_HEADER_CHUNK_BYTES = 512
_READ_CHUNK_BYTES = 2**13
_SKIP_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC archive."""


def encode_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record, percent-encoding control characters in fields to prevent line breaks."""
    lines = (f"{name}: {value}".translate(_CONTROL_ESCAPES) for name, value in fields)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + 2 * _LINE_END


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a standard gzip member, with skip lengths for seeking past it."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    sizes = _SIZES_STRUCT.pack(
        _MEMBER_HEADER_BYTES + len(body) + _SIZES_STRUCT.size, len(record)
    )
    trailer = _SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    return b"".join([_MEMBER_START, _SKIP_FIELD, sizes, body, trailer])


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its header text and its raw, undecoded body."""
    headers, *body = _BLANK_LINE.split(block, maxsplit=1)
    return headers.decode(errors="replace"), b"".join(body)


class _UncompressedStream:
    def __init__(self, file: BinaryIO, stop: int):
        self._file = file
        self._stop = stop

    def read(self, max_bytes: int) -> bytes:
        return self._file.read(min(max_bytes, self._stop - self._file.tell()))

    def skip(self, n_bytes: int) -> None:
        if self._file.seek(n_bytes, io.SEEK_CUR) > self._stop:
            raise CorruptArchiveError("the file ends within a record")


class _GzipStream:
    """A stream that lazily decompresses concatenated gzip members."""

    def __init__(self, file: BinaryIO, stop: int):
        self._file = file
        self._stop = stop
        self._inflater = None
        self._member_end: int | None = None
        self._member_left = 0

    def read(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _READ_CHUNK_BYTES
            )
            content = self._inflater.decompress(compressed, max_bytes)
            self._member_left -= len(content)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = self._member_end = None
            elif not compressed and not content:
                raise CorruptArchiveError("the file ends within a gzip member")
            if content:
                return content
        return b""

    def skip(self, n_bytes: int) -> None:
        """Seek to the next member if only blank lines would remain; else decompress and discard."""
        if self._member_end and 0 <= self._member_left - n_bytes <= 2 * len(_LINE_END):
            self._file.seek(self._member_end - 1)
            self._inflater = self._member_end = None
            n_bytes = 0 if self._file.read(1) else n_bytes
        while n_bytes and (content := self.read(min(n_bytes, _SKIP_CHUNK_BYTES))):
            n_bytes -= len(content)
        if n_bytes:
            raise CorruptArchiveError("the file ends within a record")

    def _open_member(self) -> bool:
        if (start := self._file.tell()) >= self._stop:
            return False
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._file.seek(-len(header), io.SEEK_CUR)
        has_extra = len(header) == _MEMBER_HEADER_BYTES and header[3] & 4
        if has_extra and header.startswith(_SKIP_FIELD, len(_MEMBER_START)):
            member_size, self._member_left = _SIZES_STRUCT.unpack(
                header[-_SIZES_STRUCT.size :]
            )
            self._member_end = start + member_size
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS + 16)
        return True


class RecordReader:
    """Iterates over a file's record headers, yielding dicts keyed by lowercase field name.

    Call `block` to read the current record's content; otherwise it is skipped. To read a byte
    range, pass `start` and `stop` offsets that fall on record boundaries.
    """

    def __init__(self, file: BinaryIO, start: int = 0, stop: int | None = None):
        stop = file.seek(0, io.SEEK_END) if stop is None else stop
        file.seek(start)
        is_gzip = file.read(2) == _MEMBER_START[:2]
        file.seek(start)
        self._content = (
            _GzipStream(file, stop) if is_gzip else _UncompressedStream(file, stop)
        )
        self._ahead = b""
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while header := self._next_header():
            fields: dict[str, str] = {}
            for line in _HEADER_FOLD_PATTERN.sub(
                " ", header.decode(errors="replace")
            ).split("\n")[1:]:
                name, _, value = line.partition(":")
                name, value = name.lower(), value.strip(" \t\r")
                fields[name] = f"{fields[name]}, {value}" if name in fields else value
            if not fields.get("content-length", "").isdecimal():
                raise CorruptArchiveError("a record has no length")
            self._unread = int(fields["content-length"])
            yield fields
            if self._unread > len(self._ahead):
                self._content.skip(self._unread - len(self._ahead))
            self._ahead = self._ahead[self._unread :]

    def block(self) -> bytes:
        chunks, self._ahead = [self._ahead[: self._unread]], self._ahead[self._unread :]
        self._unread -= len(chunks[0])
        while self._unread:
            chunks.append(self._content.read(min(self._unread, _SKIP_CHUNK_BYTES)))
            if not chunks[-1]:
                raise CorruptArchiveError("the file ends within a record")
            self._unread -= len(chunks[-1])
        return b"".join(chunks)

    def _next_header(self) -> bytes | None:
        buffer = self._ahead.lstrip(_LINE_END)
        while b"WARC/".startswith(buffer[:5]):
            if blank_line := _BLANK_LINE.search(buffer):
                self._ahead = buffer[blank_line.end() :]
                return buffer[: blank_line.start()]
            if not (chunk := self._content.read(max(_HEADER_CHUNK_BYTES, len(buffer)))):
                if buffer:
                    raise CorruptArchiveError("the file ends within a header")
                return None
            buffer = (buffer + chunk).lstrip(_LINE_END)
        raise CorruptArchiveError("a record does not start with its WARC version")
