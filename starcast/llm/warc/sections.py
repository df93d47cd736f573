"""Split archive files into byte ranges and assign them to tasks.

Record boundaries cannot be found by scanning from an arbitrary offset, since a payload may itself
be an archive. The writer therefore stores a sparse offset index in a hidden sidecar file for each
large archive. Planning needs only file sizes; each task rounds its section boundaries up to the
next indexed offset.
"""

import json
import posixpath
from bisect import bisect_left
from collections.abc import Iterable
from typing import NamedTuple

from pyarrow import fs

# Approximate number of bytes between indexed record offsets, and therefore the minimum split size.
INDEX_STEP = 2**20


class Section(NamedTuple):
    """A byte range within a file."""

    path: str
    start: int
    stop: int
    file_size: int

    @property
    def size(self) -> int:
        return self.stop - self.start

    def at_records(self, filesystem: fs.FileSystem) -> "Section":
        """Return this section aligned to record boundaries.

        If the index is missing or does not match the file size, the first section covers the whole
        file and the others are empty.
        """
        if self.size == self.file_size:
            return self
        offsets = _read_index(filesystem, self.path)
        if offsets[-1:] != [self.file_size]:
            offsets = [0, self.file_size]
        start, stop = (
            offsets[bisect_left(offsets, bound)] for bound in (self.start, self.stop)
        )
        return self._replace(start=start, stop=stop)


def plan_sections(files: Iterable[fs.FileInfo], task_bytes: int) -> list[list[Section]]:
    """Return the sections for each task, splitting large files and bin-packing small ones."""
    split_bytes = max(task_bytes, INDEX_STEP)
    sections = (
        Section(file.path, start, min(start + split_bytes, file.size), file.size)
        for file in files
        for start in range(0, file.size, split_bytes)
    )
    tasks, size = [[]], 0
    for section in sorted(sections, key=lambda section: (-section.size, section)):
        if size and size + section.size > task_bytes:
            tasks.append([])
            size = 0
        tasks[-1].append(section)
        size += section.size
    return tasks


def index_path(archive_path: str) -> str:
    folder, name = posixpath.split(archive_path)
    return posixpath.join(folder, f"_{name}.index")


def write_index(
    filesystem: fs.FileSystem, archive_path: str, offsets: list[int]
) -> None:
    """Write the sidecar index: ascending record boundary offsets from 0 to the file size."""
    with filesystem.open_output_stream(index_path(archive_path)) as file:
        file.write(json.dumps(offsets).encode())


def _read_index(filesystem: fs.FileSystem, archive_path: str) -> list[int]:
    if not filesystem.get_file_info(index_path(archive_path)).is_file:
        return []
    with filesystem.open_input_stream(index_path(archive_path)) as file:
        return json.loads(file.read())
