"""Binary file writes and byte-range reads from Spark tasks, on any file system that Arrow supports.

Each task attempt writes to unique file names, and readers only get names from tables that Spark has committed.
A failed or speculative attempt therefore leaves at most an orphaned file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

# Ranges at most _MAX_GAP_BYTES apart are coalesced into one request of up to _MAX_REQUEST_BYTES.
_MAX_GAP_BYTES = 2**14
_MAX_REQUEST_BYTES = 2**23

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}


class ByteRange(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


class TaskFolder:
    """Executor-side access to a folder, given its `Folder.uri`."""

    def __init__(self, uri: str) -> None:
        scheme, location = uri.split(":", 1)
        self._files, self._path = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
        )

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a file prefixed with the task's partition id, and return its name and output stream."""
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}{suffix}"
        self._files.create_dir(self._path)
        return name, self._files.open_output_stream(
            f"{self._path}/{name}", compression=None, buffer_size=2**20
        )

    def read(self, name: str) -> bytes:
        with self._files.open_input_file(f"{self._path}/{name}") as file:
            return file.read()

    def read_ranges(self, ranges: Sequence[ByteRange]) -> list[bytes]:
        """Return the bytes of each range. Nearby and duplicate ranges are coalesced into one request."""
        bytes_by_range = {}
        for name, file_ranges in groupby(sorted(set(ranges)), key=lambda r: r.file):
            with self._files.open_input_file(f"{self._path}/{name}") as file:
                for request in _coalesce_ranges(file_ranges):
                    start = request[0].offset
                    content = file.read_at(max(r.end for r in request) - start, start)
                    bytes_by_range |= {
                        r: content[r.offset - start : r.end - start] for r in request
                    }
        return [bytes_by_range[r] for r in ranges]


def to_byte_ranges(column: pa.StructArray) -> list[ByteRange]:
    """Convert a struct column of (file, offset, length) to a list of byte ranges."""
    return list(map(ByteRange, *(field.to_pylist() for field in column.flatten())))


def _coalesce_ranges(ranges: Iterable[ByteRange]) -> Iterator[list[ByteRange]]:
    request: list[ByteRange] = []
    for byte_range in ranges:
        if request and (
            byte_range.offset - request[-1].end > _MAX_GAP_BYTES
            or byte_range.end - request[0].offset > _MAX_REQUEST_BYTES
        ):
            yield request
            request = []
        request.append(byte_range)
    yield request
