"""List folders and read or write small files through Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def create_for_this_run(self) -> None:
        """Create a folder that is deleted on application exit. Raise FileExistsError if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.uri} was made by someone else")
        self.create()
        self._files.deleteOnExit(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else"
            )
