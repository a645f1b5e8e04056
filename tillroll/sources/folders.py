"""File system helpers that work on any Hadoop-compatible storage available to Spark."""

import json
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

_SETTINGS_FILE = "_settings.json"


class Folder:
    """A path on HDFS, an object store or a local disk. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names_descending(self, prefix: str) -> Iterator[str]:
        """Return the child names starting with `prefix`, in descending order, using one listing."""
        return (
            status.getPath().getName() for status in reversed(self._glob(f"{prefix}*"))
        )

    def holds(self, relative_path: str) -> bool:
        """Return whether `relative_path` exists under this folder."""
        return self._fs.exists(self._hadoop_path(self._root, relative_path))

    def holds_data(self) -> bool:
        """Return whether the folder has any entry that Spark's readers would not skip as hidden."""
        return len(self._glob("[^_.]*")) > 0

    def holds_other_data_than(self, pattern: str) -> bool:
        """Return whether the folder has any non-hidden entry that does not match the glob."""
        entry_count = len(self._glob("[^_.]*"))
        return entry_count > 0 and entry_count > len(self._glob(pattern))

    def read_note(self, file_name: str) -> dict[str, Any] | None:
        """Read a small JSON file. Return None if it is missing or was only partially written."""
        path = self._hadoop_path(self._root, file_name)
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_note(self, file_name: str, content: dict[str, Any]) -> None:
        """Create or overwrite a small JSON file in the folder."""
        stream = self._fs.create(self._hadoop_path(self._root, file_name), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def pin_settings(self, **settings: Any) -> None:
        """Persist a store's settings on first use, and raise `ValueError` if they later differ."""
        stored_settings = self.read_note(_SETTINGS_FILE)
        if stored_settings is None:
            self.write_note(_SETTINGS_FILE, settings)
        elif stored_settings != settings:
            raise ValueError(
                f"{self.path} was built with {stored_settings}, not {settings}"
            )

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._fs.getContentSummary(self._root).getLength()

    def signature(self) -> int | None:
        """Return a fingerprint of the data files, or None if there are none.

        It hashes each file's path, size and modification time from Spark's listing without opening
        any file, so it changes when a file is added, removed or rewritten. The folder's own
        modification time would miss a rewritten file, and is meaningless on an object store.
        """
        if not self._fs.exists(self._root):
            return None
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._fs.delete(self._root, True)

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two paths are equal or one is nested inside the other."""
        self_uri, other_uri = (
            f"{f._fs.makeQualified(f._root).toString()}/" for f in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def _glob(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._hadoop_path(self._root, pattern)) or []
