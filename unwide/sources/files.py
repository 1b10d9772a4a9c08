"""Small-file I/O on any file system Spark is configured for. Never deletes or overwrites files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._hadoop_path(self.child(name)))

    def _listing(self, name: str) -> Sequence:
        return (
            self._fs.listStatus(self._hadoop_path(self.child(name)))
            if self.exists(name)
            else []
        )

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        return sorted(status.getPath().getName() for status in self._listing(name))

    def count_entries(self, name: str) -> int:
        """Count the entries in a subdirectory. Much faster than fetching names with ``entries``."""
        return len(self._listing(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def unused_name(self, name: str) -> str:
        """Return ``name``, adding an attempt suffix if a previous attempt left output there."""
        candidate, attempt = name, 1
        while self.exists(candidate):
            attempt += 1
            candidate = f"{name}.attempt-{attempt}"
        return candidate

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a small file atomically.

        Publishing the same text again is a no-op. Different text raises ``FileExistsError``.
        """
        if self.exists(name):
            if self.read_text(name) != text:
                raise FileExistsError(
                    f"{self.child(name)} already exists with other content"
                )
            return
        temp_path = self._hadoop_path(self.child(f".draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._hadoop_path(self.child(name))
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(temp_path, target_path):
            raise OSError(f"could not publish {self.child(name)}")
