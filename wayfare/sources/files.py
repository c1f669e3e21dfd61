"""File utilities for any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(posixpath.dirname(target)))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a scratch folder created by the caller."""
        self._fs.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        temp_path = self._path(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{path} exists already")
