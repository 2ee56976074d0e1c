"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def __truediv__(self, rel_path: str) -> str:
        return f"{self.path}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        return self._files.exists(self._locate(rel_path))

    def status(self) -> tuple[bool, int]:
        """Return whether the path is a file, and its modification time."""
        status = self._files.getFileStatus(self._locate(""))
        return status.isFile(), status.getModificationTime()

    def list(self, rel_path: str) -> list[str]:
        """Return the sorted, non-hidden names in a subdirectory, or [] if it does not exist."""
        if not self.exists(rel_path):
            return []
        statuses = self._files.listStatus(self._locate(rel_path))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, rel_path: str) -> str:
        stream = self._files.open(self._locate(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, rel_path)

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        dst_path = self._locate(dst)
        if self._files.exists(dst_path):
            raise FileExistsError(self / dst)
        self._files.mkdirs(dst_path.getParent())
        if not self._files.rename(self._locate(src), dst_path):
            raise OSError(f"could not move {self / src} to {self / dst}")

    def _locate(self, rel_path: str) -> JavaObject:
        return self._path_class(self / rel_path)
