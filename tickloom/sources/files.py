"""Basic file operations on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically so that readers never see a partial write. It must not already exist."""
        staging_file = self.draft()
        stream = self._fs.create(staging_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.publish_as(self)

    def draft(self) -> Location:
        """Return a unique hidden sibling path for staging a write to this location."""
        return Location(
            self._spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )

    def publish_as(self, target: Location) -> None:
        """Rename this staging path to ``target``, failing if another writer has already created it."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{target.path} was written by another job")


class OwnedFolder(Location):
    """A uniquely named directory created by this process. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)


def count_numbered_files(get_file: Callable[[int], Location]) -> int:
    """Count files numbered consecutively from 1, using exponential search to avoid a directory listing."""
    upper_bound = 1
    while get_file(upper_bound).exists():
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda number: not get_file(number).exists(),
        )
        - 1
    )
