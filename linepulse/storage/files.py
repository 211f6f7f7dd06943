"""Path operations and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class HadoopPath:
    """A file or directory accessed via Hadoop's FileSystem API, e.g. on HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match the pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        glob_path = HadoopPath(self.spark, f"{escape_glob(self.path)}/{pattern}")
        statuses = self._files.globStatus(glob_path._path) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_file = HadoopPath(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode("utf-8"))
        temp_file.move_to(self)

    def read_or_write(self, text_factory: Callable[[], str]) -> str:
        """Return this file's text, first creating it from `text_factory()` if it is missing."""
        if not self.exists():
            self.write_text(text_factory())
        return self.read_text()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(HadoopPath):
    """A new, randomly named directory in `parent`. The library only ever deletes these."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
