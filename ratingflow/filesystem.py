"""Utilities for any Hadoop-compatible file system: HDFS, object stores or local disk.

These handle only paths and small text files. Data is always read and written by Spark tasks.
"""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class HadoopPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the fully qualified matches."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def replace_file(self, target: HadoopPath) -> None:
        """Rename this file to ``target``, overwriting any existing file."""
        self._rename_file(target, "OVERWRITE")

    def _rename_file(self, target: HadoopPath, mode: str) -> None:
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.valueOf(mode)
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path, self._fs.makeQualified(target._path), options)

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        with closing(TemporaryFolder(self.parent, "_draft-")) as temp_dir:
            temp_file = temp_dir / "text"
            temp_file.write_text(text)
            try:
                temp_file._rename_file(self, "NONE")
            except Py4JJavaError as error:
                if self.exists():
                    raise FileExistsError(f"{self} exists already") from error
                raise

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


class TemporaryFolder(HadoopPath):
    """A randomly named temporary directory, the only kind of path this library deletes.

    It is deleted on close, or otherwise when the application exits.
    """

    def __init__(self, parent: HadoopPath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def close(self) -> None:
        self._fs.delete(self._path, True)
        self.keep()

    def keep(self) -> None:
        """Cancel deletion on exit. Calling ``close`` still deletes the directory."""
        self._fs.cancelDeleteOnExit(self._path)
