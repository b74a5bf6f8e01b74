"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the file and directory names that match a glob pattern, in ascending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.tmp")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class UniqueFolder:
    """A unique directory path under ``parent`` whose contents are owned by the caller."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


class TemporaryFolder(UniqueFolder):
    """A temporary directory under ``parent``, deleted on close or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "spendline")
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the directory immediately."""
        self.remove()
        self._file_system.cancelDeleteOnExit(self._location)
