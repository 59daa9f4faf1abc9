"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme, as required by the catalog."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetching thousands of names from the JVM one by one is slow, so fetch them as a single string: {path,path}.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return (
        sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:]) if listing else []
    )


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears atomically even on object stores. Fails if it exists."""
    create(spark, path, b"")


class TemporaryFolder:
    """A new, uniquely named folder under ``parent`` that is deleted on application exit at the latest.

    These are the only paths the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/natalytics-{uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
