"""Minimal Hadoop FileSystem wrappers that work on any storage Spark supports."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _open(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


class Folder:
    """A folder that can be listed, created and moved, but never deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._storage, hadoop_path = _open(spark, path)
        self._location = self._storage.makeQualified(hadoop_path)
        self.path = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._location)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        statuses = self._storage.listStatus(self._location) if self.exists() else ()
        return [status.getPath().getName() for status in statuses]

    def make(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._storage.mkdirs(self._location)

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not already exist."""
        self._storage.mkdirs(target._location.getParent())
        if target.exists() or not self._storage.rename(
            self._location, target._location
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")


class OwnedFolder:
    """A uniquely named folder created by this application, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._storage, self._location = _open(spark, self.path)
        self._storage.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._storage.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._storage.deleteOnExit(self._location)
