"""Minimal directory operations for any Hadoop-compatible file system that Spark is configured to use."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._root)

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None for a non-local file system such as HDFS or an object store."""
        uri = self._files.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._root):
            return []
        # Fetch all paths from the JVM as one string, since each Py4J name lookup takes a millisecond.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._root)
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def holds(self, name: str) -> bool:
        """Return whether the relative path `name` exists."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def mark(self, name: str) -> None:
        """Create an empty marker file if it doesn't exist."""
        self._files.createNewFile(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        if self.holds(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by someone else")

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Write a small file atomically by renaming a temporary file. The destination must not exist."""
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named directory under `parent`, deleted on application exit or by calling `remove`."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.create()
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory that this instance created."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)


class PublishedFolder(Folder):
    """A completed `staging_dir` under `parent`, renamed to its final `name`. The destination must not exist."""

    def __init__(
        self, spark: SparkSession, parent: str, staging_dir: TemporaryFolder, name: str
    ):
        super().__init__(spark, f"{parent.rstrip('/')}/{name}")
        self._proof = f"_{staging_dir.name.lstrip('_')}"
        staging_dir.mark(self._proof)
        Folder(spark, parent).rename(staging_dir.name, name)

    def withdraw(self) -> None:
        """Delete the directory if it still contains this instance's ownership marker."""
        if self.holds(self._proof):
            self._files.delete(self._root, True)
