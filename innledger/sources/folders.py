"""Hadoop file system operations that Spark's readers and writers do not expose."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_hadoop(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._child(name), False).close()

    def names(self, pattern: str, up: int = 0) -> list[str]:
        """Return the sorted names of entries matching a glob pattern, or of their ancestors ``up`` levels above."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString().split("/")[-1 - up] for status in statuses
        )

    def move(self, name: str, dest_path: str) -> None:
        """Move an entry to another path on the same file system."""
        if not self._files.rename(self._child(name), self._to_hadoop(dest_path)):
            raise OSError(f"could not move {self.path}/{name} to {dest_path}")

    def _child(self, name: str):
        return self._to_hadoop(f"{self.path}/{name}")
