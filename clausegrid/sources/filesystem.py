"""File system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._filesystem = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._filesystem.makeQualified(raw_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        return self._root.toUri().toASCIIString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = (
            self._filesystem.globStatus(self._hadoop_path(self._root, pattern)) or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def footprint(self, name: str) -> tuple[int, int, int] | None:
        """Return (size in bytes, file count, modification time) for a file or subfolder, or None if it is missing."""
        child = self._hadoop_path(self._root, name)
        if not self._filesystem.exists(child):
            return None
        summary = self._filesystem.getContentSummary(child)
        status = self._filesystem.getFileStatus(child)
        return summary.getLength(), summary.getFileCount(), status.getModificationTime()

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._filesystem.create(self._hadoop_path(self._root, name), False).close()

    def create_temporary(self, name: str) -> str:
        """Create a temporary subfolder that is deleted when the Spark application exits."""
        child = self._hadoop_path(self._root, name)
        if self._filesystem.exists(child):
            raise FileExistsError(child.toString())
        self._filesystem.mkdirs(child)
        self._filesystem.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the `with` block exits."""
        child = self._hadoop_path(self.create_temporary(name))
        try:
            yield child.toString()
        finally:
            self._filesystem.delete(child, True)


def total_bytes(spark: SparkSession, file_uris: Iterable[str]) -> int:
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    java_uri = jvm.java.net.URI
    paths = (hadoop_path(java_uri(file_uri)) for file_uri in file_uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
