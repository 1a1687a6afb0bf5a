"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this path."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def uri(self) -> str:
        """Return the fully qualified URI, for readers other than Spark."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create(self, content: str | bytes) -> bool:
        """Create the file atomically. Return False if it already exists."""
        temp_file = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        return not self.exists() and self._system.rename(temp_file._path, self._path)

    def new_temporary_child(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            self._system.delete(child._path, True)

    def _new_child(self, prefix: str) -> "SharedPath":
        child = self / f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(child._path)
        return child
