"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        return [match.getPath().getName() for match in self._matches("*")]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def remove(self) -> None:
        """Delete this file or directory recursively. Use only on paths the caller created and wrote in this run."""
        self._files.delete(self._path, True)

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []
