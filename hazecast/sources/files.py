"""File system helpers that use the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names of the entries in `directory` that match the glob `pattern`."""
        statuses = self._system.globStatus(self._path(f"{directory}/{pattern}")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def signature(self, path: str) -> str:
        """Return a fingerprint that changes when a file is modified or a directory gains, loses or replaces files."""
        summary = self._system.getContentSummary(self._path(path))
        status = self._system.getFileStatus(self._path(path))
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, {status.getModificationTime()}"

    def qualified(self, path: str) -> str:
        """Return the normalized, fully qualified form of `path`."""
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove_folder(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))
