"""File and directory operations on any storage Spark can read, via the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on cluster storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether this is a directory with content other than Spark markers and logs."""
        return bool(self._system.globStatus(self._path.suffix("/[^_.]*")))

    def matches(self) -> list[str]:
        """Expand this location as a glob pattern and return the matching paths."""
        statuses = self._system.globStatus(self._path) or ()
        return [status.getPath().toString() for status in statuses]

    def read_text(self) -> str:
        """Return the content of a small UTF-8 file, such as a job's configuration."""
        stream = self._system.open(self._path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
