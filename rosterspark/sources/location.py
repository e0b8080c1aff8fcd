"""Driver-side file operations on any file system available to the Spark session."""

from pyspark.sql import SparkSession

# Py4J sends bytes to the JVM as text and both sides hold several copies, so write in chunks.
_CHUNK_BYTES = 1 << 16


class Location:
    """A file or directory accessed via the Hadoop FileSystem API, so HDFS and object stores work."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Write a new file. Fail if it already exists."""
        data = content.encode() if isinstance(content, str) else content
        stream = self._fs.create(self._path, False)
        try:
            for offset in range(0, len(data), _CHUNK_BYTES):
                stream.write(data[offset : offset + _CHUNK_BYTES])
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename the file in a single operation. Fail if ``target`` already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def make_temporary(self) -> None:
        """Create a directory that is deleted on process exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete a directory created by ``make_temporary`` now. No-op for any other path."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)
