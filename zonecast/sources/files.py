"""Small-file I/O and directory listings on any file system that Spark can access."""

from collections.abc import Iterator

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, so executor tasks can access files directly."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1).rstrip("/"))


class HadoopFiles:
    """Wrapper around a location's Hadoop FileSystem for metadata operations. Use Spark for table I/O."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self._system.exists(self._path(directory)):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def find(self, directory: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, size and modification time of each file under a directory."""
        for entry in self._system.listStatus(self._path(directory)):
            if entry.isFile():
                yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
            else:
                yield from self.find(entry.getPath().toString())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, in the same format as ``find``."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as an ASCII URI."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def read(self, path: str) -> bytes:
        """Return the contents of a file as bytes."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists.

        HDFS and hierarchical Azure storage reject an existing target atomically. Local disks and object stores
        do not, so on those the check guards against a later writer but not against a concurrent one.
        """
        target_exists = self._system.exists(self._path(target))
        if target_exists or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{target} was written by another job")
