"""File utilities that work on any file system Spark can write to."""

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def holds(self, relative_path: str) -> bool:
        return self._system.exists(self._path.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def touch(self, relative_path: str) -> None:
        """Create an empty file under this directory if it does not already exist."""
        self._system.createNewFile(self._path.suffix(f"/{relative_path}"))

    def starts_with(self, prefix: bytes) -> bool:
        """Check whether this file begins with the given bytes."""
        stream = self._system.open(self._path)
        try:
            return stream.readNBytes(len(prefix)) == prefix
        finally:
            stream.close()

    def remove(self) -> None:
        self._system.delete(self._path, True)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of data files without reading their contents.

    Accepts a file, directory or glob.
    """
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")
