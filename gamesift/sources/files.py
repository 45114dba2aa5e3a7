"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read and write."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.isDirectory(self._root)

    def has_file(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._root, name))

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch all paths in one call; a year of daily partitions would otherwise take a thousand JVM round trips.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._root)
        )
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def remove(self, name: str) -> None:
        """Recursively delete an entry. It must have been created by the current run."""
        self._fs.delete(self._to_path(self._root, name), True)

    def total_bytes(self) -> int:
        """Return the total size of all files under the path, which may be a glob pattern."""
        matches = self._fs.globStatus(self._root) or ()
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._root, f".{uuid4().hex}")
        target_path = self._to_path(self._root, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new subfolder that is deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._root)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)
