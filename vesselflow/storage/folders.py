"""Folder operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._location)
        return self

    def names(self, pattern: str = "*") -> set[str]:
        """Return the relative paths matching the glob ``pattern``; by default, all direct children."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._location) or ()
        return {
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        }

    def has_data(self) -> bool:
        """Return whether the folder has any entry that Spark's readers do not treat as hidden."""
        return bool(self._fs.globStatus((self / "[^_.]*")._location))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._fs.create((self / name)._location).close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, whose parent must exist on the same file system."""
        if target.exists() or not self._fs.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete the folder recursively. Use only for staging folders created by the current job."""
        self._fs.delete(self._location, True)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
