"""File operations for tables, on any Hadoop-compatible file system."""

from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """The path of a file or directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self, pattern: str) -> list["Location"]:
        """List the entries of this directory that match a glob pattern, sorted by name."""
        return [self / status.getPath().getName() for status in self._glob(pattern)]

    def last_child(self, pattern: str) -> "Location | None":
        """Return the last matching entry by name, if any, without fetching the others."""
        matches = self._glob(pattern)
        return self / matches[-1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._fs.getFileStatus(self._path).getModificationTime() / 1000

    def set_modified_at(self, epoch_seconds: float) -> None:
        self._fs.setTimes(self._path, int(epoch_seconds * 1000), -1)

    def fingerprint(self) -> list[str]:
        """Recursively list the path, size and modification time of every file at this location."""
        files = self._fs.listFiles(self._path, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(
                f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
            )
        return sorted(entries)

    def temporary_child(self, prefix: str) -> "Location":
        """Create a temporary subdirectory that is deleted when the application's JVM exits."""
        child = self / f"{prefix}{uuid4().hex}"
        self._fs.mkdirs(child._path)
        self._fs.deleteOnExit(child._path)
        return child

    def draft(self) -> "Location":
        """Return a unique staging subdirectory path, hidden from readers by its `_` prefix."""
        return self / f"_draft-{uuid4().hex}"

    def drafts(self) -> list["Location"]:
        """List the unpublished staging subdirectories."""
        return self.children("_draft-*")

    def publish_as(self, target: "Location") -> bool:
        """Atomically rename this directory. Return False if another writer has created `target`."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            return False
        # If the target was created concurrently, Hadoop moves the source into it without failing.
        return not (target / self.name).exists()

    def _glob(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
