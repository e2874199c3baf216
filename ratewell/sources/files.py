"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, regardless of how its path was specified."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        entries = self._fs.listStatus(self._path) if self._fs.exists(self._path) else []
        if not len(entries):
            return []
        # Fetch the listing from the JVM as one string; a Py4J call per entry would take minutes for a large folder.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(
            f",{listing}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[1:]
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Write a new file atomically; raise ``FileExistsError`` if it already exists.

        The existence check and the rename are separate steps. HDFS rejects a rename onto an existing file, but on
        local disks and object stores two concurrent calls can both succeed.
        """
        target_path, temp_path = (
            self._make_path(self._path, filename)
            for filename in (name, f"_draft-{uuid4().hex}")
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits; return its path."""
        temp_path = self._make_path(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return f"{self.uri}/{temp_path.getName()}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, and delete only that subfolder when the ``with`` block exits."""
        temp_path = self.make_temporary(prefix)
        try:
            yield temp_path
        finally:
            self._fs.delete(self._make_path(temp_path), True)
