"""Small-file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Entry names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = path

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self._path)).toString()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        target = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self._path}/{name} was created by another writer")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry idempotently, doing nothing if the source no longer exists."""
        source = self._child(name)
        target = self._child(new_name)
        if self._files.exists(source):
            self._files.mkdirs(target.getParent())
            if not self._files.rename(source, target) and self._files.exists(source):
                raise OSError(f"cannot move {name} to {new_name} in {self._path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._hadoop_path(self._path), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self._path}/{name}")
