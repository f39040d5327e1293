"""Small-file operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration; it need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._to_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)

    def depth(self) -> int:
        """Return the number of path segments from the file system root to this folder."""
        return self._path.depth()

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        path = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return path.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Create a small file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self._entry(name).toString())

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry."""
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"cannot move {name} to {new_name} in {self._path.toString()}"
            )

    def _entry(self, name: str):
        return self._to_path(self._path, name)
