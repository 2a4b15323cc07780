"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def path_of_url(url: str) -> str:
    """Convert a file URL reported by Spark to the path format used by `HadoopPath.plain`."""
    return unquote(urlsplit(url).path)


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme. The path must exist."""
        return self._files.getFileStatus(self._path).getPath().toString()

    def plain(self) -> str:
        """Return the absolute path without the scheme or authority."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        entries = self._files.listStatus(self._path)
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def files(self) -> list[str]:
        """Recursively list the files visible to Spark, with this path's prefix stripped."""
        iterator = self._files.listFiles(self._path, True)
        root = self.plain()
        paths = []
        while iterator.hasNext():
            paths.append(iterator.next().getPath().toUri().getPath().removeprefix(root))
        return [file for file in paths if not re.search("/[_.]", file)]

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def holds(self, name: str) -> bool:
        """Check whether the relative path exists in this directory."""
        return self._files.exists(self._child(name))

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file in this directory."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {name} in {self._path.toString()}")

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class NewDirectory(HadoopPath):
    """A directory that this process will create. Only these directories support deletion.

    Raises `FileExistsError` if the path exists, so pre-existing data is never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._path):
            raise FileExistsError(path)

    def make_temporary(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)

    def remove_files(self, predicate: Callable[[str], bool]) -> None:
        """Delete the files listed by `files` that match `predicate`."""
        for file in filter(predicate, self.files()):
            self._files.delete(self._path.suffix(file), False)
