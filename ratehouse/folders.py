"""Directory operations missing from the DataFrame API, for any Hadoop file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop file system. All names are relative to this directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._file_system = self._path("").getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    @property
    def absolute_location(self) -> str:
        """The fully qualified location, including the scheme, as required by a catalog."""
        return self._file_system.makeQualified(self._path("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._path(name))

    def create(self, name: str = "") -> None:
        self._file_system.mkdirs(self._path(name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(self._path(name), False).close()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._path(pattern)) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def rename(self, name: str, new_name: str) -> None:
        if not self._file_system.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.location}")

    def claim(self, name: str) -> Callable[[], None]:
        """Create a subdirectory, failing if it exists, and return a callback that deletes it.

        The callback is the only delete operation this class exposes.
        """
        if self.exists(name):
            raise FileExistsError(f"{self.location}/{name}")
        self.create(name)
        return lambda: self._file_system.delete(self._path(name), True)

    @contextmanager
    def work_area(self) -> Iterator[str]:
        """Yield the name of a temp subdirectory, hidden from Spark readers and deleted on exit."""
        name = f"_work-{uuid.uuid4().hex}"
        cleanup = self.claim(name)
        try:
            yield name
        finally:
            cleanup()
