"""File and directory operations on any file system that Spark supports: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from posixpath import basename

from pyspark.sql import SparkSession

_PATH_SENTINEL = "\0"


class Storage:
    """A wrapper around the Hadoop FileSystem API using the session's configuration. Not used for table data I/O."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _paths(self, statuses) -> list[str]:
        """Return sorted paths, fetched as one string because per-entry Py4J calls take seconds on large listings."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_PATH_SENTINEL)
        )
        return sorted(joined.split(_PATH_SENTINEL))

    def qualified(self, path: str) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths of the files and directories that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return self._paths(fs.globStatus(hadoop_path))

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each path that matches a glob pattern."""
        return [basename(path) for path in self.glob(pattern)]

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return [status.getLen() for status in fs.globStatus(hadoop_path) or []]

    def children(self, path: str) -> list[str]:
        """List the entry names in a directory. A file returns its own name; a missing path returns an empty list."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        return [basename(child) for child in self._paths(fs.listStatus(hadoop_path))]

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {path}")

    def make_temporary_folder(self, path: str) -> str:
        """Create a directory that is deleted when the application exits. Fail if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)
        return self.qualified(path)

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory and delete it when the context exits."""
        path = self.make_temporary_folder(f"{parent}/scratch_{uuid.uuid4().hex[:16]}")
        try:
            yield path
        finally:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    def touch(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.createNewFile(hadoop_path)

    def write(self, path: str, content: bytes) -> None:
        """Write a small file. Fail if the path already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Fail if the target already exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")
