"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified absolute path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def walk(self, path: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the qualified path and size of every file at or under a path, including hidden files."""
        for status in self._system.listStatus(self._path(path)):
            if status.isDirectory():
                yield from self.walk(status.getPath().toString())
            else:
                yield status.getPath().toString(), status.getLen()

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        conf = self._system.getConf()
        target_path = self._path(target)
        self._hadoop.FileUtil.copy(
            self._system,
            self._path(source),
            target_path.getFileSystem(conf),
            target_path,
            False,
            conf,
        )

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")
