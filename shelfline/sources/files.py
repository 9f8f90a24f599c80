"""Basic file operations for jobs, on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def mounted(self) -> str | None:
        """Return the OS path if this is on a local or mounted disk, otherwise ``None``."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Return the paths matching this glob pattern, in name order."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the last path in name order that matches this glob pattern, if any."""
        statuses = self._system.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create the file with ``text`` as its content. Fail if it already exists."""
        temp_path = self._to_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self._path.toString()} was written by another job")

    def move(self, target: str) -> None:
        """Rename the file or folder to ``target``, which must not exist."""
        target_path = self._to_path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path, target_path
        ):
            raise OSError(f"{self._path.toString()} could not become {target}")


class ScratchFolder(SharedPath):
    """A uniquely named temporary folder under ``root``. Jobs never delete any other kind of path."""

    def __init__(self, spark: SparkSession, root: str):
        self.name = f"{root}/shelfline-scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.name)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
