"""Basic file operations on any Hadoop-compatible file system configured in Spark."""

import copy
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy.copy(self)
        child._path = self._path_class(f"{self}/{name}")
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def holds(self, other: "SharedPath") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden and marker files."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return self._spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, text: str, temp_path: "SharedPath") -> None:
        """Create this file atomically by writing to ``temp_path`` and renaming it."""
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(f"{self} was written by another run")


class OwnFolder:
    """A uniquely named directory owned by this run. Only these directories are ever deleted."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = parent / self.name

    def remove_on_exit(self) -> "OwnFolder":
        """Create the directory and register it for deletion when the application exits."""
        self.path._files.mkdirs(self.path._path)
        self.path._files.deleteOnExit(self.path._path)
        return self

    def remove(self, subpath: str | None = None) -> None:
        """Delete the directory, or only a ``subpath`` that this run wrote under it."""
        target = self.path / subpath if subpath else self.path
        target._files.delete(target._path, True)
        target._files.cancelDeleteOnExit(target._path)
