"""Path utilities backed by the Hadoop FileSystem that Spark resolves for each path."""

from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size of this file or folder in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._file_system.mkdirs(self._path)

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def rename_to(self, target: "SharedPath") -> None:
        """Rename this path in a single operation, failing if the target already exists."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedFolder(SharedPath):
    """A folder created by this run. This is the only path type that supports deletion."""

    @classmethod
    def create(cls, path: SharedPath) -> "OwnedFolder":
        """Create a folder, failing if the path already exists."""
        if path.exists():
            raise FileExistsError(str(path))
        path.make_folder()
        return cls(path._spark, str(path))

    def renamed(self, target: SharedPath) -> "OwnedFolder":
        """Rename the folder and return an `OwnedFolder` for the new path."""
        self.rename_to(target)
        return OwnedFolder(self._spark, str(target))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for recursive deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)
