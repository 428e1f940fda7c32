"""Basic file operations on any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileStore:
    """Hadoop FileSystem wrapper that resolves names relative to a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of ``name`` under the root."""
        return f"{self.root}/{name}"

    def is_file(self) -> bool:
        """Return whether the root itself is a file."""
        return self._system.isFile(self._new_path(self.root))

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._system.exists(self._new_path(self.path(name)))

    def names(self, folder: str = "") -> list[str]:
        """Return the sorted entry names in ``folder`` (the root by default), or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._new_path(self.path(folder)))
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, name: str) -> None:
        """Create a folder if it does not already exist."""
        self._system.mkdirs(self._new_path(self.path(name)))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._new_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._new_path(self.path(name)), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``OSError`` if the target exists or the rename fails."""
        source = self._new_path(self.path(name))
        target = self._new_path(self.path(new_name))
        if not self._system.exists(target.getParent()):
            self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(
                f"could not rename {self.path(name)} to {self.path(new_name)}"
            )
