"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def split(self) -> tuple["Folder", str]:
        """Return the parent directory and this directory's base name."""
        qualified_path = self._files.makeQualified(self._at(""))
        return (
            Folder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for use by other libraries and hosts."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._at(name))

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted non-hidden entries, or ``[]`` if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def file_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each non-hidden entry in a subdirectory."""
        entries = self._files.listStatus(self._at(name))
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName()[0] not in "._"
        ]

    def delete(self, name: str) -> None:
        """Delete an entry recursively. This directory itself is never deleted."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name an entry of {self.path}")
        self._files.delete(self._at(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file in place. A crash may leave it truncated."""
        stream = self._files.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_text(temp_name, text)
        self.move(temp_name, name)
