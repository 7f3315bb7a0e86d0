"""Folder listing and small text file I/O on any file system that Spark supports."""

import uuid
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._at().getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._at(name)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or folder with the given name exists."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return sorted entry names in this folder or a subfolder; empty if it doesn't exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def _at(self, name: str = "") -> JavaObject:
        return self._hadoop_path(self / name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder, deleted after its ``with`` block or otherwise on JVM exit."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "tallyhouse"
    ) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._files.mkdirs(self._at())
        self._files.deleteOnExit(self._at())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._at(), True)
        self._files.cancelDeleteOnExit(self._at())


def create_staging_folder(folder: Folder) -> TemporaryFolder:
    """Create a temporary subfolder for staging new files, hidden from Spark's readers."""
    return TemporaryFolder(folder.spark, folder.path, "_staged")
