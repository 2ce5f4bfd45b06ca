"""Read and write small files, such as manifests, logs and reports, on any file system Spark supports."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Use Spark's readers and writers for data files."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(location)
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._file_system.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name`` in this directory."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._file_system.exists(self._entry(name))

    def find(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._file_system.globStatus(self._entry(pattern)) or []
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.location)
        ).getLength()

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._file_system.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._file_system.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        self.write_text(temp_name, text)
        if self.exists(name) or not self._file_system.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(self.path(name))

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path(name))


class TemporaryFolder(Folder):
    """A temporary directory under ``parent_dir``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/rxgap-scratch-{uuid.uuid4().hex}")
        self._own_path = self._hadoop_path(self.location)
        self._file_system.mkdirs(self._own_path)
        self._file_system.deleteOnExit(self._own_path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._own_path, True)
        self._file_system.cancelDeleteOnExit(self._own_path)
