"""File and folder operations on any file system in the session's Hadoop configuration."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder path, resolved the same way as by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> Iterator[str]:
        """Yield a folder's entry names or a file's own name, or nothing if the path is missing."""
        if self.exists():
            for entry in self._file_system.listStatus(self._path):
                yield entry.getPath().getName()

    def in_full(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read(self) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path.suffix(".draft")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application ends."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def delete(self) -> None:
        """Delete a folder created by `create_temporary_folder` now. No-op for any other path."""
        if self._file_system.cancelDeleteOnExit(self._path):
            self._file_system.delete(self._path, True)
