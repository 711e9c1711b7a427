"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop configuration, so they support every file system that Spark does.
"""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# An empty Parquet file contains only its schema, and is far smaller than this.
_ASSUME_NONEMPTY_BYTES = 1 << 20


class Folder:
    """A directory on a Hadoop-compatible file system. Names passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is a file rather than a directory."""
        return self._files.isFile(self._locate(name))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of a directory's immediate subdirectories."""
        statuses = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def holds_rows(self, name: str) -> bool:
        """Return whether any non-hidden Parquet file under ``name`` has rows, by size or footer."""
        for status in (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        ):
            child_name = status.getPath().getName()
            if not child_name.startswith(("_", ".")) and (
                self.holds_rows(f"{name}/{child_name}")
                if status.isDirectory()
                else self._has_row(status)
            ):
                return True
        return False

    def _has_row(self, status) -> bool:
        if not 0 < status.getLen() < _ASSUME_NONEMPTY_BYTES:
            return status.getLen() > 0
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromStatus(
            status, self._files.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount() > 0

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target exists."""
        target = self._locate(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._locate(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name} already exists")

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._locate(name)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    @contextmanager
    def borrow(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subdirectory that is deleted when the ``with`` block exits."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._locate(name)
        self._files.mkdirs(temp_path)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(temp_path, True)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, without overwriting an existing one."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        target = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} already exists")
