"""File operations that Spark does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

# Non-data files written by Hadoop and Spark: markers, checksums and incomplete writes.
METADATA_FILE_PATTERN = (
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|_(started|committed)_\d+"
    r"|\..*\.crc|\.spark-staging-.*|.*\._COPYING_"
)


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Entry(NamedTuple):
    """A file or directory entry. A directory's size is the total size of its contents."""

    name: str
    size: int
    is_folder: bool


class Location:
    """A file or directory path. Use for listings and small control files, never for table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        if self._file_system.getUri().getScheme() == "file":
            # Use the raw file system to avoid writing checksum sidecar files.
            self._file_system = self._file_system.getRawFileSystem()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.getFileStatus(self._hadoop_path).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        return list(self._listing())

    def entries(self, pattern: str = ".*") -> list[Entry]:
        """List the files and directories whose names fully match a regex, with their sizes."""
        return [
            Entry(name, self._size(status), status.isDirectory())
            for name, status in self._listing().items()
            if re.fullmatch(pattern, name, re.DOTALL)
        ]

    def leaves(self) -> list[Entry]:
        """List files recursively, named by their paths relative to this directory."""
        files = []
        for name, status in self._listing().items():
            if status.isDirectory():
                nested_files = Location(self._spark, f"{self.path}/{name}").leaves()
                files += [
                    file._replace(name=f"{name}/{file.name}") for file in nested_files
                ]
            else:
                files.append(Entry(name, status.getLen(), False))
        return files

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def read_text(self) -> str:
        """Read this small UTF-8 file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite this small UTF-8 file."""
        self._write(self._hadoop_path, text)

    def publish_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._hadoop_path.suffix(".draft")
        self._write(temp_path, text)
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    def copy_to(self, target: Location) -> None:
        """Copy this file or directory to ``target``, which must not already exist."""
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        source = self._file_system, self._hadoop_path
        copy(
            *source,
            target._file_system,
            target._hadoop_path,
            False,
            self._file_system.getConf(),
        )

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove_temporary_folder(self) -> None:
        """Delete a directory from :meth:`make_temporary_folder` early. Other paths are rejected."""
        if not self._file_system.cancelDeleteOnExit(self._hadoop_path):
            raise PermissionError(
                f"{self.path} is no temporary folder of this application"
            )
        self.remove_own_folder()

    def remove_own_folder(self) -> None:
        """Recursively delete this directory. The caller must have written it in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def _listing(self) -> dict:
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        by_name = {status.getPath().getName(): status for status in statuses}
        return {
            n: by_name[n]
            for n in sorted(by_name)
            if not re.fullmatch(METADATA_FILE_PATTERN, n)
        }

    def _size(self, status) -> int:
        if status.isDirectory():
            return self._file_system.getContentSummary(status.getPath()).getLength()
        return status.getLen()

    def _write(self, hadoop_path, text: str) -> None:
        stream = self._file_system.create(hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
