"""Hadoop FileSystem helpers that work on any file system Spark supports."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, using the default file system if none is given."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the ``<column>=<value>`` partitions directly under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(value for name, _, value in name_parts if name == column)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as file:
        file.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def overwrite_files(spark: SparkSession, pattern: str, source_pattern: str) -> None:
    """Overwrite each file matching ``pattern`` with the small file matching ``source_pattern``."""
    fs, source_glob = _get_fs_and_path(spark, source_pattern)
    with closing(fs.open(fs.globStatus(source_glob)[0].getPath())) as file:
        content = bytes(file.readAllBytes())
    fs, target_glob = _get_fs_and_path(spark, pattern)
    for status in fs.globStatus(target_glob) or ():
        with closing(fs.create(status.getPath(), True)) as file:
            file.write(content)


class ManagedFolder:
    """A directory created and owned by this process. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._fs, self._target = _get_fs_and_path(spark, path)
        if self._fs.exists(self._target):
            raise FileExistsError(path)
        self._fs.mkdirs(self._target)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._target)
