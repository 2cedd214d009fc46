"""File and folder utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Strict reader options. Skipping an unreadable file would let a job overwrite rows it never read.
READ_ALL = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in `folder`, or nothing if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in `folder`, excluding the hidden ones that Spark's readers skip."""
    return (name for name in names(spark, folder) if not name.startswith(("_", ".")))


def find_folders_with_file(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the names of the subfolders of `parent` that contain `file_name`."""
    escaped_parent = re.sub(r"([\\*?\[\]{}])", r"\\\1", parent)
    fs, pattern = _get_fs_and_path(spark, f"{escaped_parent}/*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    ]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at `path` if none exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it recursively on exit."""
    path = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def is_missing_path_error(error: AnalysisException) -> bool:
    """Return whether a read failed because its path doesn't exist."""
    return error.getCondition() == "PATH_NOT_FOUND"


def is_no_files_error(error: AnalysisException) -> bool:
    """Return whether a read failed because there were no files to infer a schema from."""
    return error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
