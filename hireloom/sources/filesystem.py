"""File utilities for any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Buffer, Iterator
from contextlib import suppress
from urllib.parse import quote

from py4j.protocol import Py4JError
from pyarrow import fs
from pyspark.sql import SparkSession

_DONE_MARKER = "_DONE"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers match it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including the file system scheme that Spark resolves it to."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for `qualified_path`, since Python tasks cannot use Hadoop's API."""
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", qualified_path)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


def is_arrow_supported(qualified_path: str) -> bool:
    """Return whether `resolve_arrow_path` supports the file system of `qualified_path`."""
    try:
        resolve_arrow_path(qualified_path)
    except (OSError, ValueError):
        return False
    return True


def write_atomically(
    arrow_fs: fs.FileSystem, path: str, content: Buffer, staging_dir: str | None = None
) -> None:
    """Write `content` to a hidden temporary file, in `staging_dir` if given, then rename it to `path`."""
    parent_dir = posixpath.dirname(path)
    for directory in {parent_dir, staging_dir or parent_dir}:
        arrow_fs.create_dir(directory)
    temp_path = f"{staging_dir or parent_dir}/.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(temp_path) as file:
        file.write(content)
    arrow_fs.move(temp_path, path)


def read_if_exists(arrow_fs: fs.FileSystem, path: str) -> bytes | None:
    """Return the content of a file, or None if it does not exist."""
    try:
        with arrow_fs.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def remove_owned_folder(arrow_fs: fs.FileSystem, owned_folder: str) -> None:
    """Delete a folder that this run named and created. Cleanup is best-effort, so failures are ignored."""
    with suppress(OSError):
        arrow_fs.delete_dir(owned_folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the direct children of `folder`, or nothing if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if hadoop_fs.exists(hadoop_path):
        yield from (
            status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
        )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of a file that one task reads (`spark.sql.files.maxPartitionBytes`)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def remove_at_exit(spark: SparkSession, owned_folder: str) -> None:
    """Register a scratch folder created by this application for deletion on exit."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, owned_folder)
    hadoop_fs.deleteOnExit(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder in `parent` that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._files, self._location = _resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now. Failures are ignored because deletion is retried on application exit."""
        with suppress(Py4JError):
            if self._files.delete(self._location, True):
                self._files.cancelDeleteOnExit(self._location)


def mark_done(spark: SparkSession, folder: str) -> None:
    """Create the marker file that records `folder` as completely written."""
    hadoop_fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/{_DONE_MARKER}")
    hadoop_fs.create(marker_path).close()


def is_done(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the marker from `mark_done`, which rules out a partial write."""
    return exists(spark, f"{folder}/{_DONE_MARKER}")
