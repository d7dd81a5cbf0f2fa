"""A Spark data source that atomically publishes a set of named files.

Tasks write each export to its own `version-<number>-<id>` folder. The commit publishes it by writing
a `_SUCCESS` manifest there, and the latest version with a manifest is the current export. Publishing
is thus a single operation on any file system, and in-progress reads of the previous version can
still finish. An aborted write removes its own version; other versions are never deleted.
"""

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from hireloom.runtime import (
    create_empty_df,
    register_source,
    scratch_scope,
    shared_folder,
    create_temporary_folder,
)
from hireloom.sources import filesystem

MANIFEST = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile("version-([0-9]+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """An export version in `folder`. `files` is its published file count, or None if it was never committed."""

    folder: str
    number: int
    files: int | None


def publish_export(files_df: DataFrame, folder: str) -> None:
    """Publish a new export version in `folder`, with one file per row of `name` and text `value`.

    Names may include subfolders. If the write fails, readers still see the previous version.
    """
    _write_export(files_df, folder, "overwrite", kept=0)


def resume_export(files_df: DataFrame, folder: str, kept: int) -> None:
    """Append `files_df` to the latest version's `kept` existing files and publish it. A failure keeps those files."""
    _write_export(files_df, folder, "append", kept)


def prepare_exports(spark: SparkSession) -> None:
    """Warm up the Python processes that Spark uses to plan and commit exports, once per session.

    Startup takes seconds, which a job can overlap with computing its records. Spark only starts
    these processes on a write, so this publishes an empty export to a temporary folder.
    """
    shared_path = filesystem.qualify_path(spark, shared_folder(spark))
    if register_source(spark, ExportDataSource) and filesystem.is_arrow_supported(
        shared_path
    ):
        with scratch_scope():
            publish_export(
                create_empty_df(spark, "name string, value string"),
                create_temporary_folder(spark, "export").path,
            )


def versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Iterate over the export versions in `folder`, newest first."""
    return _iter_versions(filesystem.qualify_path(spark, folder))


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed export version in `folder`."""
    for version in versions(spark, folder):
        if version.files is not None:
            return version
    raise FileNotFoundError(f"no export was published in {folder}")


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the folders of versions older than the current one, so the export's owner can clean them up."""
    current = get_current_version(spark, folder)
    return [
        version.folder
        for version in versions(spark, folder)
        if version.number < current.number
    ]


def _write_export(files_df: DataFrame, folder: str, mode: str, kept: int) -> None:
    register_source(files_df.sparkSession, ExportDataSource)
    writer = (
        files_df.select("name", "value")
        .write.format(ExportDataSource.name())
        .mode(mode)
        .option("kept", kept)
    )
    writer.save(filesystem.qualify_path(files_df.sparkSession, folder))


def _iter_versions(location: str) -> Iterator[Version]:
    arrow_fs, path = filesystem.resolve_arrow_path(location)
    entries = arrow_fs.get_file_info(fs.FileSelector(path, allow_not_found=True))
    matches = filter(
        None, (_VERSION_NAME_PATTERN.fullmatch(entry.base_name) for entry in entries)
    )
    for number, name in sorted(
        ((int(match[1]), match[0]) for match in matches), reverse=True
    ):
        manifest = filesystem.read_if_exists(arrow_fs, f"{path}/{name}/{MANIFEST}")
        yield Version(
            f"{location}/{name}",
            number,
            json.loads(manifest)["files"] if manifest else None,
        )


class ExportDataSource(DataSource):
    """Writes `name` and `value` rows as files: `overwrite` creates a new version, `append` adds to the latest."""

    @classmethod
    def name(cls) -> str:
        """Return the data source's format name."""
        return "hireloom_export"

    def writer(self, schema: StructType, overwrite: bool) -> "_ExportWriter":
        """Create a writer for a single export version."""
        location = self.options["path"]
        latest_version = next(_iter_versions(location), None)
        new_folder = f"{location}/version-{latest_version.number + 1 if latest_version else 1:06d}-{uuid.uuid4().hex[:8]}"
        folder = (
            latest_version.folder if latest_version and not overwrite else new_folder
        )
        return _ExportWriter(
            folder,
            f"_temporary-{uuid.uuid4().hex}",
            int(self.options["kept"]),
            overwrite,
        )


@dataclass(frozen=True)
class _ExportCommitMessage(WriterCommitMessage):
    files: int


@dataclass(frozen=True)
class _ExportWriter(DataSourceArrowWriter):
    """Writes each file atomically. Tasks are idempotent: a retry writes the same bytes."""

    folder: str
    unfinished: str
    kept: int
    owns_folder: bool

    def write(self, batches: Iterator[pa.RecordBatch]) -> _ExportCommitMessage:
        (arrow_fs, path), file_count = filesystem.resolve_arrow_path(self.folder), 0
        for batch in batches:
            for name, value in zip(batch["name"].to_pylist(), batch["value"]):
                filesystem.write_atomically(
                    arrow_fs,
                    f"{path}/{name}",
                    value.as_buffer(),
                    f"{path}/{self.unfinished}",
                )
            file_count += len(batch)
        return _ExportCommitMessage(file_count)

    def commit(self, messages: list[_ExportCommitMessage]) -> None:
        arrow_fs, path = filesystem.resolve_arrow_path(self.folder)
        manifest = json.dumps(
            {"files": self.kept + sum(message.files for message in messages)}
        ).encode()
        filesystem.remove_owned_folder(arrow_fs, f"{path}/{self.unfinished}")
        if filesystem.read_if_exists(arrow_fs, f"{path}/{MANIFEST}") != manifest:
            filesystem.write_atomically(arrow_fs, f"{path}/{MANIFEST}", manifest)

    def abort(self, messages: list[_ExportCommitMessage | None]) -> None:
        arrow_fs, path = filesystem.resolve_arrow_path(self.folder)
        filesystem.remove_owned_folder(
            arrow_fs, path if self.owns_folder else f"{path}/{self.unfinished}"
        )
