"""A journal in which tasks persist the result of each paid request before sending the next one.

Object stores do not support appends, so each entry is a small file named by the hash of its request.
Any task can therefore look it up, regardless of how a retry or restart partitions the requests.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hireloom.sources import filesystem


@dataclass(frozen=True)
class Journal:
    """A request journal at `location`. `own` is this run's subfolder; `stopped` lists those of interrupted runs."""

    location: str
    own: str
    stopped: Sequence[str]

    def write(self, request: str, result: pa.RecordBatch) -> None:
        """Atomically persist the `result` of `request`."""
        filesystem.write_atomically(
            self._files[0], self._path(self.own, request), result.serialize()
        )

    def read(self, request: str, schema: pa.Schema) -> pa.RecordBatch | None:
        """Return the result that this run recorded for `request`, or None."""
        return next(self._entries([self.own], request, schema), None)

    def left_behind(self, request: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Return the results that interrupted runs recorded for `request`."""
        return self._entries(self.stopped, request, schema)

    @cached_property
    def _files(self) -> tuple[fs.FileSystem, str]:
        return filesystem.resolve_arrow_path(self.location)

    def _entries(
        self, run_ids: Sequence[str], request: str, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for run_id in run_ids:
            if entry := filesystem.read_if_exists(
                self._files[0], self._path(run_id, request)
            ):
                yield pa.ipc.read_record_batch(entry, schema)

    def _path(self, run_id: str, request: str) -> str:
        digest = hashlib.sha256(request.encode()).hexdigest()
        return f"{self._files[1]}/{run_id}/{digest[:2]}/{digest[2:]}"


@contextmanager
def open_journal(spark: SparkSession, folder: str) -> Iterator[Journal]:
    """Open a new journal under `folder`. The caller must persist the results elsewhere before the context exits.

    This run's entries are deleted on success. On failure, they are kept for the next run to recover.
    """
    journal = Journal(
        filesystem.qualify_path(spark, folder),
        uuid.uuid4().hex,
        list(filesystem.list_names(spark, folder)),
    )
    yield journal
    if filesystem.exists(spark, run_dir := f"{journal.location}/{journal.own}"):
        filesystem.remove_owned_folder(*filesystem.resolve_arrow_path(run_dir))
