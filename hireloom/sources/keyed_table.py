"""Merge-on-read Parquet tables with upserts and deletes by key, for clusters without a table format.

Each change set is a separate folder that becomes visible only once it is marked done, so an interrupted
write leaves the table unchanged, and a load writes only its own rows. Reads deduplicate to the latest
row per key. A table supports one writer at a time, and nothing is ever deleted from its folder.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, pmod, struct, xxhash64
from pyspark.sql.types import StringType, StructType

from hireloom.operators.ordered import sort_for_write
from hireloom.operators.ranking import latest_per_group
from hireloom.operators.skew import skew_join
from hireloom.runtime import checkpoint, create_empty_df
from hireloom.sources import filesystem

CHANGES_PER_COMPACTION = 4
NUM_BUCKETS = 4096

_ROWS_PER_PAGE = 2000
# Parquet pages are pruned by each value of a short IN list, but only by the min and max of a longer one.
_VALUES_PER_LIST = 10
_CHANGE_NAME_PATTERN = re.compile(r"changes-([0-9]+)-([0-9]+)-\w+")


class _ChangeSet(NamedTuple):
    first: int
    last: int
    folder: str


class KeyedTable:
    """A table stored at `folder`, with one row per `key`.

    For duplicate keys, the row with the greatest `newest_by` values is kept, with ties going to the
    later write. `found_by` is the lookup column and defaults to the first key column. If it is a string,
    rows are clustered by its hash bucket so that lookups skip the files and pages of other buckets.
    IDs and timestamps increase as data arrives, so a range filter gives them the same pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        found_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self._schema = StructType.fromDDL(
            f"{schema}, _version bigint, _deleted boolean, _bucket int"
        )
        self.columns = self._schema.names[:-3]
        self._found_by = found_by or self.key[0]
        self._is_bucketed = isinstance(
            self._schema[self._found_by].dataType, StringType
        )
        self._order = [*newest_by, "_version"]
        # Stored as metadata in every file, so readers only need the folder path.
        self._layout = {"schema": schema, "key": self.key, "newest_by": list(newest_by)}

    def is_new(self) -> bool:
        """Return whether the table has no committed changes."""
        return not _list_active_changes(self.spark, self.folder)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, semi-joined with `only` on all of its columns if it is given.

        The join columns must be constant across all versions of a row, and the rows of `only` must be distinct.
        """
        changes = _list_active_changes(self.spark, self.folder)
        df = self._scan(changes)
        if only is not None and changes:
            df = df.filter(self._places_of(only))
            if only.columns == self.key:
                df = df.join(only, self.key, "left_semi")
            else:
                df = skew_join(df, only, only.columns, self.key, "left_semi")
        if len(changes) > 1:
            df = latest_per_group(df, self.key, self._order)
        return df.filter(~col("_deleted")).select(*self.columns)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return the written rows to avoid recomputing them."""
        new_change = self._append(
            df.select(*self.columns, lit(False).alias("_deleted"))
        )
        return self._scan([new_change]).select(*self.columns)

    def replace(self, before: DataFrame, after: DataFrame) -> None:
        """Replace the stored rows `before` with `after`, writing only the inserts, updates and deletes."""
        values = struct(*(name for name in self.columns if name not in self.key))
        old_df = before.select(*self.key, values.alias("_old"))
        new_df = after.select(*self.key, values.alias("_new"))
        changed_df = old_df.join(new_df, self.key, "full").filter("NOT _old <=> _new")
        self._append(
            changed_df.select(*self.key, "_new.*", isnull("_new").alias("_deleted"))
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows of `df` whose key is not in the table. `df` must have one row per key."""
        self.upsert(
            df if self.is_new() else df.join(self.read(), self.key, "left_anti")
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._found_by), lit(NUM_BUCKETS)).cast("int")

    def _places_of(self, lookup_df: DataFrame) -> Column:
        """Build a pushdown predicate for pruning scans that retains every row matching `lookup_df`."""
        if self._is_bucketed and self._found_by in lookup_df.columns:
            buckets = [
                str(row[0])
                for row in lookup_df.select(self._bucket()).distinct().collect()
            ]
            if len(buckets) > NUM_BUCKETS // 4:
                return expr(f"_bucket IN ({', '.join(buckets)})")
            in_clauses = (
                f"_bucket IN ({', '.join(chunk)})"
                for chunk in batched(buckets, _VALUES_PER_LIST)
            )
            return expr(" OR ".join(in_clauses) or "false")
        column = lookup_df.columns[0]
        lower, upper = (
            lit(bound[0].as_py())
            for bound in lookup_df.agg(F.min(column), F.max(column)).toArrow().columns
        )
        return col(column).between(lower, upper)

    def _append(self, df: DataFrame) -> _ChangeSet:
        changes = _list_active_changes(self.spark, self.folder)
        version = changes[-1].last + 1 if changes else 1
        new_change = self._write(
            df.withColumn("_version", lit(version)), version, version
        )
        self._rewrite_small_changes([*changes, new_change])
        return new_change

    def _scan(self, changes: Sequence[_ChangeSet]) -> DataFrame:
        if not changes:
            return create_empty_df(self.spark, self._schema)
        folders = (filesystem.literal(change.folder) for change in changes)
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _write(
        self, df: DataFrame, first_version: int, last_version: int
    ) -> _ChangeSet:
        folder = f"{self.folder}/changes-{first_version:08d}-{last_version:08d}-{uuid.uuid4().hex[:8]}"
        if self._is_bucketed:
            # Range-partition by bucket. With hash partitioning, every file would have a page spanning any given bucket.
            df = sort_for_write(
                checkpoint(df.withColumn("_bucket", self._bucket())), ["_bucket"]
            )
        writer = df.to(self._schema).withMetadata("_version", self._layout).write
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(folder)
        filesystem.mark_done(self.spark, folder)
        return _ChangeSet(first_version, last_version, folder)

    def _rewrite_small_changes(self, changes: Sequence[_ChangeSet]) -> None:
        """Compact recent change sets, starting from the oldest that is no larger than all later ones combined.

        A row is rewritten only when the data compacted with it has doubled, which limits write
        amplification while leaving few change sets to read.
        """
        if len(changes) < CHANGES_PER_COMPACTION:
            return
        sizes = [
            filesystem.get_size_bytes(self.spark, change.folder) for change in changes
        ]
        for start in range(len(changes) - CHANGES_PER_COMPACTION + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                compacted_df = latest_per_group(
                    self._scan(changes[start:]), self.key, self._order
                )
                self._write(compacted_df, changes[start].first, changes[-1].last)
                return


def read_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current rows of the keyed table at `folder`, using its stored schema and key."""
    if not (changes := _list_active_changes(spark, folder)):
        raise FileNotFoundError(f"no keyed table at {folder}")
    metadata = (
        spark.read.parquet(filesystem.literal(changes[-1].folder))
        .schema["_version"]
        .metadata
    )
    return KeyedTable(spark, folder, **metadata).read()


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the folders of a keyed table that later changes have superseded, so its owner can clean them up."""
    active_changes = _list_active_changes(spark, folder)
    latest_version = max((change.last for change in active_changes), default=0)
    return [
        c.folder
        for c in _list_all_changes(spark, folder)
        if c.last <= latest_version and c not in active_changes
    ]


def _list_all_changes(spark: SparkSession, folder: str) -> list[_ChangeSet]:
    matches = map(_CHANGE_NAME_PATTERN.fullmatch, filesystem.list_names(spark, folder))
    changes = (
        _ChangeSet(int(match[1]), int(match[2]), f"{folder}/{match[0]}")
        for match in matches
        if match
    )
    return sorted(changes, key=lambda change: (change.first, -change.last))


def _list_active_changes(spark: SparkSession, folder: str) -> list[_ChangeSet]:
    """List the committed change sets that make up a table, oldest first."""
    active_changes: list[_ChangeSet] = []
    for change in _list_all_changes(spark, folder):
        is_superseded = active_changes and change.last <= active_changes[-1].last
        if not is_superseded and filesystem.is_done(spark, change.folder):
            active_changes.append(change)
    return active_changes


@dataclass(frozen=True)
class DerivedTable:
    """An incrementally maintained materialized view: `result` equals `derive` applied to all merged `facts`.

    `derive` must process each group of the `scope` columns independently. A merge then recomputes
    only the groups affected by its batch, and merges are idempotent and order-independent.
    `shrinks` indicates whether new facts can delete rows from the result.
    """

    facts: KeyedTable
    result: KeyedTable
    scope: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]
    shrinks: bool = False

    def merge(self, batch: DataFrame) -> None:
        """Upsert facts, one row per key, and refresh the result. If interrupted, merge the same batch again."""
        is_initial_load = self.facts.is_new()
        batch = self.facts.upsert(batch)
        if is_initial_load:
            self.result.upsert(self.derive(batch))
            return
        affected_scopes = batch.select(*self.scope).distinct()
        derived_df = self.derive(self.facts.read(affected_scopes))
        if self.shrinks:
            self.result.replace(self.result.read(affected_scopes), derived_df)
        else:
            self.result.upsert(derived_df)

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.result.read()
