"""Fetch pages by URL, either by replaying a crawl log or with rate-limited live requests from the executors."""

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property, partial, reduce
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hireloom.functions.selectors import Selector, compile_selector
from hireloom.functions.text import null_to_empty
from hireloom.operators.fetch_log import (
    FETCH_ORDER,
    failure_reason,
    is_good,
    with_latest_fetch,
)
from hireloom.operators.ordered import add_row_numbers
from hireloom.operators.portions import read_appended_rows
from hireloom.operators.site_tasks import (
    HOST_PATTERN,
    FetcherConnection,
    TaskCheckpoint,
    Fetcher,
    Follow,
    PageResponse,
    ThrottledFetcher,
)
from hireloom.runtime import (
    checkpoint,
    observe_row_count,
    create_empty_df,
    ship_package,
    stage,
    get_shuffle_partitions,
)
from hireloom.sources import filesystem
from hireloom.sources.tables import SCHEMAS

__all__ = [
    "HOST_PAUSE_S",
    "Fetcher",
    "Follow",
    "LiveSite",
    "PageResponse",
    "ReplayedSite",
    "Site",
]

HOST_PAUSE_S = 2

_LOG_SCHEMA = SCHEMAS["company_pages"]
_STRING_LIST_TYPE = pa.list_(pa.string())
_STEP_SCHEMA = pa.schema(
    {
        "walker": pa.int64(),
        "hop": pa.int32(),
        "url": pa.string(),
        "notes": _STRING_LIST_TYPE,
        "visited": _STRING_LIST_TYPE,
    }
)


class Site(Protocol):
    """Interface for sources that map a DataFrame of distinct URLs to a DataFrame of responses."""

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return `http_status`, `fetched_at`, and either `html` or an `error` for each `url`."""


@dataclass(frozen=True)
class ReplayedSite:
    """Replays responses by joining each URL to its latest row in a fetch log, without any delays.

    If `log_folder` is set, the responses are appended there as fetches of a run that started at `since`.
    """

    fetches: DataFrame
    log_folder: str | None = None
    since: datetime = field(default_factory=lambda: datetime.now(UTC))

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return the logged response for each URL, or an error if it is not in the log."""
        responses = self.fetches.select(
            "url",
            *FETCH_ORDER,
            "http_status",
            when(is_good(), col("html")).alias("html"),
            failure_reason().alias("error"),
        )
        unmatched_error = when(_url_host() == "", "malformed url").otherwise(
            "never fetched"
        )
        error = when(isnull("fetch_id"), unmatched_error).otherwise(col("error"))
        result_df = with_latest_fetch(urls, responses).select(
            "url", "http_status", "fetched_at", "html", error.alias("error")
        )
        return self._logged(checkpoint(result_df)) if self.log_folder else result_df

    def _logged(self, responses: DataFrame) -> DataFrame:
        fetched_at = greatest("fetched_at", lit(self.since))
        metadata_cols = {
            "fetch_id": xxhash64("url", fetched_at),
            "fetched_at": fetched_at,
            "stored_at": fetched_at,
        }
        log_df = responses.withColumns(metadata_cols).to(
            StructType.fromDDL(_LOG_SCHEMA)
        )
        log_df.write.mode("append").parquet(self.log_folder)
        return responses


@dataclass(frozen=True)
class LiveSite:
    """Fetches pages into `log_folder`, using one fetcher per Python worker created by `connect`.

    The log uses the `company_pages` schema. Each URL is requested once per run, regardless of what
    earlier runs logged. `since` is the run's start time; pass that of an interrupted run to resume it.
    Each host is assigned to one task, which waits `pause_s` before each request to it. Tasks are
    independent: each commits its own pages to the log every `urls_per_commit` URLs or `commit_every_s`
    seconds, and a retried task resumes from its last commit. Perform any login inside `connect`, which
    runs on the executors.
    """

    connect: Callable[[], Fetcher]
    log_folder: str
    pause_s: float = HOST_PAUSE_S
    urls_per_commit: int = 500
    sleep: Callable[[float], None] = time.sleep
    since: datetime = field(default_factory=lambda: datetime.now(UTC))
    commit_every_s: float = 60

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Request the well-formed URLs that this run has not logged yet, and return all responses."""
        spark, urls = urls.sparkSession, checkpoint(urls)
        self.walk(
            urls.join(self.responses(spark), "url", "left_anti").withColumn(
                "walker", xxhash64("url")
            )
        )
        return ReplayedSite(self.responses(spark)).fetch(urls)

    def responses(self, spark: SparkSession) -> DataFrame:
        """Return the responses that this run has logged so far."""
        return read_appended_rows(spark, self.log_folder, _LOG_SCHEMA).filter(
            col("stored_at") >= self.since
        )

    def walk(
        self,
        seeds: DataFrame,
        follow: Follow | None = None,
        max_hops: int | None = None,
        login_form: str = "",
    ) -> DataFrame:
        """Crawl from each `walker`'s seed `url` using `follow`, and return the visited URLs with their `hop`.

        A walk stops at hop `max_hops` (1-based) or before revisiting a URL. It runs within its host's
        task and needs another Spark job only when it moves to a different host. If a page matches the
        `login_form` selector, the worker reconnects and retries the request once.
        """
        empty_array = array().cast("array<string>")
        round_dfs = []
        walks = seeds.select(
            "walker",
            lit(1).alias("hop"),
            "url",
            empty_array.alias("notes"),
            empty_array.alias("visited"),
        )
        login_selector = compile_selector(login_form) if login_form else None
        while True:
            steps, get_handoff_count = observe_row_count(
                self._steps(walks, follow, max_hops, login_selector),
                isnotnull("visited"),
            )
            steps = stage(steps)
            round_dfs.append(
                steps.filter(isnull("visited")).select("walker", "hop", "url")
            )
            if not get_handoff_count():
                return reduce(DataFrame.union, round_dfs)
            walks = steps.dropna(subset="visited")

    @cached_property
    def _connection(self) -> FetcherConnection:
        return FetcherConnection(self.connect)

    def _steps(
        self,
        walks: DataFrame,
        follow: Follow | None,
        max_hops: int | None,
        login_selector: Selector | None,
    ) -> DataFrame:
        """Run one crawl round. Each task receives the `file` of every logged page of its hosts, then its walks."""
        spark = walks.sparkSession
        round_id = uuid.uuid4().hex
        since = self.since.astimezone(UTC)
        log_path = filesystem.qualify_path(spark, self.log_folder)
        connection = self._connection
        ship_package(spark)

        def crawl_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_name = f"{round_id}-{TaskContext.get().partitionId():05d}"
            task_checkpoint = TaskCheckpoint(
                log_path, task_name, self.urls_per_commit, self.commit_every_s
            )
            fetcher = ThrottledFetcher(
                connection,
                task_checkpoint,
                partial(self.sleep, self.pause_s),
                since,
                login_selector,
            )
            try:
                for steps in batched(
                    fetcher.walk_all(
                        _iter_walk_rows(batches, task_checkpoint), follow, max_hops
                    ),
                    1000,
                ):
                    yield pa.RecordBatch.from_pylist(steps, _STEP_SCHEMA)
            finally:
                task_checkpoint.commit()

        queue_df = add_row_numbers(
            walks.withColumn("host", _url_host()), ["walker"], "turn", within=["host"]
        )
        logged_df = (
            self.responses(spark) if follow else create_empty_df(spark, _LOG_SCHEMA)
        )
        logged_df = logged_df.select(
            "url", _url_host().alias("host"), input_file_name().alias("file")
        )
        partitioned_df = queue_df.unionByName(
            logged_df, allowMissingColumns=True
        ).repartition(get_shuffle_partitions(spark), "host")
        return partitioned_df.sortWithinPartitions("turn", "host").mapInArrow(
            crawl_partition, from_arrow_schema(_STEP_SCHEMA)
        )


def _iter_walk_rows(
    batches: Iterator[pa.RecordBatch], task_checkpoint: TaskCheckpoint
) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["file"]:
                task_checkpoint.file_of[row["url"]] = row["file"].rpartition("/")[2]
            else:
                yield row


def _url_host() -> Column:
    return lower(regexp_extract(null_to_empty("url"), HOST_PATTERN, 1))
