"""Text models for the generation jobs: call log replay, and a reply cache that makes any model resumable.

A request is a row with the request key, `prompt`, `temperature` and `max_tokens`.
"""

import math
from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hireloom.operators.call_log import (
    REQUEST_KEY,
    get_request_replies,
    get_successful_attempts,
)
from hireloom.operators.portions import read_appended_rows, iter_portions
from hireloom.runtime import (
    checkpoint,
    observe_row_count,
    stage,
    create_temporary_folder,
)
from hireloom.sources.journal import Journal, open_journal

_STORED_SCHEMA = (
    "question_id bigint, preset string, level int, attempt bigint, stage string, "
    "request_hash bigint, text string, status string, calls int, wait_s int"
)


class Model(Protocol):
    """Interface for models that map a DataFrame of requests to a DataFrame of replies."""

    requests_per_commit: int | None
    """Number of requests to send between reply commits; None if requests are free."""

    recorded: DataFrame | None
    """The successful attempts, with `answer` and `feedback`, if they are known in advance."""

    def complete(self, requests: DataFrame) -> DataFrame:
        """Return `requests` with `text` (stripped, empty on failure), `status`, `calls` and `wait_s`."""

    def with_journal(self, journal: Journal) -> "Model":
        """Return this model, set up to write each reply to `journal` on arrival if requests are paid."""
        return self


class ReplayedModel(Model):
    """Replays replies by joining requests to a call log, without any delays.

    With `reuse`, the log is resolved to replies once and staged, which benefits jobs that call the
    model repeatedly. Requests that are not in the log get the status `missing`.
    """

    requests_per_commit = None

    def __init__(self, calls: DataFrame, reuse: bool = False):
        self.recorded = get_successful_attempts(calls)
        self._replies = (
            stage(get_request_replies(calls)) if reuse else get_request_replies(calls)
        )

    def complete(self, requests: DataFrame) -> DataFrame:
        """Join `requests` to their logged replies."""
        missing_defaults = {"text": "", "status": "missing", "calls": 0, "wait_s": 0}
        return requests.join(self._replies, REQUEST_KEY, "left").fillna(
            missing_defaults
        )


class CachedModel(Model):
    """Caches one reply per request in `folder` to avoid paying for the same request twice.

    Only actual replies are cached, including empty ones. A request that hit rate limits or an error
    fails for this run and is retried by the next. A request is also resent if its prompt or settings
    have changed. Replies are appended one batch at a time, and those of the in-progress batch are
    written to the model's journal, so even a killed run repeats at most one request per client.
    """

    requests_per_commit = recorded = None

    def __init__(self, model: Model, folder: str):
        self._model, self._folder = model, folder

    def complete(self, requests: DataFrame) -> DataFrame:
        """Return `requests` with their replies, calling the model only on cache misses."""
        spark = requests.sparkSession
        cache_key = [*REQUEST_KEY, "request_hash"]
        is_answered = col("status").isin("ok", "empty")
        request_hash = xxhash64("prompt", "temperature", "max_tokens")
        requests = checkpoint(requests.withColumn("request_hash", request_hash))
        cached_df = read_appended_rows(spark, self._folder, _STORED_SCHEMA).filter(
            is_answered
        )
        failures_path = create_temporary_folder(spark, "failures").path
        for batch_df in self._portions(
            requests.join(cached_df, cache_key, "left_anti")
        ):
            with open_journal(spark, f"{self._folder}/_journal") as journal:
                replies = self._model.with_journal(journal).complete(batch_df)
                replies, get_answered_count = observe_row_count(
                    replies.select(*cached_df.columns), is_answered
                )
                replies = checkpoint(replies)
                if get_answered_count():
                    replies.filter(is_answered).write.mode("append").parquet(
                        self._folder
                    )
            replies.filter(~is_answered).write.mode("append").parquet(failures_path)
        cached_df = read_appended_rows(spark, self._folder, _STORED_SCHEMA).filter(
            is_answered
        )
        return requests.join(
            cached_df.union(read_appended_rows(spark, failures_path, _STORED_SCHEMA)),
            cache_key,
        ).drop("request_hash")

    def _portions(self, uncached_df: DataFrame) -> Iterable[DataFrame]:
        batch_size = self._model.requests_per_commit
        num_batches = (
            1 if batch_size is None else math.ceil(uncached_df.count() / batch_size)
        )
        if num_batches <= 1:
            return [uncached_df] * num_batches
        return iter_portions(
            uncached_df, pmod(xxhash64(*REQUEST_KEY), lit(num_batches)), REQUEST_KEY
        )


def with_reply_cache(model: Model, folder: str) -> Model:
    """Wrap `model` with a reply cache in `folder`, or return it unchanged if its requests are free."""
    return model if model.requests_per_commit is None else CachedModel(model, folder)
