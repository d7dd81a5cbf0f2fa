"""Call a hosted text model from the executors under a cluster-wide rate limit."""

import itertools
import json
import secrets
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.operators.call_log import HTTP_OK, HTTP_RATE_LIMIT, REQUEST_KEY
from hireloom.operators.models import Model, ReplayedModel
from hireloom.presets import FEEDBACK, PAUSE_S, SAFETY_THRESHOLDS, get_backoff_schedule
from hireloom.runtime import checkpoint, create_scratch_folder, ship_package, stage
from hireloom.sources.journal import Journal, open_journal
from hireloom.sources.tables import SCHEMAS


@dataclass(frozen=True)
class ModelRequest:
    """A model request. `request_id` is stable across retries, so it can serve as an idempotency key."""

    request_id: str
    stage: str
    prompt: str
    temperature: float
    max_tokens: int
    safety_thresholds: Mapping[str, str]


@dataclass(frozen=True)
class ModelResponse:
    """A model response. `http_status` is 429 when rate limited and None when no response was received."""

    text: str | None = None
    http_status: int | None = HTTP_OK
    finish_reason: str | None = None
    prompt_tokens: int | None = None
    output_tokens: int | None = None
    safety_ratings: Mapping[str, str] = field(default_factory=dict)


Client = Callable[[ModelRequest], ModelResponse]


@dataclass(frozen=True)
class HostedModel(Model):
    """A live model called through clients that each task creates with the `connect` factory.

    Each of the `clients` tasks waits `pause_s` before every call, so the cluster makes at most
    `clients / pause_s` calls per second. Only rate-limited calls are retried. Load credentials inside
    `connect`, which runs on the executors. If `log_folder` is set, every call is appended there with
    the `model_calls` schema so that the run can be audited and replayed. If `connect_for_feedback`
    is set, a separate model generates the feedback under the same rate limit.

    A task writes each request's calls to a `journal` before starting the next request, so a task
    that is killed and retried repeats at most the in-flight request.
    """

    connect: Callable[[], Client]
    clients: int = 1
    pause_s: float = PAUSE_S
    log_folder: str | None = None
    requests_per_client: int = 200
    sleep: Callable[[float], None] = time.sleep
    connect_for_feedback: Callable[[], Client] | None = None
    journal: Journal | None = None

    recorded = None

    @classmethod
    def within_rate(
        cls, connect: Callable[[], Client], calls_per_minute: float, **options
    ):
        """Create a model with as many clients as the service's rate limit allows."""
        if calls_per_minute <= 0:
            raise ValueError(f"the call rate must be positive, not {calls_per_minute}")
        pause_s = max(PAUSE_S, 60 / calls_per_minute)
        return cls(
            connect, max(1, int(calls_per_minute * pause_s / 60)), pause_s, **options
        )

    @property
    def requests_per_commit(self) -> int:
        """The number of requests processed across all clients between commits."""
        return self.clients * self.requests_per_client

    def with_journal(self, journal: Journal) -> "HostedModel":
        """Return a copy that records calls in `journal` and reuses the responses already stored there."""
        return replace(self, journal=journal)

    def complete(self, requests: DataFrame) -> DataFrame:
        """Return `requests` with their replies. Calls run eagerly and are materialized to avoid repeating them."""
        spark = requests.sparkSession
        schema = StructType.fromDDL(SCHEMAS["model_calls"])
        arrow_schema = to_arrow_schema(schema)
        ship_package(spark)

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = _RateLimitedClient(self, journal, arrow_schema)
            for batch in batches:
                yield from map(client.calls_for, batch.to_pylist())

        requests = checkpoint(requests)
        payloads = requests.select(*REQUEST_KEY, "prompt", "temperature", "max_tokens")
        journal_context = (
            nullcontext(self.journal)
            if self.journal
            else open_journal(spark, create_scratch_folder(spark, "journal"))
        )
        with journal_context as journal:
            calls = stage(
                payloads.repartition(self.clients, *REQUEST_KEY).mapInArrow(
                    send_requests, schema
                )
            )
        if self.log_folder:
            calls.write.mode("append").parquet(self.log_folder)
        return ReplayedModel(calls).complete(requests)


class _RateLimitedClient:
    """A per-task client wrapper that tracks the delay required before the next call."""

    def __init__(self, model: HostedModel, journal: Journal, schema: pa.Schema):
        self._model = model
        self._journal = journal
        self._schema = schema
        self._clients: dict[str, Client] = {}
        self._client_id = secrets.randbits(62)
        self._call_ids = itertools.count(self._client_id)
        self._wait_s = model.pause_s

    def calls_for(self, row: dict) -> pa.RecordBatch:
        """Return the call log rows for a request.

        Checks this run's journal first, then successful responses from interrupted runs, and only
        then calls the model.
        """
        journal_key = json.dumps(row)
        if (calls := self._journal.read(journal_key, self._schema)) is not None:
            return calls
        for calls in self._journal.left_behind(journal_key, self._schema):
            if HTTP_OK in calls["http_status"].to_pylist():
                return calls
        calls = pa.RecordBatch.from_pylist(list(self._ask(row)), self._schema)
        self._journal.write(journal_key, calls)
        return calls

    def _ask(self, row: dict) -> Iterator[dict]:
        """Send one request, retrying with backoff when rate limited, and yield a log row per call."""
        request_key = {name: row[name] for name in REQUEST_KEY}
        if row["stage"] not in self._clients:
            connect_override = (
                self._model.connect_for_feedback if row["stage"] == FEEDBACK else None
            )
            self._clients[row["stage"]] = (connect_override or self._model.connect)()
        request = ModelRequest(
            ":".join(map(str, request_key.values())),
            row["stage"],
            row["prompt"],
            row["temperature"],
            row["max_tokens"],
            SAFETY_THRESHOLDS,
        )
        for backoff_s in get_backoff_schedule(row["preset"]):
            self._model.sleep(self._wait_s)
            call = self._call(request)
            is_rate_limited = call["http_status"] == HTTP_RATE_LIMIT
            self._wait_s = max(self._model.pause_s, backoff_s if is_rate_limited else 0)
            yield {**request_key, **call}
            if not is_rate_limited:
                return

    def _call(self, request: ModelRequest) -> dict:
        started_at = datetime.now(UTC)
        try:
            response = self._clients[request.stage](request)
        except Exception as error:
            # Record only the exception type, since the message may contain an API key.
            response = ModelResponse(
                http_status=None, finish_reason=type(error).__name__
            )
        ended_at = datetime.now(UTC)
        return {
            "call_id": next(self._call_ids),
            "client_id": self._client_id,
            "called_at": started_at,
            "logged_at": ended_at,
            "latency_ms": int((ended_at - started_at).total_seconds() * 1000),
            "http_status": response.http_status,
            "finish_reason": response.finish_reason,
            "text": response.text and response.text.encode("utf-8", "replace"),
            "tokens": (response.prompt_tokens, response.output_tokens),
            "safety": list(response.safety_ratings.items()),
        }
