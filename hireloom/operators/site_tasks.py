"""Per-task logic of a live crawl: throttle, fetch, follow links and commit for the hosts that a task owns."""

import re
import secrets
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from hireloom.functions.markup import Page
from hireloom.functions.selectors import Selector
from hireloom.sources import filesystem

HOST_PATTERN = r"(?i)\A\s*https?://(?:[^/?#]*@)?([^/?#:\s]+)"
# Maximum number of hosts whose walks a task interleaves.
MAX_OPEN_WALKS = 1000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LOG_ARROW_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": _TIMESTAMP_TYPE,
        "stored_at": _TIMESTAMP_TYPE,
    }
    | {
        "http_status": pa.int32(),
        "redirect_to": pa.string(),
        "error": pa.string(),
        "html": pa.string(),
    }
)


@dataclass(frozen=True)
class PageResponse:
    """A site's HTTP response, without following redirects."""

    html: str | None = None
    http_status: int | None = 200
    redirect_to: str | None = None

    @property
    def is_good(self) -> bool:
        """Whether the response has status 200 and an HTML body."""
        return self.http_status == 200 and self.html is not None


Fetcher = Callable[[str], PageResponse]
Follow = Callable[[str, PageResponse, list[str]], tuple[str, list[str]] | None]
"""Maps a URL, its response and the previous page's notes to the next URL and new notes, or None to stop."""

_fetchers: dict[str, Fetcher] = {}


@dataclass(frozen=True)
class FetcherConnection:
    """Caches a run's fetcher per Python worker. Workers outlive their tasks, so each logs in only once."""

    connect: Callable[[], Fetcher]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def fetcher(self, renewed: bool = False) -> Fetcher:
        """Return this worker's fetcher, creating a new one if none is cached or `renewed` is set."""
        if renewed or self.name not in _fetchers:
            _fetchers.clear()
            try:
                _fetchers[self.name] = self.connect()
            except Exception as exc:
                # Report only the exception type: the message may contain a password.
                raise ConnectionError(
                    f"connecting to the site raised {type(exc).__name__}"
                ) from None
        return _fetchers[self.name]


class TaskCheckpoint:
    """Tracks a task's progress by committing its responses directly to the log as numbered files.

    A retried task has the same `name`, so it recovers the files of the previous attempt.
    """

    def __init__(
        self, log_folder: str, name: str, urls_per_commit: int, commit_every_s: float
    ):
        self._files, self._folder = filesystem.resolve_arrow_path(log_folder)
        self._name = name
        self._urls_per_commit = urls_per_commit
        self._commit_every_s = commit_every_s
        self._commits = 0
        self._committed_at = time.monotonic()
        self._open: dict[str, list[dict]] = {}
        self._loaded: tuple[str, dict[str, dict]] = ("", {})
        self.file_of: dict[str, str] = {}
        while committed := self._load(self._next_file()):
            self._passed(committed)

    def find(self, url: str) -> dict | None:
        """Return this run's latest log row for `url`, if any."""
        if url in self._open:
            return self._open[url][-1]
        return self._load(self.file_of[url])[url] if url in self.file_of else None

    def add(self, url: str, rows: list[dict]) -> None:
        """Buffer all log rows of a completed URL so that they are committed together."""
        self._open[url] = rows
        if (
            len(self._open) >= self._urls_per_commit
            or time.monotonic() - self._committed_at >= self._commit_every_s
        ):
            self.commit()

    def commit(self) -> None:
        """Atomically write the buffered responses to the log as a single file."""
        if self._open:
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_pylist(
                    [row for rows in self._open.values() for row in rows],
                    _LOG_ARROW_SCHEMA,
                ),
                buffer,
            )
            filesystem.write_atomically(
                self._files, f"{self._folder}/{self._next_file()}", buffer.getvalue()
            )
            self._passed(self._open)
            self._open, self._committed_at = {}, time.monotonic()

    def _next_file(self) -> str:
        return f"part-{self._name}-{self._commits:06d}.parquet"

    def _passed(self, urls: Iterable[str]) -> None:
        self.file_of |= dict.fromkeys(urls, self._next_file())
        self._commits += 1

    def _load(self, filename: str) -> dict[str, dict]:
        if filename != self._loaded[0]:
            if not (
                content := filesystem.read_if_exists(
                    self._files, f"{self._folder}/{filename}"
                )
            ):
                return {}
            self._loaded = filename, {
                row["url"]: row
                for row in pq.read_table(pa.BufferReader(content)).to_pylist()
            }
        return self._loaded[1]


@dataclass
class ThrottledFetcher:
    """Fetches each URL once, pausing before the first request and whenever a host repeats."""

    connection: FetcherConnection
    cursor: TaskCheckpoint
    pause: Callable[[], None]
    since: datetime
    login_form: Selector | None
    _asked: set[str] = field(default_factory=set)

    def walk_all(
        self, seeds: Iterable[dict], follow: Follow | None, max_hops: int | None
    ) -> Iterator[dict]:
        """Yield the steps of all walks, visiting hosts round-robin so that one pause covers all of them."""
        walks_by_host: dict[str, Iterator[dict]] = {}

        def advance_walks() -> Iterator[dict]:
            for host, walk in list(walks_by_host.items()):
                if step := next(walk, None):
                    yield step
                else:
                    del walks_by_host[host]

        for seed in seeds:
            while seed["host"] in walks_by_host or len(walks_by_host) >= MAX_OPEN_WALKS:
                yield from advance_walks()
            walks_by_host[seed["host"]] = self._walk(seed, follow, max_hops)
        while walks_by_host:
            yield from advance_walks()

    def _walk(
        self, seed: dict, follow: Follow | None, max_hops: int | None
    ) -> Iterator[dict]:
        """Yield one step per URL. On leaving the host, end with the state the next host's task needs to resume."""
        walker, hop, url, notes = (
            seed[name] for name in ("walker", "hop", "url", "notes")
        )
        visited = set(seed["visited"])
        host = _extract_host(url)
        while _extract_host(url) == host:
            response = self._response(url) if host else PageResponse(http_status=None)
            visited.add(url)
            yield {"walker": walker, "hop": hop, "url": url}
            next_hop = (
                follow(url, response, notes) if follow and hop != max_hops else None
            )
            if next_hop is None or next_hop[0] in visited:
                return
            (url, notes), hop = next_hop, hop + 1
        yield {
            "walker": walker,
            "hop": hop,
            "url": url,
            "notes": notes,
            "visited": sorted(visited),
        }

    def _response(self, url: str) -> PageResponse:
        if cached_row := self.cursor.find(url):
            return _to_response(cached_row)
        rows = [self._request(self.connection.fetcher(), url)]
        if (
            self.login_form
            and (first_response := _to_response(rows[0])).is_good
            and self.login_form.select(Page(first_response.html))
        ):
            rows.append(self._request(self.connection.fetcher(renewed=True), url))
        self.cursor.add(url, rows)
        return _to_response(rows[-1])

    def _request(self, fetcher: Fetcher, url: str) -> dict:
        if not self._asked or _extract_host(url) in self._asked:
            self.pause()
            self._asked.clear()
        self._asked.add(_extract_host(url))
        started_at, error = datetime.now(UTC), None
        try:
            response = fetcher(url)
        except Exception as exc:
            # Log only the exception type: the message may contain a password or a session cookie.
            response, error = PageResponse(http_status=None), type(exc).__name__
        return {
            "fetch_id": secrets.randbits(63),
            "url": url,
            "fetched_at": started_at,
            # Guard against clock skew: the executor may lag the clock that set the run's start time.
            "stored_at": max(datetime.now(UTC), self.since),
            "http_status": response.http_status,
            "redirect_to": response.redirect_to,
            "error": error,
            "html": response.html and response.html.encode("utf-8", "replace").decode(),
        }


def _to_response(row: dict) -> PageResponse:
    return PageResponse(row["html"], row["http_status"], row["redirect_to"])


def _extract_host(url: str | None) -> str:
    match = re.match(HOST_PATTERN, url or "", re.ASCII)
    return match[1].lower() if match else ""
