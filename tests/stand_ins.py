"""Test doubles for external services, with call recording that works from any worker process.

Their responses and the secret in their error messages are synthetic.
"""

import json
from dataclasses import asdict, dataclass
from pathlib import Path

from hireloom.operators.hosted_model import HostedModel, ModelRequest, ModelResponse
from hireloom.operators.sites import PageResponse
from hireloom.presets import Prompts, Template
from tests import made_up

FAKE_SECRET = "made-up-secret"
LAST_PAGE_HTML = made_up.make_listing_html([("가", "/corp/1")], next_href=None)
PROMPTS = Prompts(
    {
        (row["preset"], row["level"], row["stage"]): Template(
            row["template"], row["temperature"], row["max_tokens"]
        )
        for row in made_up.prompt_templates()
    }
)


@dataclass(frozen=True)
class EventLog:
    path: Path

    def note(self, **event) -> None:
        with self.path.open("a") as log_file:
            log_file.write(json.dumps(event) + "\n")

    def sleep(self, seconds: float) -> None:
        self.note(slept=seconds)

    def events(self) -> list[dict]:
        return (
            list(map(json.loads, self.path.read_text().splitlines()))
            if self.path.exists()
            else []
        )

    def all(self, name: str) -> list:
        return [event[name] for event in self.events() if name in event]


@dataclass(frozen=True)
class FakeModelService:
    """A fake hosted model whose behavior is selected by keywords in the prompt.

    If the `outage` file exists, connecting fails once the call count reaches the number it contains.
    """

    journal: EventLog
    outage: Path

    def model(self, **options) -> HostedModel:
        return HostedModel(self.connect, sleep=self.journal.sleep, **options)

    def requests(self) -> list[str]:
        return self.journal.all("request_id")

    def connect(self):
        if self.outage.exists() and len(self.requests()) >= int(
            self.outage.read_text()
        ):
            raise ConnectionError("the service is down")
        self.journal.note(connected=True)
        return self.call

    def call(self, request: ModelRequest) -> ModelResponse:
        self.journal.note(**asdict(request))
        attempt = int(request.request_id.split(":")[3])
        if "busy" in request.prompt:
            return ModelResponse(http_status=429)
        if "slow" in request.prompt and self.requests().count(request.request_id) == 1:
            return ModelResponse(http_status=429)
        if "broken" in request.prompt:
            raise RuntimeError(f"key {FAKE_SECRET} was refused")
        if "refused" in request.prompt or ("flaky" in request.prompt and attempt % 2):
            return ModelResponse("ignored", http_status=500)
        if "blocked" in request.prompt or (
            "unmarkable" in request.prompt and request.stage == "feedback"
        ):
            return ModelResponse(
                " \n", finish_reason="safety", safety_ratings={"hate": "high"}
            )
        return ModelResponse(
            f'\u3000"{request.stage}" 답 {attempt}\n', prompt_tokens=3, output_tokens=4
        )


def bank(spark, *questions: str | None):
    return spark.createDataFrame(
        list(enumerate(questions, 1)), "question_id bigint, question string"
    )


def connect_to_parrot():
    """Return a fake hosted model client that echoes the prompt."""
    return lambda request: ModelResponse(request.prompt)


def connect_to_one_page_site():
    """Return a fake fetcher that serves a single result for every search."""
    return lambda url: PageResponse(LAST_PAGE_HTML)


def split_on_bars(content: bytes) -> list[str]:
    """Decode a test-only file format: a `DOC:` header followed by pipe-delimited pages."""
    if not content.startswith(b"DOC:"):
        raise ValueError("no header")
    return content[4:].decode().split("|")


def load_counter():
    """Return a fake local model that echoes each prompt and appends its count of "project" as JSON."""
    return lambda prompts, **_: [
        p + json.dumps({"project_count": p.count("project")}) for p in prompts
    ]
