"""Built-in adapters for external systems: hosted models, websites, PDF files and local models.

Each adapter is a plain function that can be passed to a job and runs on the executors. Third-party
packages are imported lazily on the executors, on first use.
"""

import json
import os
from collections.abc import Mapping
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import (
    HTTPCookieProcessor,
    HTTPRedirectHandler,
    OpenerDirector,
    Request,
    build_opener,
)

from hireloom.functions.urls import resolve_url
from hireloom.operators.hosted_model import Client, ModelRequest, ModelResponse
from hireloom.operators.local_model import Generate
from hireloom.operators.sites import Fetcher, PageResponse

TIMEOUT_S = 60

# Harm category and block threshold names used by the `generateContent` API.
HARM_CATEGORIES = {
    "harassment": "HARM_CATEGORY_HARASSMENT",
    "hate": "HARM_CATEGORY_HATE_SPEECH",
    "sexual": "HARM_CATEGORY_SEXUALLY_EXPLICIT",
    "dangerous": "HARM_CATEGORY_DANGEROUS_CONTENT",
}
BLOCK_THRESHOLDS = {
    "low": "BLOCK_LOW_AND_ABOVE",
    "medium": "BLOCK_MEDIUM_AND_ABOVE",
    "high": "BLOCK_ONLY_HIGH",
}


class NoRedirectHandler(HTTPRedirectHandler):
    """Disables automatic redirects, so that they are logged and request headers are not forwarded."""

    def redirect_request(self, *args) -> None:
        """Return None so that the redirect is not followed."""


def generate_content_client(
    url: str, api_key_env_var: str, opener: OpenerDirector | None = None
) -> Client:
    """Create a client for the `generateContent` REST endpoint at `url`.

    The API key is read from the environment variable `api_key_env_var` on the executor, so it never
    appears in a query plan, column or log.
    """
    headers = {
        "Content-Type": "application/json",
        "x-goog-api-key": os.environ[api_key_env_var],
    }
    opener = opener or build_opener(NoRedirectHandler)

    def send_request(request: ModelRequest) -> ModelResponse:
        body = {
            "contents": [{"parts": [{"text": request.prompt}]}],
            "generationConfig": {
                "temperature": request.temperature,
                "maxOutputTokens": request.max_tokens,
            },
            "safetySettings": [
                {
                    "category": HARM_CATEGORIES[category],
                    "threshold": BLOCK_THRESHOLDS[threshold],
                }
                for category, threshold in request.safety_thresholds.items()
            ],
        }
        try:
            with opener.open(
                Request(url, json.dumps(body).encode(), headers), timeout=TIMEOUT_S
            ) as response:
                return _parse_model_response(json.load(response))
        except HTTPError as error:
            return ModelResponse(http_status=error.code)

    return send_request


def _parse_model_response(payload: dict) -> ModelResponse:
    # A blocked prompt has no candidates; its safety ratings are under `promptFeedback` instead.
    blocked_candidate = {**payload.get("promptFeedback", {}), "finishReason": "SAFETY"}
    [candidate, *_] = payload.get("candidates") or [blocked_candidate]
    ratings = {
        rating["category"]: rating["probability"]
        for rating in candidate.get("safetyRatings", ())
    }
    usage = payload.get("usageMetadata", {})
    return ModelResponse(
        text="".join(
            part.get("text", "")
            for part in candidate.get("content", {}).get("parts", ())
        ),
        finish_reason=candidate.get("finishReason", "").lower() or None,
        prompt_tokens=usage.get("promptTokenCount"),
        output_tokens=usage.get("candidatesTokenCount"),
        safety_ratings={
            category: ratings[name].lower()
            for category, name in HARM_CATEGORIES.items()
            if name in ratings
        },
    )


def http_fetcher(opener: OpenerDirector | None = None) -> Fetcher:
    """Create a fetcher that sends plain GET requests and does not execute JavaScript."""
    opener = opener or build_opener(NoRedirectHandler)

    def fetch(url: str) -> PageResponse:
        try:
            response = opener.open(
                quote(url.strip(), safe="%/:?#[]@!$&'()*+,;="), timeout=TIMEOUT_S
            )
        except HTTPError as error:
            response = error
        with response:
            html = response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
            location = (
                response.headers["Location"]
                if response.status != HTTPStatus.OK
                else None
            )
            return PageResponse(
                html, response.status, location and resolve_url(url, location)
            )

    return fetch


def authenticated_fetcher(
    login_url: str, env_vars: Mapping[str, str], opener: OpenerDirector | None = None
) -> Fetcher:
    """Submit the login form to `login_url` and return an `http_fetcher` that sends the session cookies.

    `env_vars` maps each form field to the executor environment variable that holds its value, so
    credentials never appear in a query plan, column or log.
    """
    opener = opener or build_opener(NoRedirectHandler, HTTPCookieProcessor())
    form_data = urlencode(
        {name: os.environ[env_var] for name, env_var in env_vars.items()}
    )
    try:
        opener.open(Request(login_url, form_data.encode()), timeout=TIMEOUT_S).close()
    except HTTPError as error:
        if not HTTPStatus(error.code).is_redirection:
            raise
    return http_fetcher(opener)


def extract_pdf_pages(content: bytes) -> list[str]:
    """Extract the text of each page of a PDF file. Requires PyMuPDF."""
    import pymupdf

    with pymupdf.open(stream=content, filetype="pdf") as document:
        return [page.get_text() for page in document]


def load_causal_language_model(name_or_path: str) -> Generate:
    """Load a text generation model by name or path. Requires transformers and torch."""
    import transformers

    generator = transformers.pipeline(
        "text-generation", model=name_or_path, device_map="auto"
    )
    generator.tokenizer.pad_token = (
        generator.tokenizer.pad_token or generator.tokenizer.eos_token
    )
    generator.tokenizer.padding_side = "left"

    def generate(prompts: list[str], **kwargs) -> list[str]:
        return [
            output["generated_text"]
            for [output] in generator(prompts, batch_size=len(prompts), **kwargs)
        ]

    generate.count_tokens = lambda prompts: list(
        map(len, generator.tokenizer(prompts)["input_ids"])
    )
    return generate
