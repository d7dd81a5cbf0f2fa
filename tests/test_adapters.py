"""Test the adapters with canned responses and stub packages. The API key and all responses are synthetic."""

import io
import json
import sys
from contextlib import nullcontext
from email import message_from_string
from types import SimpleNamespace
from urllib.request import HTTPCookieProcessor, HTTPSHandler, build_opener
from urllib.response import addinfourl

import pytest

from hireloom import adapters
from hireloom.operators.documents import decode_documents
from hireloom.operators.hosted_model import ModelRequest, ModelResponse
from hireloom.operators.sites import PageResponse
from tests.support import table

REQUEST = ModelRequest("1", "answer", "질문", 0.3, 550, {"hate": "medium"})


class StubClient(HTTPSHandler):
    """An HTTPS handler that records each request and returns a canned response."""

    def __init__(self, status: int, body: bytes, headers: str = ""):
        super().__init__()
        self.status = status
        self.body = body
        self.headers = headers
        self.requests = []

    def https_open(self, request):
        self.requests.append(request)
        headers = message_from_string(self.headers)
        response = addinfourl(
            io.BytesIO(self.body), headers, request.full_url, self.status
        )
        response.msg = "canned"
        return response

    def opener(self):
        return build_opener(self, adapters.NoRedirectHandler)


@pytest.mark.parametrize(
    "status, reply, response",
    [
        (
            200,
            {
                "candidates": [
                    {
                        "content": {"parts": [{"text": "답"}]},
                        "finishReason": "MAX_TOKENS",
                    }
                ],
                "usageMetadata": {"promptTokenCount": 3, "candidatesTokenCount": 4},
            },
            ModelResponse("답", 200, "max_tokens", 3, 4),
        ),
        (
            200,
            {
                "promptFeedback": {
                    "safetyRatings": [
                        {"category": "HARM_CATEGORY_HATE_SPEECH", "probability": "HIGH"}
                    ]
                }
            },
            ModelResponse("", 200, "safety", safety_ratings={"hate": "high"}),
        ),
        (429, {}, ModelResponse(http_status=429)),
    ],
)
def test_hosted_client_builds_request_and_parses_response(
    monkeypatch, status, reply, response
):
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    stub = StubClient(status, json.dumps(reply).encode())
    client = adapters.generate_content_client(
        "https://m.example/", "MODEL_KEY", stub.opener()
    )
    assert client(REQUEST) == response
    [sent_request] = stub.requests
    assert "made-up-key" in sent_request.headers.values()
    assert json.loads(sent_request.data) == {
        "contents": [{"parts": [{"text": "질문"}]}],
        "generationConfig": {"temperature": 0.3, "maxOutputTokens": 550},
        "safetySettings": [
            {
                "category": "HARM_CATEGORY_HATE_SPEECH",
                "threshold": "BLOCK_MEDIUM_AND_ABOVE",
            }
        ],
    }


def test_fetcher_decodes_pages_and_reports_redirects():
    stub = StubClient(
        200, "회사".encode("euc-kr"), "Content-Type: text/html; charset=euc-kr"
    )
    assert adapters.http_fetcher(stub.opener())(
        "https://a.example/가?q=%20 "
    ) == PageResponse("회사")
    assert stub.requests[0].full_url == "https://a.example/%EA%B0%80?q=%20"
    fetch = adapters.http_fetcher(StubClient(301, b"", "Location: /new").opener())
    assert fetch("https://a.example/old") == PageResponse(
        "", 301, "https://a.example/new"
    )


def test_extract_pdf_pages_returns_text_per_page(monkeypatch):
    def open_document(stream, filetype):
        return nullcontext(
            [SimpleNamespace(get_text=page.decode) for page in stream.split()]
        )

    monkeypatch.setitem(sys.modules, "pymupdf", SimpleNamespace(open=open_document))
    assert adapters.extract_pdf_pages(b"one two") == ["one", "two"]


def test_missing_decoder_package_fails_the_job(spark):
    files_df = table(spark, "resume_files", [dict(doc_id=1, content=b"x")])
    with pytest.raises(Exception, match="No module named"):
        decode_documents(files_df, lambda content: __import__("not_installed"))


def test_local_model_forwards_generation_settings(monkeypatch):
    def fake_pipeline(prompts, **settings):
        return [[{"generated_text": f"{prompt} {settings}"}] for prompt in prompts]

    fake_pipeline.tokenizer = SimpleNamespace(pad_token=None, eos_token="</s>")
    monkeypatch.setitem(
        sys.modules,
        "transformers",
        SimpleNamespace(pipeline=lambda *_, **__: fake_pipeline),
    )
    generate = adapters.load_causal_language_model("some/model")
    assert generate(["a"], do_sample=False) == [
        "a {'batch_size': 1, 'do_sample': False}"
    ]


@pytest.mark.parametrize("status", [200, 302, 403])
def test_login_posts_form_and_keeps_session_cookie(monkeypatch, status):
    monkeypatch.setenv("SITE_PASSWORD", "made up&1")
    stub = StubClient(status, b"", "Set-Cookie: session=made-up\nLocation: /home")
    opener = build_opener(stub, adapters.NoRedirectHandler, HTTPCookieProcessor())
    with pytest.raises(OSError, match="403") if status == 403 else nullcontext():
        adapters.authenticated_fetcher(
            "https://a.example/login", {"pw": "SITE_PASSWORD"}, opener
        )("https://a.example/1")
        assert (stub.requests[0].data, stub.requests[1].get_header("Cookie")) == (
            b"pw=made+up%261",
            "session=made-up",
        )
