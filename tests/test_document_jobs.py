"""Tests for document ingestion, user-supplied decoders and models, and layout chunking. All documents are synthetic."""

import hashlib
import json
import os
from random import Random

import pytest

from hireloom.operators.chunking import layout_chunks
from hireloom.operators.documents import decode_documents, explode_pages
from hireloom.operators.local_model import InProcessModel
from hireloom.plans import documents, resumes
from hireloom.queries.catalog import QUERIES
from hireloom.sources.document_folders import read_document_folder
from tests.by_hand import group_rows, uploads
from tests.made_up import START_TIME, prompt_templates
from tests.stand_ins import PROMPTS, load_counter, split_on_bars
from tests.support import (
    Tables,
    assert_df_equal,
    records,
    table,
    to_sorted_tuples,
    write_table,
)

FILES = {
    "a/이력서 [최종] (2).pdf": b"DOC:project one||project two",
    "a/b=c/deep.pdf": b"DOC:nothing",
    "corrupt.pdf": b"\xff\x00",
    "shouted.PDF": b"DOC:project",
    "notes.txt": b"plain",
}


@pytest.fixture
def uploads_dir(tmp_path) -> str:
    for name, content in FILES.items():
        path = tmp_path / "올림 [1]" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "올림 [1]")


def by_name(df, base_dir: str) -> dict[str, dict]:
    return {
        row.pop("path").removeprefix(f"file:{base_dir}/"): row for row in records(df)
    }


@pytest.mark.parametrize("suffix", [".pdf", ".txt"])
def test_inventory_lists_matching_files_recursively(spark, uploads_dir, suffix):
    files = read_document_folder(spark, uploads_dir, f"*{suffix}")
    assert by_name(documents.inventory(files), uploads_dir) == {
        name: dict(
            size_bytes=len(data),
            digest=hashlib.sha256(data).hexdigest(),
            readable=data.isascii(),
        )
        for name, data in FILES.items()
        if name.endswith(suffix)
    }


def test_builds_resume_table_from_folder(spark, uploads_dir, output):
    files = read_document_folder(spark, uploads_dir)
    model = InProcessModel(load_counter)
    resumes.build_resume_table(files, PROMPTS.resume(), model, output, split_on_bars)
    resumes_df = spark.read.parquet(f"{output}/table").select(
        "path", "raw_reply", "project_count"
    )
    assert by_name(resumes_df, uploads_dir) == {
        "a/이력서 [최종] (2).pdf": dict(
            raw_reply='{"project_count": 2}', project_count=2
        ),
        "a/b=c/deep.pdf": dict(raw_reply='{"project_count": 0}', project_count=0),
    }
    rejected_df = spark.read.parquet(f"{output}/rejected").drop("doc_id")
    assert by_name(rejected_df, uploads_dir) == {
        "corrupt.pdf": {"reason": "ValueError: no header"}
    }


def test_every_matching_file_is_read_or_rejected(spark, tmp_path, output):
    names = ["a.pdf", "_b.pdf", ".c.pdf", "_2025/이력 [1].pdf", "empty.pdf"]
    folder = tmp_path / "uploads"
    (folder / "_2025").mkdir(parents=True)
    for name in [*names, "_notes.txt"]:
        (folder / name).write_text("" if name == "empty.pdf" else name)
    files = read_document_folder(spark, str(folder))
    nonempty_names = sorted(names[:-1])
    assert sorted(by_name(documents.inventory(files), str(folder))) == nonempty_names
    assert to_sorted_tuples(
        documents.chunk_table(files, f"{output}/chunks"), "text"
    ) == [(name,) for name in nonempty_names]
    resumes_df = resumes.build_resume_table(
        files, PROMPTS.resume(), InProcessModel(load_counter), f"{output}/resumes"
    )
    assert sorted(by_name(resumes_df, str(folder))) == nonempty_names
    for job in "chunks", "resumes":
        rejected_df = spark.read.parquet(f"{output}/{job}/rejected").drop("doc_id")
        assert by_name(rejected_df, str(folder)) == {
            "empty.pdf": {"reason": "empty file"}
        }
    assert read_document_folder(spark, str(folder), "_*.{pdf,txt}").count() == 2


def test_job_fails_when_every_model_call_fails(spark, output):
    files = table(
        spark,
        "resume_files",
        [dict(doc_id=i, path="cv.pdf", content=b"cv") for i in range(6)],
    )
    wrong_signature_model = InProcessModel(lambda: lambda prompts: prompts)
    with pytest.raises(RuntimeError, match="TypeError"):
        resumes.build_resume_table(
            files, PROMPTS.resume(), wrong_signature_model, output
        )


def test_decoder_runs_once_per_file_and_isolates_failures(spark, journal):
    def decoder(content: bytes) -> list[str]:
        journal.note(decoded=len(content))
        return [] if content == b"none" else split_on_bars(content)

    contents = [b"DOC:x||y", b"junk", b"", None, b"none"]
    files = table(
        spark,
        "resume_files",
        [dict(doc_id=i, content=c) for i, c in enumerate(contents)],
    )
    pages = explode_pages(decode_documents(files, decoder))
    assert to_sorted_tuples(pages.dropna(subset="text"), "page_no", "text") == [
        (1, "x"),
        (2, ""),
        (3, "y"),
    ]
    assert to_sorted_tuples(pages.dropna(subset="error"), "doc_id", "page_no") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert len(journal.all("decoded")) == 3


def test_model_is_loaded_once_per_worker_and_decodes_greedily(spark, journal, output):
    def load_model():
        journal.note(loaded=os.getpid())

        def generate(prompts, **settings):
            journal.note(settings=settings, batch=len(prompts))
            if any("too long" in prompt for prompt in prompts):
                raise MemoryError
            return [f"{prompt} done" for prompt in prompts]

        return generate

    rows = [
        dict(doc_id=i, path="cv.pdf", content=b"cv" if i else b"too long")
        for i in range(200)
    ]
    model = InProcessModel(load_model, batch_size=4, tasks=24)
    files = table(spark, "resume_files", rows)
    completions = resumes.build_completion_table(files, PROMPTS.resume(), model, output)
    assert (
        to_sorted_tuples(completions, "echoed", "completion") == [(True, " done")] * 199
    )
    assert to_sorted_tuples(spark.read.parquet(f"{output}/rejected")) == [
        (0, "cv.pdf", "the model raised MemoryError")
    ]
    assert len(journal.all("loaded")) == len(set(journal.all("loaded")))
    assert max(journal.all("batch")) == 4
    assert all(
        settings == {"max_new_tokens": 512, "do_sample": False}
        for settings in journal.all("settings")
    )


def test_batches_respect_token_budget_without_truncating_prompts(spark, journal):
    def load_model():
        def generate(prompts, **settings):
            journal.note(lengths=generate.count_tokens(prompts))
            return [prompt[::-1] for prompt in prompts]

        generate.count_tokens = lambda prompts: [
            len(prompt.split()) for prompt in prompts
        ]
        return generate

    rng = Random(1)
    lengths = [0, 5000, *(int(rng.lognormvariate(4, 1)) for _ in range(600))]
    rows = [(n, f"말{n % 10} " * length) for n, length in enumerate(lengths)]
    model = InProcessModel(load_model, batch_size=64, tasks=2, batch_tokens=2000)
    replies = model.reply(
        spark.createDataFrame(rows, "doc_id bigint, prompt string"), max_new_tokens=10
    )
    assert to_sorted_tuples(replies, "doc_id", "reply") == [
        (n, prompt[::-1]) for n, prompt in rows
    ]
    batches = journal.all("lengths")
    over_budget = sorted(
        batch for batch in batches if len(batch) * (max(batch) + 10) > 2000
    )
    assert over_budget == [[length] for length in sorted(lengths) if length + 10 > 2000]
    assert (
        sum(len(batch) * max(batch) for batch in batches) < 1.2 * sum(lengths)
        and len(batches) < 60
    )


def test_resume_fact_check_matches_reference_on_edge_cases(spark, tmp_path):
    rng = Random(4)
    lines = [
        "[프로젝트]",
        " [자격증]\r",
        "[경력]",
        "[경력]",
        "[]",
        "[경력] x",
        "[ 경력]",
        "[a\rb]",
        "• a",
        "\t•",
        "a •",
        "x\r• b",
    ]
    lines += [
        f"{a} ~ {b} 회사"
        for a in ("2019.11", "2020.03", "2021.13")
        for b in ("2020.01", "2020.03", "2022.12")
    ]
    lines += [
        "0000.01 ~ 0000.01",
        "2018.01 ~ 2018.023",
        "2018.1 ~ 2018.05",
        "• 2017.01 ~ 2017.02",
    ]
    line_samples = (rng.choices(lines, k=n % 25 + 1) for n in range(300))
    texts = [
        "".join(line + rng.choice("\n\n\f") for line in sample)
        for sample in line_samples
    ]
    files = [
        dict(doc_id=n, path="a.pdf", uploaded_at=START_TIME, content=text.encode())
        for n, text in enumerate(texts)
    ]
    correct_replies = (
        json.dumps(dict(zip(uploads.COUNT_FIELDS, uploads.extract_stated_counts(text))))
        for text in texts
    )
    replies = [
        dict(
            reply_id=n, doc_id=n, replied_at=START_TIME, reply=[reply, "{}", "{"][n % 3]
        )
        for n, reply in enumerate(correct_replies)
    ]
    for name, rows in dict(
        resume_files=files, resume_replies=replies, prompt_templates=prompt_templates()
    ).items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    expected = list(uploads.resume_fact_check(Tables(tmp_path)))
    assert len(group_rows(expected, "verdict")) == 4
    assert_df_equal(QUERIES["resume_fact_check"](spark, str(tmp_path)), expected)


def test_layout_chunks_split_on_headings_lists_and_tables(spark):
    pages = [
        "Kim\n\n[경력]\n • one\n",
        " • two\n| a | b |\n| 1 | 2 |\n| 3 | 4 |\n"
        "## Goals\nShort one. Then a longer sentence.\n\n" + "x" * 23,
    ]
    chunks = layout_chunks(
        spark.createDataFrame([(1, pages)], "doc_id bigint, pages array<string>"), 20
    )
    assert to_sorted_tuples(chunks.drop("doc_id")) == [
        (1, 1, "paragraph", None, "Kim"),
        (2, 1, "heading", "[경력]", "[경력]"),
        (3, 1, "list", "[경력]", "• one\n• two"),
        (4, 2, "table", "[경력]", "| a | b |\n| 1 | 2 |"),
        (5, 2, "table", "[경력]", "| 3 | 4 |"),
        (6, 2, "heading", "## Goals", "## Goals"),
        (7, 2, "paragraph", "## Goals", "Short one."),
        (8, 2, "paragraph", "## Goals", "Then a longer"),
        (9, 2, "paragraph", "## Goals", "sentence."),
        (10, 2, "paragraph", "## Goals", "x" * 20),
        (11, 2, "paragraph", "## Goals", "xxx"),
    ]


def test_layout_chunks_preserve_content_and_order(spark, folder):
    chunks = sorted(
        records(QUERIES["layout_chunks"](spark, folder)),
        key=lambda chunk: chunk["chunk_no"],
    )
    chunks_by_doc = group_rows(chunks, "doc_id")
    assert all(0 < len(chunk["text"]) <= 800 for chunk in chunks)
    for resume in uploads.resumes(Tables.of(folder)):
        doc_chunks = chunks_by_doc[resume["doc_id"]]
        assert [chunk["chunk_no"] for chunk in doc_chunks] == list(
            range(1, len(doc_chunks) + 1)
        )
        assert "".join(
            "".join(chunk["text"] for chunk in doc_chunks).split()
        ) == "".join(resume["text"].split())
