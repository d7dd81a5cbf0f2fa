"""Tests that streaming jobs match batch results despite out-of-order input and mid-run crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from hireloom.operators.models import ReplayedModel
from hireloom.presets import GRADED
from hireloom.queries.inputs import load_fetches_and_fields, load_generation_inputs
from hireloom.sources.keyed_table import KeyedTable
from hireloom.sources.tables import stream_table
from hireloom.streaming import companies, documents, generation
from tests import made_up
from tests.by_hand import companies as profiles_by_hand
from tests.by_hand import crawls, uploads
from tests.stand_ins import PROMPTS
from tests.support import (
    Tables,
    run_reference_query,
    assert_df_equal,
    measured,
    to_sorted_tuples,
    write_table,
)


@pytest.fixture
def arrivals(spark, tmp_path):
    """Return a helper that appends rows to input tables as new files and reads those tables as streams."""

    class FileStreamSource:
        files = 0

        def deliver(self, name: str, rows: list[dict]) -> None:
            self.files += 1
            write_table(
                tmp_path / f"{name}.parquet" / f"{self.files}.parquet", name, rows
            )

        def stream(self, name: str):
            return stream_table(spark, str(tmp_path), name, batch_bytes=1)

    return FileStreamSource()


@pytest.fixture
def rough_run(arrivals, monkeypatch):
    """Return a function that tests a streaming job's crash recovery.

    It runs the job on a third of the synthetic rows, adds the rest, injects a crash after a write,
    then restarts the job and runs it to completion.
    """

    def run_with_crash(start_job, *table_names: str):
        def write_shard(shard_index: int) -> None:
            for name in table_names:
                arrivals.deliver(name, made_up.tables()[name][shard_index::3])

        def upsert_then_crash(
            table, *args, original_upsert=KeyedTable.upsert, **kwargs
        ):
            original_upsert(table, *args, **kwargs)
            raise OSError("made-up crash")

        write_shard(0)
        start_job(*map(arrivals.stream, table_names)).finish()
        write_shard(1)
        write_shard(2)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_crash)
            start_job(*map(arrivals.stream, table_names)).finish()
        job = start_job(*map(arrivals.stream, table_names))
        job.finish()
        return job

    return run_with_crash


def test_graded_records_stream_matches_batch(spark, made_up_dir, output, rough_run):
    _, prompts, model = load_generation_inputs(spark, made_up_dir, GRADED)
    job = rough_run(
        lambda questions_df: generation.start_graded_records_stream(
            questions_df, prompts, model, output
        ),
        "questions",
    )
    assert_df_equal(
        job.table.read(), run_reference_query(made_up_dir, "incremental_generation")
    )
    blank_questions = [
        row
        for row in made_up.tables()["questions"]
        if not (row["question"] or "").strip()
    ]
    assert to_sorted_tuples(job.rejected.read(), "question_id") == sorted(
        (row["question_id"],) for row in blank_questions
    )


def test_micro_batch_scans_only_its_key_range_of_recorded_replies(
    spark, arrivals, output
):
    calls_df = spark.range(400_000).selectExpr(
        "id AS call_id, id div 2 AS question_id, 'graded' AS preset, 1 AS level, 1L AS attempt".split(
            ", "
        )
        + [
            "if(id % 2 = 0, 'answer', 'feedback') AS stage",
            "now() AS called_at",
            "200 AS http_status",
            "'x' AS text",
        ]
    )
    arrivals.deliver("questions", [dict(question_id=5, question="first")])
    job = generation.start_graded_records_stream(
        arrivals.stream("questions"),
        PROMPTS,
        ReplayedModel(calls_df),
        output,
        "1 second",
    )
    try:
        job.query.processAllAvailable()
        with measured(spark) as metrics:
            arrivals.deliver(
                "questions", [dict(question_id=150_000, question="second")]
            )
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert to_sorted_tuples(job.table.read(), "question") == [("first",), ("second",)]
    assert 0 < metrics["rows"] < 50_000


def test_record_pairs_stream_matches_batch(made_up_dir, output, rough_run):
    job = rough_run(
        lambda calls_df: generation.start_record_pairs_stream(calls_df, output),
        "model_calls",
    )
    assert_df_equal(
        job.table.read(), run_reference_query(made_up_dir, "stream_record_pairing")
    )


def test_call_health_stream_matches_batch(made_up_dir, output, rough_run):
    job = rough_run(
        lambda calls_df: generation.start_call_health_stream(calls_df, output),
        "model_calls",
    )
    assert_df_equal(
        job.table.read(), run_reference_query(made_up_dir, "stream_call_health")
    )


def test_company_directory_stream_matches_batch(
    made_up_dir, output, rough_run, split_small_groups
):
    job = rough_run(
        lambda pages_df: companies.start_company_directory_stream(pages_df, output),
        "listing_pages",
    )
    assert_df_equal(
        job.table.read(), crawls.stream_company_directory(Tables.of(made_up_dir))
    )


def test_latest_profiles_stream_matches_batch(spark, made_up_dir, output, rough_run):
    tables, (_, fields) = Tables.of(made_up_dir), load_fetches_and_fields(
        spark, made_up_dir
    )
    job = rough_run(
        lambda fetches_df: companies.start_latest_profiles_stream(
            fetches_df, fields, output
        ),
        "company_pages",
    )
    assert_df_equal(job.table.read(), profiles_by_hand.stream_company_profiles(tables))
    failed_fetch_ids = [
        (fetch["fetch_id"],)
        for fetch in profiles_by_hand.fetch_log(tables)
        if not fetch["profile"]
    ]
    assert to_sorted_tuples(job.rejected.read(), "fetch_id") == sorted(failed_fetch_ids)


def test_resume_fields_stream_matches_batch(made_up_dir, output, rough_run):
    def start_job(files_df, replies_df):
        return documents.start_resume_fields_stream(
            files_df, replies_df, PROMPTS.resume(), output
        )

    job = rough_run(start_job, "resume_files", "resume_replies")
    assert_df_equal(
        job.table.read(), uploads.stream_resume_table(Tables.of(made_up_dir))
    )
    pdf_count = sum(
        file["path"].endswith(".pdf") for file in made_up.tables()["resume_files"]
    )
    assert job.rejected.read().count() == pdf_count - job.table.read().count() > 0


def test_document_assembly_stream_matches_batch(made_up_dir, output, rough_run):
    job = rough_run(
        lambda pages_df: documents.start_document_assembly_stream(pages_df, output),
        "scanned_pages",
    )
    assert_df_equal(
        job.table.read(), run_reference_query(made_up_dir, "stream_document_assembly")
    )


def test_late_calls_update_then_retract_record_pair(arrivals, output):
    def process_calls(*calls) -> list[tuple]:
        attempt_key = dict(question_id=1, preset="capped", level=0, attempt=1)
        rows = [
            dict(
                attempt_key,
                call_id=call_id,
                called_at=made_up.at(call_id),
                stage=stage,
                http_status=status,
                text=text,
            )
            for call_id, stage, status, text in calls
        ]
        arrivals.deliver("model_calls", rows)
        return to_sorted_tuples(
            generation.start_record_pairs_stream(
                arrivals.stream("model_calls"), output
            ).finish(),
            "answer",
        )

    assert process_calls((9, "feedback", 200, "good"), (8, "answer", 200, "later")) == [
        ("later",)
    ]
    assert process_calls(
        (7, "answer", 200, "earlier"), *[(1, "answer", 429, None)] * 3
    ) == [("earlier",)]
    assert process_calls((2, "answer", 429, None), (3, "answer", 429, None)) == []


def test_running_stream_emits_updates_and_retracts_document(arrivals, output):
    def write_page(second: int, page_no: int, page_count: int, text: str) -> None:
        page = dict(scan_id=1, page_no=page_no, page_count=page_count, text=text)
        arrivals.deliver(
            "scanned_pages",
            [dict(page, delivery_id=second, decoded_at=made_up.at(second))],
        )

    write_page(1, 2, 2, "b")
    job = documents.start_document_assembly_stream(
        arrivals.stream("scanned_pages"), output, every="100 milliseconds"
    )
    steps = [
        ((2, 1, 2, "a"), [("a\nb",)]),
        ((3, 2, 2, "B"), [("a\nB",)]),
        ((0, 1, 3, "old"), []),
    ]
    try:
        for page, expected in steps:
            write_page(*page)
            job.query.processAllAvailable()
            assert to_sorted_tuples(job.table.read(), "text") == expected
    finally:
        job.query.stop()
