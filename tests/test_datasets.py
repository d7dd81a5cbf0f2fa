"""Tests for the dataset generation jobs against a fake model service: requests sent and files written."""

import json
import os
import uuid
from pathlib import Path

import pytest
from pyspark import TaskContext

from hireloom.operators import quotas
from hireloom.operators.generation import INSTRUCTION_TEXT, Writer
from hireloom.operators.hosted_model import HostedModel, ModelRequest, ModelResponse
from hireloom.operators.models import ReplayedModel
from hireloom.operators.quotas import fill_quota, get_first_successes, run_waves
from hireloom.plans import bank_runs, datasets, run_reports
from hireloom.presets import CAPPED, GRADED, INSTRUCTION, Prompts, Template
from hireloom.queries.catalog import QUERIES
from hireloom.queries.inputs import load_generation_inputs
from hireloom.runtime import stage
from hireloom.sources.tables import read_table
from tests import made_up
from tests.stand_ins import PROMPTS, bank, connect_to_parrot
from tests.support import (
    run_reference_query,
    assert_df_equal,
    get_batch_files,
    read_exported_records,
    measured,
    table,
    to_sorted_tuples,
)

ANSWER = '"answer" 답 1'
FEEDBACK = '"feedback" 답 1'


def test_graded_dataset_writes_batches_and_reports_shortfall(
    spark, service, output, caplog
):
    questions = bank(spark, " 가 ", "blocked", None, "unmarkable", "\u3000", " 가 ")
    dataset = datasets.graded_dataset(
        questions, PROMPTS, service.model(clients=2), output, batch_size=3
    )

    expected = [
        {"질문": " 가 ", "사용자 답변": ANSWER, "피드백": FEEDBACK, "답변 수준": n}
        for n in [1, 2, 3, 4] * 2
    ]
    assert [
        path.read_text() for path in get_batch_files(f"{output}/records").values()
    ] == [
        json.dumps(expected[start : start + 3], ensure_ascii=False, indent=4) + "\n"
        for start in (0, 3, 6)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/rejected"), "question_id"
    ) == [(3,), (5,)]
    assert (dataset.produced, dataset.target, dataset.shortfall) == (8, 16, 8)
    assert "only 8 of 16 records" in caplog.text
    feedback_question_ids = {
        request.split(":")[0]
        for request in service.requests()
        if request.endswith("feedback")
    }
    assert feedback_question_ids == {"1", "4", "6"}
    assert len(service.requests()) == len(set(service.requests())) == 16 + 12


@pytest.mark.parametrize("levels", [[0], [1, 5], []])
def test_invalid_levels_raise_before_any_model_call(spark, service, output, levels):
    with pytest.raises(ValueError, match="levels"):
        datasets.graded_dataset(
            bank(spark, "fine"), PROMPTS, service.model(), output, levels
        )
    assert service.requests() == []


def test_templates_are_validated_before_any_model_call(spark, service, output):
    invalid_level_prompts = Prompts(
        {("graded", 5, "answer"): Template("{question}", 0.5, 10)}
    )
    with pytest.raises(ValueError, match="levels"):
        run_reports.build_answer_requests(bank(spark, "fine"), invalid_level_prompts)
    with pytest.raises(ValueError, match="levels"):
        datasets.graded_dataset(
            bank(spark, "fine"), invalid_level_prompts, service.model(), output
        )
    answer_only_prompts = Prompts(
        {("capped", 0, "answer"): Template("{question}", 0.5, 10)}
    )
    with pytest.raises(ValueError, match="no feedback template"):
        datasets.export_capped_dataset(
            bank(spark, "fine"), answer_only_prompts, service.model(), output
        )
    assert service.requests() == []


def test_failed_write_fails_the_job(spark, service, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Exception, match="(?i)directory|mkdirs"):
        datasets.graded_dataset(
            bank(spark, "fine"), PROMPTS, service.model(), str(tmp_path / "file")
        )


def test_worker_crash_does_not_lose_or_duplicate_records(spark, journal, output):
    def connect():
        def call(request: ModelRequest) -> ModelResponse:
            if "fatal" in request.prompt and TaskContext.get().attemptNumber() == 0:
                journal.note(died=request.stage)
                os._exit(1)
            return ModelResponse(
                uuid.uuid4().hex if request.stage == "answer" else request.prompt
            )

        return call

    model = HostedModel(connect, clients=2, sleep=journal.sleep)
    dataset = datasets.graded_dataset(
        bank(spark, "a", "b", "fatal", "d"), PROMPTS, model, output
    )
    rows = read_exported_records(f"{output}/records")
    assert set(journal.all("died")) == {"answer", "feedback"}
    assert len(rows) == 16 and all(row["사용자 답변"] in row["피드백"] for row in rows)
    assert to_sorted_tuples(dataset.records, "answer") == sorted(
        (row["사용자 답변"],) for row in rows
    )


def test_instruction_dataset_retries_up_to_max_rounds(spark, service, output):
    questions = bank(spark, "flaky", "refused")
    dataset = datasets.instruction_dataset(
        questions, PROMPTS, service.model(), output, samples=2, max_rounds=3
    )
    assert read_exported_records(f"{output}/records") == [
        {
            "instruction": INSTRUCTION_TEXT,
            "input": f'질문: flaky\n답변: "answer" 답 {n}',
            "output": f'"feedback" 답 {n}',
        }
        for n in (2, 4)
    ]
    assert (
        get_batch_files(f"{output}/records")[1]
        .read_text()
        .startswith('[\n  {\n    "instruction"')
    )
    assert dataset.shortfall == 2
    assert to_sorted_tuples(spark.read.parquet(f"{output}/short")) == [
        (2, "refused", 0)
    ]
    assert len(service.requests()) == (4 + 2) + 6


def test_capped_dataset_sends_no_requests_after_reaching_cap(spark, service, output):
    questions = bank(spark, "a", "refused", "c", "d", "e")
    dataset = datasets.export_capped_dataset(
        questions, PROMPTS, service.model(), output, cap=3
    )
    assert read_exported_records(f"{output}/records") == [
        {"질문": q, "사용자 답변": ANSWER, "피드백": FEEDBACK} for q in "acd"
    ]
    assert dataset.shortfall == 0
    assert max(service.requests()).startswith("4:")


def test_graded_dataset_stops_at_target(spark, service, output):
    dataset = datasets.graded_dataset(
        bank(spark, "blocked", "b", "c", "d"),
        PROMPTS,
        service.model(),
        output,
        target=5,
    )
    assert [
        (row["질문"], row["답변 수준"])
        for row in read_exported_records(f"{output}/records")
    ] == [*zip("bbbbc", [1, 2, 3, 4, 1])]
    assert (dataset.shortfall, max(service.requests())) == (0, "3:graded:1:1:feedback")


def test_export_banks_applies_target_and_partitions_output_per_bank(
    spark, service, output
):
    rows = [
        (1, 7, "blocked"),
        (2, 7, "b"),
        (3, 8, "c"),
        (4, 7, "d"),
        (5, 7, "e"),
        (6, 9, " "),
    ]
    questions = spark.createDataFrame(
        rows, "question_id bigint, bank_id bigint, question string"
    )
    echo_model = HostedModel(connect_to_parrot, sleep=lambda seconds: None)
    report = bank_runs.export_banks(
        questions, PROMPTS, service.model(), echo_model, output, target=5
    )
    assert to_sorted_tuples(report) == [(7, 5, 5, 0), (8, 4, 4, 0), (9, 0, 0, 0)]
    assert (len(service.requests()), max(service.requests())) == (
        4 + 5 + 4,
        "4:graded:1:1:answer",
    )
    files = sorted(Path(output, "records").rglob("*.json"))
    assert [path.parts[-2:] for path in files] == [
        (f"bank_id={n}", "feedback_data_batch_1.json") for n in (7, 8)
    ]
    first_batch = json.loads(files[0].read_bytes())
    assert [row["질문"] for row in first_batch] == list("bbbbd") and all(
        ANSWER in row["피드백"] for row in first_batch
    )


def test_rerun_after_outage_backfills_without_duplicate_requests(
    spark, service, output
):
    questions = bank(spark, "a", "b")
    rate_limited_model = service.model(
        connect_for_feedback=lambda: lambda request: ModelResponse(http_status=429)
    )
    assert (
        datasets.graded_dataset(questions, PROMPTS, rate_limited_model, output).produced
        == 0
    )
    assert (
        datasets.graded_dataset(questions, PROMPTS, service.model(), output).produced
        == 8
    )
    assert len(service.requests()) == len(set(service.requests())) == 16
    assert spark.read.parquet(f"{output}/replies").count() == 16


def test_live_run_over_full_bank_has_contiguous_record_numbers(
    spark, data_root, output
):
    questions = read_table(spark, str(data_root / "sf0.001"), "questions")
    model = HostedModel(connect_to_parrot, clients=4, sleep=lambda seconds: None)
    dataset = datasets.graded_dataset(questions, PROMPTS, model, output)
    record_numbers = [
        record_no
        for *_, record_no in to_sorted_tuples(
            dataset.records, "question_id", "level", "record_no"
        )
    ]
    assert record_numbers == list(range(1, dataset.target + 1))


@pytest.mark.parametrize(
    "preset, job",
    [(INSTRUCTION, datasets.instruction_dataset), (GRADED, datasets.graded_dataset)],
)
def test_replay_scans_call_log_twice_and_checkpoints_once(
    spark, made_up_dir, output, monkeypatch, preset, job
):
    checkpointed_dfs = []
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    dataset = job(*load_generation_inputs(spark, made_up_dir, preset), output)
    [records] = checkpointed_dfs
    assert (
        records._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("FileScan parquet [call_id")
        == 2
    )
    assert not dataset.records.inputFiles()


def test_replay_job_count_does_not_scale_with_consecutive_failures(spark, tmp_path):
    def count_spark_jobs(num_failures: int) -> int:
        questions = bank(spark, *["q"] * (num_failures + 5))
        last_id = num_failures + 2
        base_call = dict(
            preset="capped",
            level=0,
            attempt=1,
            called_at=made_up.START_TIME,
            http_status=200,
            text="fine",
        )
        success_keys = [
            (n, stage)
            for n in (1, last_id, last_id + 1)
            for stage in ("answer", "feedback")
        ]
        calls = [
            dict(base_call, call_id=i, question_id=n, stage=stage)
            for i, (n, stage) in enumerate(success_keys)
        ]
        model = ReplayedModel(table(spark, "model_calls", calls))
        output_dir = str(tmp_path / str(num_failures))
        with measured(spark) as metrics:
            waves = run_waves(questions, CAPPED, Writer(PROMPTS, model), output_dir, 2)
            capped = datasets.export_capped_dataset(
                questions, PROMPTS, model, output_dir, cap=2
            )
        assert to_sorted_tuples(waves, "question_id", "wave") == [
            (n, max(n - 1, 1)) for n in range(1, last_id + 1)
        ]
        assert to_sorted_tuples(capped.records, "question_id") == [(1,), (last_id,)]
        return metrics["jobs"]

    assert count_spark_jobs(10_000) <= count_spark_jobs(10) + 2


@pytest.fixture(scope="module")
def large_run(spark):
    """Return 200,000 questions and their call log. 10% of the first 60,000 questions fail, and 50% of the rest."""
    success_condition = "id div 2 % if(id < 120000, 10, 2) > 0"
    calls = spark.range(0, 400_000, numPartitions=20).selectExpr(
        "id AS call_id, id div 2 AS question_id, 'capped' AS preset, 0 AS level, 1L AS attempt".split(
            ", "
        )
        + [
            "if(id % 2 = 0, 'answer', 'feedback') AS stage",
            "now() AS called_at",
            "200 AS http_status",
        ]
        + [f"if({success_condition}, sha2(string(id), 512), ' ') AS text"]
    )
    return spark.range(200_000).selectExpr(
        "id AS question_id", "'q' AS question"
    ), stage(calls)


def test_small_cap_scans_only_required_range_of_call_log(spark, large_run, output):
    questions, calls = large_run
    with measured(spark) as metrics:
        successes = to_sorted_tuples(
            get_first_successes(
                stage(questions),
                CAPPED,
                Writer(PROMPTS, ReplayedModel(calls)),
                output,
                900,
            )
        )
    assert [row[0] for row in successes] == [n for n in range(1000) if n % 10]
    assert (
        metrics["rows"] < 2 * 200_000 + 100_000
        and metrics["shuffled_bytes"] < 1_000_000
    )


def test_large_target_is_distributed_across_tasks(
    spark, large_run, output, monkeypatch
):
    monkeypatch.setattr(quotas, "CANDIDATES_PER_RECORD", 1.1)
    (questions, calls), target = large_run, 100_000
    with measured(spark) as metrics:
        successes_df = stage(
            get_first_successes(
                questions, CAPPED, Writer(PROMPTS, ReplayedModel(calls)), output, target
            )
        )
    successful_ids = [(n,) for n in range(200_000) if n % (10 if n < 60_000 else 2)]
    assert to_sorted_tuples(successes_df, "question_id") == successful_ids[:target]
    assert 0 < metrics["largest_input"] < target * 256 / 4


def test_waves_match_reference_with_small_fetch_size(spark, made_up_dir, monkeypatch):
    monkeypatch.setattr(quotas, "TURNS_AT_ONCE", 3)
    assert_df_equal(
        QUERIES["capped_waves"](spark, made_up_dir),
        run_reference_query(made_up_dir, "capped_waves"),
    )


def test_fill_quota_resumes_from_last_persisted_round(spark, service, output):
    questions = bank(spark, "fine", "flaky")
    writer = Writer(PROMPTS, service.model())
    service.outage.write_text("7")
    with pytest.raises(Exception, match="the service is down"):
        fill_quota(questions, writer, output, quota=2)
    service.outage.write_text("1000")
    summary = fill_quota(questions, writer, output, quota=2).summary()
    assert to_sorted_tuples(summary) == [
        (1, 1, 2, 2, 0, [1, 2]),
        (2, 3, 4, 2, 0, [2, 4]),
    ]
    assert len(service.requests()) == len(set(service.requests())) == 10


def test_restart_keeps_complete_files_and_rewrites_truncated_file(
    spark, service, output
):
    questions = bank(spark, "a", "b", "blocked", "d")

    def run_export(**options) -> dict:
        datasets.resume_graded_export(
            questions, PROMPTS, service.model(), output, batch_size=3, **options
        )
        return {
            n: (path, path.stat().st_mtime_ns)
            for n, path in get_batch_files(f"{output}/records").items()
        }

    assert run_export(up_to_question=0) == {}
    initial_files = run_export(up_to_question=2)
    assert list(initial_files) == [1, 2]
    initial_files[2][0].write_bytes(initial_files[2][0].read_bytes()[:50])
    final_files = run_export()
    assert final_files[1] == initial_files[1]
    assert [
        (row["질문"], row["답변 수준"])
        for row in read_exported_records(f"{output}/records")
    ] == [(question, level) for question in "abd" for level in (1, 2, 3, 4)]
    assert run_export() == final_files
    assert len(service.requests()) == len(set(service.requests())) == 16 + 12
