"""End-to-end tests that each CLI command writes its expected output folders."""

from pathlib import Path

import pytest

from hireloom.cli import main
from hireloom.operators.generation import build_first_attempts, with_prompts
from hireloom.presets import ANSWER, CAPPED
from tests import made_up
from tests.stand_ins import PROMPTS, bank
from tests.support import (
    read_exported_records,
    list_part_files,
    to_sorted_tuples,
    write_table,
)


@pytest.mark.parametrize(
    "command, folders",
    {
        "query plan_target": ["plan_target"],
        "ingest": ["questions", "rejected"],
        "instruction --samples 2 --max-rounds 3": ["records", "rejected", "short"],
        "graded --levels 1 4 --target 5": ["records", "rejected"],
        "continue-graded --up-to-question 9999999999999": [
            "records",
            "rejected",
            "replies",
        ],
        "select --facet city 중구 성남시 --facet province 경기": ["links"],
        "directory": ["links"],
        "lists": ["lists"],
        "republish": ["records"],
        "crawl": ["company_pages.parquet", "profiles", "rejected"],
        "fetch": ["pages"],
        "recrawl --since 2025-01-31T00:00Z": ["company_pages.parquet", "profiles"],
        "banks --target 3": ["records", "rejected", "report"],
        "history": ["history"],
        "learn categories": ["predictions", "report"],
        "crawl-to-profiles": ["links", "profiles", "rejected"],
        "scan": ["inventory"],
        "chunks --layout": ["rejected", "table"],
        "merge banks": ["questions", "rejected", "uploads"],
        "merge directory": ["companies", "sightings"],
        "merge applicants": ["applicants", "rejected", "resumes"],
        "stream health": ["blocks", "checkpoint", "health"],
        "stream resumes": ["checkpoint", "rejected", "resumes"],
    }.items(),
)
def test_command_writes_expected_folders(spark, made_up_dir, output, command, folders):
    main([*command.split(), "--tables", made_up_dir, "--output", output])
    assert sorted(path.name for path in Path(output).iterdir()) == folders
    for name in set(folders) - {"checkpoint"}:
        assert any(
            Path(output, name).rglob("*batch_1.json" if name == "records" else "part-*")
        )


def test_builds_dataset_from_csv_question_bank(spark, tmp_path, output):
    base_call = dict(
        question_id=2,
        preset="capped",
        level=0,
        attempt=1,
        called_at=made_up.START_TIME,
        http_status=200,
    )
    calls = [
        dict(base_call, call_id=n, stage=stage, text=stage)
        for n, stage in enumerate(["answer", "feedback"])
    ]
    write_table(tmp_path / "model_calls.parquet", "model_calls", calls)
    write_table(
        tmp_path / "prompt_templates.parquet",
        "prompt_templates",
        made_up.prompt_templates(),
    )
    (tmp_path / "bank.csv").write_text("번호,문제\n1,첫째\n2,NA\n")
    main(
        [
            "capped",
            "--bank",
            str(tmp_path / "bank.csv"),
            "--tables",
            str(tmp_path),
            "--output",
            output,
        ]
    )
    assert read_exported_records(f"{output}/records") == [
        {"질문": "NA", "사용자 답변": "answer", "피드백": "feedback"}
    ]


def test_exports_profiles_from_csv_link_list(spark, made_up_dir, tmp_path, output):
    (tmp_path / "list.csv").write_text(
        f"\ufeff기업명,링크\n007,{made_up.SITE_URL}/corp/0\n없음,\n깨짐,{made_up.SITE_URL}/corp/0,x\n"
    )
    main(
        [
            "profiles",
            "--links",
            str(tmp_path / "list.csv"),
            "--tables",
            made_up_dir,
            "--output",
            output,
        ]
    )
    [part_file] = list_part_files(f"{output}/profiles")
    assert part_file.read_text().splitlines()[1].startswith("007,")
    rejected = to_sorted_tuples(
        spark.read.parquet(f"{output}/rejected"), "name", "reason"
    )
    assert rejected == [("깨짐", "more cells than the header"), ("없음", "no link")]


def test_processes_document_folder_with_plugins(spark, made_up_dir, tmp_path, output):
    (tmp_path / "cv.pdf").write_bytes(b"DOC:a project|b")
    common_args = [
        "--folder",
        str(tmp_path),
        "--decoder",
        "tests.stand_ins:split_on_bars",
        "--output",
        output,
    ]
    main(["chunks", "--max-chars", "5", *common_args])
    chunks = to_sorted_tuples(spark.read.parquet(f"{output}/table"), "page_no", "text")
    assert chunks == [(1, "a pro"), (1, "ject"), (2, "b")]
    main(
        [
            "resumes",
            "--model",
            "tests.stand_ins:load_counter",
            "--tables",
            made_up_dir,
            *common_args,
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/table"), "project_count", "career_months"
    ) == [(1, 0)]


def test_live_call_log_is_readable_by_other_commands(spark, tmp_path, output):
    requests_df = with_prompts(
        build_first_attempts(bank(spark, "a", "b"), CAPPED), PROMPTS, ANSWER
    )
    requests_df.write.parquet(str(tmp_path / "requests"))
    client_args = [
        "--client",
        "tests.stand_ins:connect_to_parrot",
        "--calls-per-minute",
        "600",
    ]
    main(["complete", str(tmp_path / "requests"), *client_args, "--output", output])
    main(["query", "generate_with_retry", "--tables", output, "--output", output])
    for folder in ("replies", "generate_with_retry"):
        assert to_sorted_tuples(
            spark.read.parquet(f"{output}/{folder}"), "text"
        ) == to_sorted_tuples(requests_df, "prompt")


def test_live_search_pages_are_readable_by_other_commands(spark, tmp_path, output):
    seed_urls_df = spark.createDataFrame(
        [(1, made_up.SITE_URL)], "search_id bigint, url string"
    )
    seed_urls_df.write.parquet(str(tmp_path / "starts"))
    fetcher_args = ["--fetcher", "tests.stand_ins:connect_to_one_page_site"]
    main(["search", str(tmp_path / "starts"), *fetcher_args, "--output", output])
    main(["directory", "--tables", output, "--output", output])
    [part_file] = list_part_files(f"{output}/links")
    assert part_file.read_text().splitlines()[1:] == [f"가,{made_up.SITE_URL}/corp/1"]
