"""Tests for live model calls: retries, rate limiting, call logging and response caching."""

import os
from collections import Counter
from pathlib import Path

import pytest

from hireloom.operators.generation import build_first_attempts, with_prompts
from hireloom.operators.hosted_model import HostedModel
from hireloom.operators.models import ReplayedModel, CachedModel
from hireloom.plans import call_audits
from hireloom.presets import ANSWER, CAPPED, GRADED, INSTRUCTION
from hireloom.sources.journal import open_journal
from tests.stand_ins import PROMPTS, FAKE_SECRET, bank
from tests.support import records, to_sorted_tuples


def requests(spark, *questions, preset=CAPPED):
    return with_prompts(
        build_first_attempts(bank(spark, *questions), preset), PROMPTS, ANSWER
    )


def test_failures_are_isolated_per_row_and_logged(spark, service, output):
    requests_df = requests(
        spark, "fine", "slow", "busy", "blocked", "refused", "broken"
    )
    replies_df = service.model(clients=3, log_folder=output).complete(requests_df)
    columns = ("question_id", "text", "status", "calls", "wait_s")
    expected = [
        (1, '"answer" 답 1', "ok", 1, 0),
        (2, '"answer" 답 1', "ok", 2, 2),
        (3, "", "rate_limited", 3, 14),
        (4, "", "empty", 1, 0),
        (5, "", "error", 1, 0),
        (6, "", "error", 1, 0),
    ]
    log_df = spark.read.parquet(output)
    assert (
        to_sorted_tuples(replies_df, *columns)
        == to_sorted_tuples(replies_df.orderBy("text"), *columns)
        == expected
    )
    assert (
        to_sorted_tuples(ReplayedModel(log_df).complete(requests_df), *columns)
        == expected
    )
    assert len(service.requests()) == log_df.count() == 9
    assert (
        sum(
            row["output_tokens"]
            for row in records(call_audits.summarize_daily_usage(log_df))
        )
        == 8
    )
    assert FAKE_SECRET not in str(records(log_df))


@pytest.mark.parametrize(
    "preset, waits", [(CAPPED, [2, 2, 4, 8, 2, 4]), (INSTRUCTION, [2, 4, 6, 8, 4, 6])]
)
def test_client_sleeps_before_each_call_and_backs_off(spark, service, preset, waits):
    service.model().complete(requests(spark, "busy", "busy", preset=preset))
    steps = [event.get("slept", "call") for event in service.journal.events()[1:]]
    assert steps == [step for wait in waits for step in (wait, "call")]


def test_generation_settings_are_passed_to_client(spark, service):
    service.model().complete(requests(spark, "fine", preset=GRADED.at_levels([3])))
    assert service.journal.events()[-1] == {
        "request_id": "1:graded:3:1:answer",
        "stage": "answer",
        "prompt": "{not a slot} level 3: fine",
        "temperature": 0.3,
        "max_tokens": 503,
        "safety_thresholds": dict.fromkeys(
            ["harassment", "hate", "sexual", "dangerous"], "medium"
        ),
    }


@pytest.mark.parametrize(
    "limit, clients, pause_s", [(15, 1, 4), (30, 1, 2), (59, 1, 2), (1000, 33, 2)]
)
def test_rate_limit_determines_client_count(service, limit, clients, pause_s):
    model = HostedModel.within_rate(service.connect, limit)
    assert (model.clients, model.pause_s) == (clients, pause_s)


def test_connections_do_not_exceed_client_limit(spark, service):
    service.model(clients=2).complete(requests(spark, *["fine"] * 30).repartition(7))
    assert len(service.journal.all("connected")) == 2


def test_cache_survives_crash_and_only_changed_prompts_are_resent(
    spark, service, output
):
    model = CachedModel(service.model(requests_per_client=4), output)
    service.outage.write_text("3")
    with pytest.raises(Exception, match="the service is down"):
        model.complete(requests(spark, *["fine"] * 12))
    assert 3 <= len(service.requests()) < 12

    service.outage.write_text("1000")
    assert (
        model.complete(requests(spark, *["fine"] * 12)).filter("status = 'ok'").count()
        == 12
    )
    assert len(service.requests()) == 12
    assert model.complete(requests(spark, "fine", "reworded")).count() == 2
    assert service.requests()[12:] == ["2:capped:0:1:answer"]


def test_killed_workers_and_runs_retry_only_in_flight_requests(spark, service, output):
    def call_with_crashes(request):
        response = service.call(request)
        if len(service.requests()) in (5, 11, 17):
            os._exit(1)
        return response

    hosted_model = HostedModel(
        lambda: call_with_crashes,
        sleep=service.journal.sleep,
        log_folder=f"{output}/log",
    )
    model = CachedModel(hosted_model, f"{output}/replies")
    requests_df = requests(spark, *["fine"] * 20)
    with pytest.raises(Exception, match="exited unexpectedly"):
        model.complete(requests_df)
    assert model.complete(requests_df).filter("status = 'ok'").count() == 20
    sent_ids = service.requests()
    assert Counter(sent_ids) - Counter(set(sent_ids)) == Counter(
        [sent_ids[4], sent_ids[10], sent_ids[16]]
    )
    assert (
        spark.read.parquet(f"{output}/log").count()
        == spark.read.parquet(f"{output}/replies").count()
        == 20
    )
    [interrupted_run_dir] = Path(output, "replies", "_journal").iterdir()
    assert len(list(interrupted_run_dir.glob("*/*"))) == 9


def test_journaled_failures_from_interrupted_run_are_retried(spark, service, output):
    requests_df = requests(spark, "fine", "refused")
    with pytest.raises(KeyboardInterrupt), open_journal(spark, output) as journal:
        service.model().with_journal(journal).complete(requests_df)
        raise KeyboardInterrupt
    with open_journal(spark, output) as journal:
        replies_df = (
            service.model(clients=2).with_journal(journal).complete(requests_df)
        )
    assert to_sorted_tuples(replies_df, "question_id", "status") == [
        (1, "ok"),
        (2, "error"),
    ]
    assert service.requests()[2:] == ["2:capped:0:1:answer"]
