"""What a log of model calls says about each request and each attempt.

A request is repeated only after a rate limit and gets at most three calls. So its earliest call
that was not rate-limited decides it, unless three rate limits came first. An attempt is an answer
request and a feedback request, and succeeds if both are decided with a text.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from hireloom.functions.text import has_text, strip
from hireloom.operators.ranking import top_n_per_group
from hireloom.presets import (
    ANSWER,
    EXPONENTIAL_BACKOFF_S,
    FEEDBACK,
    MAX_CALLS,
    PRESETS,
    Preset,
)

SLOT_KEY = ["question_id", "preset", "level"]
ATTEMPT_KEY = [*SLOT_KEY, "attempt"]
REQUEST_KEY = [*ATTEMPT_KEY, "stage"]
CALL_ORDER = ["called_at", "call_id"]

HTTP_OK, HTTP_RATE_LIMIT = 200, 429


def is_rate_limited() -> Column:
    """Whether a call was turned away for the rate limit; never null."""
    return col("http_status").eqNullSafe(HTTP_RATE_LIMIT)


def call_status() -> Column:
    """How a call ended: `ok`, `empty` (a blank or blocked reply), `rate_limited` or `error`."""
    return (
        when(
            col("http_status") == HTTP_OK,
            when(has_text("text"), "ok").otherwise("empty"),
        )
        .when(is_rate_limited(), "rate_limited")
        .otherwise("error")
    )


def belongs_to_preset(preset: Preset, reruns: bool = False) -> Column:
    """Whether a row is part of a run of `preset`.

    A preset that wants one sample makes one attempt; its higher attempts are `reruns`.
    """
    own = (col("preset") == preset.name) & col("level").isin(*preset.levels)
    return own if reruns or preset.samples > 1 else own & (col("attempt") == 1)


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """`call_id` and `columns` of each call once, however often it was delivered."""
    return calls.select("call_id", *columns).distinct()


def get_request_replies(calls: DataFrame) -> DataFrame:
    """One row per logged request: its stripped `text`, `status`, `calls` made and `wait_s`."""
    verdict = _RequestAggregates("true")
    return (
        _prepare_calls_for_aggregation(calls)
        .groupBy(*REQUEST_KEY)
        .agg(
            verdict.text().alias("text"),
            expr(verdict.status).alias("status"),
            expr(f"{verdict.limits} + int({verdict.decided})").alias("calls"),
            _cumulative_backoff()[expr(verdict.limits)].alias("wait_s"),
        )
    )


def get_attempt_outcomes(calls: DataFrame) -> DataFrame:
    """One row per logged attempt: both replies and statuses, `succeeded` and `completed_at`."""
    answer, feedback = (
        _RequestAggregates(f"stage = '{stage}'") for stage in (ANSWER, FEEDBACK)
    )
    return (
        _prepare_calls_for_aggregation(calls)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            answer.text().alias("answer"),
            feedback.text().alias("feedback"),
            expr(answer.status).alias("answer_status"),
            expr(feedback.status).alias("feedback_status"),
            expr(f"greatest({answer.decided_at}, {feedback.decided_at})").alias(
                "completed_at"
            ),
        )
        .withColumn(
            "succeeded", expr("answer_status = 'ok' AND feedback_status = 'ok'")
        )
    )


def get_successful_attempts(calls: DataFrame) -> DataFrame:
    """The key, `answer` and `feedback` of each logged attempt that succeeds."""
    return (
        get_attempt_outcomes(calls)
        .filter("succeeded")
        .select(*ATTEMPT_KEY, "answer", "feedback")
    )


def _prepare_calls_for_aggregation(calls: DataFrame) -> DataFrame:
    """The calls in a form that aggregates in bounded space.

    Rate limits are few and carry no text, so they alone are made distinct and get a `limit_no`
    from 1 to 3. The other calls get 0: only their minimum matters, which copies cannot change.
    """
    call = struct(*CALL_ORDER).alias("call")
    limits = calls.filter(is_rate_limited()).select(*REQUEST_KEY, call).distinct()
    others = calls.filter(~is_rate_limited()).select(
        *REQUEST_KEY,
        call,
        lit(0).alias("limit_no"),
        call_status().alias("ending"),
        "text",
    )
    first_limits = top_n_per_group(limits, REQUEST_KEY, ["call"], MAX_CALLS, "limit_no")
    return others.unionByName(first_limits, allowMissingColumns=True)


class _RequestAggregates:
    """SQL aggregates over the evidence rows that meet `condition`, which make up one request.

    They are plain minima, so they combine before the shuffle, and unused ones are pruned.
    """

    def __init__(self, condition: str):
        ending, *limits = (
            f"if({condition} AND limit_no = {number}, call, NULL)"
            for number in range(MAX_CALLS + 1)
        )
        # 1 for each rate limit that came before the call that ended the request, if any did.
        met = [
            f"int(coalesce(min({limit}) < min({ending}), min({limit}) IS NOT NULL))"
            for limit in limits
        ]
        self.limits = f"({' + '.join(met)})"
        self.decided = f"(min({ending}) IS NOT NULL AND {met[-1]} = 0)"
        self.decided_at = f"if({self.decided}, min({ending}).called_at, NULL)"
        self.status = (
            f"CASE WHEN {self.decided} THEN min_by(ending, {ending}) "
            f"WHEN bool_or({condition}) THEN 'rate_limited' ELSE 'missing' END"
        )
        self._text = f"if({self.status} = 'ok', min_by(text, {ending}), '')"

    def text(self) -> Column:
        """The stripped reply; empty unless the request was decided with one."""
        return strip(expr(self._text))


def _cumulative_backoff() -> Column:
    """For a row's preset, the seconds waited in all after 0, 1, 2 and 3 rate limits."""
    waits = lit([0, *accumulate(EXPONENTIAL_BACKOFF_S)])
    for name, preset in PRESETS.items():
        if preset.backoff_s != EXPONENTIAL_BACKOFF_S:
            own = lit([0, *accumulate(preset.backoff_s)])
            waits = when(col("preset") == name, own).otherwise(waits)
    return waits
