"""Audits of the call log: cost, pacing, rate limits, safety blocks and reply lengths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    length,
    lit,
    min_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from hireloom.functions.dates import utc_day
from hireloom.functions.text import null_to_empty, sentence_count, strip
from hireloom.operators.call_log import (
    ATTEMPT_KEY,
    CALL_ORDER,
    HTTP_OK,
    REQUEST_KEY,
    get_attempt_outcomes,
    belongs_to_preset,
    call_status,
    deduplicate_calls,
    is_rate_limited,
    get_request_replies,
)
from hireloom.operators.ordered import OrderedGroups, max_before, lag, sum_before
from hireloom.presets import ANSWER, FEEDBACK, INSTRUCTION, PAUSE_S

# Harm ratings at or above the blocking threshold.
BLOCKED_RATINGS = ("medium", "high")

_MICROS_PER_SECOND = 1_000_000
_TEMPLATE_KEY = ["preset", "level", "stage"]


def audit_length_limits(calls: DataFrame, templates: DataFrame) -> DataFrame:
    """Count the replies that violate each template's character and sentence limits."""
    length_counts = (
        get_request_replies(calls)
        .filter(col("status") == "ok")
        .groupBy(
            *_TEMPLATE_KEY,
            length("text").alias("chars"),
            sentence_count("text").alias("sentences"),
        )
        .count()
    )
    limits = templates.filter(col("stage").isin(ANSWER, FEEDBACK))
    rules = {
        "replies": lit(True),
        "too_long": col("chars") > col("max_chars"),
        "too_few_sentences": col("sentences") < col("min_sentences"),
        "too_many_sentences": col("sentences") > col("max_sentences"),
    }
    count_exprs = (
        zeroifnull(F.sum(when(rule, col("count")))).alias(name)
        for name, rule in rules.items()
    )
    return (
        limits.join(length_counts, _TEMPLATE_KEY, "left")
        .groupBy("template_id", *_TEMPLATE_KEY)
        .agg(*count_exprs, F.max("chars").alias("longest"))
        .drop("template_id")
    )


def summarize_daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls, tokens and tokens wasted on failed attempts by UTC day, preset and stage."""
    rate_limited = is_rate_limited()
    flags = {
        "rate_limited": rate_limited,
        "errors": ~rate_limited & ~col("http_status").eqNullSafe(HTTP_OK),
        "truncated": col("finish_reason").eqNullSafe("max_tokens"),
    }
    token_columns = ["prompt_tokens", "output_tokens"]
    measures = [
        *(flag.cast("int").alias(name) for name, flag in flags.items()),
        *(zeroifnull(f"tokens.{name}").alias(name) for name in token_columns),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in (*flags, *token_columns)]
    # Pre-aggregate by request and day so that an attempt with many calls does not skew the join.
    request_usage = (
        deduplicate_calls(
            calls, *REQUEST_KEY, utc_day("called_at").alias("day"), *measures
        )
        .groupBy(*REQUEST_KEY, "day")
        .agg(count("*").alias("calls"), *sum_exprs)
    )
    wasted_tokens = when(col("succeeded"), 0).otherwise(
        col("prompt_tokens") + col("output_tokens")
    )
    return (
        request_usage.join(
            get_attempt_outcomes(calls).select(*ATTEMPT_KEY, "succeeded"), ATTEMPT_KEY
        )
        .groupBy("day", "preset", "stage")
        .agg(
            F.sum("calls").alias("calls"),
            *sum_exprs,
            F.sum(wasted_tokens).alias("wasted_tokens"),
        )
    )


def find_rate_limit_episodes(calls: DataFrame) -> DataFrame:
    """Find each client's episodes of consecutive rate-limited calls and their recovery times.

    An episode's calls and the call that ends it share the same running count of earlier calls that
    were not rate limited, so that count serves as the episode key.
    """
    rate_limited = col("limited")
    request_key = when(is_rate_limited(), struct(*REQUEST_KEY)).alias("request")
    client_calls = deduplicate_calls(
        calls, "client_id", "called_at", is_rate_limited().alias("limited"), request_key
    )
    client_calls = OrderedGroups(calls, ["client_id"], CALL_ORDER).annotate(
        client_calls, episode=sum_before(~rate_limited), after_limit=lag(rate_limited)
    )
    first_call = F.min(struct(*CALL_ORDER))
    recovered_at = F.max(when(~rate_limited, col("called_at")))
    recovery_micros = unix_micros(recovered_at) - unix_micros(first_call["called_at"])
    return (
        client_calls.filter(rate_limited | col("after_limit"))
        .groupBy("client_id", "episode")
        .agg(
            first_call["call_id"].alias("first_call_id"),
            first_call["called_at"].alias("started_at"),
            count_if(rate_limited).alias("calls"),
            count_distinct("request").alias("requests"),
            floor(recovery_micros / 1000).alias("recovery_ms"),
        )
        .drop("episode")
    )


def audit_pacing(calls: DataFrame, pause_s: float = PAUSE_S) -> DataFrame:
    """Report each client's calls made less than `pause_s` after the previous one, and its peak per minute.

    Each call emits a +1 event at its timestamp and a -1 event 60 seconds later. The peak is the
    maximum running total of these events, which needs only one sort regardless of call density.
    """
    time_micros = unix_micros("called_at")
    is_start = col("change") == 1
    events = (
        deduplicate_calls(
            calls, "client_id", "called_at", is_rate_limited().alias("limited")
        )
        .withColumn("change", explode(lit([1, -1])))
        .withColumn(
            "called_at",
            timestamp_micros(
                time_micros + when(is_start, 0).otherwise(60 * _MICROS_PER_SECOND)
            ),
        )
    )
    timeline = events.groupBy("client_id", "called_at").agg(
        F.sum("change").alias("change"),
        count_if(is_start).alias("calls"),
        count_if(is_start & col("limited")).alias("rate_limited"),
    )
    has_calls = col("calls") > 0
    timeline = OrderedGroups(calls, ["client_id"], ["called_at"]).annotate(
        timeline,
        open_calls=sum_before(col("change")),
        last_call=max_before(when(has_calls, time_micros)),
    )
    pause_elapsed = coalesce(
        time_micros - col("last_call") >= pause_s * _MICROS_PER_SECOND, lit(True)
    )
    return timeline.groupBy("client_id").agg(
        F.sum("calls").alias("calls"),
        F.sum("rate_limited").alias("rate_limited"),
        (F.sum("calls") - count_if(has_calls & pause_elapsed)).alias("early_calls"),
        F.max(col("open_calls") + col("change")).alias("peak_per_minute"),
    )


def count_safety_blocks(questions: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the calls rated at or above the blocking threshold by topic, stage and harm category."""
    severe_ratings = F.filter(
        "safety", lambda rating: rating["probability"].isin(*BLOCKED_RATINGS)
    )
    flagged_calls = deduplicate_calls(
        calls,
        "question_id",
        "stage",
        col("finish_reason").eqNullSafe("safety").alias("blocked"),
        explode(array_compact(severe_ratings["category"])).alias("category"),
    )
    counts_by_question = flagged_calls.groupBy("question_id", "stage", "category").agg(
        count("*").alias("calls"), count_if("blocked").alias("blocked")
    )
    return (
        counts_by_question.join(
            questions.select("question_id", "topic"), "question_id", "left"
        )
        .groupBy(null_to_empty("topic").alias("topic"), "stage", "category")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("blocked").alias("blocked"),
            count("*").alias("questions"),
        )
    )


def find_stuck_questions(
    calls: DataFrame, min_streak: int = INSTRUCTION.samples
) -> DataFrame:
    """Find questions with at least `min_streak` consecutive failed instruction attempts."""
    calls = calls.filter(belongs_to_preset(INSTRUCTION))
    succeeded = col("succeeded")
    attempts = OrderedGroups(calls, ["question_id"], ["attempt"]).annotate(
        get_attempt_outcomes(calls).select("question_id", "attempt", "succeeded"),
        streak=sum_before(succeeded),
    )
    streaks = attempts.groupBy("question_id", "streak").agg(
        count_if(~succeeded).alias("failed"),
        count_if(succeeded).alias("passed"),
        F.min("attempt").alias("start"),
    )
    question_stats = streaks.groupBy("question_id").agg(
        F.sum(col("failed") + col("passed")).alias("attempts"),
        F.sum("passed").alias("successes"),
        F.max("failed").alias("longest_streak"),
        min_by("start", struct(-col("failed"), "start")).alias("streak_start"),
    )
    call_counts = calls.groupBy("question_id").agg(
        count_distinct("call_id").alias("calls")
    )
    return (
        question_stats.filter(col("longest_streak") >= min_streak)
        .join(call_counts, "question_id")
        .select(
            "question_id",
            "attempts",
            "successes",
            "calls",
            "longest_streak",
            "streak_start",
        )
    )


def compute_reply_quantiles(calls: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate reply length and latency quantiles per template, with a rank error of `1 / accuracy`."""
    replies = deduplicate_calls(
        calls.filter(call_status() == "ok"),
        *_TEMPLATE_KEY,
        length(strip("text")).alias("chars"),
        col("latency_ms").alias("latency"),
    )
    percentiles_by_column = {"chars": (50, 90, 99), "latency": (50, 99)}
    quantile_exprs = []
    for name, percentiles in percentiles_by_column.items():
        quantiles = percentile_approx(
            name, [percentile / 100 for percentile in percentiles], accuracy
        )
        quantile_exprs += [
            quantiles[i].alias(f"{name}_p{percentile}")
            for i, percentile in enumerate(percentiles)
        ]
    return replies.groupBy(*_TEMPLATE_KEY).agg(
        count("*").alias("calls"), *quantile_exprs
    )
