"""Reports on a generation run: targets, planned requests, failures, yields and pending work."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from hireloom.functions.text import has_text, preview
from hireloom.operators.call_log import (
    ATTEMPT_KEY,
    SLOT_KEY,
    get_attempt_outcomes,
    belongs_to_preset,
    get_request_replies,
)
from hireloom.operators.generation import (
    filter_successful_replies,
    replicate,
    filter_valid_questions,
    with_prompts,
    with_slots,
)
from hireloom.operators.skew import skew_join
from hireloom.presets import (
    ANSWER,
    EXPECTED_QUESTIONS,
    FEEDBACK,
    GRADED,
    PAUSE_S,
    PRESETS,
    Preset,
    Prompts,
)

CALLS_PER_RECORD = 2
# Length of the question preview in a failure report, in code points.
GRADED_PREVIEW, OTHER_PREVIEW = 30, 50

_REQUEST_COLUMNS = ["prompt", "temperature", "max_tokens"]


def plan_targets(
    questions: DataFrame, expected_count: int = EXPECTED_QUESTIONS
) -> DataFrame:
    """Compute the record target per bank and preset, and the minimum calls and pause time to reach it."""
    banks = questions.groupBy("bank_id").agg(
        count_if(has_text("question")).alias("questions"), count("*").alias("rows")
    )
    min_calls = col("target") * CALLS_PER_RECORD
    return banks.select(
        "*", _explode_presets(target=lambda p: p.target(col("questions")))
    ).select(
        "bank_id",
        "preset",
        "questions",
        (col("rows") - col("questions")).alias("rejected"),
        (col("rows") == expected_count).alias("as_expected"),
        "target",
        min_calls.alias("min_calls"),
        (min_calls * PAUSE_S).alias("min_pause_s"),
    )


def _explode_presets(**column_fns: Callable[[Preset], Column]) -> Column:
    """Return a generator column that emits one row per preset, applying each of `column_fns` to it."""
    preset_structs = (
        struct(
            lit(name).alias("preset"),
            *(fn(preset).alias(c) for c, fn in column_fns.items()),
        )
        for name, preset in PRESETS.items()
    )
    return inline(array(*preset_structs))


def build_answer_requests(questions: DataFrame, prompts: Prompts) -> DataFrame:
    """Build the answer prompt and settings for each question, answer template and sample slot."""
    prompts.check_levels()
    slots = with_slots(
        filter_valid_questions(questions), list(prompts.of_stage(ANSWER))
    )
    requests = replicate(
        with_prompts(slots, prompts, ANSWER), col("samples"), "sample_no"
    )
    return requests.select(*SLOT_KEY, "sample_no", *_REQUEST_COLUMNS)


def build_feedback_requests(
    questions: DataFrame, calls: DataFrame, prompts: Prompts
) -> DataFrame:
    """Build the feedback prompt and settings for each successful answer in the call log."""
    calls = calls.filter(col("stage") == ANSWER)
    replies = get_request_replies(calls).select(
        *ATTEMPT_KEY, col("text").alias("answer")
    )
    answers = filter_successful_replies(replies, "answer")
    qa_pairs = skew_join(
        answers,
        filter_valid_questions(questions),
        ["question_id"],
        ["attempt"],
        guide=calls,
    )
    return with_prompts(qa_pairs, prompts, FEEDBACK).select(
        *ATTEMPT_KEY, *_REQUEST_COLUMNS
    )


def failures(questions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each failed attempt in the call log with its stage, reason and question preview."""
    failed = get_attempt_outcomes(calls).filter(~col("succeeded"))
    texts = questions.select("question_id", "question")
    answer_ok = col("answer_status") == "ok"
    preview_length = when(col("preset") == GRADED.name, GRADED_PREVIEW).otherwise(
        OTHER_PREVIEW
    )
    return skew_join(
        failed, texts, ["question_id"], ["attempt"], "left", guide=calls
    ).select(
        *ATTEMPT_KEY,
        when(answer_ok, FEEDBACK).otherwise(ANSWER).alias("stage"),
        when(answer_ok, col("feedback_status"))
        .otherwise(col("answer_status"))
        .alias("reason"),
        preview("question", preview_length).alias("preview"),
    )


def compute_run_yields(questions: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare the number of records the logged run produced with its target, per bank and preset."""
    record_counts = (
        least(count_if(belongs_to_preset(preset)), preset.target(lit(1))).alias(name)
        for name, preset in PRESETS.items()
    )
    per_question = (
        get_attempt_outcomes(calls)
        .filter("succeeded")
        .groupBy("question_id")
        .agg(*record_counts)
    )
    usable = col("usable")
    banks = (
        questions.select("question_id", "bank_id", has_text("question").alias("usable"))
        .join(per_question, "question_id", "left")
        .groupBy("bank_id")
        .agg(
            count_if(usable).alias("questions"),
            *(
                zeroifnull(F.sum(when(usable, col(name)))).alias(name)
                for name in PRESETS
            ),
        )
    )
    preset_yields = _explode_presets(
        target=lambda preset: preset.target(col("questions")),
        records=lambda preset: least(preset.name, lit(preset.cap)),
    )
    shortfall = col("target") - col("records")
    return banks.select("bank_id", preset_yields).withColumns(
        {"shortfall": shortfall, "is_short": shortfall > 0}
    )


def find_pending_slots(questions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each (question, preset, level) slot that is missing records, with its next attempt number."""
    preset_levels = [
        (name, level) for name, preset in PRESETS.items() for level in preset.levels
    ]
    success_counts = (
        get_attempt_outcomes(calls).filter("succeeded").groupBy(*SLOT_KEY).count()
    )
    last_activity = calls.groupBy(*SLOT_KEY).agg(
        F.max("attempt").alias("attempt"), F.max("called_at").alias("last_called_at")
    )
    return (
        with_slots(filter_valid_questions(questions), preset_levels)
        .join(success_counts, SLOT_KEY, "left")
        .join(last_activity, SLOT_KEY, "left")
        .select(
            *SLOT_KEY,
            (col("samples") - zeroifnull("count")).cast("int").alias("missing"),
            (zeroifnull("attempt") + 1).alias("next_attempt"),
            "last_called_at",
        )
        .filter(col("missing") > 0)
    )
