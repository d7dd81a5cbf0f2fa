"""Streaming generation jobs: graded records from incoming questions, and incremental views of the call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, shiftright, when, window

from hireloom.operators.call_log import ATTEMPT_KEY, get_attempt_outcomes, call_status
from hireloom.operators.generation import (
    Writer,
    blank_questions,
    build_first_attempts,
    filter_valid_questions,
)
from hireloom.operators.models import Model, with_reply_cache
from hireloom.presets import GRADED, Prompts
from hireloom.runtime import run_concurrently
from hireloom.sources.keyed_table import DerivedTable, KeyedTable
from hireloom.streaming.runner import StreamJob, start

HEALTH_WINDOW = "5 minutes"

_ATTEMPT_KEY_SCHEMA = "question_id bigint, preset string, level int, attempt bigint"
# Maps each counter column of the health table to the call status it counts.
_HEALTH_COLUMN_STATUSES = {
    "ok": "ok",
    "empty": "empty",
    "rate_limited": "rate_limited",
    "errors": "error",
}


def start_graded_records_stream(
    questions: DataFrame,
    prompts: Prompts,
    model: Model,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Generate graded records for a stream of questions, upserting them after each micro-batch."""
    spark = questions.sparkSession
    writer = Writer(
        prompts.of_preset(GRADED), with_reply_cache(model, f"{output}/replies")
    ).prepared_for("question_id")
    schema = (
        "question_id bigint, level int, question string, answer string, feedback string"
    )
    records_table = KeyedTable(
        spark, f"{output}/records", schema, ["question_id", "level"]
    )
    rejected_table = KeyedTable(
        spark,
        f"{output}/rejected",
        "question_id bigint, question string, reason string",
        ["question_id"],
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        attempts_df = build_first_attempts(filter_valid_questions(batch_df), GRADED)
        in_id_range = col("question_id").between(
            *batch_df.agg(F.min("question_id"), F.max("question_id")).first()
        )
        run_concurrently(
            spark,
            lambda: records_table.upsert(writer.run(attempts_df, in_id_range)),
            lambda: rejected_table.upsert(blank_questions(batch_df)),
        )

    stream_df = questions.select("question_id", "question")
    return StreamJob(
        start(stream_df, upsert_batch, output, every), records_table, rejected_table
    )


def start_record_pairs_stream(
    calls: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Incrementally maintain the answer and feedback of each successful attempt in the call log.

    A late-arriving call can change an attempt's outcome, so a pair may be updated or deleted.
    """
    spark = calls.sparkSession
    call_schema = f"call_id bigint, {_ATTEMPT_KEY_SCHEMA}, stage string, called_at timestamp, http_status int, text string"
    pair_schema = (
        f"{_ATTEMPT_KEY_SCHEMA}, answer string, feedback string, completed_at timestamp"
    )
    pairs_table = DerivedTable(
        facts=KeyedTable(spark, f"{output}/calls", call_schema, ["call_id"]),
        result=KeyedTable(spark, f"{output}/pairs", pair_schema, ATTEMPT_KEY),
        scope=ATTEMPT_KEY,
        derive=lambda calls_df: get_attempt_outcomes(calls_df).filter("succeeded"),
        shrinks=True,
    )
    stream_df = calls.select(*pairs_table.facts.columns)
    return StreamJob(
        start(stream_df, lambda df: pairs_table.merge(df.distinct()), output, every),
        pairs_table,
    )


def start_call_health_stream(
    calls: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain call counts by status for each preset and five-minute window.

    The state stores each call as one bit in a bitmap covering 64 consecutive ids. Setting a bit is
    idempotent, so duplicates are collapsed before the shuffle and add no state.
    """
    spark = calls.sparkSession
    key_columns = ["window_start", "preset"]
    key_schema = "window_start timestamp, preset string"
    counter_schema = ", ".join(f"{name} bigint" for name in _HEALTH_COLUMN_STATUSES)
    health_table = DerivedTable(
        facts=KeyedTable(
            spark,
            f"{output}/blocks",
            f"{key_schema}, block bigint, {counter_schema}",
            [*key_columns, "block"],
        ),
        result=KeyedTable(
            spark,
            f"{output}/health",
            f"{key_schema}, calls bigint, {counter_schema}",
            key_columns,
        ),
        scope=key_columns,
        derive=lambda df: df.groupBy(*key_columns).agg(
            F.sum(sum(map(col, _HEALTH_COLUMN_STATUSES))).alias("calls"),
            *(F.sum(name).alias(name) for name in _HEALTH_COLUMN_STATUSES),
        ),
    )
    bit_mask = expr("shiftleft(1L, int(call_id & 63))")
    count_exprs = (
        bit_count(bit_or(when(col("status") == status, bit_mask).otherwise(0))).alias(
            name
        )
        for name, status in _HEALTH_COLUMN_STATUSES.items()
    )
    block_counts_df = (
        calls.withColumn("status", call_status())
        .groupBy(
            window("called_at", HEALTH_WINDOW),
            "preset",
            shiftright("call_id", 6).alias("block"),
        )
        .agg(*count_exprs)
        .withColumn("window_start", col("window.start"))
    )
    return StreamJob(
        start(block_counts_df, health_table.merge, output, every), health_table
    )
