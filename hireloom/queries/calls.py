"""Queries over the hosted model's call log."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.call_log import get_request_replies
from hireloom.plans import call_audits, estimators
from hireloom.runtime import create_scratch_folder, store
from hireloom.sources.tables import read_table, read_tables, stream_table
from hireloom.streaming.generation import (
    start_call_health_stream,
    start_record_pairs_stream,
)


def generate_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reply to each logged request, with its status, call count and backoff.

    For new requests, `HostedModel` makes the calls and reads its own log in the same way.
    """
    calls = read_table(spark, data_dir, "model_calls")
    return store(get_request_replies(calls), create_scratch_folder(spark, "replies"))


def length_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often replies violate their template's length limits."""
    return call_audits.audit_length_limits(
        *read_tables(spark, data_dir, "model_calls", "prompt_templates")
    )


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, tokens and wasted tokens per day."""
    return call_audits.summarize_daily_usage(read_table(spark, data_dir, "model_calls"))


def rate_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a client was rate-limited."""
    return call_audits.find_rate_limit_episodes(
        read_table(spark, data_dir, "model_calls")
    )


def pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's pacing violations and peak call rate."""
    return call_audits.audit_pacing(read_table(spark, data_dir, "model_calls"))


def safety_block_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topics and harm categories that reach the safety threshold."""
    return call_audits.count_safety_blocks(
        *read_tables(spark, data_dir, "questions", "model_calls")
    )


def stuck_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions with five or more consecutive failed attempts."""
    return call_audits.find_stuck_questions(read_table(spark, data_dir, "model_calls"))


def approx_reply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of reply length and latency."""
    return call_audits.compute_reply_quantiles(
        read_table(spark, data_dir, "model_calls")
    )


def answer_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the level of each graded answer from its text."""
    calls = read_table(spark, data_dir, "model_calls")
    return estimators.predict_answer_levels(
        calls, create_scratch_folder(spark, "levels")
    ).predictions


def stream_record_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call log and return the resulting answer and feedback pairs."""
    calls = stream_table(spark, data_dir, "model_calls")
    return start_record_pairs_stream(
        calls, create_scratch_folder(spark, "pairs")
    ).finish()


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call log and count call outcomes per five-minute window."""
    calls = stream_table(spark, data_dir, "model_calls")
    return start_call_health_stream(
        calls, create_scratch_folder(spark, "health")
    ).finish()
