"""Graded dataset generation for all question banks in one run, with a target and output folder per bank."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string, least, lit, regexp_extract

from hireloom.operators.generation import (
    Writer,
    blank_questions,
    build_first_attempts,
    filter_valid_questions,
)
from hireloom.operators.models import Model, with_reply_cache
from hireloom.operators.ordered import add_row_numbers
from hireloom.operators.skew import skew_join
from hireloom.presets import ANSWER, FEEDBACK, GRADED, Prompts
from hireloom.runtime import (
    observe_row_count,
    create_scratch_folder,
    stage,
    store,
    run_concurrently,
)
from hireloom.sources import filesystem, json_arrays

FILE_PREFIX = "feedback_data_"

_CANDIDATE_ORDER = ["question_id", "level"]


def export_banks(
    questions: DataFrame,
    prompts: Prompts,
    answer_model: Model,
    feedback_model: Model,
    output: str,
    target: int | None = None,
) -> DataFrame:
    """Export each bank's graded records to `records`, as `bank_id=<id>/feedback_data_batch_<n>.json`.

    The default target is four records per question. A lower `target` stops each bank's requests and
    export at that many records. Blank questions are written to `rejected`. Returns each bank's
    `target`, `records` and `shortfall`, which are also written to `report`.
    """
    prompts, models = prompts.of_preset(GRADED), (answer_model, feedback_model)
    answer_writer, feedback_writer = (
        Writer(prompts, with_reply_cache(model, f"{output}/replies"))
        for model in models
    )

    def generate_records(attempts: DataFrame) -> DataFrame:
        return feedback_writer.ask(answer_writer.ask(attempts, ANSWER), FEEDBACK)

    candidates = build_first_attempts(
        filter_valid_questions(questions, "bank_id"), GRADED
    )
    has_live_model = any(model.recorded is None for model in models)
    records = (
        _run_bank_waves(candidates, generate_records, target)
        if has_live_model and target is not None
        else generate_records(candidates)
    )
    records = add_row_numbers(
        records, _CANDIDATE_ORDER, "record_no", within=["bank_id"]
    )
    if target is not None:
        records = records.filter(col("record_no") <= target)
    numbered_records = json_arrays.with_batch_no(records, GRADED.records_per_file)
    batches = json_arrays.render_batches(
        numbered_records, GRADED.export_keys, GRADED.indent, "bank_id"
    )
    prefix = format_string(f"bank_id=%d/{FILE_PREFIX}", "bank_id")
    report, *_ = run_concurrently(
        questions.sparkSession,
        lambda: store(
            _build_report(questions, candidates, records, target), f"{output}/report"
        ),
        lambda: json_arrays.write_batches(batches, f"{output}/records", prefix),
        lambda: store(blank_questions(questions), f"{output}/rejected"),
    )
    return report


def read_bank_exports(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written by `export_banks`, with their `bank_id`, `file_name` and `position`."""
    column_types = dict.fromkeys(GRADED.export_keys, "string") | {"level": "int"}
    records = json_arrays.read_batches(
        spark, f"{output}/records", GRADED.export_keys, column_types
    )
    bank_id, file_name = (
        regexp_extract("file", "bank_id=([^/]+)/(.+)", group) for group in (1, 2)
    )
    return records.select(
        bank_id.cast("bigint").alias("bank_id"),
        file_name.alias("file_name"),
        "position",
        *column_types,
    )


def _run_bank_waves(
    candidates: DataFrame,
    generate_records: Callable[[DataFrame], DataFrame],
    target: int,
) -> DataFrame:
    """Generate records in waves, each taking a bank's next candidates up to its remaining shortfall."""
    spark = candidates.sparkSession
    columns = candidates.columns
    candidates = stage(
        add_row_numbers(candidates, _CANDIDATE_ORDER, "turn", within=["bank_id"])
    )
    pending_banks = candidates.groupBy("bank_id").agg(count("*").alias("turns"))
    pending_banks = stage(
        pending_banks.withColumns({"tried": lit(0), "missing": lit(target)})
    )
    scratch_folder = create_scratch_folder(spark, "waves")
    while True:
        wave = skew_join(candidates, pending_banks, ["bank_id"], ["turn"]).filter(
            "turn BETWEEN tried + 1 AND tried + missing"
        )
        wave_records = stage(generate_records(wave.select(*columns)))
        wave_records.write.mode("append").parquet(scratch_folder)
        pending_banks = pending_banks.join(
            wave_records.groupBy("bank_id").count(), "bank_id", "left"
        ).selectExpr(
            "bank_id",
            "turns",
            "tried + missing AS tried",
            "missing - zeroifnull(count) AS missing",
        )
        pending_banks, get_pending_count = observe_row_count(
            pending_banks.filter("missing > 0 AND tried < turns")
        )
        pending_banks = stage(pending_banks)
        if not get_pending_count():
            return spark.read.schema(wave_records.schema).parquet(
                filesystem.literal(scratch_folder)
            )


def _build_report(
    questions: DataFrame, candidates: DataFrame, records: DataFrame, target: int | None
) -> DataFrame:
    report = questions.select("bank_id").distinct()
    for name, df in ("target", candidates), ("records", records):
        counts = df.groupBy("bank_id").agg(least(count("*"), lit(target)).alias(name))
        report = report.join(counts, "bank_id", "left").fillna(0, name)
    return report.withColumn("shortfall", col("target") - col("records"))
