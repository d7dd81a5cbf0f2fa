"""Queries for question banks, the datasets generated from them and generation run reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, percentile_approx

from hireloom.operators import quotas
from hireloom.operators.generation import Writer, filter_valid_questions
from hireloom.operators.ordered import split_into_ranges
from hireloom.plans import bank_runs, banks, datasets, run_reports
from hireloom.presets import CAPPED, GRADED, GRADED_TARGET, INSTRUCTION
from hireloom.queries import NUM_LOADS
from hireloom.queries.inputs import load_prompts, load_generation_inputs
from hireloom.runtime import create_scratch_folder
from hireloom.sources.tables import read_table, read_tables, stream_table
from hireloom.streaming.generation import start_graded_records_stream


def question_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and question count of each uploaded bank."""
    return banks.validate_uploads(read_table(spark, data_dir, "question_files"))


def question_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid uploads and return their questions as strings with row numbers."""
    files_df = read_table(spark, data_dir, "question_files")
    return banks.ingest_uploads(files_df, create_scratch_folder(spark, "questions"))


def question_bank_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads, oldest first, and return the resulting question banks."""
    bank_table = banks.QuestionBanks(spark, create_scratch_folder(spark, "banks"))
    files_df = read_table(spark, data_dir, "question_files")
    for batch_df in split_into_ranges(files_df, "uploaded_at", NUM_LOADS):
        bank_table.merge(batch_df)
    return bank_table.read()


def plan_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target run size for each bank and preset."""
    return run_reports.plan_targets(read_table(spark, data_dir, "questions"))


def answer_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an answer request for each question, level and sample slot."""
    questions_df = read_table(spark, data_dir, "questions")
    return run_reports.build_answer_requests(
        questions_df, load_prompts(spark, data_dir)
    )


def feedback_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feedback request for each successful answer in the call log."""
    questions_df, calls_df = read_tables(spark, data_dir, "questions", "model_calls")
    return run_reports.build_feedback_requests(
        questions_df, calls_df, load_prompts(spark, data_dir)
    )


def instruction_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five instruction-tuning records per question."""
    output_dir = create_scratch_folder(spark, "instruction")
    dataset = datasets.instruction_dataset(
        *load_generation_inputs(spark, data_dir, INSTRUCTION), output_dir
    )
    return dataset.records.select(
        "question_id", "sample_no", "attempt", *INSTRUCTION.export_keys
    )


def capped_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 questions whose single attempt succeeds, with answer and feedback."""
    dataset = datasets.export_capped_dataset(
        *load_generation_inputs(spark, data_dir, CAPPED),
        create_scratch_folder(spark, "capped"),
    )
    return dataset.records.select("question_id", "record_no", *CAPPED.export_keys)


def graded_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an answer and feedback for each question at four quality levels, in batches of 200."""
    dataset = datasets.graded_dataset(
        *load_generation_inputs(spark, data_dir, GRADED),
        create_scratch_folder(spark, "graded"),
    )
    return dataset.records.select(
        "question_id",
        "level",
        "record_no",
        "batch_no",
        "question",
        "answer",
        "feedback",
    )


def graded_dataset_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a graded export at the median question ID, resume it and summarize its batch files."""
    output_dir = create_scratch_folder(spark, "graded")
    questions_df, prompts, model = load_generation_inputs(
        spark, data_dir, GRADED, reuse=True
    )
    median_id = questions_df.agg(percentile_approx("question_id", 0.5)).first()[0]
    datasets.resume_graded_export(
        questions_df, prompts, model, output_dir, up_to_question=median_id
    )
    datasets.resume_graded_export(questions_df, prompts, model, output_dir)
    return datasets.summarize_batches(
        datasets.read_export(spark, GRADED, f"{output_dir}/records")
    )


def bank_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each bank's graded records to its own numbered batch files and read them back."""
    (questions_df, prompts, model), output_dir = load_generation_inputs(
        spark, data_dir, GRADED
    ), create_scratch_folder(spark, "banks")
    bank_runs.export_banks(
        questions_df,
        prompts,
        answer_model=model,
        feedback_model=model,
        output=output_dir,
    )
    return bank_runs.read_bank_exports(spark, output_dir)


def incremental_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate graded records from a stream of questions and return the saved output."""
    _, prompts, model = load_generation_inputs(spark, data_dir, GRADED)
    questions_stream = stream_table(spark, data_dir, "questions")
    return start_graded_records_stream(
        questions_stream, prompts, model, create_scratch_folder(spark, "graded")
    ).finish()


def graded_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graded table after backfilling its missing records from reruns."""
    questions_df, calls_df = read_tables(spark, data_dir, "questions", "model_calls")
    graded_table = datasets.open_graded_table(
        spark, create_scratch_folder(spark, "graded")
    )
    datasets.backfill(graded_table, questions_df, calls_df.filter(col("attempt") <= 1))
    datasets.backfill(graded_table, questions_df, calls_df.filter(col("attempt") > 1))
    return graded_table.read()


def combined_instruction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the exports of all three presets into one instruction-tuning dataset."""
    output_dir = create_scratch_folder(spark, "combined")
    exports = datasets.export_logged_runs(
        *read_tables(spark, data_dir, "questions", "model_calls"), output_dir
    )
    combined_df = datasets.combine_exports(spark, exports, output_dir)
    return combined_df.select(
        "preset", "question_id", "level", "attempt", *INSTRUCTION.export_keys
    )


def first_n_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's first graded records, up to the target of 1,096."""
    records_df = datasets.get_first_records_per_bank(
        *read_tables(spark, data_dir, "questions", "model_calls")
    )
    return records_df.select(
        "bank_id", "record_no", "question_id", "level", "answer", "feedback"
    )


def fill_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run that fills a quota of five records per question, requesting only missing ones."""
    questions_df, prompts, model = load_generation_inputs(spark, data_dir, INSTRUCTION)
    scratch_dir = create_scratch_folder(spark, "quota")
    return quotas.fill_quota(
        filter_valid_questions(questions_df), Writer(prompts, model), scratch_dir
    ).summary()


def capped_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates attempted in each wave to reach 1,096 graded records."""
    questions_df, prompts, model = load_generation_inputs(spark, data_dir, GRADED)
    writer = Writer(prompts, model)
    scratch_dir = create_scratch_folder(spark, "waves")
    attempts_df = quotas.run_waves(
        filter_valid_questions(questions_df), GRADED, writer, scratch_dir, GRADED_TARGET
    )
    return attempts_df.select(
        "question_id", "level", "wave", isnotnull("feedback").alias("succeeded")
    )


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt that produced no record, with the failure reason."""
    return run_reports.failures(
        *read_tables(spark, data_dir, "questions", "model_calls")
    )


def yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the record count with the target for each bank and preset."""
    return run_reports.compute_run_yields(
        *read_tables(spark, data_dir, "questions", "model_calls")
    )


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that are still pending when a run restarts."""
    return run_reports.find_pending_slots(
        *read_tables(spark, data_dir, "questions", "model_calls")
    )
