"""Jobs that generate training data from a question bank and export it as JSON.

Each job writes under its `output` folder: JSON arrays to `records`, blank questions to
`rejected` and, for a paid model, every reply to `replies`. Rerunning a job in the same folder
reuses those cached replies.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, max_by, min_by

from hireloom.operators.call_log import (
    ATTEMPT_KEY,
    belongs_to_preset,
    get_successful_attempts,
)
from hireloom.operators.generation import (
    Writer,
    to_instruction_format,
    blank_questions,
    build_first_attempts,
    filter_valid_questions,
    with_levels,
)
from hireloom.operators.models import Model, CachedModel, with_reply_cache
from hireloom.operators.ordered import OrderedGroups, add_row_numbers, row_number
from hireloom.operators.quotas import MAX_ROUNDS, fill_quota, get_first_successes
from hireloom.operators.ranking import earliest_per_group, top_n_per_group
from hireloom.operators.skew import skew_join
from hireloom.presets import (
    CAPPED,
    GRADED,
    GRADED_TARGET,
    INSTRUCTION,
    PRESETS,
    Preset,
    Prompts,
)
from hireloom.runtime import (
    checkpoint,
    observe_row_count,
    create_scratch_folder,
    stage,
    store,
    run_concurrently,
)
from hireloom.sources import filesystem, json_arrays
from hireloom.sources.exports import prepare_exports
from hireloom.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_RECORD_ORDER = ["question_id", "level", "attempt"]
_NUMBER_TYPES = {"question_id": "bigint", "level": "int", "attempt": "bigint"}


@dataclass(frozen=True)
class Dataset:
    """Exported `records`, numbered by `record_no` and `batch_no`, with the produced and target counts."""

    records: DataFrame
    produced: int
    target: int

    @property
    def shortfall(self) -> int:
        """The number of records still needed to reach the target."""
        return self.target - self.produced


def instruction_dataset(
    questions: DataFrame,
    prompts: Prompts,
    model: Model,
    output: str,
    samples: int = INSTRUCTION.samples,
    max_rounds: int = MAX_ROUNDS,
) -> Dataset:
    """Export each question's first `samples` successful attempts as instruction records.

    With a live model, missing samples are retried for at most `max_rounds` rounds, so a question
    that always fails cannot keep the job running forever. A recorded run makes no new attempts, and
    all of its recorded attempts are eligible. Questions below quota are written to `short`; rerunning
    with more rounds retries them without paying again for cached replies.
    """
    preset = replace(INSTRUCTION, samples=samples)
    writer = _build_writer(prompts, preset, model, output)
    valid_questions = filter_valid_questions(questions)
    if model.recorded is None:
        scratch_folder = create_scratch_folder(questions.sparkSession, "quota")
        successes = fill_quota(
            valid_questions, writer, scratch_folder, samples, max_rounds
        ).records()
        records = _take_first_samples(with_levels(successes, preset), preset)
    else:
        records = _take_first_samples(
            model.recorded.filter(belongs_to_preset(preset)), preset
        ).join(valid_questions, "question_id")
    return _publish(records, questions, preset, output)


def export_capped_dataset(
    questions: DataFrame,
    prompts: Prompts,
    model: Model,
    output: str,
    cap: int = CAPPED.cap,
) -> Dataset:
    """Attempt each question once, in order, and export the first `cap` successes.

    A live model is called in waves so that no requests are sent beyond the last record needed.
    """
    return _export_single_attempt_dataset(
        questions, prompts, model, output, replace(CAPPED, cap=cap)
    )


def graded_dataset(
    questions: DataFrame,
    prompts: Prompts,
    model: Model,
    output: str,
    levels: Sequence[int] = GRADED.levels,
    batch_size: int = GRADED.records_per_file,
    target: int | None = None,
) -> Dataset:
    """Attempt each question once per quality level and export the successes in numbered batches.

    If `target` is set, the run stops at that many records and sends no requests beyond the last one.
    """
    preset = replace(GRADED.at_levels(levels), records_per_file=batch_size, cap=target)
    return _export_single_attempt_dataset(questions, prompts, model, output, preset)


def _export_single_attempt_dataset(
    questions: DataFrame, prompts: Prompts, model: Model, output: str, preset: Preset
) -> Dataset:
    writer = _build_writer(prompts, preset, model, output)
    valid_questions = filter_valid_questions(questions)
    if preset.cap is None:
        records = writer.run(build_first_attempts(valid_questions, preset))
    else:
        records = get_first_successes(
            valid_questions,
            preset,
            writer,
            create_scratch_folder(questions.sparkSession, "waves"),
            preset.cap,
        )
    return _publish(records, questions, preset, output)


def resume_graded_export(
    questions: DataFrame,
    prompts: Prompts,
    model: Model,
    output: str,
    up_to_question: int | None = None,
    batch_size: int = GRADED.records_per_file,
) -> None:
    """Start or resume a graded export, reusing its cached replies and completed files.

    If `up_to_question` is set (for example, to stay within a daily budget), the export stops after
    that question and does not write the final partial batch. After any interruption, resuming with
    the same questions produces the same files as an uninterrupted run.
    """
    preset = replace(GRADED, records_per_file=batch_size)
    writer = Writer(prompts.of_preset(preset), CachedModel(model, f"{output}/replies"))
    if up_to_question is not None:
        questions = questions.filter(col("question_id") <= up_to_question)
    store(blank_questions(questions), f"{output}/rejected")
    records, record_count = _materialize_and_count(
        writer.run(build_first_attempts(filter_valid_questions(questions), preset))
    )
    records = _number_records(records, record_count, preset)
    if up_to_question is not None:
        records = records.filter(col("batch_no") <= record_count // batch_size)
    batches = json_arrays.render_batches(records, preset.export_keys, preset.indent)
    json_arrays.write_missing_batches(batches, f"{output}/records")


def _build_writer(
    prompts: Prompts, preset: Preset, model: Model, output: str
) -> Writer:
    return Writer(
        prompts.of_preset(preset), with_reply_cache(model, f"{output}/replies")
    )


def _take_first_samples(successes: DataFrame, preset: Preset) -> DataFrame:
    return top_n_per_group(
        successes, ["question_id"], ["attempt"], preset.samples, "sample_no"
    )


def _materialize_and_count(records: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `records` and return the result with its row count."""
    records, get_count = observe_row_count(records)
    return checkpoint(records), get_count()


def _number_records(
    materialized_records: DataFrame, record_count: int, preset: Preset
) -> DataFrame:
    """Add record and batch numbers and the export columns of `preset` to `materialized_records`."""
    numbered_records = OrderedGroups(
        materialized_records, (), _RECORD_ORDER, record_count
    ).annotate(materialized_records, stored=True, record_no=row_number())
    if preset.name == INSTRUCTION.name:
        numbered_records = to_instruction_format(numbered_records)
    return json_arrays.with_batch_no(numbered_records, preset.records_per_file)


def _find_questions_below_quota(
    questions: DataFrame, records: DataFrame, quota: int
) -> DataFrame:
    record_counts = records.groupBy("question_id").agg(count("*").alias("records"))
    return (
        questions.join(record_counts, "question_id", "left")
        .fillna(0, "records")
        .filter(col("records") < quota)
    )


def _publish(
    records: DataFrame, questions: DataFrame, preset: Preset, output: str
) -> Dataset:
    spark = questions.sparkSession
    valid_questions = filter_valid_questions(questions)

    def write_records() -> DataFrame:
        numbered_records = _number_records(materialized_records, record_count, preset)
        batches = json_arrays.render_batches(
            numbered_records, preset.export_keys, preset.indent
        )
        json_arrays.write_batches(batches, f"{output}/records")
        return numbered_records

    def write_reports_and_get_target() -> int:
        store(blank_questions(questions), f"{output}/rejected")
        if preset.name == INSTRUCTION.name:
            store(
                _find_questions_below_quota(
                    valid_questions, materialized_records, preset.samples
                ),
                f"{output}/short",
            )
        return valid_questions.agg(preset.target(count("*"))).first()[0]

    (materialized_records, record_count), _ = run_concurrently(
        spark, partial(_materialize_and_count, records), partial(prepare_exports, spark)
    )
    numbered_records, target = run_concurrently(
        spark, write_records, write_reports_and_get_target
    )
    dataset = Dataset(numbered_records, record_count, target)
    if dataset.shortfall:
        log.warning(
            "%s run: only %d of %d records",
            preset.name,
            dataset.produced,
            dataset.target,
        )
    return dataset


def render_export(records: DataFrame, preset: Preset, keyed: bool = False) -> DataFrame:
    """Render one JSON array per `batch_no` in the format of `preset`; `keyed` adds the attempt key columns."""
    return json_arrays.render_batches(
        _number_records(*_materialize_and_count(records), preset),
        _keys(preset, keyed),
        preset.indent,
    )


def export_records(
    records: DataFrame, preset: Preset, folder: str, keyed: bool = False
) -> None:
    """Publish `records` as the export in `folder`. On failure, readers still see the previous export."""
    json_arrays.write_batches(render_export(records, preset, keyed), folder)


def read_export(
    spark: SparkSession, preset: Preset, folder: str, keyed: bool = False
) -> DataFrame:
    """Read the published export of `preset`, with each record's `batch_no` and `position` in its batch."""
    export_keys = _keys(preset, keyed)
    column_types = {
        column: _NUMBER_TYPES.get(column, "string") for column in export_keys
    }
    return json_arrays.read_batches(spark, folder, export_keys, column_types).drop(
        "file"
    )


def _keys(preset: Preset, keyed: bool) -> Mapping[str, str]:
    return {**{name: name for name in ATTEMPT_KEY if keyed}, **preset.export_keys}


def summarize_batches(graded_records: DataFrame) -> DataFrame:
    """Return the record count, first and last question, and checksums for each file of a graded export."""
    return graded_records.groupBy("batch_no").agg(
        count("*").alias("records"),
        min_by("question", "position").alias("first_question"),
        max_by("question", "position").alias("last_question"),
        F.sum("level").alias("level_sum"),
        F.sum(length("answer")).alias("answer_chars"),
        F.sum(length("feedback")).alias("feedback_chars"),
    )


def rebuild_records_from_log(
    questions: DataFrame, calls: DataFrame, preset: Preset, *question_columns: str
) -> DataFrame:
    """Rebuild the records exported by a run of `preset` from the call log, without prompts or a model."""
    successes = get_successful_attempts(calls.filter(belongs_to_preset(preset)))
    if preset.samples > 1:
        successes = _take_first_samples(successes, preset)
    records = successes.join(
        filter_valid_questions(questions, *question_columns), "question_id"
    )
    return (
        records
        if preset.cap is None
        else records.orderBy(*_RECORD_ORDER).limit(preset.cap)
    )


def combine_exports(
    spark: SparkSession, export_folders: Mapping[str, str], output: str
) -> DataFrame:
    """Union keyed exports, given as folders by preset name, into one instruction dataset in `combined`.

    The dataset is written as JSON Lines, a splittable format for training tools.
    """
    export_dfs = []
    for name, folder in export_folders.items():
        records = read_export(spark, PRESETS[name], folder, keyed=True).drop(
            "batch_no", "position"
        )
        export_dfs.append(
            records if name == INSTRUCTION.name else to_instruction_format(records)
        )
    combined_df = reduce(DataFrame.unionByName, export_dfs)
    folder = f"{output}/combined"
    combined_df.write.mode("overwrite").json(folder)
    return spark.read.schema(combined_df.schema).json(
        filesystem.literal(folder), mode="FAILFAST"
    )


def export_logged_runs(
    questions: DataFrame, calls: DataFrame, output: str
) -> dict[str, str]:
    """Write a keyed export of each preset from the call log and return the folders by preset name."""
    folders = {name: f"{output}/{name}" for name in PRESETS}
    export_tasks = (
        partial(
            export_records,
            rebuild_records_from_log(questions, calls, preset),
            preset,
            folders[name],
            True,
        )
        for name, preset in PRESETS.items()
    )
    run_concurrently(questions.sparkSession, *export_tasks)
    return folders


def get_first_records_per_bank(
    questions: DataFrame, calls: DataFrame, target: int = GRADED_TARGET
) -> DataFrame:
    """Return each bank's first `target` logged graded records by question and level, numbered in `record_no`.

    Ranking and filtering use only the key columns; text is then joined in from the matching calls.
    """
    join_keys = ["question_id", "level"]
    record_keys = rebuild_records_from_log(questions, calls, GRADED, "bank_id").select(
        "bank_id", *join_keys
    )
    selected_keys = stage(
        add_row_numbers(record_keys, join_keys, "record_no", within=["bank_id"]).filter(
            col("record_no") <= target
        )
    )
    matching_calls = skew_join(
        calls.filter(belongs_to_preset(GRADED)),
        selected_keys,
        join_keys,
        ["call_id"],
        "left_semi",
    )
    return selected_keys.join(get_successful_attempts(matching_calls), join_keys)


def open_graded_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the graded dataset table, which holds one record per question and level."""
    schema = (
        "question_id bigint, level int, attempt bigint, question string, answer string, "
        "feedback string"
    )
    return KeyedTable(spark, folder, schema, ["question_id", "level"])


def get_backfill_records(questions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the graded record of the earliest successful attempt in `calls` for each question and level."""
    successes = get_successful_attempts(
        calls.filter(belongs_to_preset(GRADED, reruns=True))
    )
    return earliest_per_group(successes, ["question_id", "level"], ["attempt"]).join(
        filter_valid_questions(questions), "question_id"
    )


def backfill(table: KeyedTable, questions: DataFrame, calls: DataFrame) -> None:
    """Insert the earliest successful attempt in `calls` for each key missing from a graded table."""
    table.insert_missing(get_backfill_records(questions, calls))
