"""Validate and ingest uploaded CSV question banks, and track their latest revisions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
)

from hireloom.functions.csv_cells import parse_csv_column
from hireloom.functions.text import has_text
from hireloom.operators.ranking import top_n_per_group
from hireloom.operators.skew import ensure_parallelism
from hireloom.presets import EXPECTED_QUESTIONS, QUESTION_HEADER
from hireloom.runtime import checkpoint, store, run_concurrently
from hireloom.sources.csv_files import read_csv, require_well_formed
from hireloom.sources.keyed_table import DerivedTable, KeyedTable

log = logging.getLogger(__name__)

_UPLOAD_ORDER = ["uploaded_at", "file_id"]


def parse_uploads(files: DataFrame, header: str = QUESTION_HEADER) -> DataFrame:
    """Replace each file's `content` with its parse `status` and the `cells` of its question column."""
    # A generator expression parses each file once, however many later steps use the two fields.
    return files.select(
        "*", inline(array(parse_csv_column(col("content"), header)))
    ).drop("content")


def _filter_valid_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter(col("status") == "ok")


def _get_rejected_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter(col("status") != "ok").select(
        "file_id", "path", col("status").alias("reason")
    )


def _explode_questions(uploads: DataFrame, *passthrough_columns: str) -> DataFrame:
    questions = uploads.select(
        *passthrough_columns, posexplode("cells").alias("row_no", "question")
    )
    return questions.withColumn("row_no", col("row_no").cast("bigint") + 1)


def validate_uploads(
    files: DataFrame, expected_count: int = EXPECTED_QUESTIONS
) -> DataFrame:
    """Return each file's status and, if valid, its question counts and whether it has `expected_count` rows."""
    question_count = array_size("cells")
    return parse_uploads(ensure_parallelism(files.select("file_id", "content"))).select(
        "file_id",
        "status",
        question_count.cast("bigint").alias("questions"),
        (question_count - array_size(F.filter("cells", has_text)))
        .cast("bigint")
        .alias("blank_questions"),
        (question_count == expected_count).alias("as_expected"),
    )


def ingest_uploads(files: DataFrame, output: str) -> DataFrame:
    """Write the numbered questions of valid files to `questions` and list invalid files in `rejected`."""
    uploads = checkpoint(
        parse_uploads(ensure_parallelism(files.select("file_id", "path", "content")))
    )
    questions, _ = run_concurrently(
        files.sparkSession,
        lambda: store(
            _explode_questions(_filter_valid_uploads(uploads), "file_id"),
            f"{output}/questions",
        ),
        lambda: store(_get_rejected_uploads(uploads), f"{output}/rejected"),
    )
    return questions


def read_bank(
    spark: SparkSession,
    path: str,
    expected_count: int = EXPECTED_QUESTIONS,
    quarantine: str | None = None,
) -> DataFrame:
    """Read questions from a CSV file or folder, assigning `question_id` in file and row order.

    A missing, empty or malformed file raises an error, so a run fails before any paid model call. A
    count other than `expected_count` logs a warning. Files that are not question banks are listed
    in `quarantine`.
    """
    questions = require_well_formed(
        read_csv(spark, path, {"question": QUESTION_HEADER}, quarantine=quarantine)
    )
    if (actual_count := questions.count()) != expected_count:
        log.warning(
            "%s holds %d questions, not the expected %d",
            path,
            actual_count,
            expected_count,
        )
    return questions.withColumnRenamed("row_no", "question_id")


class QuestionBanks:
    """Question bank store holding the rows of each path's latest valid upload, with new questions flagged."""

    def __init__(self, spark: SparkSession, folder: str):
        uploads_schema = (
            "file_id bigint, path string, uploaded_at timestamp, cells array<string>"
        )
        questions_schema = "path string, row_no bigint, file_id bigint, question string, is_new boolean"
        self.rejected = KeyedTable(
            spark,
            f"{folder}/rejected",
            "file_id bigint, path string, reason string",
            ["file_id"],
        )
        self._banks = DerivedTable(
            facts=KeyedTable(
                spark, f"{folder}/uploads", uploads_schema, ["file_id"], found_by="path"
            ),
            result=KeyedTable(
                spark, f"{folder}/questions", questions_schema, ["path", "row_no"]
            ),
            scope=["path"],
            derive=_get_latest_bank_rows,
            shrinks=True,
        )

    def merge(self, files: DataFrame) -> None:
        """Merge a batch of uploads. Invalid uploads are upserted into `rejected` and affect no bank."""
        uploads = checkpoint(parse_uploads(files))
        run_concurrently(
            files.sparkSession,
            lambda: self._banks.merge(_filter_valid_uploads(uploads)),
            lambda: self.rejected.upsert(_get_rejected_uploads(uploads)),
        )

    def read(self) -> DataFrame:
        """Return the current rows of all banks."""
        return self._banks.read()


def _get_latest_bank_rows(uploads: DataFrame) -> DataFrame:
    latest_uploads = top_n_per_group(
        uploads, ["path"], [desc(name) for name in _UPLOAD_ORDER], 2, "age"
    )
    previous_questions = latest_uploads.filter(col("age") == 2).select(
        "path",
        explode(array_distinct("cells")).alias("question"),
        lit(True).alias("known"),
    )
    return (
        _explode_questions(latest_uploads.filter(col("age") == 1), "path", "file_id")
        .join(previous_questions, ["path", "question"], "left")
        .withColumn("is_new", isnotnull("question") & isnull("known"))
    )
