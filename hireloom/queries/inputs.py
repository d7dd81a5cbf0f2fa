"""Load configuration, logs and replay models from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.call_log import belongs_to_preset
from hireloom.operators.extraction import Field, load_fields
from hireloom.operators.local_model import ReplayedDocumentModel
from hireloom.operators.models import ReplayedModel
from hireloom.presets import Preset, Prompts, Template
from hireloom.sources.tables import read_table, read_tables


def load_prompts(spark: SparkSession, data_dir: str) -> Prompts:
    """Load the prompt templates."""
    return Prompts.from_table(read_table(spark, data_dir, "prompt_templates"))


def load_fetches_and_fields(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Field]]:
    """Load the fetch log and the field selectors used to parse its pages."""
    fetches_df, fields_df = read_tables(
        spark, data_dir, "company_pages", "profile_fields"
    )
    return fetches_df, load_fields(fields_df)


def load_generation_inputs(
    spark: SparkSession, data_dir: str, preset: Preset, reuse: bool = False
) -> tuple[DataFrame, Prompts, ReplayedModel]:
    """Load the questions, prompts and replay model for a run of `preset`."""
    questions_df, calls_df = read_tables(spark, data_dir, "questions", "model_calls")
    prompts = load_prompts(spark, data_dir).of_preset(preset)
    return (
        questions_df,
        prompts,
        ReplayedModel(calls_df.filter(belongs_to_preset(preset)), reuse),
    )


def load_resume_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Template, ReplayedDocumentModel]:
    """Load the uploaded files, prompt template and replay model for resume extraction."""
    files_df, replies_df = read_tables(
        spark, data_dir, "resume_files", "resume_replies"
    )
    return (
        files_df,
        load_prompts(spark, data_dir).resume(),
        ReplayedDocumentModel(replies_df),
    )
