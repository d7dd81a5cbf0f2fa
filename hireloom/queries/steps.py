"""Queries that run individual pipeline steps on full tables, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hireloom.functions.text import preview, render_template, strip
from hireloom.operators import generation, listings
from hireloom.operators.call_log import (
    ATTEMPT_KEY,
    get_attempt_outcomes,
    deduplicate_calls,
)
from hireloom.operators.chunking import chunk_scan_pages
from hireloom.operators.documents import document_text, deduplicate_pages
from hireloom.operators.extraction import match_fields, select_fields
from hireloom.operators.fetch_log import get_latest_pages, get_latest_profiles
from hireloom.operators.models import ReplayedModel
from hireloom.operators.ordered import sort_for_write, add_row_numbers
from hireloom.plans import datasets, directory, profiles, run_reports
from hireloom.plans.resumes import decode_readable_resumes
from hireloom.presets import ANSWER, CAPPED, FEEDBACK, GRADED, INSTRUCTION, Preset
from hireloom.queries.inputs import (
    load_fetches_and_fields,
    load_prompts,
    load_generation_inputs,
)
from hireloom.runtime import create_scratch_folder
from hireloom.sources.csv_files import write_csv
from hireloom.sources.json_arrays import with_batch_no
from hireloom.sources.tables import read_table, read_tables

PREVIEW_LENGTHS = (30, 50, 100)


def _logged(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    return datasets.rebuild_records_from_log(
        *read_tables(spark, data_dir, "questions", "model_calls"), preset
    )


def select_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid questions for a run, without deduplicating their text."""
    return generation.filter_valid_questions(read_table(spark, data_dir, "questions"))


def replicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each question into five sample slots."""
    questions_df = select_questions(spark, data_dir)
    return generation.replicate(questions_df, lit(INSTRUCTION.samples), "sample_no")


def level_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per question and quality level, with that level's prompt and temperature."""
    slots_df = generation.with_levels(select_questions(spark, data_dir), GRADED)
    requests_df = generation.with_prompts(
        slots_df, load_prompts(spark, data_dir).of_preset(GRADED), ANSWER
    )
    return requests_df.select("question_id", "level", "prompt", "temperature")


def render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the extraction template with the full text of each resume."""
    prompt_col = render_template(
        load_prompts(spark, data_dir).resume().text, text=document_text()
    )
    resumes_df = decode_readable_resumes(read_table(spark, data_dir, "resume_files"))
    return resumes_df.select("doc_id", prompt_col.alias("prompt"))


def batch_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one completion and its status per answer template and slot, including failures."""
    questions_df, calls_df = read_tables(spark, data_dir, "questions", "model_calls")
    prompts_df = run_reports.build_answer_requests(
        questions_df, load_prompts(spark, data_dir)
    )
    requests_df = prompts_df.withColumns(
        {"attempt": col("sample_no").cast("bigint"), "stage": lit(ANSWER)}
    )
    return (
        ReplayedModel(calls_df)
        .complete(requests_df)
        .select(*ATTEMPT_KEY, "prompt", "text", "status", "calls")
    )


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first model stage, generating an answer for each question and level."""
    questions_df, prompts, model = load_generation_inputs(spark, data_dir, GRADED)
    attempts_df = generation.build_first_attempts(
        generation.filter_valid_questions(questions_df), GRADED
    )
    return (
        generation.Writer(prompts, model)
        .ask(attempts_df, ANSWER)
        .select("question_id", "level", ANSWER)
    )


def generate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both model stages once per question, without applying the record cap."""
    questions_df, prompts, model = load_generation_inputs(spark, data_dir, CAPPED)
    attempts_df = generation.build_first_attempts(
        generation.filter_valid_questions(questions_df), CAPPED
    )
    return (
        generation.Writer(prompts, model)
        .run(attempts_df)
        .select("question_id", ANSWER, FEEDBACK)
    )


def keep_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged attempts that succeeded in both the answer and feedback stages."""
    attempts_df = get_attempt_outcomes(read_table(spark, data_dir, "model_calls"))
    for stage in (ANSWER, FEEDBACK):
        attempts_df = generation.filter_successful_replies(attempts_df, stage)
    return attempts_df.select(*ATTEMPT_KEY, ANSWER, FEEDBACK)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each call with leading and trailing whitespace removed."""
    return deduplicate_calls(
        read_table(spark, data_dir, "model_calls"), strip("text").alias("text")
    )


def text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated question previews shown in progress and failure reports."""
    preview_cols = (
        preview("question", n).alias(f"preview_{n}") for n in PREVIEW_LENGTHS
    )
    return read_table(spark, data_dir, "questions").select("question_id", *preview_cols)


def instruction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the graded records to instruction-tuning format."""
    records_df = generation.to_instruction_format(_logged(spark, data_dir, GRADED))
    return records_df.select("question_id", "level", *INSTRUCTION.export_keys)


def feedback_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graded records with columns renamed to match the export schema."""
    records_df = _logged(spark, data_dir, GRADED).select(
        "question_id", *GRADED.export_keys
    )
    return records_df.withColumnsRenamed(dict(GRADED.export_keys))


def number_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a record number and a batch number to each graded record."""
    order_by = ["question_id", "level"]
    numbered_df = add_row_numbers(
        _logged(spark, data_dir, GRADED).select(*order_by), order_by, "record_no"
    )
    return with_batch_no(numbered_df, GRADED.records_per_file)


def json_array_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the instruction records as JSON arrays and read them back."""
    output_dir = create_scratch_folder(spark, "arrays")
    datasets.export_records(
        _logged(spark, data_dir, INSTRUCTION), INSTRUCTION, output_dir, keyed=True
    )
    records_df = datasets.read_export(spark, INSTRUCTION, output_dir, keyed=True)
    return records_df.select("question_id", "attempt", *INSTRUCTION.export_keys)


def json_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graded records to numbered batch files and read them back."""
    output_dir = create_scratch_folder(spark, "batches")
    datasets.export_records(_logged(spark, data_dir, GRADED), GRADED, output_dir)
    return datasets.read_export(spark, GRADED, output_dir).drop("position")


def csv_bom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all links to one CSV export and read them back, numbered in file order."""
    output_dir = create_scratch_folder(spark, "links")
    write_csv(
        read_table(spark, data_dir, "company_links"),
        output_dir,
        directory.LIST_HEADERS,
        ["link_id"],
    )
    return directory.read_link_list(spark, output_dir).drop("fault")


def page_name_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names on the latest version of each result page."""
    pages_df = listings.get_latest_listings(
        read_table(spark, data_dir, "listing_pages")
    )
    return pages_df.select(*listings.PAGE_KEY, listings.name_set().alias("names"))


def repeated_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that duplicate the previous page, and whether the directory includes their rows."""
    pages_df = listings.paginate(read_table(spark, data_dir, "listing_pages"))
    return pages_df.filter("repeats").select(*listings.PAGE_KEY, "kept")


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and sort all cards in source order: by crawl, page and position on the page."""
    cards_df = directory.cards(read_table(spark, data_dir, "listing_pages"))
    return sort_for_write(
        add_row_numbers(
            cards_df, ["crawl_id", "page_no", "page_id", "card_no"], "row_no"
        ),
        ["row_no"],
    )


def seed_page_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link to its latest page, with a reason for links that have none."""
    links_df, fetches_df = read_tables(
        spark, data_dir, "company_links", "company_pages"
    )
    pages_df = get_latest_pages(fetches_df, links_df.select("url").distinct())
    joined_df = profiles.join_pages(links_df.select("link_id", "url", "name"), pages_df)
    return joined_df.select("link_id", "name", "url", "fetch_id", "html", "reason")


def split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that a profile run rejects, with their name and rejection reason."""
    _, rejected_df = profiles.split_rejected(
        seed_page_join(spark, data_dir).drop("fetch_id", "html")
    )
    return rejected_df


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the single-valued text fields from each company's latest page."""
    fetches_df, fields = load_fetches_and_fields(spark, data_dir)
    fields = [field for field in fields if field.attr == "text" and not field.multi]
    return get_latest_profiles(fetches_df, fields).select(
        "url", *(field.name for field in fields)
    )


def html_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link fields from each company's latest page; null if the element lacks the attribute."""
    fetches_df, fields = load_fetches_and_fields(spark, data_dir)
    fields = [field for field in fields if field.attr != "text"]
    matched_df = match_fields(get_latest_pages(fetches_df), fields)
    return matched_df.select(
        "url", *(field.value().alias(field.name) for field in fields)
    )


def html_text_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the keywords from each company's latest page as an array."""
    fetches_df, fields = load_fetches_and_fields(spark, data_dir)
    [keywords_field] = select_fields(fields, "keywords")
    matched_df = match_fields(get_latest_pages(fetches_df), [keywords_field])
    return matched_df.select("url", keywords_field.items().alias("keywords"))


def join_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the keywords from each company's latest page, concatenated into one string for export."""
    fetches_df, fields = load_fetches_and_fields(spark, data_dir)
    return get_latest_profiles(fetches_df, select_fields(fields, "keywords")).select(
        "url", "keywords"
    )


def document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each scanned document into ordered text chunks, page by page."""
    return chunk_scan_pages(
        deduplicate_pages(read_table(spark, data_dir, "scanned_pages"))
    )
