"""Queries over uploaded resumes, their model replies and scanned documents."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.documents import (
    assemble_scans,
    decode_documents,
    explode_pages,
    filter_pdf_files,
    deduplicate_pages,
)
from hireloom.operators.ordered import split_into_ranges
from hireloom.plans import documents, resumes
from hireloom.queries import NUM_LOADS
from hireloom.queries.inputs import load_prompts, load_resume_inputs
from hireloom.runtime import create_scratch_folder
from hireloom.sources.tables import read_table, read_tables, stream_table
from hireloom.streaming.documents import (
    start_document_assembly_stream,
    start_resume_fields_stream,
)


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, digest and readability of each uploaded PDF."""
    return documents.inventory(
        filter_pdf_files(read_table(spark, data_dir, "resume_files"))
    )


def document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each page of each uploaded PDF, or the file's decoding error."""
    return explode_pages(
        decode_documents(filter_pdf_files(read_table(spark, data_dir, "resume_files")))
    )


def chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lines of each resume into ordered chunks of at most 200 code points."""
    files = read_table(spark, data_dir, "resume_files")
    return documents.chunk_table(files, create_scratch_folder(spark, "chunks"))


def layout_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each resume into layout-aware chunks based on its headings, paragraphs, lists and tables."""
    files = read_table(spark, data_dir, "resume_files")
    return documents.layout_table(files, create_scratch_folder(spark, "chunks"))


def local_batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompt and model completion for each resume."""
    return resumes.build_completion_table(
        *load_resume_inputs(spark, data_dir),
        create_scratch_folder(spark, "completions")
    ).drop("path")


def resume_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed fields of each resume without writing any output."""
    files, template, model = load_resume_inputs(spark, data_dir)
    completions = resumes.complete(
        resumes.decode_readable_resumes(files), template, model
    )
    return resumes.with_parsed_fields(completions.select("doc_id", "completion")).drop(
        "completion"
    )


def resume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of resumes with their raw replies and typed fields."""
    return resumes.build_resume_table(
        *load_resume_inputs(spark, data_dir), create_scratch_folder(spark, "resumes")
    )


def resume_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resumes by years of experience."""
    return resumes.summarize_careers(resume_fields(spark, data_dir))


def resume_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each resume's replies parse, agree with each other and are grounded in its text."""
    files, replies = read_tables(spark, data_dir, "resume_files", "resume_replies")
    template = load_prompts(spark, data_dir).resume()
    return resumes.audit_replies(
        resumes.decode_readable_resumes(files), replies, template
    )


def resume_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's counts for each resume with those computed from the resume's sections."""
    files, template, model = load_resume_inputs(spark, data_dir)
    return resumes.check_facts(resumes.decode_readable_resumes(files), template, model)


def applicant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads in batches, oldest first, and return the stored applicants."""
    files, template, model = load_resume_inputs(spark, data_dir)
    applicant_table = resumes.StoredApplicants(
        spark, create_scratch_folder(spark, "applicants")
    )
    for batch in split_into_ranges(files, "uploaded_at", NUM_LOADS):
        applicant_table.merge(batch, template, model)
    return applicant_table.read()


def stream_resume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files and replies as two streams and return the resulting resume fields."""
    files, replies = (
        stream_table(spark, data_dir, name)
        for name in ("resume_files", "resume_replies")
    )
    output = create_scratch_folder(spark, "resumes")
    return start_resume_fields_stream(
        files, replies, load_prompts(spark, data_dir).resume(), output
    ).finish()


def assemble_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the deduplicated pages of each scanned document into a single text."""
    return assemble_scans(
        deduplicate_pages(read_table(spark, data_dir, "scanned_pages"))
    )


def stream_document_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scanned pages and return the complete documents that are emitted."""
    scanned_pages = stream_table(spark, data_dir, "scanned_pages")
    return start_document_assembly_stream(
        scanned_pages, create_scratch_folder(spark, "scans")
    ).finish()
