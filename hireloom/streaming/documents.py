"""Streaming jobs that match resumes with model replies and assemble scanned pages into complete documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, left, length, sha2, struct, when

from hireloom.functions.resume_fields import RESUME_FIELDS_SCHEMA, strip_echoed_prompt
from hireloom.functions.text import render_template
from hireloom.operators.documents import (
    Decoder,
    get_complete_scans,
    decode_documents,
    document_text,
    filter_pdf_files,
    readable,
    deduplicate_pages,
    get_unreadable_documents,
)
from hireloom.operators.local_model import REPLY_ORDER
from hireloom.plans.resumes import with_parsed_fields
from hireloom.presets import Template
from hireloom.runtime import checkpoint, run_concurrently
from hireloom.sources.keyed_table import DerivedTable, KeyedTable
from hireloom.sources.tables import SCHEMAS
from hireloom.streaming.runner import StreamJob, start


def start_resume_fields_stream(
    files: DataFrame,
    replies: DataFrame,
    template: Template,
    output: str,
    every: str | None = None,
    decoder: Decoder | None = None,
) -> StreamJob:
    """Start a stream that maintains each resume's parsed fields from streams of files and model replies.

    Both streams feed one stateful aggregation keyed by document, so either may arrive first. The state
    stores only the prompt's length and digest, which are enough to detect an echoed prompt in a reply.
    """
    spark = files.sparkSession
    schema = f"doc_id bigint, reply_id bigint, status string, {RESUME_FIELDS_SCHEMA}"
    resumes_table = KeyedTable(spark, f"{output}/resumes", schema, ["doc_id"])
    rejected_table = KeyedTable(
        spark,
        f"{output}/rejected",
        "doc_id bigint, path string, reason string",
        ["doc_id"],
    )
    upload_struct = struct(
        "path",
        "error",
        length("prompt").alias("length"),
        sha2("prompt", 256).alias("digest"),
    )
    uploads = (
        decode_documents(filter_pdf_files(files), decoder)
        .withColumn("prompt", render_template(template.text, text=document_text()))
        .select("doc_id", upload_struct.alias("upload"))
    )
    answers = replies.select("doc_id", struct(*REPLY_ORDER, "reply").alias("answer"))
    matched_docs = (
        uploads.unionByName(answers, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("upload").alias("upload"), F.max("answer").alias("answer"))
    )

    def upsert_batch(batch: DataFrame) -> None:
        updated_docs = checkpoint(
            batch.dropna(subset="upload").select("doc_id", "upload.*", "answer.*")
        )
        run_concurrently(
            spark,
            lambda: resumes_table.upsert(_parse_resume_fields(readable(updated_docs))),
            lambda: rejected_table.upsert(get_unreadable_documents(updated_docs)),
        )

    return StreamJob(
        start(matched_docs, upsert_batch, output, every), resumes_table, rejected_table
    )


def _parse_resume_fields(matched_docs: DataFrame) -> DataFrame:
    is_echoed = sha2(left("reply", "length"), 256) == col("digest")
    completion = strip_echoed_prompt(col("reply"), is_echoed, col("length"))
    status = (
        when(isnull("reply_id"), "waiting")
        .when(col("parse_ok"), "parsed")
        .otherwise("unparsed")
    )
    completions = matched_docs.select(
        "doc_id", "reply_id", completion.alias("completion")
    )
    return with_parsed_fields(completions).withColumn("status", status)


def start_document_assembly_stream(
    deliveries: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Start a stream that maintains the text of each scan whose pages have all arrived.

    A re-decoded page updates its document. A higher page count deletes the document from the result
    until the remaining pages arrive.
    """
    spark = deliveries.sparkSession
    document_schema = (
        "scan_id bigint, page_count int, completed_at timestamp, text string"
    )
    documents_table = DerivedTable(
        facts=KeyedTable(
            spark, f"{output}/pages", SCHEMAS["scanned_pages"], ["delivery_id"]
        ),
        result=KeyedTable(spark, f"{output}/documents", document_schema, ["scan_id"]),
        scope=["scan_id"],
        derive=lambda pages: get_complete_scans(deduplicate_pages(pages)),
        shrinks=True,
    )
    return StreamJob(
        start(
            deliveries,
            lambda batch: documents_table.merge(batch.distinct()),
            output,
            every,
        ),
        documents_table,
    )
