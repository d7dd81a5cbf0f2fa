"""Extraction of typed resume fields with a language model, and the reports and tables derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    contains,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    length,
    lit,
    startswith,
    struct,
    when,
)

from hireloom.functions.resume_fields import (
    COUNT_FIELDS,
    RESUME_FIELDS,
    RESUME_FIELDS_SCHEMA,
    parse_completion_fields,
    strip_echoed_prompt,
)
from hireloom.functions.resume_sections import (
    CAREER,
    CERTIFICATES,
    PROJECTS,
    item_count,
    months_covered,
    split_sections,
    get_section_lines,
)
from hireloom.functions.text import has_text, render_template
from hireloom.operators.documents import (
    Decoder,
    decode_documents,
    document_text,
    filter_pdf_files,
    readable,
)
from hireloom.operators.local_model import MAX_NEW_TOKENS, DocumentModel
from hireloom.operators.skew import skew_join
from hireloom.plans.documents import process_documents
from hireloom.presets import Template
from hireloom.runtime import checkpoint, ship_package, run_concurrently
from hireloom.sources.keyed_table import DerivedTable, KeyedTable


def decode_readable_resumes(
    files: DataFrame, decoder: Decoder | None = None
) -> DataFrame:
    """Decode the PDF files and return the readable ones with their `pages`."""
    return readable(decode_documents(filter_pdf_files(files), decoder))


def complete(
    documents: DataFrame, template: Template, model: DocumentModel
) -> DataFrame:
    """Run the model on each document's full text, adding `prompt`, `echoed`, `completion` and `error`."""
    prompts = documents.withColumn(
        "prompt", render_template(template.text, text=document_text())
    ).drop("pages")
    return _split_echoed_prompt(
        model.reply(prompts, min(template.max_tokens, MAX_NEW_TOKENS))
    )


def _split_echoed_prompt(replies: DataFrame) -> DataFrame:
    echoed = coalesce(startswith("reply", "prompt"), lit(False))
    completion = strip_echoed_prompt(col("reply"), echoed, length("prompt"))
    return replies.withColumns({"echoed": echoed, "completion": completion}).drop(
        "reply"
    )


def with_parsed_fields(completions: DataFrame) -> DataFrame:
    """Add `parse_ok` and the typed fields of each `completion`; the fields are null if parsing fails."""
    ship_package(completions.sparkSession)
    parsed = completions.withColumn("_parsed", parse_completion_fields("completion"))
    return parsed.select(*completions.columns, "_parsed.*")


def build_completion_table(
    files: DataFrame,
    template: Template,
    model: DocumentModel,
    output: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Write the prompt and model completion for each readable resume."""

    def run_inference(documents: DataFrame) -> DataFrame:
        return complete(documents, template, model).select(
            "doc_id", "path", "prompt", "echoed", "completion", "error"
        )

    return process_documents(files, decoder, run_inference, output)


def build_resume_table(
    files: DataFrame,
    template: Template,
    model: DocumentModel,
    output: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Write one row per readable resume, with its typed fields and the raw reply they were parsed from."""

    def extract_typed_fields(documents: DataFrame) -> DataFrame:
        completions = complete(documents, template, model).select(
            "doc_id", "path", "completion", "error"
        )
        return with_parsed_fields(completions).withColumnRenamed(
            "completion", "raw_reply"
        )

    return process_documents(files, decoder, extract_typed_fields, output)


def summarize_careers(resumes: DataFrame) -> DataFrame:
    """Aggregate resumes by whole years of experience, using -1 for those whose reply failed to parse."""
    years = when(col("parse_ok"), expr("career_months div 12")).otherwise(-1)
    return resumes.groupBy(years.cast("int").alias("career_years")).agg(
        count("*").alias("resumes"),
        count_if(has_text("email")).alias("with_email"),
        avg("project_count").alias("mean_projects"),
        avg("certificate_count").alias("mean_certificates"),
    )


def check_facts(
    documents: DataFrame, template: Template, model: DocumentModel
) -> DataFrame:
    """Compare the counts computed from each resume's sections with the model's, and add a `verdict`.

    A missing section counts as 0. If all three are missing, the computed counts are null and the
    verdict is `no_sections`. Otherwise it is `no_reply` (no parseable reply), `agrees` or `differs`.
    """
    headings = {
        "text_projects": PROJECTS,
        "text_certificates": CERTIFICATES,
        "text_months": CAREER,
    }
    sections = documents.withColumn(
        "_sections", split_sections(document_text())
    ).select(
        "doc_id",
        "pages",
        *(
            get_section_lines("_sections", heading).alias(name)
            for name, heading in headings.items()
        ),
    )
    count_fns = zip(headings, (item_count, item_count, months_covered))
    text_counts = sections.withColumns(
        {name: when(concat(*headings) != "", fn(name)) for name, fn in count_fns}
    )
    verdict = (
        when(isnull("text_months"), "no_sections")
        .when(~col("parse_ok"), "no_reply")
        .when(array(*headings) == array(*COUNT_FIELDS), "agrees")
        .otherwise("differs")
    )
    parsed = with_parsed_fields(
        complete(text_counts, template, model).select("doc_id", *headings, "completion")
    )
    return parsed.select("doc_id", *headings, *COUNT_FIELDS, verdict.alias("verdict"))


def audit_replies(
    documents: DataFrame, replies: DataFrame, template: Template
) -> DataFrame:
    """Count replies, parsed replies, distinct parsed results and hallucinated emails per resume."""
    texts = documents.select("doc_id", document_text().alias("text"))
    distinct_replies = replies.select("doc_id", "reply_id", "reply").distinct()
    matched = skew_join(
        distinct_replies, texts, ["doc_id"], ["reply_id"], guide=replies
    ).withColumn("prompt", render_template(template.text, text=col("text")))
    counts = (
        with_parsed_fields(
            _split_echoed_prompt(matched).select("doc_id", "text", "completion")
        )
        .groupBy("doc_id")
        .agg(
            count("*").alias("replies"),
            count_if("parse_ok").alias("parsed"),
            count_distinct(when(col("parse_ok"), struct(*RESUME_FIELDS))).alias(
                "versions"
            ),
            count_if(~contains("text", "email")).alias("unfounded_emails"),
        )
    )
    return texts.select("doc_id").join(counts, "doc_id", "left").fillna(0)


class StoredApplicants:
    """A table with one row per applicant, holding the fields of their latest successfully parsed resume."""

    def __init__(self, spark: SparkSession, folder: str):
        upload_ddl = "applicant_id bigint, doc_id bigint, uploaded_at timestamp"
        self.rejected = KeyedTable(
            spark,
            f"{folder}/rejected",
            "doc_id bigint, path string, reason string",
            ["doc_id"],
        )
        self._table = DerivedTable(
            facts=KeyedTable(
                spark,
                f"{folder}/resumes",
                f"{upload_ddl}, {RESUME_FIELDS_SCHEMA}",
                ["doc_id"],
            ),
            result=KeyedTable(
                spark,
                f"{folder}/applicants",
                f"{upload_ddl}, resumes bigint, {RESUME_FIELDS_SCHEMA}",
                ["applicant_id"],
            ),
            scope=["applicant_id"],
            derive=_get_latest_resumes,
        )

    def merge(
        self,
        files: DataFrame,
        template: Template,
        model: DocumentModel,
        decoder: Decoder | None = None,
    ) -> None:
        """Upsert a batch of uploads, writing anonymous and unusable ones to `rejected` with a reason."""
        upload_cols = ["applicant_id", "doc_id", "uploaded_at", "path"]
        documents = decode_documents(
            filter_pdf_files(files).dropna(subset="applicant_id"), decoder
        )
        completions = complete(readable(documents), template, model).select(
            *upload_cols, "completion", "error"
        )
        parsed = checkpoint(with_parsed_fields(completions).drop("completion"))
        reason = (
            when(isnull("applicant_id"), "anonymous")
            .when(isnull("parse_ok"), "not a readable PDF file")
            .when(~col("parse_ok"), coalesce("error", lit("no reply that parses")))
        )
        statuses = files.select(*upload_cols).join(
            parsed.select("doc_id", "parse_ok", "error"), "doc_id", "left"
        )
        run_concurrently(
            files.sparkSession,
            lambda: self._table.merge(parsed.filter("parse_ok")),
            lambda: self.rejected.upsert(
                statuses.withColumn("reason", reason).dropna(subset="reason")
            ),
        )

    def read(self) -> DataFrame:
        """Return the current applicants."""
        return self._table.read()


def _get_latest_resumes(resumes: DataFrame) -> DataFrame:
    latest = F.max(struct("uploaded_at", "doc_id", *RESUME_FIELDS))
    applicants = resumes.groupBy("applicant_id").agg(
        latest.alias("newest"), count("*").alias("resumes")
    )
    return applicants.select("applicant_id", "resumes", "newest.*")
