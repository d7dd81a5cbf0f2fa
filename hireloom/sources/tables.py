"""Schemas of the input tables, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources import filesystem

SCHEMAS = {
    "questions": (
        "question_id bigint, bank_id bigint, topic string, question string, added_at timestamp"
    ),
    "question_files": "file_id bigint, path string, uploaded_at timestamp, content binary",
    "prompt_templates": (
        "template_id bigint, preset string, level int, stage string, template string, "
        "temperature double, max_tokens int, max_chars int, min_sentences int, max_sentences int"
    ),
    "model_calls": (
        "call_id bigint, question_id bigint, preset string, level int, attempt bigint, "
        "stage string, client_id bigint, called_at timestamp, logged_at timestamp, "
        "latency_ms int, http_status int, finish_reason string, text string, "
        "tokens struct<prompt_tokens: int, output_tokens: int>, "
        "safety array<struct<category: string, probability: string>>"
    ),
    "crawls": (
        "crawl_id bigint, search_id bigint, started_at timestamp, industry string, "
        "province string, city string, size_classes array<string>"
    ),
    "listing_pages": (
        "page_id bigint, crawl_id bigint, page_no int, url string, fetched_at timestamp, "
        "stored_at timestamp, html string"
    ),
    "company_links": (
        "link_id bigint, list_id bigint, name string, url string, industry string, "
        "province string, city string, size_class string"
    ),
    "company_pages": (
        "fetch_id bigint, url string, fetched_at timestamp, stored_at timestamp, "
        "http_status int, redirect_to string, error string, html string"
    ),
    "profile_fields": (
        "field string, field_no bigint, export_name string, selector string, attr string, "
        "multi boolean"
    ),
    "resume_files": (
        "doc_id bigint, applicant_id bigint, path string, uploaded_at timestamp, content binary"
    ),
    "resume_replies": "reply_id bigint, doc_id bigint, replied_at timestamp, reply string",
    "scanned_pages": (
        "delivery_id bigint, scan_id bigint, page_no int, page_count int, decoded_at timestamp, "
        "text string"
    ),
    "pages": "page_id bigint, url string, html string",
}

MAX_SETTINGS_ROWS = 1000
BYTES_PER_MICRO_BATCH = 8 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from the file or folder `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        filesystem.literal(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from `data_dir`, in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read the table `name` as a file stream, with about `batch_bytes` per micro-batch."""
    basename = f"{name}.parquet"
    if filesystem.is_file(spark, f"{data_dir}/{basename}"):
        # The file source accepts only folders and globs, so wrap a single file name in a glob.
        basename = f"{{{basename}}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The default maxFileAge would skip files copied in with a modification time over a week old.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{filesystem.literal(data_dir)}/{basename}"
    )


def collect_settings(settings_df: DataFrame) -> list:
    """Collect a settings table, such as prompts or selectors, to the driver, enforcing `MAX_SETTINGS_ROWS`."""
    rows = settings_df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"a settings table may hold at most {MAX_SETTINGS_ROWS} rows")
    return rows
