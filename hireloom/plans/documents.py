"""Inventory document folders and convert their documents into tables of text chunks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, length, sha2

from hireloom.operators.chunking import (
    BLOCK_CHARS,
    LINE_CHARS,
    layout_chunks,
    chunk_by_line,
)
from hireloom.operators.documents import (
    Decoder,
    decode_documents,
    filter_pdf_files,
    readable,
    get_unreadable_documents,
)
from hireloom.operators.skew import ensure_parallelism
from hireloom.runtime import store, run_concurrently


def inventory(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Return the size, SHA-256 digest and readability of each non-empty file."""
    files_with_metadata = files.filter(length("content") > 0).select(
        "path",
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("digest"),
        "content",
    )
    return decode_documents(files_with_metadata, decoder).select(
        "path", "size_bytes", "digest", isnull("error").alias("readable")
    )


def process_documents(
    files: DataFrame,
    decoder: Decoder | None,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
) -> DataFrame:
    """Apply `transform` to readable PDFs, writing the result to `table` and unreadable PDFs to `rejected`.

    If `transform` returns an `error` column, documents with a non-null error are also rejected.
    """
    documents = decode_documents(
        filter_pdf_files(files).select("doc_id", "path", "content"), decoder
    )
    results, rejected = transform(readable(documents)), get_unreadable_documents(
        documents
    )
    if "error" in results.columns:
        results, rejected = readable(results), rejected.union(
            get_unreadable_documents(results)
        )
    table, _ = run_concurrently(
        files.sparkSession,
        lambda: store(results, f"{output}/table"),
        lambda: store(rejected, f"{output}/rejected"),
    )
    return table


def chunk_table(
    files: DataFrame,
    output: str,
    max_chars: int = LINE_CHARS,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Write each document's lines as chunks of at most `max_chars` code points."""
    return process_documents(
        files,
        decoder,
        lambda df: chunk_by_line(ensure_parallelism(df), max_chars),
        output,
    )


def layout_table(
    files: DataFrame,
    output: str,
    max_chars: int = BLOCK_CHARS,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Write each document as chunks aligned with its headings, paragraphs, lists and tables."""
    return process_documents(
        files,
        decoder,
        lambda df: layout_chunks(ensure_parallelism(df), max_chars),
        output,
    )
