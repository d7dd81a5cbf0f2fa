"""Decode document files into pages and assemble pages into full text."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrow_udf,
    col,
    collect_list,
    greatest,
    is_valid_utf8,
    isnull,
    length,
    lit,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from hireloom.functions.text import null_to_empty
from hireloom.operators.skew import ensure_parallelism
from hireloom.runtime import checkpoint, ship_package

Decoder = Callable[[bytes], Sequence[str]]
"""Converts a file's bytes to one string per page, raising an exception on failure."""

PDF_SUFFIX = ".pdf"
PAGE_BREAK = "\f"

_DECODED_TYPE = pa.struct([("pages", pa.list_(pa.string())), ("error", pa.string())])


def filter_pdf_files(files: DataFrame) -> DataFrame:
    """Return the files whose path ends in `.pdf` (case-sensitive)."""
    return files.filter(col("path").endswith(PDF_SUFFIX))


def decode_documents(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Replace `content` with a `pages` array, or with an `error` if the file cannot be decoded.

    Without a `decoder`, files are treated as UTF-8 text with form feeds between pages (the format
    text extraction tools produce) and are split in the JVM. For batch input, the output of a custom
    decoder is checkpointed so that downstream actions do not recompute it.
    """
    is_empty = zeroifnull(length("content")) == 0
    if decoder is None:
        text = col("content").cast("string")
        error = when(is_empty, "empty file").when(
            ~is_valid_utf8(text), "not valid UTF-8"
        )
        pages = when(error.isNull(), split(text, PAGE_BREAK))
        return files.withColumns({"pages": pages, "error": error}).drop("content")

    @arrow_udf("pages array<string>, error string")
    def decode(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_decode_file(decoder, content.as_py()) for content in contents],
            _DECODED_TYPE,
        )

    ship_package(files.sparkSession)
    decoded = ensure_parallelism(files).withColumn(
        "decoded", decode.asNondeterministic()("content")
    )
    decoded = decoded.select("*", "decoded.*").drop("content", "decoded")
    return decoded if files.isStreaming else checkpoint(decoded)


def _decode_file(decoder: Decoder, content: bytes | None) -> dict:
    if not content:
        return {"error": "empty file"}
    try:
        pages = [page.encode("utf-8", "replace") for page in decoder(content)]
    except ImportError:
        # A missing dependency is not a data error, so fail instead of quarantining every file.
        raise
    except Exception as error:
        return {"error": f"{type(error).__name__}: {error}".encode("utf-8", "replace")}
    return {"pages": pages} if pages else {"error": "no pages"}


def readable(documents: DataFrame) -> DataFrame:
    """Return the documents that were decoded successfully."""
    return documents.filter(isnull("error")).drop("error")


def get_unreadable_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that failed to decode, with the failure `reason`."""
    return documents.dropna(subset="error").select(
        "doc_id", "path", col("error").alias("reason")
    )


def document_text() -> Column:
    """Join a decoded document's `pages` with newlines, including empty pages."""
    return array_join("pages", "\n")


def explode_pages(documents: DataFrame) -> DataFrame:
    """Return one row per page, numbered from 1; an unreadable document yields page 0 with its error."""
    return documents.select("doc_id", "error", posexplode_outer("pages")).select(
        "doc_id",
        zeroifnull(col("pos") + 1).alias("page_no"),
        col("col").alias("text"),
        "error",
    )


def deduplicate_pages(deliveries: DataFrame) -> DataFrame:
    """Return one row per scan and page with its latest `text`, `first_decoded_at` and max `page_count`."""
    return deliveries.groupBy("scan_id", "page_no").agg(
        max_by(null_to_empty("text"), struct("decoded_at", "delivery_id")).alias(
            "text"
        ),
        F.min("decoded_at").alias("first_decoded_at"),
        F.max("page_count").alias("page_count"),
    )


def _collect_scan_pages(deduplicated_pages: DataFrame) -> DataFrame:
    """Collect each scan's sorted `pages`; `announced` holds those numbered 1 to its max `page_count`.

    Each collected list is one document, which has to fit in a single output value anyway.
    """
    page_struct = struct("page_no", "first_decoded_at", "text")
    scans = deduplicated_pages.groupBy("scan_id").agg(
        sort_array(collect_list(page_struct)).alias("pages"),
        F.max("page_count").alias("page_count"),
    )
    pages_in_range = F.filter(
        "pages", lambda page: page["page_no"].between(1, col("page_count"))
    )
    return scans.withColumn("announced", pages_in_range)


def assemble_scans(deduplicated_pages: DataFrame) -> DataFrame:
    """Concatenate each scan's received pages and count the expected pages that are missing."""
    return _collect_scan_pages(deduplicated_pages).select(
        "scan_id",
        size("pages").alias("pages"),
        (greatest("page_count", lit(0)) - size("announced")).alias("missing_pages"),
        array_join("pages.text", "\n").alias("text"),
    )


def get_complete_scans(deduplicated_pages: DataFrame) -> DataFrame:
    """Return the scans that have all expected pages, with their full text and completion time."""
    page_count = col("page_count")
    return (
        _collect_scan_pages(deduplicated_pages)
        .filter((page_count >= 1) & (size("announced") == page_count))
        .select(
            "scan_id",
            "page_count",
            array_max("announced.first_decoded_at").alias("completed_at"),
            array_join("announced.text", "\n").alias("text"),
        )
    )
