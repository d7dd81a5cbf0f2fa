"""Split decoded documents into ordered chunks, by line or by layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    flatten,
    lag,
    last,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hireloom.functions.text import nonblank_items, pieces, strip
from hireloom.operators.ordered import add_row_numbers

LINE_CHARS = 200
BLOCK_CHARS = 800

# Patterns that classify a stripped line by block kind; anything else is a paragraph.
_LINE_KIND_PATTERNS = {
    "heading": r"\A(?:\[[^\]]{1,60}\]|【[^】]{1,60}】|#{1,6} .+|[■□◆◇▶] ?.{1,60}|[A-Z][A-Z &/]{3,40})\z",
    "table": r"\|.*\||\t",
    "list": r"\A(?:[•·◦▪]|[-*] |[0-9]{1,2}[.)] )",
}


def chunk_by_line(documents: DataFrame, max_chars: int = LINE_CHARS) -> DataFrame:
    """Split each stripped, non-blank line into chunks of at most `max_chars`, numbered per document.

    Chunks are numbered within the document's row, which avoids a shuffle.
    """

    def chunk_page(page: Column, index: Column) -> Column:
        page_chunks = _split_page_into_chunks(page, max_chars)
        return transform(
            page_chunks,
            lambda text: struct((index + 1).alias("page_no"), text.alias("text")),
        )

    chunks_df = documents.select(
        "doc_id", posexplode(flatten(transform("pages", chunk_page)))
    )
    return chunks_df.select("doc_id", (col("pos") + 1).alias("chunk_no"), "col.*")


def chunk_scan_pages(pages: DataFrame, max_chars: int = LINE_CHARS) -> DataFrame:
    """Chunk scans stored as one row per page, like `chunk_by_line`, without collecting a scan into one row."""
    chunks_df = pages.select(
        "scan_id",
        "page_no",
        posexplode(_split_page_into_chunks(col("text"), max_chars)),
    )
    numbered_df = add_row_numbers(
        chunks_df, ["page_no", "pos"], "chunk_no", within=["scan_id"]
    )
    return numbered_df.select(
        "scan_id", col("chunk_no").cast("int"), col("col").alias("text")
    )


def _split_page_into_chunks(page: Column, max_chars: int) -> Column:
    return flatten(
        transform(
            nonblank_items(split(page, "\n")), lambda line: pieces(line, max_chars)
        )
    )


def layout_chunks(documents: DataFrame, max_chars: int = BLOCK_CHARS) -> DataFrame:
    """Chunk documents by heading, paragraph, list and table, tagging each chunk with its `section` heading.

    A block is a run of consecutive non-blank lines of the same `kind`, and may span a page break. An
    oversized block is split at a line break if possible, otherwise after a sentence, otherwise between words.
    """
    if max_chars < 1:
        raise ValueError(f"the piece length must be at least 1, not {max_chars}")
    span = f"\\S.{{0,{max_chars - 1}}}"
    chunk_pattern = (
        rf"(?s){span}\z|{span}(?=\n)|{span}(?<=[.!?])(?=\s)|{span}(?=\s)|{span}"
    )
    blocks_df = (
        _classify_lines(documents)
        .groupBy("doc_id", "block_no", "kind", "section")
        .agg(
            F.min("page_no").alias("page_no"),
            sort_array(collect_list(struct("page_no", "line_no", "line"))).alias(
                "lines"
            ),
        )
    )
    chunks = nonblank_items(
        regexp_extract_all(array_join("lines.line", "\n"), lit(chunk_pattern), 0)
    )
    chunk_no = row_number().over(
        Window.partitionBy("doc_id").orderBy("block_no", "part")
    )
    return blocks_df.select("*", posexplode(chunks).alias("part", "text")).select(
        "doc_id", chunk_no.alias("chunk_no"), "page_no", "kind", "section", "text"
    )


def _classify_lines(documents: DataFrame) -> DataFrame:
    """Return the non-blank lines with their `kind`, `block_no` and `section`.

    Each window partition holds the lines of one document, which already fit in a single input row.
    """
    line, kind = col("line"), col("kind")
    kind_expr = when(line == "", "blank")
    for name, pattern in _LINE_KIND_PATTERNS.items():
        kind_expr = kind_expr.when(line.rlike(pattern), name)
    doc_window = Window.partitionBy("doc_id").orderBy("page_no", "line_no")
    is_block_start = (kind == "heading") | ~kind.eqNullSafe(lag(kind).over(doc_window))
    return (
        documents.select("doc_id", posexplode("pages").alias("index", "page"))
        .select(
            "doc_id",
            (col("index") + 1).alias("page_no"),
            posexplode(transform(split(strip("page"), "\n"), strip)).alias(
                "line_no", "line"
            ),
        )
        .withColumn("kind", kind_expr.otherwise("paragraph"))
        .withColumn("block_no", count_if(is_block_start).over(doc_window))
        .withColumn(
            "section", last(when(kind == "heading", line), True).over(doc_window)
        )
        .filter(kind != "blank")
    )
