"""Read and write spreadsheet-compatible CSV: UTF-8 with a BOM, a header, doubled quotes and string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    is_valid_utf8,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hireloom.functions.csv_cells import ends_inside_quotes, parse_record_cells
from hireloom.operators.ordered import (
    OrderedGroups,
    sort_for_write,
    max_before,
    sum_before,
)
from hireloom.operators.skew import sample_key_distribution
from hireloom.runtime import checkpoint, observe_row_count, get_shuffle_partitions
from hireloom.sources.file_trees import scan_tree

BOM = "\ufeff"
ROWS_PER_FILE = 1_000_000
CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2,.zst}"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    folder: str,
    headers: Mapping[str, str],
    order_by: Sequence[str],
    apart_by: Sequence[str] = (),
) -> None:
    """Overwrite `folder` with CSV part files that are sorted by `order_by` when read in file name order.

    `headers` maps the exported columns to their header names. Output is partitioned by `apart_by`,
    and large partitions span several files. Nulls and empty strings are written as empty cells.
    """
    output_cols = [
        col(column).alias(header if i else BOM + header)
        for i, (column, header) in enumerate(headers.items())
    ]
    # Writing many small partition directories is slow regardless of data size, so parallelize it.
    num_partitions = get_shuffle_partitions(df.sparkSession) if apart_by else None
    (
        sort_for_write(df, [*apart_by, *order_by], num_partitions)
        .select(*apart_by, *output_cols)
        .write.mode("overwrite")
        .partitionBy(*apart_by)
        .options(
            maxRecordsPerFile=ROWS_PER_FILE,
            partitionOverwriteMode="static",
            **_CSV_OPTIONS,
        )
        .csv(folder, emptyValue="", lineSep="\n")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    apart_by: Sequence[str] = (),
    quarantine: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory tree as strings, with `headers` mapping output columns to header names.

    Each file is parsed using its own header, and records end at LF or CRLF. `row_no` numbers the
    records from 1 in file order, within each `apart_by` partition. Empty or missing cells are null.
    Malformed records are retained, with the error in `fault`. If `quarantine` is given, files that
    are not user CSV files are listed in that folder.

    Raises ValueError if an unpartitioned path has no CSV file, or if a file lacks a valid header
    with all required columns.
    """
    tree = scan_tree(spark, path, CSV_GLOB, quarantine)
    if not tree.count and not apart_by:
        raise ValueError(f"{path} holds no CSV file")
    partition_cols = {
        name: regexp_extract("file", f".*/{name}=([^/]*)/", 1).try_cast("bigint")
        for name in apart_by
    }
    records_df, get_record_count = observe_row_count(
        _parse_records(tree.lines.withColumns(partition_cols), apart_by)
    )
    records_df = checkpoint(records_df)
    valid_header = when((col("record_no") == 1) & isnull("fault"), col("cells"))
    files_df = records_df.groupBy(*apart_by, "file").agg(
        coalesce(F.max(valid_header), array()).alias("header"),
        (F.max("record_no") - 1).alias("rows"),
    )
    files_df = _in_name_order(
        files_df.select(
            struct(lit(0), *apart_by).alias("part"), "file", "header", "rows"
        )
    )
    missing_headers = array_except(lit(list(headers.values())), "header")
    if (
        invalid_file := files_df.filter(size(missing_headers) > 0)
        .select("file", array_join(missing_headers, ", "))
        .first()
    ):
        raise ValueError("{} has no column {}".format(*invalid_file))
    partition_groups = OrderedGroups(files_df, ["part"], ["place"], tree.count)
    files_df = partition_groups.annotate(
        files_df, stored=True, before=sum_before(col("rows"))
    ).select("file", "header", "before")
    # Spark estimates the records' size from their file listing and would otherwise broadcast them.
    files_df = files_df.hint("shuffle_hash")
    joined_df = sample_key_distribution(
        records_df, ["file"], total=get_record_count()
    ).join(records_df.filter("record_no > 1"), files_df, ["record_no"])
    extra_cells_error = when(
        size("cells") > size("header"), "more cells than the header"
    )
    return joined_df.select(
        *apart_by,
        (col("before") + col("record_no") - 1).alias("row_no"),
        *(
            get("cells", array_position("header", name).cast("int") - 1).alias(c)
            for c, name in headers.items()
        ),
        coalesce("fault", extra_cells_error).alias("fault"),
    )


def require_well_formed(df: DataFrame) -> DataFrame:
    """Drop the `fault` column from a `read_csv` result, raising ValueError if any record is malformed."""
    if malformed_row := df.dropna(subset="fault").first():
        raise ValueError(
            f"CSV record {malformed_row.row_no} is malformed: {malformed_row.fault}"
        )
    return df.drop("fault")


def _parse_records(lines: DataFrame, apart_by: Sequence[str]) -> DataFrame:
    """Parse lines into `cells` per file and 1-based `record_no`; leading empty lines form record 0.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value. The state at
    the start of a line is therefore determined by the last reset and the number of toggles since.
    """
    line, toggle_count = col("line"), col("flips")
    opens_quote = ends_inside_quotes(line)
    stays_quoted = ends_inside_quotes(concat(lit('"'), line))
    lines, get_line_count = observe_row_count(
        lines.withColumns({"opens": opens_quote, "stays_open": stays_quoted})
    )
    lines = checkpoint(lines)
    opens_quote = col("opens")
    stays_quoted = col("stays_open")
    file_groups = OrderedGroups(lines, ["file"], ["split", "place"], get_line_count())
    lines = file_groups.annotate(
        lines, stored=True, flips=sum_before(opens_quote & ~stays_quoted)
    )
    reset_state = struct(
        "split", "place", (opens_quote.cast("int") - toggle_count).alias("state")
    )
    lines = file_groups.annotate(
        lines, settled=max_before(when(opens_quote == stays_quoted, reset_state))
    )
    lines = lines.withColumn(
        "inside", (zeroifnull("settled.state") + toggle_count) % 2 == 1
    )
    is_record_start = ~col("inside") & ~line.isin("", "\r")
    lines = file_groups.annotate(lines, begun=sum_before(is_record_start))
    record_lines = collect_list(
        when(is_record_start | col("inside"), struct("split", "place", "line"))
    )
    record_text = array_join(sort_array(record_lines)["line"], "\n")
    parse_error = when(~is_valid_utf8(record_text), "not valid UTF-8").when(
        ends_inside_quotes(record_text), "unclosed quote"
    )
    return lines.groupBy(
        *apart_by,
        "file",
        (col("begun") + is_record_start.cast("int")).alias("record_no"),
    ).agg(
        parse_record_cells(regexp_replace(record_text, r"\r\z", "")).alias("cells"),
        parse_error.alias("fault"),
    )


def _in_name_order(files: DataFrame) -> DataFrame:
    """Range-sort `files` by the path in `file`, add an increasing `place` column and checkpoint the result.

    Uses natural sort order, so part 100000 follows part 99999.
    """
    padded_path = regexp_replace("file", "([0-9]+)", "0" * 12 + "$1")
    sortable_df = files.withColumn(
        "name", regexp_replace(padded_path, "0*([0-9]{12,})", "$1")
    )
    return checkpoint(
        sort_for_write(sortable_df, ["name", "file"]).withColumn(
            "place", monotonically_increasing_id()
        )
    )
