"""Parse CSV text into cells using regular expressions that run in the JVM.

Spark's CSV reader requires files on disk that share the same header and line ending.
Uploads are stored as table rows, and hand-edited files vary in both headers and line endings.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_size,
    concat,
    get,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

# A quote is special only at the start of a cell. Possessive quantifiers keep matching linear-time.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_CELL = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)\r?\n"


def parse_csv_column(content: Column, column_name: str) -> Column:
    """Parse a CSV file into a struct of its `status` and, if that is `ok`, the `cells` in `column_name`.

    The error statuses, in order of precedence, are `empty`, `not_utf8`, `malformed` (an unclosed
    quote, or a record with more cells than the header) and `no_column`. Cells are returned as
    strings; empty or missing cells are null. Empty lines are skipped.
    """
    decoded = content.cast("string")
    text = concat(regexp_replace(decoded, "\\A\ufeff", ""), lit("\n"))
    return (
        when(content.isNull(), _error_result("empty"))
        .when(~is_valid_utf8(decoded), _error_result("not_utf8"))
        .otherwise(
            _evaluate_once(text, lambda value: _parse_csv_text(value, column_name))
        )
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether `line`, which must start a record, ends inside an unclosed quoted cell."""
    return line.contains('"') & ~line.rlike(rf"\A{_CELL}(?:,{_CELL})*+\z")


def parse_record_cells(record: Column) -> Column:
    """Split a record, given without its line ending, into cells. Empty cells are null."""
    return transform(_extract_raw_cells(record), _unquote_cell)


def _extract_raw_cells(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)


def _parse_csv_text(text: Column, column_name: str) -> Column:
    lines = array_remove(regexp_extract_all(text, lit(rf"\G{_RECORD}"), 1), "")
    records = transform(lines, _extract_raw_cells)
    return (
        when(~text.rlike(r"[^\r\n]"), _error_result("empty"))
        .when(~text.rlike(rf"\A(?:{_RECORD})*+\z"), _error_result("malformed"))
        .otherwise(
            _evaluate_once(
                records, lambda value: _parse_csv_records(value, column_name)
            )
        )
    )


def _parse_csv_records(records: Column, column_name: str) -> Column:
    def extract_column(position: Column) -> Column:
        data_rows = F.slice(records, 2, size(records))
        cells = transform(
            data_rows, lambda record: _unquote_cell(get(record, position - 1))
        )
        ok_result = struct(lit("ok").alias("status"), cells.alias("cells"))
        return when(position > 0, ok_result).otherwise(_error_result("no_column"))

    has_extra_cells = array_max(transform(records, array_size)) > size(records[0])
    position = array_position(transform(records[0], _unquote_cell), column_name).cast(
        "int"
    )
    return when(has_extra_cells, _error_result("malformed")).otherwise(
        _evaluate_once(position, extract_column)
    )


def _unquote_cell(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_replace(cell, rf"\A{_QUOTED}", ""))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _error_result(status: str) -> Column:
    return struct(
        lit(status).alias("status"), lit(None).cast("array<string>").alias("cells")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]
