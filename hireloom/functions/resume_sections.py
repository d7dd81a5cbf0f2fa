"""Extract project counts, certificate counts and months of experience from resume sections."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
)

from hireloom.functions.text import strip

# Section headings, and the bullet that starts an item in the project and certificate sections.
PROJECTS = "[프로젝트]"
CERTIFICATES = "[자격증]"
CAREER = "[경력]"
BULLET = "•"

_MONTH = r"[0-9]{4}\.(?:0[1-9]|1[0-2])"


def split_sections(text: Column) -> Column:
    """Strip each line of `text` and split before each heading (a line in square brackets)."""
    return split(
        array_join(transform(split(text, "\n"), strip), "\n"), r"(?md)^(?=\[.*\]$)"
    )


def get_section_lines(sections: Column | str, heading: str) -> Column:
    """Concatenate all sections with this heading, including the heading line; empty if none match."""
    return array_join(
        F.filter(sections, lambda lines: substring_index(lines, "\n", 1) == heading),
        "\n",
    )


def item_count(lines: Column | str) -> Column:
    """Count the lines that start with a bullet."""
    return regexp_count(lines, lit(f"(?md)^{BULLET}"))


def months_covered(lines: Column | str) -> Column:
    """Count the distinct calendar months covered by `YYYY.MM ~ YYYY.MM` periods at the start of a line.

    Both endpoints are inclusive. A period that ends before it starts contributes no months.
    """

    def parse_period(period_text: Column) -> Column:
        first, last = (
            period_text.substr(pos, 4).cast("int") * 12
            + period_text.substr(pos + 5, 2).cast("int")
            for pos in (1, 11)
        )
        return struct(first.alias("first"), last.alias("last"))

    def merge_period(acc: Column, period: Column) -> Column:
        new_months = greatest(
            period["last"] - greatest(period["first"] - 1, acc["last"]), lit(0)
        )
        return make_accumulator(
            acc["months"] + new_months, greatest(acc["last"], period["last"])
        )

    def make_accumulator(months: Column, last: Column) -> Column:
        return struct(months.alias("months"), last.alias("last"))

    periods = transform(
        regexp_extract_all(lines, lit(f"(?md)^{_MONTH} ~ {_MONTH}"), 0), parse_period
    )
    return aggregate(
        sort_array(periods), make_accumulator(lit(0), lit(0)), merge_period
    )["months"]
