"""Text column expressions that handle all Unicode whitespace and measure length in code points."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    isnotnull,
    lit,
    regexp_count,
    regexp_extract_all,
    substring,
    transform,
)

# The characters that Python's str.strip removes; Spark's trim only removes ASCII spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from `text`."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Return whether `text` contains a non-whitespace character; false for null."""
    return isnotnull(text) & (strip(text) != "")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def nonblank_items(items: Column | str) -> Column:
    """Strip each array item and drop the blank ones, preserving order and duplicates."""
    return F.filter(transform(items, strip), lambda item: item != "")


def join_nonblank(items: Column | str, separator: str = ", ") -> Column:
    """Join the non-blank items of an array into one string."""
    return array_join(nonblank_items(items), separator)


def preview(text: Column | str, length: Column | int) -> Column:
    """Truncate `text` to `length` characters for a report, always appending an ellipsis."""
    return concat(substring(text, 1, length), lit("..."))


def words(text: Column | str) -> Column:
    """Split `text` into words on whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)


def sentence_count(text: Column | str) -> Column:
    """Count each `.`, `!` or `?` followed by whitespace or the end of the text, with a minimum of 1."""
    return greatest(regexp_count(text, lit(f"[.!?](?![^{WHITESPACE}])")), lit(1))


def pieces(text: Column | str, length: int) -> Column:
    """Split `text` into consecutive chunks of `length` code points; the last may be shorter."""
    if length < 1:
        raise ValueError(f"the piece length must be at least 1, not {length}")
    return regexp_extract_all(text, lit(f"(?s).{{1,{length}}}+"), 0)


def render_template(template: str, **slots: Column) -> Column:
    """Substitute the `{name}` placeholders of a template in a single pass.

    Other braces are treated as literals, and substituted values are never expanded again.
    """
    if not slots:
        return lit(template)
    parts = re.split(r"\{(" + "|".join(slots) + r")\}", template)
    return concat(
        *(slots[part] if i % 2 else lit(part) for i, part in enumerate(parts))
    )
