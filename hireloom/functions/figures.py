"""Parse numbers from the display formats used on Korean company pages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate, when

# Korean number units, in the order they appear in an amount.
UNITS = {"조": 10**12, "억": 10**8, "만": 10**4}

_NUMBER = "([0-9]{1,6})"
_AMOUNT = r"\A(?=[0-9])" + "".join(f"(?:{_NUMBER}{unit})?" for unit in UNITS) + r"원\z"
_HEADCOUNT = rf"\A{_NUMBER}명\z"


def _strip_separators(shown: Column | str) -> Column:
    return translate(shown, ", ", "")


def amount_won(shown: Column | str) -> Column:
    """Parse an amount like `1조 2,300억원` into won; return null for ranges, placeholders and other text."""
    text = _strip_separators(shown)
    unit_amounts = (
        coalesce(regexp_extract(text, _AMOUNT, group).try_cast("bigint"), lit(0))
        * multiplier
        for group, multiplier in enumerate(UNITS.values(), start=1)
    )
    return when(text.rlike(_AMOUNT), sum(unit_amounts))


def headcount(shown: Column | str) -> Column:
    """Parse a headcount like `1,204명`; return null for any other format."""
    return regexp_extract(_strip_separators(shown), _HEADCOUNT, 1).try_cast("bigint")
