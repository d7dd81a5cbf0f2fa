"""Parse search result pages and detect where each crawl's pagination ends."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    get,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hireloom.operators.extraction import Field, match_fields
from hireloom.operators.ordered import OrderedGroups, lag, sum_before
from hireloom.operators.ranking import earliest_per_group, latest_per_group
from hireloom.operators.skew import ensure_parallelism

PAGE_KEY = ["crawl_id", "page_no"]
PAGE_ORDER = ["fetched_at", "page_id"]
PARSED_SCHEMA = (
    "page_id bigint, crawl_id bigint, page_no int, url string, fetched_at timestamp, cards int, "
    "entries array<struct<card_no: int, name: string, url: string>>, has_next boolean, "
    "next_url string"
)


@dataclass(frozen=True)
class ListingLayout:
    """CSS selectors for a result page: each `card`, the company `link` within a card and the `next_link`."""

    card: str
    link: str
    next_link: str

    def fields(self) -> list[Field]:
        """Return the fields to extract from a result page."""
        return [
            Field("card_names", self.link, within=self.card),
            Field("card_links", self.link, "href", within=self.card),
            Field("next_links", self.next_link, "href"),
        ]


# Selectors for the company search pages that the jobs crawl by default.
RESULT_PAGE = ListingLayout(
    card="#contents2 > div.corp_sch_result2 > ul > li",
    link="div.txt > p.name > a",
    next_link="#contents2 > div.corp_sch_result2 > p > a.ico.next",
)


def facet_filter(df: DataFrame, facets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Keep the rows that match one of the values of every facet. Facets with no values are ignored."""
    for column, values in facets.items():
        if values:
            df = df.filter(col(column).isin(list(values)))
    return df


def parse_listings(
    pages: DataFrame, scan: DataFrame | None = None, layout: ListingLayout = RESULT_PAGE
) -> DataFrame:
    """Parse each page that has HTML into its number of `cards`, its `entries` and its next-page link.

    Pages are rarely fetched twice, so they are parsed on the map side and only the small results
    are shuffled. If `pages` is a derived DataFrame, pass its source table as `scan`.
    """
    passthrough_columns = ["page_id", *PAGE_KEY, "url", "fetched_at"]
    loaded_pages = ensure_parallelism(
        pages.filter(isnotnull("html")).select(*passthrough_columns, "html"), scan
    )

    def build_entry(names: Column, index: Column) -> Column:
        link = get(get("card_links", index), 0)
        return struct(
            (index + 1).alias("card_no"), get(names, 0).alias("name"), link.alias("url")
        )

    entries = F.filter(
        transform("card_names", build_entry), lambda card: card["name"].isNotNull()
    )
    return match_fields(loaded_pages, layout.fields()).select(
        *passthrough_columns,
        size("card_names").alias("cards"),
        entries.alias("entries"),
        (size("next_links") > 0).alias("has_next"),
        get("next_links", 0).alias("next_url"),
    )


def get_latest_listings(
    pages: DataFrame, scan: DataFrame | None = None, layout: ListingLayout = RESULT_PAGE
) -> DataFrame:
    """Parse the pages and keep the latest loaded version of each page per crawl."""
    return latest_per_group(parse_listings(pages, scan, layout), PAGE_KEY, PAGE_ORDER)


def name_set() -> Column:
    """Return the sorted, distinct entry names of a parsed page."""
    return sort_array(array_distinct("entries.name"))


def stop_reason(is_repeat: Column) -> Column:
    """Return why pagination stops at a page, or null. `is_repeat` flags a duplicate of the previous page."""
    is_empty = col("cards") == 0
    is_last = ~col("has_next")
    return when(is_empty, "no_cards").when(is_last, "no_next").when(is_repeat, "repeat")


def mark_pagination_stops(parsed_pages: DataFrame, crawls: OrderedGroups) -> DataFrame:
    """Add pagination columns to each page, using the ordering defined by `crawls`.

    `names` is the page's set of entry names, and `repeats` is true if it equals the previous page's.
    `stop_reason` is `no_cards`, `no_next`, `repeat` or null. `kept` is true up to and including the
    first page with a stop reason. `entries_before` counts the entries on the crawl's earlier pages.
    """
    pages = crawls.annotate(
        parsed_pages.withColumn("names", name_set()), before=lag(col("names"))
    )
    is_repeat = col("names") == coalesce("before", array().cast("array<string>"))
    pages = crawls.annotate(
        pages.withColumns(
            {"repeats": is_repeat, "stop_reason": stop_reason(is_repeat)}
        ).drop("before"),
        stops=sum_before(isnotnull("stop_reason")),
        entries_before=sum_before(size("entries")),
    )
    return pages.withColumn("kept", col("stops") == 0).drop("stops")


def paginate(
    pages: DataFrame, scan: DataFrame | None = None, layout: ListingLayout = RESULT_PAGE
) -> DataFrame:
    """Parse the latest pages of stored crawls and apply `mark_pagination_stops` in page order."""
    crawls = OrderedGroups(pages if scan is None else scan, ["crawl_id"], ["page_no"])
    return mark_pagination_stops(get_latest_listings(pages, scan, layout), crawls)


def explode_kept_entries(marked_pages: DataFrame) -> DataFrame:
    """Return one row per entry on a `kept` page, with a 1-based `row_no` within the crawl."""
    page_columns = [*PAGE_KEY, *PAGE_ORDER]
    return (
        marked_pages.filter("kept")
        .select(*page_columns, "entries_before", posexplode("entries"))
        .select(
            *page_columns,
            (col("entries_before") + col("pos") + 1).alias("row_no"),
            "col.name",
            "col.url",
        )
    )


def deduplicate_links(entries: DataFrame) -> DataFrame:
    """Keep the first entry per crawl and URL, dropping entries without a URL."""
    entries_with_url = entries.dropna(subset="url").select(
        "crawl_id", "url", "row_no", "name", "page_no"
    )
    return earliest_per_group(entries_with_url, ["crawl_id", "url"], ["row_no"])
