"""Build company lists from search result pages, export them as CSV, and compare and merge them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    inline,
    max_by,
    min_by,
    struct,
)

from hireloom.functions.text import has_text
from hireloom.operators.listings import (
    RESULT_PAGE,
    ListingLayout,
    explode_kept_entries,
    paginate,
    parse_listings,
)
from hireloom.operators.ordered import add_row_numbers
from hireloom.runtime import checkpoint
from hireloom.sources.csv_files import read_csv, require_well_formed, write_csv
from hireloom.sources.keyed_table import DerivedTable, KeyedTable

# Maps link list columns to their CSV headers.
LIST_HEADERS = {"name": "기업명", "url": "링크"}


def cards(pages: DataFrame, layout: ListingLayout = RESULT_PAGE) -> DataFrame:
    """Extract the name and URL of each card with a company anchor from all stored pages."""
    parsed = (
        parse_listings(pages, layout=layout)
        .select("page_id", "crawl_id", "page_no", "entries")
        .distinct()
    )
    return parsed.select("*", inline("entries")).select(
        "page_id", "card_no", "crawl_id", "page_no", "name", "url"
    )


def export_company_directory(
    pages: DataFrame, output: str, layout: ListingLayout = RESULT_PAGE
) -> DataFrame:
    """Export each crawl's names and URLs, up to the end of its pagination, as CSV to `links`.

    A last page that was served twice produces duplicate rows; `merge_lists` deduplicates them.
    """
    entries = explode_kept_entries(paginate(pages, layout=layout)).select(
        "crawl_id", "row_no", "page_no", "name", "url"
    )
    entries = checkpoint(entries)
    write_csv(entries, f"{output}/links", LIST_HEADERS, ["crawl_id", "row_no"])
    return entries


def write_lists(links: DataFrame, output: str) -> None:
    """Export a link table as CSV under `lists`, partitioned by `list_id` and ordered by `link_id`."""
    write_csv(links, f"{output}/lists", LIST_HEADERS, ["link_id"], apart_by=["list_id"])


def read_lists(spark: SparkSession, output: str) -> DataFrame:
    """Read the lists exported by `write_lists`, with `row_no` numbering the rows within each list."""
    return require_well_formed(
        read_csv(spark, f"{output}/lists", LIST_HEADERS, apart_by=["list_id"])
    )


def read_link_list(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read names and URLs from a CSV file or folder, with `link_id` in file order and a `fault` for bad records."""
    return read_csv(spark, path, LIST_HEADERS, quarantine=quarantine).withColumnRenamed(
        "row_no", "link_id"
    )


def merge_lists(links: DataFrame) -> DataFrame:
    """Merge all lists in order, keeping each URL's first row and counting its occurrences and lists."""
    deduplicated = (
        links.filter(has_text("url"))
        .groupBy("url")
        .agg(
            F.min("link_id").alias("link_id"),
            min_by("name", "link_id").alias("name"),
            count("*").alias("copies"),
            count_distinct("list_id").alias("lists"),
        )
    )
    numbered = add_row_numbers(deduplicated, ["link_id"], "row_no")
    return numbered.select("url", "row_no", "link_id", "name", "copies", "lists")


class StoredDirectory:
    """Persistent table of all crawled companies, with their latest names and first and last seen times."""

    def __init__(self, spark: SparkSession, folder: str):
        company_schema = (
            "url string, name string, first_seen timestamp, last_seen timestamp"
        )
        sightings_schema = f"{company_schema}, crawl_id bigint, page_id bigint"
        self._table = DerivedTable(
            facts=KeyedTable(
                spark, f"{folder}/sightings", sightings_schema, ["url", "crawl_id"]
            ),
            result=KeyedTable(
                spark,
                f"{folder}/companies",
                f"{company_schema}, crawls bigint",
                ["url"],
            ),
            scope=["url"],
            derive=_aggregate_companies,
        )

    def merge(self, pages: DataFrame) -> None:
        """Upsert the companies found in `pages`, which must contain complete crawls."""
        recency_key = struct("fetched_at", "page_id", -col("row_no"))
        sightings = (
            explode_kept_entries(paginate(pages))
            .dropna(subset="url")
            .groupBy("url", "crawl_id")
            .agg(
                max_by("name", recency_key).alias("name"),
                max_by("page_id", recency_key).alias("page_id"),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
            )
        )
        self._table.merge(sightings)

    def read(self) -> DataFrame:
        """Return the current directory."""
        return self._table.read()


def _aggregate_companies(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("url").agg(
        max_by("name", struct("last_seen", "page_id")).alias("name"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count("*").alias("crawls"),
    )
