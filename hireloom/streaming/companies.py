"""Streaming jobs that maintain company lists and profiles from a running crawler's output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hireloom.operators import listings
from hireloom.operators.extraction import Field
from hireloom.operators.fetch_log import (
    FETCH_ORDER,
    get_latest_profiles,
    failure_reason,
    is_good,
)
from hireloom.operators.ordered import OrderedGroups
from hireloom.runtime import checkpoint, run_concurrently
from hireloom.sources.keyed_table import DerivedTable, KeyedTable
from hireloom.streaming.runner import StreamJob, start


def start_company_directory_stream(
    pages: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Start a stream that maintains each crawl's distinct companies from result pages arriving in any order.

    Each page is parsed once. A late page can change where pagination ends, so a crawl's list is
    recomputed whenever it receives a page, which may insert or delete rows.
    """
    spark = pages.sparkSession
    link_schema = "crawl_id bigint, url string, name string, page_no int"
    directory_table = DerivedTable(
        facts=KeyedTable(
            spark,
            f"{output}/pages",
            listings.PARSED_SCHEMA,
            listings.PAGE_KEY,
            listings.PAGE_ORDER,
        ),
        result=KeyedTable(spark, f"{output}/lists", link_schema, ["crawl_id", "url"]),
        scope=["crawl_id"],
        derive=_derive_company_directory,
        shrinks=True,
    )
    query = start(
        pages,
        lambda batch: directory_table.merge(listings.get_latest_listings(batch)),
        output,
        every,
    )
    return StreamJob(query, directory_table)


def _derive_company_directory(parsed: DataFrame) -> DataFrame:
    parsed = checkpoint(parsed)
    marked_pages = listings.mark_pagination_stops(
        parsed, OrderedGroups(parsed, ["crawl_id"], ["page_no"])
    )
    return listings.deduplicate_links(listings.explode_kept_entries(marked_pages))


def start_latest_profiles_stream(
    fetches: DataFrame, fields: Sequence[Field], output: str, every: str | None = None
) -> StreamJob:
    """Start a stream that upserts the profile from each URL's latest successful fetch and records failed fetches."""
    spark = fetches.sparkSession
    fetch_ddl = "url string, fetch_id bigint, fetched_at timestamp"
    fields_ddl = ", ".join(f"`{field.name}` string" for field in fields)
    profiles_table = KeyedTable(
        spark, f"{output}/profiles", f"{fetch_ddl}, {fields_ddl}", ["url"], FETCH_ORDER
    )
    rejected_table = KeyedTable(
        spark, f"{output}/rejected", f"{fetch_ddl}, reason string", ["fetch_id"]
    )

    def upsert_batch(batch: DataFrame) -> None:
        failed_fetches = batch.filter(~is_good()).select(
            "url", *FETCH_ORDER, failure_reason().alias("reason")
        )
        run_concurrently(
            spark,
            lambda: profiles_table.upsert(get_latest_profiles(batch, fields)),
            lambda: rejected_table.upsert(failed_fetches.distinct()),
        )

    return StreamJob(
        start(fetches, upsert_batch, output, every), profiles_table, rejected_table
    )
