"""Queries for saved company searches, their result pages and the link lists derived from them."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import listings
from hireloom.operators.ordered import split_into_ranges
from hireloom.plans import crawl_reports, directory, live_crawl
from hireloom.queries import NUM_LOADS
from hireloom.runtime import create_scratch_folder
from hireloom.sources.tables import read_table, read_tables, stream_table
from hireloom.streaming.companies import start_company_directory_stream

# Default search: large, mid-sized and small IT and telecommunications companies in Seongnam.
DEFAULT_SEARCH_FILTERS = {
    "industry": ["IT・통신"],
    "province": ["경기"],
    "city": ["성남시"],
    "size_class": ["대기업", "중견기업", "중소기업"],
}


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed companies that match the default search filters."""
    links_df = read_table(spark, data_dir, "company_links")
    return listings.facet_filter(links_df, DEFAULT_SEARCH_FILTERS).select(
        "link_id", "name", "url", "size_class"
    )


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known companies that each crawl is expected to find."""
    return crawl_reports.count_expected_matches(
        *read_tables(spark, data_dir, "crawls", "company_links")
    )


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and link of each card on every stored result page."""
    return directory.cards(read_table(spark, data_dir, "listing_pages"))


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names on the latest version of each page and whether it duplicates the previous page."""
    pages_df = listings.paginate(read_table(spark, data_dir, "listing_pages"))
    return pages_df.select(
        "crawl_id", "page_no", "cards", "names", "has_next", "repeats"
    )


def pagination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each crawl's pagination ended."""
    return crawl_reports.summarize_pagination(
        *read_tables(spark, data_dir, "crawls", "listing_pages")
    )


def follow_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each crawl's pages by following their next-page links."""
    return crawl_reports.follow_next_links(read_table(spark, data_dir, "listing_pages"))


def crawl_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recrawl each saved search against a replay of all stored pages and return the requests made."""
    crawls_df, pages_df = read_tables(spark, data_dir, "crawls", "listing_pages")
    start_urls = live_crawl.get_start_urls(crawls_df, pages_df)
    site = live_crawl.build_replayed_site(pages_df)
    return live_crawl.crawl_searches(
        start_urls, site, create_scratch_folder(spark, "searches")
    )


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the ordered company names and links of each crawl."""
    pages_df = read_table(spark, data_dir, "listing_pages")
    return directory.export_company_directory(
        pages_df, create_scratch_folder(spark, "directory")
    )


def directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all crawls and return the resulting company directory."""
    directory_table = directory.StoredDirectory(
        spark, create_scratch_folder(spark, "directory")
    )
    for batch_df in split_into_ranges(
        read_table(spark, data_dir, "listing_pages"), "crawl_id", NUM_LOADS
    ):
        directory_table.merge(batch_df)
    return directory_table.read()


def stream_company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's distinct companies, maintained incrementally from a stream of pages."""
    pages_stream = stream_table(spark, data_dir, "listing_pages")
    return start_company_directory_stream(
        pages_stream, create_scratch_folder(spark, "lists")
    ).finish()


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies added or removed between consecutive crawls of a search."""
    return crawl_reports.diff_consecutive_crawls(
        *read_tables(spark, data_dir, "crawls", "listing_pages")
    )


def approx_listed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of crawled companies by industry and month."""
    return crawl_reports.estimate_distinct_links(
        *read_tables(spark, data_dir, "crawls", "listing_pages")
    )


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all link lists and deduplicate by URL."""
    return directory.merge_lists(read_table(spark, data_dir, "company_links"))


def link_list_csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the link lists to CSV and read them back."""
    output_dir = create_scratch_folder(spark, "lists")
    directory.write_lists(read_table(spark, data_dir, "company_links"), output_dir)
    return directory.read_lists(spark, output_dir)
