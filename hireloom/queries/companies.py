"""Queries for company page crawling, profile extraction and link maintenance."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.extraction import Field, match_fields
from hireloom.operators.ordered import split_into_ranges
from hireloom.operators.sites import ReplayedSite
from hireloom.operators.skew import ensure_parallelism
from hireloom.plans import (
    detail_crawl,
    estimators,
    link_upkeep,
    profile_reports,
    profiles,
)
from hireloom.queries import NUM_LOADS
from hireloom.queries.inputs import load_fetches_and_fields
from hireloom.runtime import create_scratch_folder, store
from hireloom.sources.tables import read_table, read_tables, stream_table
from hireloom.streaming.companies import start_latest_profiles_stream

RECRAWL_START = datetime(2025, 6, 1, tzinfo=UTC)
ARTICLE_FIELDS = (
    Field("heading", "article > h1"),
    Field("menu", "nav > ul > li > a", multi=True),
    Field("first_link", "nav > ul > li > a", "href"),
    Field("image_url", "img", "src"),
)


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store the response for each listed URL."""
    links, fetches = read_tables(spark, data_dir, "company_links", "company_pages")
    return link_upkeep.fetch_pages(
        links, ReplayedSite(fetches), create_scratch_folder(spark, "pages")
    )


def recrawl_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recrawl from a snapshot of the fetch log as of `RECRAWL_START` and return the refreshed profiles."""
    (fetches, fields), output = load_fetches_and_fields(
        spark, data_dir
    ), create_scratch_folder(spark, "recrawl")
    log_path = f"{output}/company_pages.parquet"
    prior_fetches = store(
        fetches.filter(fetches["fetched_at"] < RECRAWL_START), log_path
    )
    links = read_table(spark, data_dir, "company_links")
    site = ReplayedSite(fetches, log_path, RECRAWL_START)
    return link_upkeep.recrawl(
        links, prior_fetches, site, fields, output, RECRAWL_START
    )


def signed_in_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's outcome in an authenticated crawl, replaying the site from its earliest fetches."""
    links, (fetches, fields) = read_table(
        spark, data_dir, "company_links"
    ), load_fetches_and_fields(spark, data_dir)
    return detail_crawl.run_authenticated_crawl(
        links, ReplayedSite(fetches), fields, create_scratch_folder(spark, "crawl")
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of each selector for each successful fetch."""
    return profiles.get_field_matches(*load_fetches_and_fields(spark, data_dir))


def web_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the heading, menu, first link and first image from generic web pages."""
    matched = match_fields(
        ensure_parallelism(read_table(spark, data_dir, "pages")), ARTICLE_FIELDS
    )
    field_cols = (
        (f.items() if f.multi else f.value()).alias(f.name) for f in ARTICLE_FIELDS
    )
    return matched.select("page_id", *field_cols)


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profile of each listed company that has a page."""
    links = read_table(spark, data_dir, "company_links").select(
        "link_id", "url", "name"
    )
    output = create_scratch_folder(spark, "profiles")
    return profiles.export_company_profiles(
        links, *load_fetches_and_fields(spark, data_dir), output
    )


def crawl_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles of the companies found by each search's latest crawl."""
    crawls, pages = read_tables(spark, data_dir, "crawls", "listing_pages")
    output = create_scratch_folder(spark, "profiles")
    return profiles.crawl_to_profiles(
        crawls, pages, *load_fetches_and_fields(spark, data_dir), output
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetches in batches, in arrival order, and return the stored profiles."""
    fetches, fields = load_fetches_and_fields(spark, data_dir)
    profile_table = profiles.StoredProfiles(
        spark, create_scratch_folder(spark, "profiles"), fields
    )
    for batch in split_into_ranges(fetches, "stored_at", NUM_LOADS):
        profile_table.merge(batch)
    return profile_table.read()


def stream_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and return the latest profile per URL."""
    _, fields = load_fetches_and_fields(spark, data_dir)
    fetches = stream_table(spark, data_dir, "company_pages")
    return start_latest_profiles_stream(
        fetches, fields, create_scratch_folder(spark, "profiles")
    ).finish()


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of each company field with its validity period."""
    return profiles.build_change_history(
        *load_fetches_and_fields(spark, data_dir),
        create_scratch_folder(spark, "history"),
    )


def profile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salaries, revenues and headcounts into numeric values."""
    return profile_reports.parse_profile_amounts(
        *load_fetches_and_fields(spark, data_dir)
    )


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median salary by category and company type."""
    return profile_reports.compute_salary_benchmarks(
        *load_fetches_and_fields(spark, data_dir)
    )


def top_employers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten employers in each city by entry-level salary."""
    return profile_reports.rank_top_employers(*load_fetches_and_fields(spark, data_dir))


def keywords_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each keyword within each category."""
    return profile_reports.compute_keyword_lift(
        *load_fetches_and_fields(spark, data_dir)
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords used by at least 1% of companies, with approximate counts."""
    return profile_reports.find_frequent_keywords(
        *load_fetches_and_fields(spark, data_dir)
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field's selector matched per week."""
    return profile_reports.compute_selector_health(
        *load_fetches_and_fields(spark, data_dir)
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that the next crawl needs to fetch."""
    links = read_table(spark, data_dir, "company_links")
    return link_upkeep.refetch_queue(links, *load_fetches_and_fields(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed URL to its final redirect target."""
    return link_upkeep.resolve_redirects(
        *read_tables(spark, data_dir, "company_links", "company_pages")
    )


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the URLs that belong to the same employer."""
    return link_upkeep.group_company_urls(*load_fetches_and_fields(spark, data_dir))


def company_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each company with a business summary."""
    output = create_scratch_folder(spark, "categories")
    return estimators.predict_company_categories(
        *load_fetches_and_fields(spark, data_dir), output
    ).predictions


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the average salary for each company with a profile."""
    output = create_scratch_folder(spark, "salaries")
    return estimators.predict_average_salaries(
        *load_fetches_and_fields(spark, data_dir), output
    ).predictions
