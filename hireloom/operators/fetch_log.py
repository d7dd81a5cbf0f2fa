"""Derive the fetch status and latest page of each URL from the fetch log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from hireloom.functions.text import has_text
from hireloom.operators.extraction import Field, extract_profiles
from hireloom.operators.key_sets import KeySet
from hireloom.operators.ranking import latest_per_group
from hireloom.operators.skew import ensure_parallelism

FETCH_ORDER = ["fetched_at", "fetch_id"]
REDIRECT_STATUSES = (301, 302)


def is_good() -> Column:
    """Check whether a fetch succeeded (status 200 and non-null HTML). The result is never null."""
    return col("http_status").eqNullSafe(200) & isnotnull("html")


def redirect_target() -> Column:
    """Return the redirect URL, or null if the fetch was not redirected."""
    return when(col("http_status").isin(*REDIRECT_STATUSES), col("redirect_to"))


def failure_reason() -> Column:
    """Return the reason a fetch failed, or null if it succeeded."""
    status = col("http_status")
    return (
        when(is_good(), None)
        .when(status == 200, "no content")
        .when(status.isNotNull(), concat(lit("HTTP "), status))
        .when(has_text("error"), col("error"))
        .otherwise("network failure")
    )


def get_distinct_urls(links: DataFrame) -> DataFrame:
    """Return the distinct non-blank URLs in `links`, without normalizing them."""
    return links.filter(has_text("url")).select("url").distinct()


def get_latest_fetches(fetches: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the latest fetch for each of the distinct `urls`, omitting URLs that were never fetched.

    Fetch IDs are selected from a narrow projection first, so the selected rows' HTML is shuffled
    once and almost all other HTML is filtered out before the shuffle.
    """
    latest = latest_per_group(
        fetches.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER
    ).join(urls, "url", "left_semi")
    latest_ids = KeySet(latest, "fetch_id")
    pages = latest_per_group(latest_ids.screen(fetches), ["url"], FETCH_ORDER)
    return pages if latest_ids.screens_exactly else pages.join(urls, "url", "left_semi")


def with_latest_fetch(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left join each of the distinct `urls` to its latest fetch."""
    return urls.join(
        disable_broadcast(get_latest_fetches(fetches, urls)), "url", "left"
    )


def disable_broadcast(pages: DataFrame) -> DataFrame:
    """Hint a sort-merge join if `pages` has HTML, which compresses so well that Spark underestimates its size."""
    return pages.hint("merge") if "html" in pages.columns else pages


def get_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return successful fetches, partitioned for parallel parsing. Duplicate deliveries are not removed."""
    return ensure_parallelism(
        fetches.filter(is_good()).select("url", *FETCH_ORDER, "html")
    )


def get_latest_pages(fetches: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Return the latest successful fetch per URL (or per one of the distinct `urls`), partitioned for parsing."""
    successful = fetches.filter(is_good()).select("url", *FETCH_ORDER, "html")
    return ensure_parallelism(
        (
            latest_per_group(successful, ["url"], FETCH_ORDER)
            if urls is None
            else get_latest_fetches(successful, urls)
        ),
        successful,
    )


def get_latest_profiles(
    fetches: DataFrame, fields: Sequence[Field], urls: DataFrame | None = None
) -> DataFrame:
    """Extract a profile from each URL's latest page. Older fetches are dropped before parsing."""
    return extract_profiles(get_latest_pages(fetches, urls), fields)
