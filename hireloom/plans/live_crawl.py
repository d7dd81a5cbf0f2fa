"""Crawl the result pages of many saved searches in parallel and export the companies found."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    now,
    when,
    xxhash64,
)

from hireloom.operators.extraction import make_page_parser
from hireloom.operators.fetch_log import disable_broadcast
from hireloom.operators.graphs import traverse_from
from hireloom.operators.listings import (
    PAGE_KEY,
    RESULT_PAGE,
    ListingLayout,
    name_set,
    parse_listings,
    stop_reason,
)
from hireloom.operators.ranking import latest_per_group
from hireloom.operators.sites import Follow, LiveSite, PageResponse, ReplayedSite
from hireloom.operators.skew import skew_join
from hireloom.plans.directory import LIST_HEADERS
from hireloom.runtime import checkpoint, stage, store
from hireloom.sources.csv_files import write_csv

PAGE_DELAY_S = 1


def crawl_searches(
    starts: DataFrame,
    site: LiveSite | ReplayedSite,
    output: str,
    layout: ListingLayout = RESULT_PAGE,
) -> DataFrame:
    """Follow next-page links from the `url` of each `search_id` and return one row per request.

    Each row has its page's `names` and `links`. The last row of a search has the `stop_reason`:
    the request `failed`, the page has `no_cards` or `no_next` link, it is a `repeat` of the previous
    page, or its next link would create a `loop`. Pages are written to the `listing_pages` table
    under `output`, and each search's companies to a CSV list under `searches`.
    """
    crawl_pages = (
        _crawl_replayed_pages if isinstance(site, ReplayedSite) else _crawl_live_pages
    )
    pages = crawl_pages(starts.selectExpr("search_id AS crawl_id", "url"), site, layout)
    pages = store(pages, f"{output}/listing_pages.parquet")
    parsed = parse_listings(pages, layout=layout).drop("url")
    requests = checkpoint(pages.select(*PAGE_KEY, "url").join(parsed, PAGE_KEY, "left"))
    companies = requests.select(
        col("crawl_id").alias("search_id"), "page_no", inline("entries")
    )
    write_csv(
        companies,
        f"{output}/searches",
        LIST_HEADERS,
        ["page_no", "card_no"],
        apart_by=["search_id"],
    )
    return _with_stop_reasons(requests)


def get_start_urls(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the start `url` of each `search_id`: the most recently fetched first page across its crawls."""
    order_by = ["fetched_at", "page_id"]
    first_pages = latest_per_group(
        pages.filter(col("page_no") == 1).select("crawl_id", "url", *order_by),
        ["crawl_id"],
        order_by,
    )
    return latest_per_group(
        first_pages.join(crawls.select("crawl_id", "search_id"), "crawl_id"),
        ["search_id"],
        order_by,
    )


def build_replayed_site(pages: DataFrame) -> ReplayedSite:
    """Build a site that replays stored result pages, serving the latest successful fetch of each URL."""
    successful_fetches = pages.dropna(subset="html").select(
        "url", "fetched_at", "html", col("page_id").alias("fetch_id")
    )
    return ReplayedSite(
        successful_fetches.withColumns({"http_status": lit(200), "error": lit("")})
    )


def _to_listing_pages(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join `requests` to `responses` on URL and project to the `listing_pages` schema."""
    return skew_join(
        requests, disable_broadcast(responses), ["url"], ["crawl_id"]
    ).select(
        xxhash64(*PAGE_KEY).alias("page_id"),
        *PAGE_KEY,
        "url",
        coalesce("fetched_at", now()).alias("fetched_at"),
        now().alias("stored_at"),
        "html",
    )


def _crawl_live_pages(
    starts: DataFrame, site: LiveSite, layout: ListingLayout
) -> DataFrame:
    """Crawl a live site. Each task parses the pages it fetches, as next links are not known in advance."""
    requests = site.walk(
        starts.selectExpr("crawl_id AS walker", "url"), _make_next_page_callback(layout)
    )
    responses = ReplayedSite(site.responses(starts.sparkSession)).fetch(
        requests.select("url").distinct()
    )
    return _to_listing_pages(requests.toDF(*PAGE_KEY, "url"), responses)


def _make_next_page_callback(layout: ListingLayout) -> Follow:
    parse_page = make_page_parser(layout.fields())

    def get_next_page(
        url: str, response: PageResponse, previous_names: list[str]
    ) -> tuple[str, list[str]] | None:
        cards, _, next_links = parse_page(
            url, response.html if response.is_good else None
        )
        names = sorted({anchors[0] for anchors in cards if anchors})
        should_continue = (
            cards
            and next_links
            and next_links[0] is not None
            and names != previous_names
        )
        return (next_links[0], names) if should_continue else None

    return get_next_page


def _crawl_replayed_pages(
    starts: DataFrame, site: ReplayedSite, layout: ListingLayout
) -> DataFrame:
    """Crawl a replayed site by graph traversal. All next links are known, so no per-page iteration is needed.

    A node is a URL plus a flag for whether it repeats the previous page. Flagged nodes have no outgoing edges.
    """
    responses = site.fetch(site.fetches.select("url").distinct())
    parsed = parse_listings(
        responses.withColumns(dict.fromkeys(["page_id", *PAGE_KEY], lit(0))),
        site.fetches,
        layout,
    )
    next_url = when(stop_reason(lit(False)).isNull(), col("next_url"))
    pages = stage(
        parsed.select("url", name_set().alias("names"), next_url.alias("next_url"))
    )

    def resolve_target_nodes(transitions: DataFrame) -> DataFrame:
        joined = skew_join(
            transitions.toDF("origin", "url", "before"),
            pages,
            ["url"],
            ["origin"],
            "left",
        )
        return joined.select("origin", expr("struct(url, names <=> before AS repeats)"))

    next_links = pages.dropna(subset="next_url").selectExpr(
        "struct(url, false AS repeats)", "next_url", "names"
    )
    seeds = checkpoint(starts).withColumn("before", array().cast("array<string>"))
    visits = traverse_from(
        resolve_target_nodes(seeds).toDF("walker", "node"),
        resolve_target_nodes(next_links).toDF("node", "successor"),
    )
    requests = stage(
        visits.groupBy("walker", "node.url")
        .agg(F.min("hop"))
        .toDF("crawl_id", "url", "page_no")
    )
    return _to_listing_pages(requests, site.fetch(requests.select("url").distinct()))


def _with_stop_reasons(requests: DataFrame) -> DataFrame:
    page_no = col("page_no")
    empty_array = array().cast("array<string>")
    previous_pages = requests.select(
        "crawl_id", (page_no + 1).alias("page_no"), name_set().alias("names_before")
    )
    next_pages = requests.select(
        "crawl_id", (page_no - 1).alias("page_no"), lit(True).alias("went_on")
    )
    is_repeat = name_set() == coalesce("names_before", empty_array)
    reason = coalesce(
        when(isnull("cards"), "failed"),
        stop_reason(is_repeat),
        when(isnull("went_on"), "loop"),
    )
    return (
        requests.withColumn("has_next", isnotnull("next_url"))
        .join(previous_pages, PAGE_KEY, "left")
        .join(next_pages, PAGE_KEY, "left")
        .select(
            col("crawl_id").alias("search_id"),
            page_no.alias("hop"),
            "url",
            coalesce("entries.name", empty_array).alias("names"),
            coalesce("entries.url", empty_array).alias("links"),
            reason.alias("stop_reason"),
        )
    )
