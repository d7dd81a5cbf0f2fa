"""Reports on crawls of saved searches: pagination outcomes, result changes and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hireloom.functions.dates import utc_month
from hireloom.functions.text import has_text, null_to_empty
from hireloom.operators.graphs import walk
from hireloom.operators.listings import (
    get_latest_listings,
    explode_kept_entries,
    mark_pagination_stops,
    paginate,
    parse_listings,
)
from hireloom.operators.ordered import OrderedGroups, lead, lag
from hireloom.operators.ranking import latest_per_group
from hireloom.operators.skew import skew_join
from hireloom.runtime import checkpoint

FACETS = ["industry", "province", "city", "size_class"]
# 2^14 HyperLogLog registers give a relative error of about 0.8 percent.
_SKETCH_BITS = 14


def summarize_pagination(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each crawl's stop page, stop reason and counts of kept, dropped and missing pages."""
    is_kept, page_no = col("kept"), col("page_no")
    stop_page = when(is_kept & isnotnull("stop_reason"), page_no)
    kept_page_no = when(is_kept & (page_no >= 1), page_no)
    summary = (
        paginate(pages)
        .groupBy("crawl_id")
        .agg(
            F.max(stop_page).alias("stop_page"),
            max_by("stop_reason", stop_page).alias("stop_reason"),
            count_if(is_kept).alias("pages_kept"),
            count_if(~is_kept).alias("pages_dropped"),
            (F.max(kept_page_no) - count(kept_page_no)).alias("pages_missing"),
        )
    )
    defaults = {
        "stop_reason": "unfinished",
        "pages_kept": 0,
        "pages_dropped": 0,
        "pages_missing": 0,
    }
    return crawls.select("crawl_id").join(summary, "crawl_id", "left").fillna(defaults)


def follow_next_links(pages: DataFrame) -> DataFrame:
    """Return the pages visited by following next links from page 1, with the stop reason.

    In addition to the pagination stop reasons, a traversal ends at a `dead_end` or before
    revisiting a page (`loop`).
    """
    listings = checkpoint(get_latest_listings(pages))
    successors = listings.groupBy("crawl_id", col("url").alias("next_url")).agg(
        F.min("page_no").alias("successor")
    )
    linked_pages = skew_join(
        listings, successors, ["crawl_id", "next_url"], ["page_no"], "left"
    )
    visited_pages = checkpoint(walk(linked_pages, "crawl_id", "page_no", start=1))
    crawl_groups = OrderedGroups(visited_pages, ["crawl_id"], ["hop"])
    visited_pages = crawl_groups.annotate(
        visited_pages, stored=True, next_hop=lead(col("hop"))
    )
    traversal_stop_reason = when(isnull("successor"), "dead_end").when(
        isnull("next_hop"), "loop"
    )
    return (
        mark_pagination_stops(visited_pages, crawl_groups)
        .filter("kept")
        .select(
            "crawl_id",
            "hop",
            "page_id",
            "page_no",
            size("entries").alias("entries"),
            coalesce("stop_reason", traversal_stop_reason).alias("stop_reason"),
        )
    )


def diff_consecutive_crawls(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the links `added` to or `removed` from a search's results since its previous crawl.

    Crawls with no results are treated as failed and excluded from the comparison.
    """
    crawl_urls = checkpoint(
        explode_kept_entries(paginate(pages))
        .select("crawl_id", "url")
        .dropna()
        .distinct()
    )
    crawl_metadata = crawls.select("crawl_id", "search_id", "started_at")
    non_empty_crawls = crawl_metadata.join(
        crawl_urls.select("crawl_id").distinct(), "crawl_id", "left_semi"
    )
    crawl_pairs = OrderedGroups(
        crawl_metadata, ["search_id"], ["started_at", "crawl_id"]
    ).annotate(non_empty_crawls, previous_crawl_id=lag(col("crawl_id")))
    # A crawl's links appear in at most two comparisons: once as the newer crawl and once as the older.
    comparison_sides = crawl_pairs.dropna(subset="previous_crawl_id").select(
        "search_id",
        "previous_crawl_id",
        col("crawl_id").alias("newer"),
        explode(array("crawl_id", "previous_crawl_id")).alias("crawl_id"),
    )
    sign = when(col("crawl_id") == col("newer"), 1).otherwise(-1)
    change_type = when(col("balance") > 0, "added").otherwise("removed")
    return (
        skew_join(crawl_urls, comparison_sides, ["crawl_id"], ["url"])
        .groupBy("newer", "url", "search_id", "previous_crawl_id")
        .agg(F.sum(sign).alias("balance"))
        .filter(col("balance") != 0)
        .withColumn("change", change_type)
        .withColumnRenamed("newer", "crawl_id")
        .drop("balance")
    )


def count_expected_matches(crawls: DataFrame, links: DataFrame) -> DataFrame:
    """Count the known companies that match each crawl's facet filters.

    Company counts are pre-aggregated into a facet cube, where null means any value. Each crawl then
    looks up one cell per size class, which avoids joining searches to individual companies.
    """
    companies = latest_per_group(
        links.filter(has_text("url")).select("url", "link_id", *FACETS),
        ["url"],
        ["link_id"],
    )
    missing_facet_flags = [isnull(facet) & (grouping(facet) == 0) for facet in FACETS]
    facet_cube = (
        companies.groupBy(*FACETS)
        .count()
        .cube(*FACETS)
        .agg(
            F.sum("count").alias("companies"),
            greatest(*missing_facet_flags).alias("unknown"),
        )
        .filter(~col("unknown"))
        .select(array(*FACETS).alias("cell"), "companies")
    )
    size_classes = when(
        size("size_classes") > 0, array_distinct(array_compact("size_classes"))
    )
    lookup_keys = transform(
        size_classes.otherwise(array(lit(None).cast("string"))),
        lambda size_class: array(*FACETS[:-1], size_class),
    )
    crawl_cells = crawls.select(
        "crawl_id", "search_id", explode_outer(lookup_keys).alias("cell")
    )
    return (
        skew_join(crawl_cells, facet_cube, ["cell"], ["crawl_id"], "left")
        .groupBy("crawl_id", "search_id")
        .agg(zeroifnull(F.sum("companies")).alias("companies"))
    )


def estimate_distinct_links(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Estimate the distinct links found per searched industry and month, with an `all` months rollup.

    Each crawl is aggregated into a HyperLogLog sketch, so individual links are never shuffled.
    """
    sketches = (
        parse_listings(pages)
        .select("crawl_id", explode(array_compact("entries.url")).alias("url"))
        .groupBy("crawl_id")
        .agg(hll_sketch_agg(xxhash64("url"), _SKETCH_BITS).alias("links"))
    )
    crawl_periods = crawls.select(
        "crawl_id",
        null_to_empty("industry").alias("industry"),
        explode(array(utc_month("started_at"), lit("all"))).alias("month"),
    )
    return (
        crawl_periods.join(sketches, "crawl_id")
        .groupBy("industry", "month")
        .agg(
            count("*").alias("crawls"),
            hll_sketch_estimate(hll_union_agg("links")).alias("companies"),
        )
    )
