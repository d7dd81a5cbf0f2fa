"""Company link maintenance: fetch pages, queue refetches and resolve redirects."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from hireloom.functions.text import has_text
from hireloom.operators.extraction import (
    Field,
    extract_profiles,
    is_blank_profile,
    select_fields,
)
from hireloom.operators.fetch_log import (
    FETCH_ORDER,
    get_latest_profiles,
    is_good,
    get_distinct_urls,
    redirect_target,
    with_latest_fetch,
)
from hireloom.operators.graphs import connected_components, resolve_chains
from hireloom.operators.key_sets import KeySet
from hireloom.operators.ranking import latest_per_group
from hireloom.operators.sites import Site
from hireloom.operators.skew import skew_join, ensure_parallelism
from hireloom.runtime import checkpoint, stage, store

# Browsers give up after this many redirects.
MAX_REDIRECTS = 20
MAX_AGE_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000


def fetch_pages(links: DataFrame, site: Site, output: str) -> DataFrame:
    """Fetch each listed URL once and write the responses to `pages` for offline extraction."""
    return store(site.fetch(get_distinct_urls(links)), f"{output}/pages")


def refetch_queue(
    links: DataFrame,
    fetches: DataFrame,
    fields: Sequence[Field],
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Return the listed URLs whose latest fetch is missing, `failed`, `blank` or `stale`.

    Age is relative to the latest fetch in the log; `failures` counts the fetches since the last success.
    """
    fetch_order = struct(*FETCH_ORDER)
    latest_fetch_micros = fetches.agg(F.max(unix_micros("fetched_at"))).scalar()
    responses = fetches.select(
        "url", *FETCH_ORDER, when(is_good(), col("html")).alias("html")
    )
    pages = with_latest_fetch(get_distinct_urls(links), responses)
    pages = ensure_parallelism(pages.withColumn("failed", isnull("html")), responses)
    reason = (
        when(isnull("fetch_id"), "never_fetched")
        .when(col("failed"), "failed")
        .when(is_blank_profile(fields), "blank")
        .when(
            latest_fetch_micros - unix_micros("fetched_at")
            > max_age_days * _MICROS_PER_DAY,
            "stale",
        )
    )
    candidates = extract_profiles(pages, fields).select(
        "url", reason.alias("reason"), col("fetched_at").alias("last_fetched_at")
    )
    outcomes = checkpoint(
        fetches.select("url", fetch_order.alias("fetch"), is_good().alias("good"))
    )
    last_success = (
        outcomes.filter("good").groupBy("url").agg(F.max("fetch").alias("last_good"))
    )
    failed_fetches = outcomes.filter(~col("good"))
    failure_counts = (
        skew_join(
            failed_fetches.distinct(),
            last_success,
            ["url"],
            ["fetch"],
            "left",
            guide=failed_fetches,
        )
        .filter(isnull("last_good") | (col("fetch") > col("last_good")))
        .groupBy("url")
        .agg(count("*").alias("failures"))
    )
    return (
        candidates.dropna(subset="reason")
        .join(failure_counts, "url", "left")
        .fillna(0, "failures")
    )


def recrawl(
    links: DataFrame,
    fetches: DataFrame,
    site: Site,
    fields: Sequence[Field],
    output: str,
    started_at: datetime,
    max_age_days: float = MAX_AGE_DAYS,
) -> DataFrame:
    """Refetch the listed pages that were missing, failed, blank or stale as of `started_at`.

    `fetches` is the log that `site` appends its responses to. Every listed URL is written to `profiles`
    with its `outcome`: `skipped`, `failed`, `new`, `changed` or `unchanged`. Skipped and failed URLs
    keep their latest non-blank profile.
    """
    fetches = fetches.filter(col("fetched_at") < started_at)
    urls = get_distinct_urls(links)
    profile = struct(*(field.name for field in fields))
    old_profile = col("old")
    new_profile = col("new")
    latest_fetches = latest_per_group(
        fetches.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER
    )
    previous_profiles = _get_latest_nonblank_profiles(fetches, fields, urls).select(
        "url", col("fetch_id").alias("shown_by"), profile.alias("old")
    )
    is_recent = col("fetched_at") >= started_at - timedelta(days=max_age_days)
    is_skipped = coalesce(
        is_recent & (col("fetch_id") == col("shown_by")), lit(False)
    ).alias("skipped")
    url_states = checkpoint(
        urls.join(latest_fetches, "url", "left")
        .join(previous_profiles, "url", "left")
        .select("url", old_profile, is_skipped)
    )
    pages = (
        site.fetch(url_states.filter("NOT skipped").select("url"))
        .select("url", "html")
        .dropna()
    )
    fetched_profiles = extract_profiles(
        ensure_parallelism(pages, url_states), fields
    ).filter(~is_blank_profile(fields))
    outcome = (
        when(col("skipped"), "skipped")
        .when(new_profile.isNull(), "failed")
        .when(old_profile.isNull(), "new")
    )
    refreshed = url_states.join(
        fetched_profiles.select("url", profile.alias("new")), "url", "left"
    ).select(
        "url",
        outcome.when(new_profile != old_profile, "changed")
        .otherwise("unchanged")
        .alias("outcome"),
        *(
            coalesce(new_profile[field.name], old_profile[field.name], lit("")).alias(
                field.name
            )
            for field in fields
        ),
    )
    return store(refreshed, f"{output}/profiles")


def _get_latest_nonblank_profiles(
    fetches: DataFrame, fields: Sequence[Field], urls: DataFrame
) -> DataFrame:
    """Return each URL's latest non-blank profile. Older pages are parsed only if the latest one is blank."""
    latest_profiles = checkpoint(get_latest_profiles(fetches, fields, urls))
    is_blank = is_blank_profile(fields)
    successful_fetches = fetches.filter(is_good()).select("url", *FETCH_ORDER, "html")
    fallback_fetches = skew_join(
        successful_fetches.drop("html"),
        latest_profiles.filter(is_blank).select("url"),
        ["url"],
        ["fetch_id"],
        "left_semi",
    )
    fallback_profiles = extract_profiles(
        KeySet(fallback_fetches, "fetch_id").semi_join(successful_fetches), fields
    )
    return latest_per_group(
        latest_profiles.unionByName(fallback_profiles).filter(~is_blank),
        ["url"],
        FETCH_ORDER,
    )


def resolve_redirects(
    links: DataFrame, fetches: DataFrame, max_hops: int = MAX_REDIRECTS
) -> DataFrame:
    """Return each listed URL's final URL, its hop count, and the outcome of the final URL's latest fetch."""
    target = when(has_text("redirect_to"), redirect_target())
    outcome = when(is_good(), "ok").otherwise("failed")
    url_states = fetches.select(
        "url", *FETCH_ORDER, target.alias("target"), outcome.alias("outcome")
    )
    url_states = stage(latest_per_group(url_states, ["url"], FETCH_ORDER))
    redirects = url_states.select(col("url").alias("source"), "target").dropna()
    chains = resolve_chains(redirects, max_hops).withColumnRenamed("source", "url")
    hops = zeroifnull("hops")
    resolved_urls = (
        get_distinct_urls(links)
        .join(chains, "url", "left")
        .select("url", coalesce("target", "url").alias("target"), hops.alias("hops"))
    )
    outcomes = url_states.select(col("url").alias("target"), "outcome")
    within_hop_limit = col("hops") <= max_hops
    return skew_join(
        resolved_urls, outcomes, ["target"], ["url"], "left", guide=chains
    ).select(
        "url",
        when(within_hop_limit, col("target")).alias("final_url"),
        when(within_hop_limit, col("hops")).alias("hops"),
        when(within_hop_limit, coalesce("outcome", lit("unfetched")))
        .otherwise("too_many")
        .alias("outcome"),
    )


def group_company_urls(fetches: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each fetched URL with the minimum URL and the size of its connected component.

    Two URLs are connected if one redirects to the other or their profiles share a homepage. Each
    page gets a single edge to the minimum URL with the same homepage, which avoids all-pairs edges.
    """
    url_states = fetches.select("url", *FETCH_ORDER, redirect_target().alias("target"))
    urls = stage(
        latest_per_group(url_states, ["url"], FETCH_ORDER).select("url", "target")
    )
    fetched_urls = urls.select(col("url").alias("target"))
    redirect_edges = skew_join(
        urls.dropna(), fetched_urls, ["target"], ["url"], "left_semi"
    ).select("url", "target")

    pages = get_latest_profiles(fetches, select_fields(fields, "homepage"))
    pages = checkpoint(pages.filter(col("homepage") != "").select("url", "homepage"))
    min_urls = pages.groupBy("homepage").agg(F.min("url").alias("target"))
    homepage_edges = skew_join(pages, min_urls, ["homepage"], ["url"]).select(
        "url", "target"
    )

    components = connected_components(redirect_edges.union(homepage_edges)).toDF(
        "url", "group_url"
    )
    group_sizes = components.groupBy("group_url").agg(count("*").alias("group_size"))
    return urls.join(
        skew_join(components, group_sizes, ["group_url"], ["url"]), "url", "left"
    ).select(
        "url",
        coalesce("group_url", "url").alias("group_url"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
