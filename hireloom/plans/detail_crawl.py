"""Authenticated crawl of company detail pages, from a link list to exported profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from hireloom.functions.text import has_text, null_to_empty
from hireloom.operators.extraction import Field, match_fields
from hireloom.operators.fetch_log import (
    FETCH_ORDER,
    REDIRECT_STATUSES,
    is_good,
    get_distinct_urls,
    redirect_target,
)
from hireloom.operators.graphs import traverse_from
from hireloom.operators.key_sets import KeySet
from hireloom.operators.portions import read_appended_rows
from hireloom.operators.ranking import top_n_per_group
from hireloom.operators.sites import LiveSite, PageResponse, ReplayedSite
from hireloom.operators.skew import skew_join, ensure_parallelism
from hireloom.plans.link_upkeep import MAX_REDIRECTS
from hireloom.plans.profiles import profile_headers
from hireloom.runtime import stage, store, run_concurrently
from hireloom.sources.csv_files import write_csv

# CSS selector that matches only on the site's login page.
LOGIN_FORM_SELECTOR = "#contents > form > input"


def run_authenticated_crawl(
    links: DataFrame,
    site: LiveSite | ReplayedSite,
    fields: Sequence[Field],
    output: str,
    login_selector: str = LOGIN_FORM_SELECTOR,
) -> DataFrame:
    """Fetch every link, follow redirects, and export the profiles as CSV to `profiles`.

    A page matching `login_selector` indicates an expired session. The session is renewed and the URL
    is retried once. Each link is returned with its profile, its `final_url`, whether the session was
    `renewed` along its redirect chain, and an `outcome`: `no_url`, `too_many` redirects, `failed`, still
    `signed_out`, or `ok`. Links that are not `ok` have empty fields and are written to `rejected`.

    A live site keeps its own fetch log; replayed responses are appended to the `company_pages` table
    under `output`. A restarted run skips URLs that are already complete in the log.
    """
    fault = col("fault") if "fault" in links.columns else lit(None).cast("string")
    links = links.select(
        "link_id", null_to_empty("name").alias("name"), "url", fault.alias("fault")
    )
    urls = get_distinct_urls(links.filter(isnull("fault")))
    if isinstance(site, LiveSite):
        site.walk(
            urls.withColumn("walker", xxhash64("url")),
            _follow_redirect,
            MAX_REDIRECTS + 1,
            login_selector,
        )
    fetches = (
        site.responses(links.sparkSession)
        if isinstance(site, LiveSite)
        else site.fetches
    )
    responses = stage(_select_responses(fetches, urls, fields, login_selector))
    redirects = responses.selectExpr("url AS node", "target AS successor").dropna()
    visits = traverse_from(
        urls.selectExpr("url AS walker", "url AS node"), redirects, MAX_REDIRECTS + 1
    )
    visits = visits.withColumnRenamed("node", "url")
    if isinstance(site, ReplayedSite):
        _append_new_responses(
            fetches, responses.join(visits.select("url").distinct(), "url"), output
        )
    results = stage(_build_link_results(links, visits, responses, fields))
    is_ok = col("outcome") == "ok"
    reason = coalesce("fault", "outcome").alias("reason")
    run_concurrently(
        links.sparkSession,
        lambda: write_csv(
            results.filter(is_ok),
            f"{output}/profiles",
            profile_headers(fields),
            ["link_id"],
        ),
        lambda: store(
            results.filter(~is_ok).select("link_id", "name", "url", reason),
            f"{output}/rejected",
        ),
    )
    return results.drop("url", "fault")


def _follow_redirect(
    url: str, response: PageResponse, notes: list[str]
) -> tuple[str, list[str]] | None:
    is_redirect = (
        response.http_status in REDIRECT_STATUSES
        and (response.redirect_to or "").strip()
    )
    return (response.redirect_to, notes) if is_redirect else None


def _select_responses(
    fetches: DataFrame, urls: DataFrame, fields: Sequence[Field], login_selector: str
) -> DataFrame:
    """Return the first response for each listed URL or redirect target, or the retry after a login page."""
    target = when(has_text("redirect_to"), redirect_target()).alias("target")
    attempts = stage(
        top_n_per_group(
            fetches.select("url", *FETCH_ORDER, target).distinct(),
            ["url"],
            FETCH_ORDER,
            2,
            "try_no",
        )
    )

    def parse_attempt(attempt_no: int, selected_urls: DataFrame) -> DataFrame:
        selected_fetches = stage(
            attempts.filter(col("try_no") == attempt_no).join(
                selected_urls, "url", "left_semi"
            )
        )
        return selected_fetches.join(
            _parsed(fetches, selected_fetches, fields, login_selector),
            "fetch_id",
            "left",
        )

    first_attempts = stage(
        parse_attempt(1, urls.union(attempts.select("target")).distinct())
    )
    parsed_attempts = first_attempts.union(
        parse_attempt(2, first_attempts.filter("is_login").select("url"))
    )
    return (
        parsed_attempts.groupBy("url")
        .agg(
            max_by(struct("target", "is_login", "profile"), "try_no").alias("last"),
            bool_or("is_login").alias("renewed"),
            collect_list("fetch_id").alias("fetch_ids"),
        )
        .select("url", "last.*", "renewed", "fetch_ids")
    )


def _parsed(
    fetches: DataFrame,
    selected_fetches: DataFrame,
    fields: Sequence[Field],
    login_selector: str,
) -> DataFrame:
    successful_fetches = fetches.filter(is_good()).select("fetch_id", "url", "html")
    pages = (
        KeySet(selected_fetches, "fetch_id", stored=True)
        .screen(successful_fetches)
        .dropDuplicates(["fetch_id"])
    )
    profile = struct(
        *(null_to_empty(field.value()).alias(field.name) for field in fields)
    )
    matched = match_fields(
        ensure_parallelism(pages, successful_fetches),
        [*fields, Field("_login", login_selector)],
    )
    return matched.select(
        "fetch_id", (size("_login") > 0).alias("is_login"), profile.alias("profile")
    )


def _append_new_responses(
    fetches: DataFrame, responses: DataFrame, output: str
) -> None:
    log_path = f"{output}/company_pages.parquet"
    fetch_ids = responses.select(explode("fetch_ids").alias("fetch_id"))
    new_ids = fetch_ids.join(
        read_appended_rows(fetches.sparkSession, log_path, "fetch_id bigint"),
        "fetch_id",
        "left_anti",
    )
    KeySet(new_ids, "fetch_id").semi_join(fetches).dropDuplicates(
        ["fetch_id"]
    ).write.mode("append").parquet(log_path)


def _build_link_results(
    links: DataFrame, visits: DataFrame, responses: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Join each link to its final response.

    All three joins are skew joins, since many links can share a URL and many redirect chains can end on one page.
    """
    chains = (
        skew_join(
            visits, responses.select("url", "renewed"), ["url"], ["walker"], "left"
        )
        .groupBy("walker")
        .agg(
            max_by("url", "hop").alias("final_url"), bool_or("renewed").alias("renewed")
        )
    )
    final_responses = responses.select(
        col("url").alias("final_url"), "target", "is_login", "profile"
    )
    resolved_chains = skew_join(
        stage(chains), final_responses, ["final_url"], ["walker"], "left"
    )
    start_url = when(isnull("fault"), col("url"))
    is_login = col("is_login")
    outcome = (
        when(isnull("final_url"), "no_url")
        .when(isnotnull("target"), "too_many")
        .when(is_login.isNull(), "failed")
        .when(is_login, "signed_out")
        .otherwise("ok")
    )
    return skew_join(
        links.withColumn("walker", start_url),
        resolved_chains,
        ["walker"],
        ["link_id"],
        "left",
    ).select(
        *links.columns,
        outcome.alias("outcome"),
        when(isnull("target"), col("final_url")).alias("final_url"),
        coalesce("renewed", lit(False)).alias("renewed"),
        *(
            null_to_empty(when(~is_login, col("profile")[field.name])).alias(field.name)
            for field in fields
        ),
    )
