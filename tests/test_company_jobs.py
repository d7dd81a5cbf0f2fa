"""Tests for rate-limited fetching and the output files of the company jobs."""

import csv
import io

from hireloom.operators.fetch_log import get_latest_pages
from hireloom.operators.listings import ListingLayout, facet_filter
from hireloom.operators.sites import LiveSite, PageResponse, ReplayedSite
from hireloom.plans import directory, link_upkeep, live_crawl, profiles
from hireloom.queries.inputs import load_fetches_and_fields
from hireloom.sources.tables import read_table, read_tables
from tests import made_up
from tests.by_hand import companies
from tests.stand_ins import FAKE_SECRET
from tests.support import (
    Tables,
    assert_df_equal,
    list_part_files,
    records,
    table,
    to_sorted_tuples,
)


def read_csv_rows(folder: str, expected_header: list[str]) -> list[list[str]]:
    rows = []
    for file in list_part_files(folder):
        header, *data_rows = csv.reader(
            io.StringIO(file.read_bytes().decode(), newline="")
        )
        assert header == ["\ufeff" + expected_header[0], *expected_header[1:]]
        rows += data_rows
    return rows


def test_fetches_each_url_once_with_per_host_delay(spark, journal, output):
    def connect():
        def fetch(url: str) -> PageResponse:
            journal.note(url=url)
            if url.endswith("/0"):
                raise TimeoutError(f"no answer for password {FAKE_SECRET}")
            if url.endswith("/1"):
                return PageResponse("moved", 301, "https://b.example/")
            return PageResponse(url)

        return fetch

    host_variants = ["a.example"] * 3 + ["A.example:443", "u@a.example"]
    urls = [f"https://{host}/{n}" for n, host in enumerate(host_variants)]
    input_urls = [*urls, *urls, None, " ", "javascript:void(0)"]
    links_df = table(
        spark,
        "company_links",
        [dict(link_id=i, url=url) for i, url in enumerate(input_urls)],
    )
    site = LiveSite(connect, f"{output}/log", urls_per_commit=3, sleep=journal.sleep)
    link_upkeep.fetch_pages(links_df.filter("link_id = 2"), site, output)
    pages_df = link_upkeep.fetch_pages(links_df, site, output)

    assert sorted(journal.all("url")) == sorted(urls)
    assert [event.get("slept") for event in journal.events()] == [2, None] * len(urls)
    assert {row["url"]: (row["html"], row["error"]) for row in records(pages_df)} == {
        urls[0]: (None, "TimeoutError"),
        urls[1]: (None, "HTTP 301"),
        **{url: (url, None) for url in urls[2:]},
        "javascript:void(0)": (None, "malformed url"),
    }
    assert FAKE_SECRET not in str(records(spark.read.parquet(f"{output}/log")))


def test_processing_refetch_queue_appends_to_same_log(
    spark, made_up_dir, journal, output
):
    def make_site(status: int, **options) -> LiveSite:
        def connect():
            return lambda url: journal.note(url=url) or PageResponse("page", status)

        return LiveSite(connect, f"{output}/log", sleep=journal.sleep, **options)

    links_df = table(
        spark, "company_links", [dict(link_id=1, url="https://a.example/1")]
    )
    unavailable_site = make_site(503)
    assert to_sorted_tuples(
        link_upkeep.fetch_pages(links_df, unavailable_site, output), "error"
    ) == [("HTTP 503",)]
    link_upkeep.fetch_pages(
        links_df, make_site(200, since=unavailable_site.since), output
    )
    assert len(journal.all("url")) == 1
    fields = load_fetches_and_fields(spark, made_up_dir)[1]
    queue_df = link_upkeep.refetch_queue(
        links_df, spark.read.parquet(f"{output}/log"), fields
    )
    assert to_sorted_tuples(
        link_upkeep.fetch_pages(queue_df, make_site(200), output), "html"
    ) == [("page",)]
    assert to_sorted_tuples(spark.read.parquet(f"{output}/log"), "http_status") == [
        (200,),
        (503,),
    ]


def test_recrawl_appends_only_due_pages_to_log(spark, made_up_dir, output):
    (fetches_df, fields), start_time = load_fetches_and_fields(
        spark, made_up_dir
    ), made_up.at(86_400 * 59)
    log_path = f"{output}/log"
    prior_fetches_df = fetches_df.filter(fetches_df["fetched_at"] < start_time)
    prior_fetches_df.write.parquet(log_path)
    links_df = read_table(spark, made_up_dir, "company_links")
    site = ReplayedSite(fetches_df, log_path, start_time)
    refreshed_df = link_upkeep.recrawl(
        links_df, spark.read.parquet(log_path), site, fields, output, start_time
    )
    assert_df_equal(
        refreshed_df, companies.recrawl_companies(Tables.of(made_up_dir), start_time)
    )
    assert len(set(to_sorted_tuples(refreshed_df, "outcome"))) == 5
    appended_df = spark.read.parquet(log_path).exceptAll(prior_fetches_df)
    assert to_sorted_tuples(appended_df, "url") == to_sorted_tuples(
        refreshed_df.filter("outcome != 'skipped'"), "url"
    )
    assert (
        spark.read.parquet(log_path).count()
        == prior_fetches_df.count() + appended_df.count()
    )


def test_html_is_filtered_before_shuffle_and_never_broadcast(
    spark, made_up_dir, capsys
):
    links_df, fetches_df = read_tables(
        spark, made_up_dir, "company_links", "company_pages"
    )
    profiles.join_pages(
        links_df, get_latest_pages(fetches_df, links_df.select("url").distinct())
    ).explain()
    plan = capsys.readouterr().out
    downstream_plan, semi_join, upstream_plan = plan.partition(
        "BroadcastHashJoin [fetch_id"
    )
    assert (
        semi_join
        and "Broadcast" not in downstream_plan
        and "hashpartitioning" not in upstream_plan
    )


def test_directory_export_supports_custom_listing_layout(spark, output):
    html = "<article><h2><a href=/1>가</a></h2></article><a class=more href=?p=2>"
    pages_df = table(
        spark,
        "listing_pages",
        [dict(page_id=1, crawl_id=1, page_no=1, url="https://a.example", html=html)],
    )
    directory_df = directory.export_company_directory(
        pages_df, output, ListingLayout("article", "h2 > a", "a.more")
    )
    assert to_sorted_tuples(directory_df, "name", "url") == [
        ("가", "https://a.example/1")
    ]


def test_live_crawl_stops_on_repeat_loop_or_failure(spark, journal, output):
    html_by_url = {
        "https://a.example/1": made_up.make_listing_html([("가", "/c/1")], "2"),
        "https://a.example/2": made_up.make_listing_html([("가", "/c/2")], "3"),
        "https://b.example/1": made_up.make_listing_html([("가", "/c/3")], "2"),
        "https://b.example/2": made_up.make_listing_html([("나", "/c/4")], "1"),
        "https://c.example/1": None,
    }

    def connect():
        return lambda url: journal.note(url=url) or PageResponse(html_by_url[url])

    seed_urls = [(n, f"https://{host}.example/1") for n, host in enumerate("abc")]
    site = LiveSite(connect, f"{output}/log", sleep=journal.sleep)
    seed_urls = spark.createDataFrame(seed_urls, "search_id bigint, url string")
    requests = to_sorted_tuples(live_crawl.crawl_searches(seed_urls, site, output))
    pages_df = read_table(spark, output, "listing_pages")
    assert [request[-1] for request in requests] == [
        None,
        "repeat",
        None,
        "loop",
        "failed",
    ]
    assert (
        to_sorted_tuples(
            live_crawl.crawl_searches(
                seed_urls, live_crawl.build_replayed_site(pages_df), f"{output}/replay"
            )
        )
        == requests
    )
    exported_rows = read_csv_rows(f"{output}/searches/search_id=1", ["기업명", "링크"])
    assert exported_rows == [
        ["가", "https://b.example/c/3"],
        ["나", "https://b.example/c/4"],
    ]
    assert sorted(journal.all("url")) == sorted(html_by_url)
    assert to_sorted_tuples(
        directory.export_company_directory(pages_df, output),
        "crawl_id",
        "row_no",
        "url",
    ) == [
        (0, 1, "https://a.example/c/1"),
        (0, 2, "https://a.example/c/2"),
        (1, 1, "https://b.example/c/3"),
        (1, 2, "https://b.example/c/4"),
    ]


def test_repeated_last_page_exports_duplicate_rows(spark, output):
    all_cards = [
        (f"회사, {n:03d}", f"{made_up.SITE_URL}/corp/{n:06d}") for n in range(220)
    ]
    cards_by_page = [
        all_cards[start : start + 10] for start in (*range(0, 220, 10), 210, 0)
    ]
    pages = [
        dict(
            page_id=n,
            crawl_id=1,
            page_no=n,
            url=made_up.SITE_URL,
            html=made_up.make_listing_html(cards),
        )
        for n, cards in enumerate(cards_by_page, 1)
    ]
    directory.export_company_directory(
        table(spark, "listing_pages", pages[::-1]), output
    )
    assert read_csv_rows(f"{output}/links", ["기업명", "링크"]) == [
        list(c) for c in all_cards + all_cards[210:]
    ]
    exported_links_df = directory.read_link_list(spark, f"{output}/links").selectExpr(
        "*", "1 AS list_id"
    )
    assert (
        to_sorted_tuples(directory.merge_lists(exported_links_df), "name", "url")
        == all_cards
    )


def test_profile_and_rejected_counts_sum_to_input_count(spark, made_up_dir, output):
    links_df = read_table(spark, made_up_dir, "company_links").select(
        "link_id", "url", "name"
    )
    profiles.export_company_profiles(
        links_df, *load_fetches_and_fields(spark, made_up_dir), output
    )
    expected = sorted(
        companies.company_profiles(Tables.of(made_up_dir)),
        key=lambda row: row["link_id"],
    )
    export_names = {"name": "기업명"} | {
        field[0]: field[1] for field in made_up.PROFILE_FIELDS
    }
    exported_rows = read_csv_rows(f"{output}/profiles", list(export_names.values()))
    assert exported_rows == [
        [row[column] for column in export_names] for row in expected
    ]
    reasons = to_sorted_tuples(spark.read.parquet(f"{output}/rejected"), "reason")
    assert set(reasons) == {("no link",), ("no good fetch",)}
    assert len(exported_rows) + len(reasons) == links_df.count()


def test_profile_stage_runs_from_exported_lists_in_new_session(
    spark, made_up_dir, output
):
    crawls_df, pages_df = read_tables(spark, made_up_dir, "crawls", "listing_pages")
    profiles.write_search_lists(crawls_df, pages_df, f"{output}/links")
    fetches_df, fields = load_fetches_and_fields(spark.newSession(), made_up_dir)
    result_df = profiles.export_search_list_profiles(
        f"{output}/links", fetches_df, fields, output
    )
    assert_df_equal(result_df, companies.crawl_to_profiles(Tables.of(made_up_dir)))


def test_facet_filter_applies_given_facets(spark):
    rows = [
        dict(link_id=i, city=city, size_class="대기업")
        for i, city in enumerate(["중구", "성남시", None, "북구"])
    ]
    links_df = table(spark, "company_links", rows)
    filtered_df = facet_filter(
        links_df, {"city": ["중구", "북구"], "size_class": ["대기업"], "industry": []}
    )
    assert to_sorted_tuples(filtered_df, "link_id") == [(0,), (3,)]
