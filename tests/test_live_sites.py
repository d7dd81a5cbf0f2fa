"""Tests for live crawls of fake sites: Spark job counts, throttling, logins and recovery. All pages are synthetic."""

import os
from collections import Counter
from dataclasses import replace
from itertools import groupby
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext

from hireloom.operators.extraction import Field
from hireloom.operators.listings import ListingLayout
from hireloom.operators.sites import LiveSite, PageResponse, ReplayedSite
from hireloom.plans.detail_crawl import run_authenticated_crawl
from hireloom.plans.live_crawl import crawl_searches
from tests.stand_ins import FAKE_SECRET
from tests.support import measured, list_part_files, records, to_sorted_tuples

LAYOUT = ListingLayout("li", "a", "a.next")
LOGIN_PAGE_HTML = "<div id=contents><form><input></form></div><h1>Sign in</h1>"


def make_live_site(journal, output: str, handler, **options) -> LiveSite:
    def connect():
        journal.note(connected=os.getpid())
        return lambda url: journal.note(url=url) or handler(url)

    return LiveSite(connect, f"{output}/log", sleep=journal.sleep, **options)


def make_result_page(name: str, next_url: str | None) -> str:
    return f"<li><a href=/c>{name}</a></li>" + (
        f"<a class=next href={next_url}>" if next_url else ""
    )


def make_urls_df(spark, count: int):
    return spark.range(count).selectExpr("concat('https://a.example/', id) AS url")


def searches(spark, *urls: str):
    return spark.createDataFrame(list(enumerate(urls)), "search_id bigint, url string")


def get_sleep_and_request_sequence(journal) -> list:
    return [
        event.get("slept") for event in journal.events() if "connected" not in event
    ]


def test_job_count_does_not_grow_with_pagination_depth(spark, journal, output):
    html_by_url = {
        f"https://a.example/{n}": make_result_page(str(n), n > 1 and str(n - 1))
        for n in range(1, 501)
    }

    def count_jobs(num_pages: int) -> int:
        site = make_live_site(
            journal,
            f"{output}/{num_pages}",
            lambda url: PageResponse(html_by_url[url]),
            pause_s=1,
        )
        with measured(spark) as metrics:
            requests_df = crawl_searches(
                searches(spark, f"https://a.example/{num_pages}"), site, output, LAYOUT
            )
        assert to_sorted_tuples(requests_df, "hop", "names") == [
            (hop + 1, [str(num_pages - hop)]) for hop in range(num_pages)
        ]
        return metrics["jobs"]

    assert count_jobs(500) <= count_jobs(5) + 1
    assert get_sleep_and_request_sequence(journal) == [1, None] * 505


def test_job_count_does_not_grow_with_urls_per_host_and_worker_connects_once(
    spark, journal, output
):
    def count_jobs(num_urls: int) -> int:
        with measured(spark) as metrics:
            pages_df = make_live_site(
                journal, f"{output}/{num_urls}", PageResponse, urls_per_commit=10
            ).fetch(make_urls_df(spark, num_urls))
        assert (
            pages_df.filter("html = url").count()
            == num_urls
            == 10 * len(list_part_files(f"{output}/{num_urls}"))
        )
        return metrics["jobs"]

    assert count_jobs(300) <= count_jobs(10) + 1
    assert len(journal.all("connected")) == 2


def test_hosts_in_same_task_share_throttle_delays(spark, journal, output):
    def handle_request(url: str) -> PageResponse:
        journal.note(step=[TaskContext.get().partitionId(), urlsplit(url).hostname])
        return PageResponse(url)

    site = replace(
        make_live_site(journal, output, handle_request),
        sleep=lambda _: journal.note(step=[TaskContext.get().partitionId()]),
    )
    site.fetch(
        spark.range(200).selectExpr(
            "concat('https://h', id % 40, '.example/', id) AS url"
        )
    )
    steps = sorted(journal.all("step"), key=lambda step: step[0])
    hosts_per_round = [
        [host for _, host in group]
        for length, group in groupby(steps, len)
        if length == 2
    ]
    assert all(len(hosts) == len(set(hosts)) for hosts in hosts_per_round)
    assert len({tuple(step) for step in steps if len(step) == 2}) == 40
    assert len(hosts_per_round) == 5 * len({step[0] for step in steps})


def test_task_retry_and_run_restart_do_not_refetch_committed_urls(
    spark, journal, output
):
    def handle_request(url: str) -> PageResponse:
        if len(journal.all("url")) in (7, 15):
            os._exit(1)
        return PageResponse(url)

    site = make_live_site(journal, output, handle_request, urls_per_commit=3)
    with pytest.raises(Exception, match="exited unexpectedly"):
        site.fetch(make_urls_df(spark, 20))
    assert site.responses(spark).count() == 12
    assert (
        replace(site).fetch(make_urls_df(spark, 20)).filter("html = url").count() == 20
    )
    assert (len(journal.all("url")), site.responses(spark).count()) == (20 + 1 + 2, 20)


def test_searches_deduplicate_fetches_follow_cross_host_links_and_resume(
    spark, journal, output
):
    html_by_url = {
        "https://a.example/1": make_result_page("a1", "2"),
        "https://a.example/2": make_result_page("a2", "//b.example/1"),
        "https://b.example/1": make_result_page("b1", "//a.example/2"),
        "https://c.example/1": make_result_page("c1", "javascript:next()"),
    }
    site = make_live_site(journal, output, lambda url: PageResponse(html_by_url[url]))
    searches_df = searches(
        spark, "https://a.example/1", "https://a.example/2", "https://c.example/1"
    )
    for site_instance in site, replace(site):
        assert to_sorted_tuples(
            crawl_searches(searches_df, site_instance, output, LAYOUT),
            "search_id",
            "hop",
            "names",
            "stop_reason",
        ) == [
            *[(0, 1, ["a1"], None), (0, 2, ["a2"], None), (0, 3, ["b1"], "loop")],
            *[(1, 1, ["a2"], None), (1, 2, ["b1"], "loop")],
            *[(2, 1, ["c1"], None), (2, 2, [], "failed")],
        ]
        assert sorted(journal.all("url")) == sorted(html_by_url)


def test_authenticated_crawl_renews_sessions_follows_redirects_and_resumes(
    spark, journal, output
):
    def handle_request(url: str) -> PageResponse:
        name = url.rpartition("/")[2]
        if name == "locked" or (
            name == "expired" and journal.all("url").count(url) == 1
        ):
            return PageResponse(LOGIN_PAGE_HTML)
        if name == "moved" or name.isdigit():
            return PageResponse(
                None,
                301,
                f"https://a.example/{int(name) + 1 if name.isdigit() else 'expired'}",
            )
        return PageResponse(f"<h1>{name}</h1>", 404 if name == "gone" else 200)

    names = ["plain", "moved", "locked", "gone", "0", "plain"]
    rows = [
        (n, name, f"https://a.example/{name}", None) for n, name in enumerate(names)
    ]
    rows += [(6, None, " ", None), (7, "cut", "https://a.example/cu", "unclosed quote")]
    links_df = spark.createDataFrame(
        rows, "link_id bigint, name string, url string, fault string"
    )
    site = make_live_site(journal, output, handle_request)
    fields = [Field("title", "h1", header="제목")]
    expected = [
        (0, "plain", "ok", "https://a.example/plain", False, "plain"),
        (1, "moved", "ok", "https://a.example/expired", True, "expired"),
        (2, "locked", "signed_out", "https://a.example/locked", True, ""),
        (3, "gone", "failed", "https://a.example/gone", False, ""),
        (4, "0", "too_many", None, False, ""),
        (5, "plain", "ok", "https://a.example/plain", False, "plain"),
        (6, "", "no_url", None, False, ""),
        (7, "cut", "no_url", None, False, ""),
    ]
    site.fetch(links_df.filter("link_id = 1").select("url"))
    assert (
        to_sorted_tuples(
            run_authenticated_crawl(links_df, replace(site), fields, output)
        )
        == expected
    )
    request_counts = Counter(url.rpartition("/")[2] for url in journal.all("url"))
    assert request_counts == Counter(
        ["plain", "moved", "gone", *["expired", "locked"] * 2, *map(str, range(21))]
    )
    assert get_sleep_and_request_sequence(journal) == [2, None] * request_counts.total()
    assert len(journal.all("connected")) == 2 + 2
    [export_file] = list_part_files(f"{output}/profiles")
    assert (
        export_file.read_text("utf-8-sig")
        == "기업명,제목\nplain,plain\nmoved,expired\nplain,plain\n"
    )
    reasons = dict(
        to_sorted_tuples(spark.read.parquet(f"{output}/rejected"), "name", "reason")
    )
    assert reasons == {
        "locked": "signed_out",
        "gone": "failed",
        "0": "too_many",
        "": "no_url",
        "cut": "unclosed quote",
    }

    replayed_df = run_authenticated_crawl(
        links_df.filter("link_id = 1"),
        ReplayedSite(site.responses(spark)),
        fields,
        output,
    )
    assert to_sorted_tuples(replayed_df) == expected[1:2]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/company_pages.parquet"), "http_status"
    ) == [(200,), (200,), (301,)]


def test_failed_login_aborts_run_without_leaking_password(spark, output):
    def connect():
        raise PermissionError(f"wrong password {FAKE_SECRET}")

    site = LiveSite(connect, output, sleep=lambda seconds: None)
    with pytest.raises(
        Exception, match="connecting to the site raised PermissionError"
    ) as exc_info:
        site.fetch(make_urls_df(spark, 1))
    assert (
        FAKE_SECRET not in str(exc_info.value) and records(site.responses(spark)) == []
    )
