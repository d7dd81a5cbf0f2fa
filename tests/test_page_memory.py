"""Tests for peak Python worker memory while parsing a large batch of pages. All pages are synthetic."""

import tracemalloc
from datetime import UTC, datetime

import pytest

from hireloom.queries.catalog import QUERIES
from tests.support import to_sorted_tuples, write_table

PAGES, LINKS = 2000, 5
FETCHED_AT = datetime(2025, 5, 30, tzinfo=UTC)
# Links are resolved against this long base URL, so the values extracted from all pages total 20 MB.
LONG_BASE_URL = f"https://jobs.example/{'x' * 2000}/"
MAX_ALLOWED_BYTES = 6_000_000


@pytest.fixture
def most_held(spark, tmp_path, monkeypatch):
    """Return a function that reports peak Python memory in mapInArrow, in bytes. All pages go to one task."""
    dataframe_cls = type(spark.range(0))
    log_path = tmp_path / "peaks"
    original_map_in_arrow = dataframe_cls.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run_with_tracing(batches):
            batches = list(batches)
            # Warm up on the first page so that imports are excluded from the measurement.
            list(func(batch[:1] for batch in batches))
            tracemalloc.start()
            yield from func(iter(batches))
            with log_path.open("a") as file:
                print(tracemalloc.get_traced_memory()[1], file=file)
            tracemalloc.stop()

        return original_map_in_arrow(df.repartition(1), run_with_tracing, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map_in_arrow)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture
def one_crawl(tmp_path) -> str:
    cards_html = "".join(
        f"<li><div class=txt><p class=name><a href={n}>Firm {n}</a></div>"
        for n in range(LINKS)
    )
    html = f"<div id=contents2><div class=corp_sch_result2><ul>{cards_html}</ul></div></div>"
    base_page = dict(
        crawl_id=1,
        url=LONG_BASE_URL,
        fetched_at=FETCHED_AT,
        stored_at=FETCHED_AT,
        html=html,
    )
    pages = [base_page | dict(page_id=n, page_no=n + 1) for n in range(PAGES)]
    write_table(tmp_path / "listing_pages.parquet", "listing_pages", pages)
    write_table(
        tmp_path / "crawls.parquet",
        "crawls",
        [dict(crawl_id=1, search_id=1, started_at=FETCHED_AT)],
    )
    return str(tmp_path)


def test_card_numbering_uses_bounded_memory(spark, one_crawl, most_held):
    cards = to_sorted_tuples(
        QUERIES["source_order"](spark, one_crawl), "row_no", "page_id", "url"
    )
    assert cards == [
        (n + 1, n // LINKS, f"{LONG_BASE_URL}{n % LINKS}") for n in range(PAGES * LINKS)
    ]
    assert most_held() < MAX_ALLOWED_BYTES


def test_approx_company_count_uses_bounded_memory(spark, one_crawl, most_held):
    company_counts = to_sorted_tuples(
        QUERIES["approx_listed_companies"](spark, one_crawl)
    )
    assert company_counts == [("", "2025-05", 1, LINKS), ("", "all", 1, LINKS)]
    assert most_held() < MAX_ALLOWED_BYTES


def test_pagination_cutoff_uses_bounded_memory(spark, one_crawl, most_held):
    assert to_sorted_tuples(QUERIES["pagination_cutoff"](spark, one_crawl)) == [
        (1, 1, "no_next", 1, PAGES - 1, 0)
    ]
    assert most_held() < MAX_ALLOWED_BYTES


def test_recrawl_uses_bounded_memory(spark, tmp_path, most_held):
    base_fetch = dict(
        fetched_at=FETCHED_AT,
        stored_at=FETCHED_AT,
        http_status=200,
        html="<img src=logo>",
    )
    base_field = dict(export_name="logo", selector="img", attr="src", multi=False)
    tables = {
        "company_links": [
            dict(link_id=n, list_id=1, url=f"{LONG_BASE_URL}{n}") for n in range(PAGES)
        ],
        "company_pages": [
            base_fetch | dict(fetch_id=n, url=f"{LONG_BASE_URL}{n}")
            for n in range(PAGES)
        ],
        "profile_fields": [
            base_field | dict(field=f"logo{n}", field_no=n) for n in range(LINKS)
        ],
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    profiles = to_sorted_tuples(
        QUERIES["recrawl_companies"](spark, str(tmp_path)), "outcome", "logo0"
    )
    assert profiles == [("skipped", f"{LONG_BASE_URL}logo")] * PAGES
    assert most_held() < MAX_ALLOWED_BYTES
