"""Pure-Python reference implementations of the company page pipelines."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import groupby
from statistics import mean, median

from tests.by_hand import browser, crawls, events, expected, group_rows, only

AMOUNT_FIELDS = (
    "entry_salary",
    "average_salary",
    "revenue_separate",
    "revenue_consolidated",
)


def fetch_log(tables) -> list[dict]:
    """Return deduplicated fetches, oldest first; successful ones have `found` values and a `profile`."""
    if "read fetches" not in tables:
        rows = events(tables["company_pages"], "fetched_at", "fetch_id")
        tables["read fetches"] = [
            _parse_company_page(row, tables["profile_fields"]) for row in rows
        ]
    return tables["read fetches"]


def _parse_company_page(row, fields) -> dict:
    if row["http_status"] != 200 or row["html"] is None:
        return dict(row, profile=None)
    matches, profile = {}, {}
    for field in fields:
        elements = browser.select(browser.parse(row["html"]), field["selector"])
        values = matches[field["field"]] = [
            browser.value(e, field["attr"], row["url"]) for e in elements
        ]
        profile[field["field"]] = ", ".join(
            filter(None, values if field["multi"] else values[:1])
        )
    return dict(
        row,
        found=matches,
        profile=profile,
        keywords=list(filter(None, matches["keywords"])),
    )


def good(tables) -> list[dict]:
    return [fetch for fetch in fetch_log(tables) if fetch["profile"]]


def get_latest_fetches(tables) -> dict[str, dict]:
    return {fetch["url"]: fetch for fetch in good(tables)}


def amount(text: str) -> int | None:
    remainder = text.replace(",", "").replace(" ", "")
    won = None
    for unit, exponent in (("조", 12), ("억", 8), ("만", 4)):
        if re.match(f"[0-9]{{1,6}}{unit}", remainder):
            digits, remainder = remainder.split(unit, 1)
            won = (won or 0) + int(digits + "0" * exponent)
    return won if remainder == "원" else None


@expected
def extract_fields(tables):
    for fetch in good(tables):
        for field in tables["profile_fields"]:
            name = field["field"]
            values = fetch["found"][field["field"]]
            yield dict(
                fetch_id=fetch["fetch_id"],
                field=name,
                matches=len(values),
                value=(
                    values[0]
                    if values and not field["multi"]
                    else fetch["profile"][name]
                ),
                items=list(filter(None, values)) if field["multi"] else None,
            )


@expected
def html_text(tables):
    names = [
        f["field"]
        for f in tables["profile_fields"]
        if f["attr"] == "text" and not f["multi"]
    ]
    return (
        dict(only(page["profile"], *names), url=url)
        for url, page in get_latest_fetches(tables).items()
    )


@expected
def html_attribute(tables):
    for url, page in get_latest_fetches(tables).items():
        yield dict(
            {name: [*page["found"][name], ""][0] for name in ("logo_url", "homepage")},
            url=url,
        )


@expected
def html_text_list(tables):
    return (
        only(page, "url", "keywords") for page in get_latest_fetches(tables).values()
    )


@expected
def join_keywords(tables):
    return (
        dict(row, keywords=", ".join(row["keywords"])) for row in html_text_list(tables)
    )


@expected
def company_profiles(tables):
    pages = get_latest_fetches(tables)
    for link in tables["company_links"]:
        if link["url"] in pages:
            yield dict(
                pages[link["url"]]["profile"],
                **only(link, "link_id", "url"),
                name=link["name"] or "",
            )


@expected
def crawl_to_profiles(tables):
    pages = get_latest_fetches(tables)
    links = group_rows(crawls.stream_company_directory(tables), "crawl_id")
    latest_crawls = {
        crawl["search_id"]: crawl
        for crawl in events(tables["crawls"], "started_at", "crawl_id")
    }
    for search_id, crawl in latest_crawls.items():
        for link in links[crawl["crawl_id"]]:
            if link["url"] in pages:
                row = dict(only(link, "url", "crawl_id", "name"), search_id=search_id)
                yield row | pages[link["url"]]["profile"]


@expected
def stream_company_profiles(tables):
    return (
        only(p, "url", "fetch_id", "fetched_at") | p["profile"]
        for p in get_latest_fetches(tables).values()
    )


@expected
def profile_upsert(tables):
    profiles_by_url = {}
    for fetch in good(tables):
        row = profiles_by_url.setdefault(
            fetch["url"], dict(fetch["profile"], url=fetch["url"])
        )
        row.update({name: value for name, value in fetch["profile"].items() if value})
        row["last_fetched_at"] = fetch["fetched_at"]
    return profiles_by_url.values()


@expected
def profile_change_history(tables):
    for url, fetches in group_rows(good(tables), "url").items():
        for name in fetches[0]["profile"]:
            observations = [
                (f["profile"][name], f["fetched_at"])
                for f in fetches
                if f["profile"][name]
            ]
            versions = [
                list(group)
                for _, group in groupby(observations, key=lambda pair: pair[0])
            ]
            for version_no, version in enumerate(versions, 1):
                yield dict(
                    url=url,
                    field=name,
                    version_no=version_no,
                    value=version[0][0],
                    valid_from=version[0][1],
                    valid_to=(
                        versions[version_no][0][1]
                        if version_no < len(versions)
                        else None
                    ),
                    fetches=len(version),
                )


@expected
def profile_amounts(tables):
    for url, page in get_latest_fetches(tables).items():
        profile = page["profile"]
        employees_match = re.fullmatch(
            "([0-9]{1,6})명", re.sub("[, ]", "", profile["employees"])
        )
        row = {f"{name}_won": amount(profile[name]) for name in AMOUNT_FIELDS}
        row["employees"] = employees_match and int(employees_match[1])
        unparsed = [
            name
            for name in row
            if row[name] is None and profile[name.removesuffix("_won")]
        ]
        yield dict(row, url=url, unparsed=len(unparsed))


@expected
def salary_by_category(tables):
    profiles = [page["profile"] for page in get_latest_fetches(tables).values()]
    companies = [
        profile
        for profile in profiles
        if profile["category"] and profile["company_type"]
    ]
    rollup_levels = [{}, dict(company_type=""), dict(company_type="", category="")]
    rollup_rows = (company | level for company in companies for level in rollup_levels)
    for (category, company_type), group in group_rows(
        rollup_rows, "category", "company_type"
    ).items():
        salaries, entry_salaries = (
            [won for company in group if (won := amount(company[name])) is not None]
            for name in ("average_salary", "entry_salary")
        )
        yield dict(
            category=category,
            company_type=company_type,
            companies=len(group),
            with_salary=len(salaries),
            mean_won=float(mean(salaries)) if salaries else None,
            median_won=float(median(salaries)) if salaries else None,
            entry_median_won=float(median(entry_salaries)) if entry_salaries else None,
        )


@expected
def top_employers_by_city(tables):
    rows = []
    for url, page in sorted(get_latest_fetches(tables).items()):
        address_parts = page["profile"]["address"].split()
        won = amount(page["profile"]["entry_salary"])
        if len(address_parts) > 1 and won is not None:
            category = page["profile"]["category"]
            row = dict(url=url, category=category, entry_salary_won=won)
            rows.append(dict(row, province=address_parts[0], city=address_parts[1]))
    rows.sort(key=lambda row: -row["entry_salary_won"])
    for city_rows in group_rows(rows, "province", "city").values():
        yield from (dict(row, place=rank) for rank, row in enumerate(city_rows[:10], 1))


@expected
def keywords_by_category(tables):
    pages = [
        page
        for page in get_latest_fetches(tables).values()
        if page["profile"]["category"]
    ]
    category_counts = Counter(page["profile"]["category"] for page in pages)
    pair_counts = Counter(
        (page["profile"]["category"], keyword)
        for page in pages
        for keyword in set(page["keywords"])
    )
    for (category, keyword), count in pair_counts.items():
        share = count / category_counts[category]
        overall_share = sum(keyword in page["keywords"] for page in pages) / len(pages)
        yield dict(
            category=category,
            keyword=keyword,
            companies=count,
            share=share,
            lift=share / overall_share,
        )


@expected
def selector_health(tables):
    dated_profiles = (
        (fetch["fetched_at"].date(), fetch["profile"]) for fetch in good(tables)
    )
    by_week = group_rows(
        (
            dict(week=day - timedelta(day.weekday()), profile=p)
            for day, p in dated_profiles
        ),
        "week",
    )
    fill_rates = {}
    for week in sorted(by_week):
        profiles = [page["profile"] for page in by_week[week]]
        non_blank_count = sum(any(profile.values()) for profile in profiles)
        for name in profiles[0]:
            filled_count = sum(bool(profile[name]) for profile in profiles)
            fill_rates[week, name] = (
                filled_count / non_blank_count if non_blank_count else None
            )
            yield dict(
                week_start=week,
                field=name,
                pages=len(profiles),
                blank_pages=len(profiles) - non_blank_count,
                filled=filled_count,
                fill_rate=fill_rates[week, name],
                previous_rate=fill_rates.get((week - timedelta(7), name)),
            )


@expected
def recrawl_companies(tables, start=datetime(2025, 6, 1, tzinfo=UTC)):
    def filter_non_blank(fetches) -> list[dict]:
        return [
            fetch
            for fetch in fetches
            if fetch["profile"] and any(fetch["profile"].values())
        ]

    by_url = group_rows(fetch_log(tables), "url")
    defaults = {field["field"]: "" for field in tables["profile_fields"]}
    for url in {
        link["url"] for link in tables["company_links"] if (link["url"] or "").strip()
    }:
        history = [
            fetch
            for fetch in by_url[url]
            if fetch["fetched_at"].replace(tzinfo=UTC) < start
        ]
        old, new = (
            [None, *(f["profile"] for f in filter_non_blank(rows))][-1]
            for rows in (history, by_url[url][-1:])
        )
        if filter_non_blank(history[-1:]) and start - history[-1]["fetched_at"].replace(
            tzinfo=UTC
        ) <= timedelta(30):
            yield dict(old, url=url, outcome="skipped")
        elif not new:
            yield dict(old or defaults, url=url, outcome="failed")
        else:
            yield dict(
                new,
                url=url,
                outcome="new" if not old else "unchanged" if new == old else "changed",
            )


@expected
def refetch_queue(tables):
    fetches = fetch_log(tables)
    by_url = group_rows(fetches, "url")
    for url in {
        link["url"] for link in tables["company_links"] if (link["url"] or "").strip()
    }:
        if url not in by_url:
            yield dict(
                url=url, reason="never_fetched", last_fetched_at=None, failures=0
            )
            continue
        consecutive_failures = 0
        latest_fetch = by_url[url][-1]
        for fetch in by_url[url]:
            consecutive_failures = 0 if fetch["profile"] else consecutive_failures + 1
        if consecutive_failures:
            reason = "failed"
        elif not any(latest_fetch["profile"].values()):
            reason = "blank"
        elif fetches[-1]["fetched_at"] - latest_fetch["fetched_at"] > timedelta(30):
            reason = "stale"
        else:
            continue
        yield dict(
            url=url,
            reason=reason,
            last_fetched_at=latest_fetch["fetched_at"],
            failures=consecutive_failures,
        )


@expected
def company_groups(tables):
    latest_by_url = {fetch["url"]: fetch for fetch in fetch_log(tables)}
    edges = [
        (url, f["redirect_to"])
        for url, f in latest_by_url.items()
        if f["http_status"] in (301, 302)
    ]
    first_url_by_homepage = {}
    for url, page in get_latest_fetches(tables).items():
        if page["profile"]["homepage"]:
            edges.append(
                (
                    url,
                    first_url_by_homepage.setdefault(page["profile"]["homepage"], url),
                )
            )
    components = {url: {url} for url in latest_by_url}
    for src, dst in edges:
        if dst in latest_by_url:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return (
        dict(url=url, group_url=min(members), group_size=len(members))
        for url, members in components.items()
    )


@expected
def signed_in_crawl(tables):
    def is_login_page(fetch: dict | None) -> bool:
        page = browser.parse(fetch and fetch["profile"] and fetch["html"])
        return bool(browser.select(page, "#contents > form > input"))

    def crawl_url(url: str, redirects_left: int, renewed: bool) -> dict:
        initial, retry, *_ = [*responses_by_url[url], None, None]
        response, renewed = (
            (retry or initial, True) if is_login_page(initial) else (initial, renewed)
        )
        if (
            response
            and response["http_status"] in (301, 302)
            and (response["redirect_to"] or "").strip()
        ):
            if redirects_left:
                return crawl_url(response["redirect_to"], redirects_left - 1, renewed)
            return dict(outcome="too_many", renewed=renewed)
        outcome = (
            "failed"
            if not (response and response["profile"])
            else "signed_out" if is_login_page(response) else "ok"
        )
        return dict(
            response["profile"] if outcome == "ok" else {},
            outcome=outcome,
            final_url=url,
            renewed=renewed,
        )

    responses_by_url = group_rows(fetch_log(tables), "url")
    defaults = {field["field"]: "" for field in tables["profile_fields"]}
    for link in tables["company_links"]:
        row = dict(
            link_id=link["link_id"],
            name=link["name"] or "",
            outcome="no_url",
            final_url=None,
            renewed=False,
        )
        yield row | defaults | (
            crawl_url(link["url"], 20, False) if (link["url"] or "").strip() else {}
        )
