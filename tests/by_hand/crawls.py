"""Reference implementations of the listing page queries, processing one crawl at a time."""

from operator import itemgetter

from tests.by_hand import browser, events, expected, group_rows, only

RESULTS_SELECTOR = "#contents2 > div.corp_sch_result2"


def parse_stored_pages(tables):
    for row in events(tables["listing_pages"], "fetched_at", "page_id"):
        if row["html"] is None:
            continue
        root, url = browser.parse(row["html"]), row["url"]
        cards = browser.select(root, f"{RESULTS_SELECTOR} > ul > li")
        entries = [
            dict(
                card_no=n,
                name=browser.value(anchors[0], "text", url),
                url=browser.value(anchors[0], "href", url),
            )
            for n, card in enumerate(cards, 1)
            if (anchors := browser.select(card, "div.txt > p.name > a"))
        ]
        next_urls = [
            browser.value(a, "href", url)
            for a in browser.select(root, f"{RESULTS_SELECTOR} > p > a.ico.next")
        ]
        names = sorted({entry["name"] for entry in entries})
        yield dict(
            row,
            cards=len(cards),
            entries=entries,
            names=names,
            onward=next_urls,
            has_next=bool(next_urls),
        )


def stop_reason(page, previous_names):
    if not page["cards"]:
        return "no_cards"
    if not page["has_next"]:
        return "no_next"
    return "repeat" if page["names"] == previous_names else None


def get_pages_by_crawl(tables) -> dict[int, list[dict]]:
    latest_pages = {
        (page["crawl_id"], page["page_no"]): page for page in parse_stored_pages(tables)
    }
    pages_by_crawl = group_rows(
        (latest_pages[key] for key in sorted(latest_pages)), "crawl_id"
    )
    for pages in pages_by_crawl.values():
        previous_names, is_active = [], True
        for page in pages:
            page.update(
                repeats=page["names"] == previous_names,
                stop=stop_reason(page, previous_names),
                kept=is_active,
            )
            previous_names = page["names"]
            is_active = is_active and not page["stop"]
    return pages_by_crawl


def sightings(tables):
    for pages in get_pages_by_crawl(tables).values():
        entries = (
            page | entry for page in pages if page["kept"] for entry in page["entries"]
        )
        yield from (dict(entry, row_no=n) for n, entry in enumerate(entries, 1))


@expected
def listing_cards(tables):
    for page in parse_stored_pages(tables):
        yield from (
            only(page, "page_id", "crawl_id", "page_no") | entry
            for entry in page["entries"]
        )


@expected
def source_order(tables):
    cards = sorted(
        listing_cards(tables),
        key=itemgetter("crawl_id", "page_no", "page_id", "card_no"),
    )
    return (dict(card, row_no=row_no) for row_no, card in enumerate(cards, 1))


@expected
def repeated_pages(tables):
    for pages in get_pages_by_crawl(tables).values():
        yield from (
            only(p, "crawl_id", "page_no", "cards", "names", "has_next", "repeats")
            for p in pages
        )


@expected
def page_name_sets(tables):
    return (
        only(page, "crawl_id", "page_no", "names") for page in repeated_pages(tables)
    )


@expected
def repeated_page(tables):
    for pages in get_pages_by_crawl(tables).values():
        yield from (
            only(page, "crawl_id", "page_no", "kept")
            for page in pages
            if page["repeats"]
        )


@expected
def pagination_cutoff(tables):
    pages_by_crawl = get_pages_by_crawl(tables)
    for crawl in tables["crawls"]:
        pages = pages_by_crawl[crawl["crawl_id"]]
        kept_page_nos = [page["page_no"] for page in pages if page["kept"]]
        stop_page = next(
            (page for page in pages if page["stop"]),
            dict(page_no=None, stop="unfinished"),
        )
        yield dict(
            crawl_id=crawl["crawl_id"],
            stop_page=stop_page["page_no"],
            stop_reason=stop_page["stop"],
            pages_kept=len(kept_page_nos),
            pages_dropped=len(pages) - len(kept_page_nos),
            pages_missing=len(
                set(range(1, max(kept_page_nos, default=0))) - set(kept_page_nos)
            ),
        )


@expected
def export_company_directory(tables):
    return (
        only(entry, "crawl_id", "row_no", "page_no", "name", "url")
        for entry in sightings(tables)
    )


@expected
def stream_company_directory(tables):
    for (_, url), entries in group_rows(sightings(tables), "crawl_id", "url").items():
        if url is not None:
            yield only(entries[0], "crawl_id", "url", "name", "page_no")


@expected
def directory_upsert(tables):
    for url, entries in group_rows(sightings(tables), "url").items():
        entries.sort(
            key=lambda entry: (entry["fetched_at"], entry["page_id"], -entry["card_no"])
        )
        if url is not None:
            yield dict(
                url=url,
                name=entries[-1]["name"],
                first_seen=entries[0]["fetched_at"],
                last_seen=entries[-1]["fetched_at"],
                crawls=len(group_rows(entries, "crawl_id")),
            )


@expected
def crawl_diff(tables):
    links = group_rows(stream_company_directory(tables), "crawl_id")
    runs = [
        run
        for run in events(tables["crawls"], "started_at", "crawl_id")
        if run["crawl_id"] in links
    ]
    for search_id, search_runs in group_rows(runs, "search_id").items():
        crawl_ids = [run["crawl_id"] for run in search_runs]
        for previous_id, current_id in zip(crawl_ids, crawl_ids[1:]):
            previous_urls, current_urls = (
                set(group_rows(links[crawl_id], "url"))
                for crawl_id in (previous_id, current_id)
            )
            for url in previous_urls ^ current_urls:
                change = "added" if url in current_urls else "removed"
                yield dict(
                    crawl_id=current_id,
                    url=url,
                    search_id=search_id,
                    previous_crawl_id=previous_id,
                    change=change,
                )


@expected
def follow_next_links(tables):
    for pages in get_pages_by_crawl(tables).values():
        page, previous_names, visited = (
            next((p for p in pages if p["page_no"] == 1), None),
            [],
            [],
        )
        while page:
            visited.append(page["page_no"])
            next_page = next(
                (p for p in pages if [p["url"]] == page["onward"][:1]), None
            )
            reason = stop_reason(page, previous_names)
            if not reason and not next_page:
                reason = "dead_end"
            elif not reason and next_page["page_no"] in visited:
                reason = "loop"
            row = only(page, "crawl_id", "page_id", "page_no")
            yield dict(
                row, hop=len(visited), entries=len(page["entries"]), stop_reason=reason
            )
            previous_names, page = page["names"], None if reason else next_page


@expected
def crawl_searches(tables):
    search_by_crawl = {run["crawl_id"]: run["search_id"] for run in tables["crawls"]}
    pages_by_url = {page["url"]: page for page in parse_stored_pages(tables)}
    raw_pages = tables["listing_pages"]
    first_pages = [
        p
        for p in events(raw_pages, "fetched_at", "page_id")
        if p["page_no"] == 1 and p["crawl_id"] in search_by_crawl
    ]
    for search_id, url in {
        search_by_crawl[page["crawl_id"]]: page["url"] for page in first_pages
    }.items():
        visited, previous_names, reason = [], [], None
        while not reason:
            visited.append(url)
            page = pages_by_url.get(url, dict(entries=[], names=[], onward=[]))
            next_url = [*page["onward"], None][0]
            reason = (
                stop_reason(dict(page, has_next=next_url is not None), previous_names)
                if url in pages_by_url
                else "failed"
            )
            reason = reason or ("loop" if next_url in visited else None)
            extracted = dict(
                names=[e["name"] for e in page["entries"]],
                links=[e["url"] for e in page["entries"]],
            )
            yield dict(
                extracted,
                search_id=search_id,
                hop=len(visited),
                url=url,
                stop_reason=reason,
            )
            url, previous_names = next_url, page["names"]
