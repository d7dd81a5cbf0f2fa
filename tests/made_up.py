"""Small, seeded synthetic versions of all input tables, designed to cover edge cases.

All data is synthetic, including the names, addresses, model replies and corrupted files.
Each log is skewed so that one key holds about a third of its rows, timestamps have ties, ids are
sparse, and every nullable column contains some nulls.
"""

import json
from datetime import UTC, datetime, timedelta
from functools import cache
from html import escape
from random import Random

START_TIME = datetime(2025, 1, 31, 14, 55, tzinfo=UTC)
SITE_URL = "https://jobs.example"

TEXTS = [
    "트랜잭션이란 무엇입니까?",
    "\u3000 padded\x1f\xa0",
    "NA",
    "007",
    "{question} {answer} {text} %s $1 \\1 \\",
    'a "quoted", cell',
    "two\nlines. And\r\nthree! Four?five",
    "#first\ttab\x00\x7f\u2028 🚀",
    "\u1112\u1161\u11ab 문장입니다. " * 70,
]
BLANK_VALUES = [None, "", " \n\u2003\x85"]
RESUME_TEMPLATE = 'Give {"email"} as JSON.\n---\n{text}\n---\n'

CSV_FILES = [
    None,
    b"",
    "\ufeff\r\n\n".encode(),
    "문제\n가".encode("cp949"),
    "문제\n".encode() + b"\xed\xa0\x80",
    "문제".encode(),
    '\ufeff"문제",분야\r\n"a\r\nb",x\r\n\r\n"",y\r\nNA\r\n007,\r\n'.encode(),
    '\n번호,문제,문제\n1,a"b,c\n2\n3,"x""y"z"w\n,\n \n4, \u3000\n5,\\"\n'.encode(),
    '문제\n""\nNA\nNA\n"""quoted"""\nnull'.encode(),
    '문제\nNA\n"never closed\n'.encode(),
    '문제\n"closed"" not\n'.encode(),
    "문제\nNA,wide\n".encode(),
    "문제 ,분야\nNA,x\n".encode(),
    "분야\nNA,wide\n".encode(),
    ("문제\n" + "NA\n" * 273 + '"' + "긴 줄, \n" * 30_000 + '"').encode(),
]

REPLIES = [
    None,
    "",
    "no object",
    "} backwards {",
    "{}",
    '{"email": "kim@mail.example", "project_count": 3, "certificate_count": 0, "career_months": 25}',
    'Sure:\n```json\n{"email": "kim@mail.example", "project_count": "03", "certificate_count": "0",'
    ' "career_months": "25"}\n```',
    '{"email": "KIM@mail.example", "project_count": 3.0, "certificate_count": -0, "career_months": 1e2}',
    '{"email": 7, "project_count": 2147483647, "certificate_count": 2147483648, "career_months": true}',
    '{"email": " ", "project_count": "３", "certificate_count": " 2", "career_months": "12\\n"}',
    '{"email": "", "project_count": 1, "project_count": 2, "more": {"career_months": 99}}',
    '{"career_months": NaN}',
    "{'career_months': 5}",
    '{"career_months": 5,}',
    '{"career_months": 05}',
    '{"career_months": 5} and {"career_months": 6}',
    '{"email": "line\nbreak"}',
    '[{"career_months": 11}]',
    '{"email": "cut@mail.example", "project_',
]

PROFILE_FIELDS = [
    ("keywords", "키워드", "#main > p.tags > span", "text", True),
    ("logo_url", "로고", "#main > div:nth-child(1) > img", "src", False),
    (
        "category",
        "카테고리",
        "#main > div:nth-child(1) > span:nth-child(2)",
        "text",
        False,
    ),
    ("entry_salary", "신입연봉", "div.pay > p:nth-child(1)", "text", False),
    ("average_salary", "평균연봉", "div.pay > p:nth-child(2)", "text", False),
    ("address", "주소", "table > tbody > tr:nth-child(1) > td", "text", False),
    ("employees", "사원수", "table > tbody > tr:nth-child(2) > td", "text", False),
    ("homepage", "홈페이지", "#main a.home.link", "href", False),
    ("company_type", "기업형태", "table > tbody > tr:nth-child(3) > td", "text", False),
    ("revenue_separate", "매출액_별도", "ul.sales > li:nth-child(1)", "text", False),
    (
        "revenue_consolidated",
        "매출액_연결",
        "ul.sales > li:nth-child(2)",
        "text",
        False,
    ),
    ("business_summary", "사업현황", "#main > p.about", "text", False),
]
AMOUNT_STRINGS = [
    "3,450만원",
    "4,000만 원",
    "5200만원",
    "1조 2,300억원",
    "999999조원",
    "0만원",
    "",
    "원",
    "3000원",
    "1만2억원",
    "1234567만원",
    "3,000~4,000만원",
    "４만원",
    "1억<br>원",
]


@cache
def tables(seed: int = 7) -> dict[str, list[dict]]:
    random = Random(seed)
    rows_by_table = {
        "prompt_templates": prompt_templates(),
        "profile_fields": profile_fields(),
    }
    for make_tables in (
        _make_generation_tables,
        _make_crawl_tables,
        _make_company_tables,
        _make_document_tables,
    ):
        rows_by_table |= make_tables(random)
    for rows in rows_by_table.values():
        random.shuffle(rows)
    return rows_by_table


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def prompt_templates() -> list[dict]:
    preset_levels = [
        ("instruction", 0),
        ("capped", 0),
        *(("graded", level) for level in (1, 2, 3, 4)),
    ]
    rows = [
        dict(
            preset="resume",
            level=0,
            stage="extract",
            template=RESUME_TEMPLATE,
            max_tokens=512,
        )
    ]
    for preset, level in preset_levels:
        base_row = dict(preset=preset, level=level, max_tokens=500 + level)
        answer_template = f"{{not a slot}} level {level}: {{question}}"
        rows.append(
            dict(
                base_row,
                stage="answer",
                template=answer_template,
                min_sentences=2,
                max_sentences=2,
            )
        )
        rows.append(
            dict(
                base_row,
                stage="feedback",
                template="{question} / {answer} / {question}",
                max_chars=20,
            )
        )
    return [
        dict(row, template_id=i, temperature=row["level"] / 10)
        for i, row in enumerate(rows)
    ]


def profile_fields() -> list[dict]:
    columns = ("field", "export_name", "selector", "attr", "multi")
    return [
        dict(zip(columns, row), field_no=i) for i, row in enumerate(PROFILE_FIELDS, 1)
    ]


def make_listing_html(
    cards: list[tuple[str, str | None] | None], next_href: str | None = "?next"
) -> str:
    """Build a search result page. Each card is a (name, link) pair, or None for an advertisement."""

    def render_card(card) -> str:
        if card is None:
            return "<li><div class=txt><p class=name>광고</p></div><ul><li>nested</ul>"
        href = "" if card[1] is None else f' href="{escape(card[1])}"'
        return f'<li><div class="txt"><p class="name"><a{href}>{escape(card[0])}</a><a href=#>+</a></div>'

    next_link = {None: "", "": '<a class="next ico">'}.get(
        next_href, f'<a class="ico next" href="{next_href}">'
    )
    return f"<div id=contents2><div class=corp_sch_result2><ul>{''.join(map(render_card, cards))}</ul><p>{next_link}"


def _assign_ids_with_duplicates(
    random: Random, rows: list[dict], id_column: str
) -> list[dict]:
    """Assign sparse random ids to `rows`, then duplicate some rows once and one row many times."""
    ids = random.sample(range(-len(rows), 3 * len(rows)), len(rows))
    rows = [dict(row, **{id_column: i * 1_000_003_007}) for i, row in zip(ids, rows)]
    return rows + random.sample(rows, len(rows) // 10) + [random.choice(rows)] * 20


def _make_generation_tables(random: Random) -> dict:
    choice = random.choice
    question_ids = [-5, 0, 2**62, *range(10, 400, 7), *range(2**40, 2**40 + 400)]
    questions = [
        dict(
            question_id=i,
            bank_id=choice([1] * 20 + [2, 3]),
            topic=choice(["DB", "", None]),
            question=choice(TEXTS * 3 + BLANK_VALUES),
            added_at=at(random.randrange(9)),
        )
        for i in question_ids
    ]
    questions.append(dict(question_id=1, bank_id=9, question=" ", added_at=at(0)))
    attempts = [(17, "instruction", 0, n) for n in random.sample(range(1, 2000), 1300)]
    for i in [*question_ids[:40], 999]:
        attempts += [(i, "instruction", 0, n) for n in random.sample(range(1, 20), 12)]
        for _ in range(4):
            attempts.append(
                (
                    i,
                    choice(["capped", "graded", "other"]),
                    choice([0, 1, 5]),
                    choice([1, 2, 3]),
                )
            )
    attempts += [
        (i, "graded", level, 1) for i in question_ids[2:] for level in (1, 2, 3, 4)
    ]
    attempts += [(i, "capped", 0, 1) for i in question_ids[::4]]
    calls = []
    for attempt in attempts:
        status_sequences = [[200]] * (2 if attempt[0] == 17 else 30) + [
            [],
            [429],
            [500, 200],
            [None],
            [429, 200],
            [429, 429, 200, 200],
            [429, 429, 429, 429, 200],
        ]
        offset_seconds = choice([0, 32_400, 86_400]) + random.randrange(600)
        for stage in ("answer", "feedback"):
            for status in choice(status_sequences):
                offset_seconds += choice([0, 0.0015, 1.999999, 2, 60])
                category = choice(["hate", "sexual", None])
                rating = dict(
                    category=category, probability=choice(["low", "high", None])
                )
                calls.append(
                    dict(
                        zip(("question_id", "preset", "level", "attempt"), attempt),
                        stage=stage,
                        client_id=choice([1, 1, 2, random.randrange(3, 200)]),
                        called_at=at(choice([offset_seconds] * 5 + [300])),
                        logged_at=at(offset_seconds + random.randrange(200_000)),
                        latency_ms=(
                            choice([None, random.randrange(5000)])
                            if attempt[2]
                            else None
                        ),
                        http_status=status,
                        finish_reason=choice(["stop", "max_tokens", "safety", None]),
                        text=choice(TEXTS * 9 + BLANK_VALUES),
                        tokens=choice(
                            [
                                None,
                                dict(
                                    prompt_tokens=2**31 - 1,
                                    output_tokens=choice([None, 9]),
                                ),
                            ]
                        ),
                        safety=choice(
                            [
                                None,
                                [],
                                [None, rating, rating],
                                [dict(rating, probability="medium")],
                            ]
                        ),
                    )
                )
    uploads = [
        dict(
            file_id=i,
            path=choice(["a.csv", "a.csv", f"은행 {i % 9}.csv"]),
            uploaded_at=at(i % 7),
            content=content,
        )
        for i, content in enumerate(random.sample(CSV_FILES * 3, 3 * len(CSV_FILES)))
    ]
    return dict(
        questions=questions,
        model_calls=_assign_ids_with_duplicates(random, calls, "call_id"),
        question_files=uploads,
    )


def _make_facets(random: Random) -> dict:
    facet_options = dict(
        industry=["IT・통신", "금융", ""],
        province=["경기", "서울"],
        city=["성남시", "중구"],
    )
    return {
        facet: random.choice([options[0], *options, None])
        for facet, options in facet_options.items()
    }


def _make_crawl_tables(random: Random) -> dict:
    choice = random.choice
    size_class_options = [
        None,
        [],
        [None],
        ["대기업", "대기업"],
        ["중소기업", None, "스타트업"],
    ]
    crawls = [
        dict(
            _make_facets(random),
            crawl_id=i,
            search_id=choice([1, 1, 1, 2, 3, 4, 5, 6, 100 + i]),
            started_at=at(choice([0, 1000, 40_000, 3_000_000])),
            size_classes=choice(size_class_options),
        )
        for i in range(1, 70)
    ]
    pages = []
    for crawl_id in range(3, 73):
        page_count = {3: 300, 4: 270}.get(crawl_id, random.randrange(1, 8))
        is_clean, cards = page_count > 9, []
        for page_no in range(
            choice([1] * 8 + [0, 2]) if not is_clean else 1, page_count + 1
        ):
            for _ in range(1 if is_clean else choice([1] * 6 + [0, 2, 3])):
                new_cards = [
                    choice(
                        [(f"회사 {n}", f"/corp/{n}")] * 9
                        + [None, ("", None), (choice(TEXTS[:6]), f"../corp/{n}")]
                    )
                    for n in random.sample(range(70), 3)
                ]
                if is_clean:
                    cards = [(f"{page_no}쪽", "/corp/0"), *new_cards]
                else:
                    cards = choice([new_cards] * 7 + [cards[::-1], [], [None]])
                next_href = f"?page={page_no + 1 if page_no < page_count else 5}"
                next_href = (
                    next_href
                    if is_clean
                    else choice(
                        [next_href] * 9 + [None, "", "?page=1", f"?page={page_no + 2}"]
                    )
                )
                pages.append(
                    dict(
                        crawl_id=crawl_id,
                        page_no=page_no,
                        url=f"{SITE_URL}/search?page={page_no if is_clean else choice([page_no] * 9 + [2])}",
                        fetched_at=at(random.randrange(4)),
                        stored_at=at(random.randrange(99)),
                        html=choice(
                            [make_listing_html(cards, next_href)] * 15
                            + [None] * (not is_clean)
                        ),
                    )
                )
    return dict(
        crawls=crawls,
        listing_pages=_assign_ids_with_duplicates(random, pages, "page_id"),
    )


def _make_profile_html(random: Random, company_id: int) -> str:
    choice = random.choice
    keywords = ["AI", "ai", "간식, 음료", " ", "재택&nbsp;근무"]
    tags = "".join(f"<span>{choice(keywords)}</span>" for _ in range(choice([0, 2, 4])))
    homepage_attr = choice(
        [
            "",
            f'href="https://home{company_id // 2}.example/"',
            f"href=//own{company_id}.example",
        ]
    )
    logo_attr = choice(["src='../로고.png'", "alt=none", 'SRC="/logo?a=1&amp;b=2"'])
    page = (
        f"<!DOCTYPE html><div id=main>{choice([''] * 9 + ['<div>banner</div>'])}"
        f"<div><IMG {logo_attr}><span>{choice(['소프트웨어'] * 3 + ['R&amp;D', ''])}</span>"
        f'<a class="link home" {homepage_attr}>home</a></div><p class=tags>{tags}'
        f"<div class=pay><p>{choice(AMOUNT_STRINGS[:7])}<p>{choice(AMOUNT_STRINGS[:8])}</div><table>"
        f"<tr><td>{choice(['경기 성남시 1', '경기\u3000 성남시<br>2', '서울 성남시', '세종'])}"
        f"<tr><td>{choice(['1,204 명', '7<small>명</small>', '-', ''])}<tr><td>{choice(['대기업', '중소기업', ''])}"
        f"</table><ul class=sales><li>{choice(AMOUNT_STRINGS)}<li>{choice(AMOUNT_STRINGS)}</ul>"
        "<p class=about>첫 줄<br> <br><!-- <p> -->둘째<script>'</p>'</script> 줄</div>"
    )
    return choice(
        [page] * 8
        + [
            "<div id=contents><form><input>login</form>",
            "",
            page[: page.index("<table>")],
        ]
    )


def _make_company_tables(random: Random) -> dict:
    choice = random.choice
    fetches = []
    for company_id in range(60):
        html = None
        for _ in range(120 if company_id == 0 else choice([1, 2, 5])):
            html = choice([html, None]) or _make_profile_html(random, company_id)
            fetches.append(
                dict(
                    url=f"{SITE_URL}/corp/{company_id}",
                    fetched_at=at(
                        86_400 * choice([0, 2, 2.3, 7, 8, 21, 29.99, 30, 59, 60])
                    ),
                    http_status=choice([200] * 9 + [301, 302, 307, 404, None]),
                    redirect_to=choice(
                        [None, " ", f"{SITE_URL}/corp/{random.randrange(65)}"]
                    ),
                    error=choice([None, "", "timeout"]),
                    html=choice([html] * 9 + [None]),
                )
            )
    redirect_chain = [f"{SITE_URL}/moved/{n}" for n in random.sample(range(99), 40)] + [
        f"{SITE_URL}/corp/1"
    ]
    redirects = [
        *zip(redirect_chain, redirect_chain[1:]),
        ("loop:a", "loop:b"),
        ("loop:b", "loop:a"),
        ("loop:c", "loop:c"),
    ]
    redirects += [(f"{SITE_URL}/gone/{n}", redirect_chain[-3]) for n in range(30)]
    fetches += [
        dict(url=source, fetched_at=at(0), http_status=301, redirect_to=target)
        for source, target in redirects
    ]
    fetches = [dict(fetch, stored_at=at(random.randrange(50))) for fetch in fetches]
    urls = [f"{SITE_URL}/corp/{n}" for n in range(65)] * 2 + [
        f"{SITE_URL}/corp/0"
    ] * 100
    urls += (
        [source for source, _ in redirects]
        + BLANK_VALUES * 3
        + [f"{SITE_URL}/corp/2 ", "javascript:void(0)"]
    )
    links = [
        dict(
            _make_facets(random),
            link_id=i**7 - 50,
            list_id=choice([1, 1, 2, 2**40, -3]),
            name=choice(TEXTS[:-1] + BLANK_VALUES + ['"', "\r", "\ufeffa", "a\\"]),
            url=url,
            size_class=choice(["대기업", "중소기업", "스타트업", None]),
        )
        for i, url in enumerate(random.sample(urls, len(urls)))
    ]
    article_template = "<nav><ul><li><a {}>ü</a><li><a href=b> </a><li><a>ü</a></ul></nav><article><h1>A<br>B</h1>{}"
    pages = [
        dict(
            url=f"{SITE_URL}/a/b",
            html=article_template.format('href="/für"', "<img src=../x.png>"),
        ),
        dict(url=f"{SITE_URL}/a/b", html=article_template.format("", "<img>")),
        dict(url=None, html=article_template.format('href="/für"', "")),
        dict(url=SITE_URL, html=None),
    ]
    return dict(
        company_pages=_assign_ids_with_duplicates(random, fetches, "fetch_id"),
        company_links=links,
        pages=[dict(page, page_id=i) for i, page in enumerate(pages)],
    )


def _make_document_tables(random: Random) -> dict:
    choice = random.choice
    texts = [
        "메일: kim@mail.example\r\n\n[경력]\f\f • {text} "
        + json.dumps({"career_months": 1})
    ]
    texts += [
        "\f",
        " \n\u3000",
        "\ufeff" + "🚀" * 199 + " " + "가\r" * 201 + "\nkim@mail.example",
    ]
    files = []
    replies = [dict(doc_id=-1, replied_at=at(0), reply="{}")]
    for doc_id in range(90):
        text = choice(texts)
        files.append(
            dict(
                doc_id=doc_id,
                applicant_id=choice(
                    [1, 1, None, random.randrange(2, 9), random.randrange(2, 9)]
                ),
                path=f"올림/이력서 [{doc_id}]{choice(['.pdf'] * 12 + ['.PDF', '.pdf.tmp']) if doc_id else '.pdf'}",
                uploaded_at=at(random.randrange(5)),
                content=(
                    choice([text.encode()] * 15 + [None, b"", b"\xff\xfe", b"\xc0\xaf"])
                    if doc_id
                    else b"x"
                ),
            )
        )
        prompt = RESUME_TEMPLATE.replace("{text}", text.replace("\f", "\n"))
        doc_replies = (
            [REPLIES[doc_id % len(REPLIES)], choice(REPLIES)][: choice([0, 1, 1, 1, 2])]
            if doc_id
            else REPLIES * 3
        )
        for reply in doc_replies:
            echoed_prompt = (
                choice(["", "", "", prompt, prompt, prompt * 2, prompt[:-1]])
                if doc_id
                else ""
            )
            replies.append(
                dict(
                    doc_id=doc_id,
                    replied_at=at(choice([0, 1])),
                    reply=reply and echoed_prompt + reply,
                )
            )
    deliveries = [
        dict(
            scan_id=scan_id,
            page_no=page_no,
            page_count=choice(
                [page_count] * 9 + [page_count - 1, page_count + (scan_id > 0)]
            ),
            decoded_at=at(random.randrange(6)),
            text=choice(TEXTS[:4] + BLANK_VALUES),
        )
        for scan_id, page_count in enumerate(
            [60, 0, -1, *(random.randrange(1, 5) for _ in range(40))]
        )
        for page_no in range(choice([1, 1, 0]), max(page_count, 1) + choice([1, 1, 2]))
        for _ in range(choice([1] * 9 + [2, 3, int(scan_id == 0)]))
    ]
    return dict(
        resume_files=files,
        resume_replies=_assign_ids_with_duplicates(random, replies, "reply_id"),
        scanned_pages=_assign_ids_with_duplicates(random, deliveries, "delivery_id"),
    )
