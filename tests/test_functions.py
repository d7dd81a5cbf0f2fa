"""Tests for column expressions and scalar helpers. All texts, malformed files and model replies are synthetic."""

import sys
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from hireloom.functions import dates, figures, text
from hireloom.functions.csv_cells import parse_csv_column
from hireloom.functions.resume_fields import parse_json_fields
from hireloom.functions.urls import resolve_url
from tests.by_hand.uploads import parse_question_bank


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def test_whitespace_handling_matches_python_strip(spark):
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )
    values = [
        f"{text.WHITESPACE}a b{text.WHITESPACE}",
        "\u200b",
        text.WHITESPACE,
        "",
        None,
    ]
    assert evaluate_expression(spark, text.strip, values) == [
        "a b",
        "\u200b",
        "",
        "",
        None,
    ]
    assert evaluate_expression(spark, text.has_text, values) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_join_nonblank_drops_blanks_and_keeps_duplicates(spark):
    arrays = [[" a ", "", "b", None, "a"], []]
    assert evaluate_expression(spark, text.join_nonblank, arrays, "array<string>") == [
        "a, b, a",
        "",
    ]


def test_render_template_inserts_values_literally(spark):
    def render(value):
        return text.render_template(
            "{question}|{answer}|{other}", question=value, answer=lit("{question}")
        )

    assert evaluate_expression(spark, render, ["{answer} %s $1 \\"]) == [
        "{answer} %s $1 \\|{question}|{other}"
    ]


def test_lengths_are_in_code_points(spark):
    assert evaluate_expression(
        spark, lambda value: text.pieces(value, 2), ["🚀가\r🚀b", ""]
    ) == [["🚀가", "\r🚀", "b"], []]
    assert evaluate_expression(
        spark, lambda value: text.preview(value, 2), ["🚀🚀🚀", "", None]
    ) == ["🚀🚀...", "...", None]


def test_sentence_count_ignores_punctuation_inside_tokens(spark):
    assert evaluate_expression(
        spark, text.sentence_count, ["none", "3.14 is. Pi!\u3000Is it?", "So... so"]
    ) == [1, 3, 1]


def test_parses_won_amounts_and_headcounts(spark):
    amounts = {"3,450만원": 34_500_000, "1조 2,300억 원": 1_230_000_000_000, "0만원": 0}
    amounts |= dict.fromkeys(
        [
            "",
            "원",
            "300원",
            "1만2억원",
            "1234567만원",
            "３만원",
            "1~2만원",
            "1만원\n",
            None,
        ]
    )
    assert evaluate_expression(spark, figures.amount_won, amounts) == list(
        amounts.values()
    )
    assert evaluate_expression(
        spark, figures.headcount, ["1,204 명", "약 5명", "명", "1234567명"]
    ) == [1204, None, None, None]


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 8, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert evaluate_expression(spark, dates.utc_day, timestamps, "timestamp") == [
        date(2025, 8, 31),
        date(1969, 12, 31),
    ]
    assert evaluate_expression(spark, dates.utc_week, timestamps, "timestamp") == [
        date(2025, 8, 25),
        date(1969, 12, 29),
    ]
    assert evaluate_expression(spark, dates.utc_month, timestamps, "timestamp") == [
        "2025-08",
        "1969-12",
    ]


def test_parse_csv_column_matches_stdlib_on_random_files(spark):
    rng = Random(1)
    headers = ["문제\n", '\ufeff"문제",b,c\r\n', "\na,b,문제,문제\n", ""]
    tokens = ['"', '"', '""', ",", "\n", "\r\n", "a", " ", "문제", "\\", "🚀"]
    files = [
        (
            rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(14)))
        ).encode()
        for _ in range(4000)
    ]
    actual = evaluate_expression(
        spark, lambda content: parse_csv_column(content, "문제"), files, "binary"
    )
    assert [(row["status"], row["cells"]) for row in actual] == [
        parse_question_bank(file) for file in files
    ]
    assert {row["status"] for row in actual} == {
        "ok",
        "empty",
        "malformed",
        "no_column",
    }


@pytest.mark.parametrize(
    "link, resolved",
    {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#": "http://a/b/c/d;p?q#",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "g/../h?x/../y": "http://a/b/c/h?x/../y",
        "..g//für": "http://a/b/c/..g//für",
        "HTTP://A/./%7e": "HTTP://A/%7e",
        "http://[broken": "http://[broken",
    }.items(),
)
def test_resolve_url_follows_rfc_3986(link, resolved):
    assert resolve_url("http://a/b/c/d;p?q", link) == resolved


def test_resolve_url_returns_link_unchanged_without_absolute_base():
    assert resolve_url(None, "../x") == resolve_url("no/scheme", "../x") == "../x"
    assert resolve_url("http://a", "../x") == "http://a/x"


@pytest.mark.parametrize(
    "written, count",
    [("3", 3), ('"007"', 7), ("2147483647", 2**31 - 1), (f'"{"0" * 5000}1"', 1)]
    + [
        (invalid, None)
        for invalid in (
            "3.0",
            "1e1",
            "-0",
            "true",
            '"3 "',
            '"٣"',
            "[3]",
            "2147483648",
            "9" * 5000,
        )
    ],
    ids=lambda value: str(value)[:12],
)
def test_counts_accept_only_ascii_digits_within_int32_range(written, count):
    fields = parse_json_fields(
        f'{{"project_count": {written}, "career_months": {written}}}'
    )
    assert (fields["parse_ok"], fields["project_count"], fields["career_months"]) == (
        True,
        count,
        count or 0,
    )


def test_adversarial_replies_do_not_raise():
    assert parse_json_fields('{"a":' + "[" * 200_000 + "}") == {"parse_ok": False}
    assert (
        parse_json_fields('{"email": "\\ud800@mail.example"}')["email"]
        == "?@mail.example"
    )
