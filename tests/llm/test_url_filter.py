"""Tests for URL filtering. All URLs in this module are synthetic."""

import random
import re

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from hireloom.llm import queries
from hireloom.llm.starter_labels import (
    LOOKALIKE_WORDS,
    NEUTRAL_WORDS,
    BENIGN_WORDS,
    generate_labelled_urls,
)
from hireloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    hashed_ngrams,
    classify_urls,
)
from tests.llm.support import read_sample_columns, get_query_plan, with_clashing_columns
from tests.support import records, to_sorted_tuples


def pages(spark, urls):
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    )


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    return UrlModel.fit(generate_labelled_urls(spark))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://example.com/en/1#top": (
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?to=/en/": ("example.com", "", None, BLOCK),
        "ftp://É.net/fr/a://b\nc": ("É.net", "/fr/a://b\nc", "net/fr/", BLOCK),
        "https://example.com:80/": ("example.com:80", "/", None, BLOCK),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    zero_logit_model = UrlModel(0.0)
    classified_df = classify_urls(
        pages(spark, cases), zero_logit_model, queries.URL_RULES
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())
    conflicting_rules = [Rule(ALLOW, "test"), Rule(BLOCK, "test")]
    assert to_sorted_tuples(
        classify_urls(pages(spark, ["x://a.test/"]), UrlModel(-9.0), conflicting_rules),
        "verdict",
    ) == [(BLOCK,)]


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(0)

    def make_host_and_path() -> tuple[str, str]:
        return (
            ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 4))),
            "/" + "xy"[rng.random() < 0.5] * 3,
        )

    base_rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            make_host_and_path()[0],
            make_host_and_path()[1][: rng.randrange(5)],
        )
        for _ in range(40)
    ]
    bulk_rules = [
        Rule(BLOCK, *(("a", f"/{i}/") if i % 2 else (f"h{i}.a", "/")))
        for i in range(100_000)
    ]
    urls = [
        *(make_host_and_path() for _ in range(300)),
        ("b.a", "/99999/z"),
        ("w.h500.a", "/"),
    ]
    expected = []
    for host, path in urls:
        rules = (*base_rules, bulk_rules[500], bulk_rules[-1])
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        best_rule = min(
            matching_rules,
            key=lambda rule: (-len(str(rule)), rule.verdict == ALLOW, str(rule)),
            default=None,
        )
        expected.append(
            (
                len(expected),
                best_rule and str(best_rule),
                best_rule.verdict if best_rule else ALLOW,
                "extra",
            )
        )
    pages_df = pages(spark, [f"https://{host}{path}" for host, path in urls])
    inline_df, joined_df = (
        classify_urls(pages_df, UrlModel(-1.0), rules)
        for rules in (base_rules, base_rules + bulk_rules)
    )
    assert (
        to_sorted_tuples(joined_df, "page_id", "rule", "verdict", "`a.b`") == expected
    )
    assert to_sorted_tuples(inline_df)[:300] == to_sorted_tuples(joined_df)[:300]


def test_score_matches_fitted_pipeline_probability(spark, monkeypatch):
    fitted_pipelines, original_fit = [], Pipeline.fit
    monkeypatch.setattr(
        Pipeline,
        "fit",
        lambda *args: fitted_pipelines.append(original_fit(*args))
        or fitted_pipelines[0],
    )
    labelled_urls = [
        (f"https://{host}.test/{i}", host == "spam")
        for i, host in enumerate(["spam", "ham", "spa"] * 9)
    ]
    train_df = spark.createDataFrame(labelled_urls, "url string, blocked boolean")
    classified_df = classify_urls(
        train_df, UrlModel.fit(train_df, buckets=64, penalty=0.05)
    )
    *feature_stages, lr_model = fitted_pipelines[0].stages
    ngrams_df = classified_df.withColumns(
        {name: hashed_ngrams(col(name)) for name in ("host", "path")}
    )
    scores, features = zip(
        *PipelineModel(feature_stages)
        .transform(ngrams_df)
        .select("score", "features")
        .collect()
    )
    probabilities = [lr_model.predictProbability(vector)[1] for vector in features]
    assert (
        scores == pytest.approx(probabilities, abs=1e-3)
        and max(scores) - min(scores) > 0.1
    )


def test_allows_most_lookalike_words_not_seen_in_training(spark, model):
    words = "downloads pottery bugtracker alphabets railroads pillars spain casio medieval betterment poket torino"
    assert not set(words.split()) & {*LOOKALIKE_WORDS, *BENIGN_WORDS, *NEUTRAL_WORDS}
    classified_df = classify_urls(
        pages(spark, [f"https://{word}.example.org/" for word in words.split()]), model
    )
    assert classified_df.filter(col("verdict") == ALLOW).count() >= 10


def test_held_out_accuracy(spark, model):
    held_out_df = generate_labelled_urls(spark, 8000).subtract(
        generate_labelled_urls(spark)
    )
    is_correct = (col("verdict") == BLOCK) == col("blocked")
    count, accuracy = (
        classify_urls(held_out_df, model)
        .agg(F.count("*"), avg(is_correct.cast("int")))
        .first()
    )
    assert count > 1500 and accuracy > 0.95


def test_save_load_round_trip_preserves_model(spark, model, output):
    for i, original in enumerate([model, UrlModel(float("-inf"))]):
        original.save(spark, f"{output}/[{i}]")
        loaded = UrlModel.load(spark, f"{output}/[{i}]")
        assert loaded == UrlModel(
            original.intercept, list(original.host_weights), list(original.path_weights)
        )


def test_classifies_edge_case_urls_without_udfs_or_shuffles(spark, model, capsys):
    long_url = "https://garden.example.org/" + "roses/" * 20_000
    pages_df = pages(
        spark,
        ["https://mega-poker77.test/"] * 2
        + ["https://town-library.test/hours", long_url, None],
    )
    classified_df = classify_urls(pages_df, model)
    assert [
        row[1] for row in to_sorted_tuples(classified_df, "page_id", "verdict")
    ] == [BLOCK, BLOCK, ALLOW, ALLOW, ALLOW]
    assert set(classified_df.columns) == {*pages_df.columns, "path", "verdict"}
    assert not re.search("Python|Arrow|Exchange", get_query_plan(classified_df, capsys))
    assert records(classify_urls(pages(spark, []), model)) == []


@pytest.mark.parametrize(
    "rows, verdict", [([], ALLOW), ([("a", True), ("a", False), (None, False)], BLOCK)]
)
def test_fit_handles_empty_or_single_class_labels(spark, rows, verdict):
    model = UrlModel.fit(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert to_sorted_tuples(
        classify_urls(pages(spark, ["https://a.test/"]), model), "verdict"
    ) == [(verdict,)]


def test_query_classifies_every_page(spark, sample_dir):
    rows = records(queries.url_verdicts(spark, sample_dir))
    assert sorted((row["page_id"],) for row in rows) == sorted(
        read_sample_columns(sample_dir, "pages", "page_id")
    )
    blocked_host_pattern = re.compile("casino|bets|pills|adult|spam|ads-")
    model_outcomes = [
        (row["verdict"] == BLOCK, bool(blocked_host_pattern.search(row["host"])))
        for row in rows
        if not row["rule"]
    ]
    assert set(model_outcomes) == {(True, True), (False, False)}
