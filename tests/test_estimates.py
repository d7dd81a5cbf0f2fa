"""Tests that compare approximate aggregates with exact results and evaluate ML models on held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql.functions import lit

from hireloom.plans import estimators, profile_reports
from hireloom.queries.catalog import QUERIES
from hireloom.queries.inputs import load_fetches_and_fields
from hireloom.sources.tables import read_table
from tests.by_hand import companies, crawls, events, group_rows
from tests.support import Tables, assert_df_equal, records, to_sorted_tuples


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    calls = events(Tables.of(folder)["model_calls"], "called_at", "call_id")
    replies = [
        call
        for call in calls
        if call["http_status"] == 200 and (call["text"] or "").strip()
    ]
    groups = group_rows(replies, "preset", "level", "stage")
    rows = records(QUERIES["approx_reply_quantiles"](spark, folder))
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.pop("preset"), row.pop("level"), row.pop("stage")]
        assert row.pop("calls") == len(group)
        lengths = sorted(len(call["text"].strip()) for call in group)
        latencies = sorted(
            call["latency_ms"] for call in group if call["latency_ms"] is not None
        )
        for name, estimate in row.items():
            values = lengths if name.startswith("chars") else latencies
            rank = int(name[-2:]) / 100 * len(values)
            tolerance = 0.005 * len(values) + 1
            assert estimate in (values or [None])
            if values:
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                assert min_rank - tolerance <= rank <= max_rank + tolerance


def test_approx_distinct_company_count_is_within_five_percent(spark, folder):
    tables = Tables.of(folder)
    cards_by_group = defaultdict(list)
    crawls_by_id = {crawl["crawl_id"]: crawl for crawl in tables["crawls"]}
    for card in crawls.listing_cards(tables):
        if card["url"] is not None and (crawl := crawls_by_id.get(card["crawl_id"])):
            for month in (f"{crawl['started_at']:%Y-%m}", "all"):
                cards_by_group[crawl["industry"] or "", month].append(card)
    rows = to_sorted_tuples(QUERIES["approx_listed_companies"](spark, folder))
    assert [row[:2] for row in rows] == sorted(cards_by_group)
    for industry, month, crawl_count, estimate in rows:
        exact_count = len(group_rows(cards_by_group[industry, month], "url"))
        assert crawl_count == len(
            group_rows(cards_by_group[industry, month], "crawl_id")
        )
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("share", [0.01, 0.2, 1e-6])
def test_frequent_keywords_have_no_false_negatives(spark, folder, share):
    pages = companies.get_latest_fetches(Tables.of(folder)).values()
    exact_counts = Counter(word for page in pages for word in set(page["keywords"]))
    min_count = share * len(pages)
    rows = to_sorted_tuples(
        profile_reports.find_frequent_keywords(
            *load_fetches_and_fields(spark, folder), share
        )
    )
    assert {word for word in exact_counts if exact_counts[word] >= min_count} <= {
        word for word, _, _ in rows
    }
    for word, estimate, total in rows:
        assert (
            exact_counts[word] >= min_count / 2
            and abs(estimate - exact_counts[word]) <= min_count / 10
            and total == len(pages)
        )


def test_level_classifier_meets_accuracy_threshold(spark, data_root, output):
    result = estimators.predict_answer_levels(
        read_table(spark, str(data_root / "sf0.01"), "model_calls"), output
    )
    held_out = records(result.predictions.filter("held_out"))
    assert all(row["question_id"] % 5 == 0 for row in held_out)
    assert mean(row["level"] == row["predicted_level"] for row in held_out) >= 0.7
    expected_report = (
        dict(
            level=level,
            held_out_rows=len(rows),
            accuracy=sum(row["predicted_level"] == level for row in rows) / len(rows),
        )
        for level, rows in group_rows(held_out, "level").items()
    )
    assert_df_equal(result.report, expected_report)


def test_held_out_answers_do_not_leak_into_training(spark, made_up_dir, output):
    calls = read_table(spark, made_up_dir, "model_calls")
    full_predictions = estimators.predict_answer_levels(
        calls, f"{output}/a"
    ).predictions
    train_only_predictions = estimators.predict_answer_levels(
        calls.filter("question_id % 5 != 0"), f"{output}/b"
    ).predictions
    assert to_sorted_tuples(
        full_predictions.filter("NOT held_out")
    ) == to_sorted_tuples(train_only_predictions)


def test_category_classifier_meets_accuracy_threshold(spark, data_root, output):
    result = estimators.predict_company_categories(
        *load_fetches_and_fields(spark, str(data_root / "sf0.1")), output
    )
    rows = records(result.predictions)
    labeled_held_out = [row for row in rows if row["held_out"] and row["category"]]
    is_correct = [
        row["category"] == row["predicted_category"] for row in labeled_held_out
    ]
    assert mean(is_correct) >= 0.8
    assert to_sorted_tuples(result.report) == [
        (len(is_correct), pytest.approx(mean(is_correct)))
    ]
    training_categories = {
        row["category"] for row in rows if row["category"] and not row["held_out"]
    }
    assert {row["predicted_category"] for row in rows} <= training_categories


def test_salary_model_outperforms_median_baseline(spark, data_root, output):
    result = estimators.predict_average_salaries(
        *load_fetches_and_fields(spark, str(data_root / "sf0.1")), output
    )
    labeled_by_held_out = group_rows(records(result.predictions.dropna()), "held_out")
    training_median = median(
        row["average_salary_won"] for row in labeled_by_held_out[False]
    )
    mae = mean(
        abs(row["average_salary_won"] - row["predicted_won"])
        for row in labeled_by_held_out[True]
    )
    assert mae <= 0.6 * mean(
        abs(row["average_salary_won"] - training_median)
        for row in labeled_by_held_out[True]
    )
    assert to_sorted_tuples(result.report) == [
        (len(labeled_by_held_out[True]), pytest.approx(mae))
    ]


def test_models_score_exactly_the_eligible_companies(spark, made_up_dir):
    pages = companies.get_latest_fetches(Tables.of(made_up_dir)).values()
    rows = [(page["url"], page["fetch_id"] % 5 == 0, page["profile"]) for page in pages]
    categories = QUERIES["company_category_model"](spark, made_up_dir).dropna()
    assert to_sorted_tuples(categories, "url", "held_out", "category") == sorted(
        (url, held_out, profile["category"])
        for url, held_out, profile in rows
        if profile["business_summary"]
    )
    salaries = QUERIES["salary_model"](spark, made_up_dir).filter(
        "predicted_won BETWEEN 1e-9 AND 1e19"
    )
    assert to_sorted_tuples(
        salaries, "url", "held_out", "average_salary_won"
    ) == sorted(
        (url, held_out, companies.amount(profile["average_salary"]))
        for url, held_out, profile in rows
        if any(profile.values())
    )


@pytest.mark.parametrize(
    "training_rows, category, won", [(0, None, None), (1, "금융", pytest.approx(5e7))]
)
def test_models_handle_zero_or_one_training_row(
    spark, made_up_dir, output, training_rows, category, won
):
    html = "<div id=main><div><img><span>금융</span></div><div class=pay><p><p>5,000만원</div><p class=about>,"
    fetches = spark.range(training_rows + 1).selectExpr(
        "id AS fetch_id",
        "string(id) AS url",
        "timestamp_seconds(0) AS fetched_at",
        "200 AS http_status",
    )
    inputs = (
        fetches.withColumn("html", lit(html)),
        load_fetches_and_fields(spark, made_up_dir)[1],
        output,
    )
    assert to_sorted_tuples(estimators.predict_company_categories(*inputs).predictions)[
        0
    ] == ("0", "금융", True, category)
    assert to_sorted_tuples(estimators.predict_average_salaries(*inputs).predictions)[
        0
    ] == ("0", 50_000_000, True, won)
