"""Tests that hot keys are split and that skew handling does not change results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, unix_micros

from hireloom.operators import ordered
from hireloom.operators.ranking import top_n_per_group
from hireloom.operators.skew import skew_join, sample_key_distribution
from hireloom.queries.catalog import QUERIES
from tests.support import to_sorted_tuples

NUM_ROWS = 150_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key, and half of those share one timestamp."""
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 997)) AS key",
        "timestamp_seconds(if(id % 2 = 0, 500, pmod(hash(id), 1000))) AS at",
        "xxhash64(id) AS event",
        "id % 7 AS amount",
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_key_is_split_evenly_despite_tied_timestamps(skewed):
    distribution = sample_key_distribution(
        skewed, ["key"], [unix_micros("at"), col("event")]
    )
    slice_sizes_df = skewed.groupBy("key", distribution.slice_number()).count()
    assert (
        len(distribution.hot_hashes) == 1
        and len(distribution.cuts) <= distribution.slices
    )
    assert (
        slice_sizes_df.agg(F.max("count")).first()[0]
        < 2 * NUM_ROWS / distribution.slices
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(skewed, keys):
    amount = col("amount")
    sliced_df = ordered.OrderedGroups(skewed, keys, ["at", "event"]).annotate(
        skewed,
        place=ordered.row_number(),
        so_far=ordered.sum_before(amount),
        highest=ordered.max_before(col("event")),
        total=ordered.group_sum(amount),
        before=ordered.lag(amount),
        after=ordered.lead(amount),
    )
    window = Window.partitionBy(*keys).orderBy("at", "event")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum(amount).over(window) - amount,
        F.max("event").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum(amount).over(Window.partitionBy(*keys)),
        lag(amount).over(window),
        lead(amount).over(window),
    )
    assert sliced_df.count() == NUM_ROWS
    assert sliced_df.exceptAll(expected_df).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, capsys, how):
    details_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "key string, detail int"
    )
    salted_df = skew_join(skewed, details_df, ["key"], ["event"], how)
    expected_df = skewed.join(details_df, "key", how)
    assert "_salt" in get_query_plan(salted_df, capsys)
    assert salted_df.count() == expected_df.count()
    assert salted_df.exceptAll(expected_df).isEmpty()


def test_row_numbering_avoids_single_partition_shuffle(skewed, capsys):
    assert "SinglePartition" not in get_query_plan(
        ordered.add_row_numbers(skewed, ["event"], "place"), capsys
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "3, Partial" in get_query_plan(
        top_n_per_group(skewed, ["key"], ["event"], 3, "place"), capsys
    )


def test_range_splits_are_ordered_and_cover_all_rows(skewed):
    bounds = [
        to_sorted_tuples(batch_df.agg(F.min("event"), F.max("event"), F.count("*")))[0]
        for batch_df in ordered.split_into_ranges(skewed, "event", 3)
    ]
    assert len(bounds) == 3 and sum(count for _, _, count in bounds) == NUM_ROWS
    assert all(earlier[1] < later[0] for earlier, later in zip(bounds, bounds[1:]))


def test_facet_filters_are_pushed_down(spark, made_up_dir, capsys):
    plan = get_query_plan(QUERIES["facet_filter"](spark, made_up_dir), capsys)
    assert "EqualTo(city,성남시)" in plan and "Exchange" not in plan


def test_replay_pushes_down_filters_and_prunes_columns(spark, made_up_dir, capsys):
    plan = get_query_plan(QUERIES["generate_answers"](spark, made_up_dir), capsys)
    assert "EqualTo(stage,answer)" in plan and "EqualTo(preset,graded)" in plan
    assert "safety" not in plan and "latency_ms" not in plan


def test_yield_report_does_not_shuffle_reply_text(spark, made_up_dir, capsys):
    assert "min_by(text" not in get_query_plan(
        QUERIES["yield_report"](spark, made_up_dir), capsys
    )


@pytest.mark.parametrize(
    "name",
    ["answer_prompts", "search_match_counts", "pending_requests", "refetch_queue"],
)
def test_query_avoids_cartesian_and_nested_loop_joins(spark, made_up_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, made_up_dir), capsys)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
