import random

import pytest
from pyspark import Broadcast

from hireloom.llm import queries
from hireloom.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_temp_index,
)
from hireloom.llm.positional_index import PositionalIndex
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_random_words,
)
from tests.support import assert_df_equal, run_duckdb_query, to_sorted_tuples


def find_contaminated_positions(
    doc_words: list[str], item_words: list[str], window: int, slop: int
) -> set[int]:
    """Return the word positions covered by any n-gram match, using a brute-force forward scan."""
    positions = set()
    for ngram_start in range(max(len(item_words) - window + 1, 1) if item_words else 0):
        for start in (
            position
            for position, word in enumerate(doc_words)
            if word == item_words[ngram_start]
        ):
            remaining = item_words[ngram_start : ngram_start + window]
            end = start
            max_span = len(remaining) + slop
            while remaining and end < min(len(doc_words), start + max_span):
                remaining = remaining[doc_words[end] == remaining[0] :]
                end = end + 1
            positions |= set() if remaining else set(range(start, end))
    return positions


@pytest.mark.parametrize("window, slop", [(6, 0), (5, 2), (1, 0)])
def test_index_search_matches_brute_force(spark, output, window, slop):
    rng = random.Random(window)
    docs = {
        n: make_random_words(rng, rng.randrange(60), vocabulary=4) for n in range(60)
    }
    items = {
        n: make_random_words(rng, rng.randrange(10), vocabulary=5) for n in range(25)
    }
    docs_df, items_df = (
        documents(
            spark, [(n, ", ".join(words).title()) for n, words in texts.items()], id_col
        )
        for texts, id_col in ((docs, "doc_id"), (items, "item_id"))
    )
    PositionalIndex.build(docs_df, output, segment_bytes=500)
    spans = to_sorted_tuples(
        PositionalIndex(spark, output).matches(items_df, window, slop, block_bytes=250)
    )
    actual = [
        (doc, item, position)
        for doc, item, start, end, _ in spans
        for position in range(start, end)
    ]
    assert actual == sorted(
        (doc, item, position)
        for doc in docs
        for item in items
        for position in find_contaminated_positions(
            docs[doc], items[item], window, slop
        )
    )
    assert {is_exact for *_, is_exact in spans} == ({True, False} if slop else {True})


def test_handles_edge_case_documents_and_items(spark):
    passage = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, "SOLO!"),
        (1, "SOLO!"),
        (10, "solo"),
        (2, passage),
        (3, None),
        (4, "..."),
        (None, "later"),
    ]
    report_df = measure_contamination(
        build_temp_index(documents(spark, EDGE_CASE_DOCUMENTS)),
        documents(spark, items, "item_id"),
    )
    assert to_sorted_tuples(report_df) == [
        (-7, 1, 1, [1, 10], True),
        *((doc_id, 0, 0, [], False) for doc_id in (900, 901, 902)),
        (903, 1, 1, [1, 10], True),
        (904, 3, 0, [], False),
        (905, 60_000, 20, [2], False),
        (906, 4, 0, [], False),
    ]


def test_items_with_string_ids_are_broadcast_one_block_at_a_time(spark, monkeypatch):
    index = build_temp_index(documents(spark, [(1, "w1 and w2")]))
    events = []
    items_df = spark.createDataFrame(
        [(f"gsm/{n}", f"w{n}") for n in range(9)], "item_id string, text string"
    )
    original_broadcast = spark.sparkContext.broadcast
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda block: events.append("held") or original_broadcast(block),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda block: events.append("released") or original_destroy(block),
    )
    actual = to_sorted_tuples(index.matches(items_df, 13, block_bytes=25))
    assert (
        actual == [(1, "gsm/1", 0, 1, True), (1, "gsm/2", 2, 3, True)]
        and events == ["held", "released"] * 3
    )
    assert to_sorted_tuples(measure_contamination(index, items_df)) == [
        (1, 3, 2, ["gsm/1", "gsm/2"], True)
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = documents(
        spark,
        [(1, "answer" + " filler" * 19), (2, "answer" + " filler" * 20), (3, None)],
    )
    clean_df = drop_contaminated(docs_df, documents(spark, [(0, "Answer")], "item_id"))
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(clean_df, "doc_id") == [(2,), (3,)]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "text")])
    column_mapping = {"doc_id": "item_id"}
    assert (
        to_sorted_tuples(
            measure_contamination(
                build_temp_index(empty_df),
                single_row_df.withColumnsRenamed(column_mapping),
            )
        )
        == []
    )
    assert to_sorted_tuples(
        measure_contamination(
            build_temp_index(single_row_df), empty_df.withColumnsRenamed(column_mapping)
        )
    ) == [(1, 1, 0, [], False)]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, queries.BENCHMARK_OVERLAP_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_df_equal(queries.benchmark_overlap(spark, sample_dir), expected)
