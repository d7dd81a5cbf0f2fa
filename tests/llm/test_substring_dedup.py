import random
import re

import numpy as np
import pytest

from hireloom import runtime
from hireloom.llm import packed_shuffle, queries
from hireloom.llm.corpus import document_texts
from hireloom.llm.segment_sources import find_segment_sources
from hireloom.llm.substring_dedup import remove_repeated_passages
from hireloom.llm.suffix_automaton import BYTES_PER_WORD, SuffixAutomaton
from hireloom.operators import skew
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_random_words,
    texts_by_id,
)
from tests.support import (
    assert_df_equal,
    run_duckdb_query,
    measured,
    records,
    to_sorted_tuples,
)


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in texts_by_id(rows).items():
        word_space_pairs = re.findall(r"(\S+)(\s*)", text, re.ASCII)
        words = [word for word, _ in word_space_pairs]
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        starts, ends = sorted(i for i in removed if i - 1 not in removed), sorted(
            i + 1 for i in removed if i + 1 not in removed
        )
        retained_words = (
            word + space
            for i, (word, space) in enumerate(word_space_pairs)
            if i not in removed
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed),
                "spans": [
                    {"start": start, "end": end} for start, end in zip(starts, ends)
                ],
                "text": re.match(r"\s*", text, re.ASCII)[0] + "".join(retained_words),
            }
        )
    return results


def make_overlapping_documents(count: int) -> list[tuple]:
    """Generate documents with random IDs that mix random words with slices of a few shared passages."""
    rng = random.Random(3)
    passages = [
        make_random_words(rng, 40, vocab_size) for vocab_size in (2, 3, 50, 50, 2000)
    ]
    rows = []
    for doc_id in rng.sample(range(-(2**61), 2**61), count):
        fragments = (
            rng.choice([*passages, make_random_words(rng, 40)])[rng.randrange(30) :][
                : rng.randrange(20)
            ]
            for _ in "abcd"
        )
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", " ", "\n", "\t\r "])
                    for word in sum(fragments, [])
                ),
            )
        )
    return rows


@pytest.mark.parametrize("alphabet", [1, 2, 5])
def test_matching_statistics_match_brute_force(alphabet):
    rng = random.Random(alphabet)
    reference_texts, query_texts = (
        [
            "".join(rng.choices("abcdef"[:num_letters], k=rng.randrange(30)))
            for _ in range(12)
        ]
        for num_letters in (alphabet, alphabet + 1)
    )

    def encode_texts(texts: list[str]) -> tuple[np.ndarray, ...]:
        return (
            np.array(list("".join(texts).encode()), np.uint64),
            np.array(list(map(len, texts))),
            np.arange(12),
        )

    automaton = SuffixAutomaton.of(*encode_texts(reference_texts))
    assert automaton.matching_statistics(*encode_texts(query_texts)).tolist() == [
        max(
            length
            for length in range(end + 1)
            if text[end - length : end] in " ".join(reference_texts[:doc_id])
        )
        for doc_id, text in enumerate(query_texts)
        for end in range(1, len(text) + 1)
    ]
    assert sum(
        array.nbytes for array in vars(automaton).values()
    ) <= BYTES_PER_WORD * len(" ".join(reference_texts) + " ")


@pytest.mark.parametrize("broadcast_bytes", [0, 100_000, 1 << 30])
def test_result_is_independent_of_broadcast_threshold(
    spark, split_small_groups, broadcast_bytes
):
    rows = make_overlapping_documents(400)
    size_options = {
        "segment_words": 7,
        "shard_segments": 12,
        "broadcast_bytes": broadcast_bytes,
    }
    assert_df_equal(
        remove_repeated_passages(documents(spark, rows), 5, **size_options),
        brute_force_dedup(rows, 5),
    )


def test_large_corpus_plan_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(packed_shuffle, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(skew, "MAX_BROADCAST_IDS", 0)
    rows = make_overlapping_documents(300)
    assert_df_equal(
        remove_repeated_passages(documents(spark, rows), 8, group_bytes=1000),
        brute_force_dedup(rows, 8),
    )


def test_exact_duplicates_have_one_source_per_segment(spark):
    text = " ".join(make_random_words(random.Random(0), 40))
    texts_df = document_texts(
        documents(spark, [(doc_id, text) for doc_id in range(3000)])
    )
    sources = to_sorted_tuples(
        find_segment_sources(texts_df, 13, 128, 10_000), "doc_id", "source_id"
    )
    assert [doc_id for doc_id, _ in sources] == list(range(1, 3000))
    assert all(source_id < doc_id for doc_id, source_id in sources)


def test_no_step_shuffles_all_window_fingerprints(spark, monkeypatch):
    rng = random.Random(4)
    original_store = runtime.store
    shuffle_bytes = []

    def store_with_metrics(df, folder):
        with measured(spark) as metrics:
            stored_df = original_store(df, folder)
        shuffle_bytes.append(metrics["shuffled_bytes"])
        return stored_df

    rows = [(doc_id, " ".join(make_random_words(rng, 2000))) for doc_id in range(200)]
    rows.append((200, rows[0][1]))
    docs_df = runtime.stage(
        documents(spark, rows).repartition(spark.sparkContext.defaultParallelism)
    )
    monkeypatch.setattr(runtime, "store", store_with_metrics)
    assert_df_equal(remove_repeated_passages(docs_df), brute_force_dedup(rows, 13))
    assert max(shuffle_bytes) < 4 * 2000 * len(rows)


def test_handles_edge_case_documents(spark):
    line = " ".join("abcdefghijklm")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (907, f" new {LONG_TEXT} end "),
        (1, f"{line} {line}"),
        (2, line[2:]),
        (3, line.upper()),
    ]
    rows += [
        (4, f"\n{line}\n"),
        (5, line.replace(" ", "\xa0", 1)),
        (908, EDGE_CASE_DOCUMENTS[8][1]),
    ]
    expected = brute_force_dedup(rows, 13)
    assert {row["doc_id"]: row["n_removed"] for row in expected if row["spans"]} == {
        4: 13,
        907: 60_000,
    }
    assert_df_equal(remove_repeated_passages(documents(spark, rows)), expected)
    assert_df_equal(
        remove_repeated_passages(documents(spark, rows), 1), brute_force_dedup(rows, 1)
    )
    assert records(remove_repeated_passages(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, queries.REPEATED_PASSAGES_SQL)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_df_equal(queries.repeated_passages(spark, sample_dir), expected)
