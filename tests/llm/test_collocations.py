import random
import re
from collections import Counter

import pytest

from hireloom.llm import packed_shuffle, phrase_counts, queries
from hireloom.llm.collocations import mine_collocations, rank_collocations
from tests.llm.support import EDGE_CASE_DOCUMENTS, get_query_plan, with_clashing_columns
from tests.support import assert_df_equal, run_duckdb_query, records, to_sorted_tuples


def documents(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


def count_ngrams(rows: list[tuple], max_length: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_length, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:end]) for end in ends
                )
    return counts


def ranked(counts: Counter, min_count: int, top_k: int) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:end]]
    }
    scored = []
    ranked_rows = []
    rank_by_lang = Counter()
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        score, _, split_counts = min(
            (2_000_000 * count // sum(split_counts), i, split_counts)
            for i, split_counts in enumerate(splits)
        )
        scored.append((-score, -count, " ".join(words), lang, split_counts))
    for score, count, phrase, lang, split_counts in sorted(scored):
        rank_by_lang[lang] += 1
        ranked_rows.append(
            (
                lang,
                rank_by_lang[lang],
                phrase,
                -count,
                *split_counts,
                counts[lang, ()],
                -score,
            )
        )
    return sorted(row for row in ranked_rows if row[1] <= top_k)


def make_chat_messages(count: int) -> list[tuple]:
    rng = random.Random(1)
    words = [
        "of the",
        "New York",
        "É",
        "é",
        "a",
        "😀",
        "～",
        *(f"w{n}" for n in range(40)),
    ]
    separators = [" "] * 20 + ["\t ", *".,;:!?\n\v\f\r"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = (
        "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=60)
        )
        for _ in range(count)
    )
    return [
        (n, text.rstrip(), rng.choice(["en", "en", "en", None, "und", ""]))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "longest, hot_from, fan_out", [(4, 256, 1024), (4, 2, 3), (2, 0, 1024), (5, 6, 8)]
)
def test_counts_are_exact_regardless_of_partitioning(
    spark, monkeypatch, longest, hot_from, fan_out
):
    monkeypatch.setattr(phrase_counts, "HOT_PAIR_WINDOWS", hot_from)
    monkeypatch.setattr(packed_shuffle, "MAX_FAN_OUT", fan_out)
    rows = [*make_chat_messages(300), (-1, "seldom", "la")]
    actual_df = phrase_counts.phrase_counts(
        documents(spark, rows), longest, 4, group_bytes=3000
    )
    expected = [
        (lang, list(words), n)
        for (lang, words), n in count_ngrams(rows, longest).items()
        if n >= 4 or not words
    ]
    assert to_sorted_tuples(actual_df) == sorted(expected)


def test_all_ngram_lengths_are_counted_in_one_pass_and_one_rollup(spark, capsys):
    plan = get_query_plan(
        phrase_counts.phrase_counts(documents(spark, make_chat_messages(2)), 4, 2),
        capsys,
    )
    assert (plan.count("MapInArrow"), plan.count("Expand"), plan.count("Generate")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("top", [5, 1200])
def test_ranking_matches_brute_force(spark, top):
    rows = make_chat_messages(600)
    expected = ranked(count_ngrams(rows, 4), 2, top)
    assert max(row[1] for row in expected) == top
    assert (
        to_sorted_tuples(
            mine_collocations(documents(spark, rows), min_count=2, top=top)
        )
        == expected
    )


def test_ranking_handles_ties_and_avoids_int64_overflow(spark):
    scale = 2**58
    counts = {
        "": 31,
        "a": 30,
        "b": 30,
        "c": 30,
        "d": 10,
        "a b": 10,
        "b c": 11,
        "a b c": 8,
        "d d": 4,
        "c d": 8,
    }
    counts = Counter(
        {
            ("en", tuple(phrase.split())): count * scale
            for phrase, count in counts.items()
        }
    )
    rows = [(lang, list(words), count) for (lang, words), count in counts.items()]
    actual = to_sorted_tuples(
        rank_collocations(
            spark.createDataFrame(rows, ["lang", "words", "count"]), 10, 80
        )
    )
    assert actual == ranked(counts, 1, 10)
    assert [row[2] for row in actual] == ["c d", "d d", "a b c", "b c"]


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCUMENTS] + [
        (1, "ha " * 9, "x"),
        (2, "ha " * 9, "x"),
    ]
    deduplicated = [
        row
        for row in dict.fromkeys(rows)
        if row[0] is not None and row[1] != "an earlier text"
    ]
    assert to_sorted_tuples(
        mine_collocations(documents(spark, rows), min_count=1, top=50)
    ) == ranked(count_ngrams(deduplicated, 4), 1, 50)
    for rows_without_words in [], [(1, None, None), (2, " . ", "en")]:
        assert records(mine_collocations(documents(spark, rows_without_words))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, queries.COLLOCATIONS_SQL)
    assert expected
    assert_df_equal(queries.collocations(spark, sample_dir), expected)
