import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from hireloom.llm import neighbour_shards
from hireloom.llm.bm25 import K1, B, CorpusStatistics
from hireloom.llm.corpus import document_texts
from hireloom.llm.neighbour_shards import (
    exact_neighbours,
    find_neighbours_by_top_terms,
    with_shards,
)
from hireloom.runtime import ship_package
from tests.llm.support import documents, make_random_words
from tests.support import measured, to_sorted_tuples


def indexed(spark, texts: list[list[str]]):
    ship_package(spark)
    docs_df = document_texts(documents(spark, list(enumerate(map(" ".join, texts)))))
    return docs_df, spark.sparkContext.broadcast(CorpusStatistics.of(docs_df))


def reference_postings(texts: list[list[str]]) -> dict[str, dict[int, float]]:
    """Return the BM25 weight of each term in each document that contains it."""
    doc_freq = Counter(word for words in texts for word in set(words))
    postings = {}
    doc_sizes = [len(" ".join(words)) + 64 for words in texts]
    for doc_id, words in enumerate(texts):
        length_norm = K1 * (
            1 - B + B * doc_sizes[doc_id] * len(doc_sizes) / sum(doc_sizes)
        )
        for word, term_freq in Counter(words).items():
            idf = math.log(
                1 + (len(texts) + 0.5 - doc_freq[word]) / (doc_freq[word] + 0.5)
            )
            postings.setdefault(word, {})[doc_id] = (
                idf * term_freq * (K1 + 1) / (term_freq + length_norm)
            )
    return postings


def reference_neighbours(texts: list[list[str]], step: int = 1) -> dict[int, int]:
    postings = reference_postings(texts)
    neighbours = {}
    for query_id in range(0, len(texts), step):
        scores = sum(
            (Counter(postings[word]) for word in set(texts[query_id])), Counter()
        )
        if candidates := scores.keys() - {query_id}:
            neighbours[query_id] = min(
                candidates, key=lambda doc_id: (-scores[doc_id], doc_id)
            )
    return neighbours


def test_exact_search_matches_reference_including_ties(spark):
    rng = random.Random(0)
    texts = [make_random_words(rng, 5 + n % 40, 400) for n in range(150)]
    texts += texts[:5] * 2 + [[], ["alone"]]
    assert dict(
        to_sorted_tuples(exact_neighbours(*indexed(spark, texts), blocks=5))
    ) == reference_neighbours(texts)


def test_summaries_contain_top_weighted_shared_terms(spark):
    rng = random.Random(1)
    texts = [make_random_words(rng, n % 30, 60) for n in range(90)]
    postings, (_, corpus_stats) = reference_postings(texts), indexed(spark, texts)
    batch = pa.record_batch({"doc_id": range(90), "text": list(map(" ".join, texts))})
    for doc_id, weights in enumerate(
        corpus_stats.value.summaries(batch, 4)["weights"].to_pylist()
    ):
        expected = sorted(postings[word][doc_id] for word in set(texts[doc_id]))[-4:]
        assert sorted(weights) == pytest.approx(expected, abs=1 / 64)


def test_top_term_search_sums_scores_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [7, 8, 9], [1.0] * 3),
        (2, [7, 8], [2.0] * 2),
        (3, [9], [3.0]),
        (4, [], []),
        (5, [5], [9.0]),
    ]
    rows += [(n, [6], [1.0]) for n in range(10, 14)]
    summaries_df = spark.createDataFrame(
        rows, "doc_id bigint, terms array<bigint>, weights array<float>"
    )
    assert dict(to_sorted_tuples(find_neighbours_by_top_terms(summaries_df))) == {
        1: 2,
        2: 1,
        3: 1,
        10: 11,
        11: 10,
        12: 10,
        13: 10,
    }


@pytest.mark.parametrize("shards, search_terms", [(7, 8), (100, 8), (100, None)])
def test_documents_are_colocated_with_their_nearest_neighbour(
    spark, shards, search_terms
):
    rng = random.Random(2)
    texts = [
        make_random_words(rng, 20, 15, f"topic{n % 1000}x") + make_random_words(rng, 20)
        for n in range(5000)
    ]
    docs_df, corpus_stats = indexed(spark, texts)
    shard_bytes = math.ceil(corpus_stats.value.mean_bytes * len(texts) / shards)
    shard_by_doc = dict(
        to_sorted_tuples(
            with_shards(docs_df, corpus_stats, shard_bytes, search_terms),
            "doc_id",
            "shard",
        )
    )
    colocated = [
        shard_by_doc[doc_id] == shard_by_doc[neighbour]
        for doc_id, neighbour in reference_neighbours(texts, 20).items()
    ]
    assert len(shard_by_doc) == len(texts) and set(shard_by_doc.values()) == set(
        range(shards)
    )
    assert max(Counter(shard_by_doc.values()).values()) < 1.3 * len(texts) / shards
    assert sum(colocated) >= 0.9 * len(colocated)


def test_depth_first_order_handles_trees_cycles_and_long_chains(spark):
    edges = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 10: 11, 11: 12, 12: 10, 13: 11, 14: 10}
    edges |= {n: n + 1 for n in range(100, 400)} | {400: None}
    rows = [(doc_id, 1, 0, neighbour) for doc_id, neighbour in edges.items()]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, bytes bigint, theme bigint, neighbour bigint"
    )
    order = [
        doc_id
        for _, doc_id in to_sorted_tuples(
            neighbour_shards._order_depth_first(docs_df, len(rows)), "place", "doc_id"
        )
    ]
    assert order[:10] == [1, 2, 4, 5, 3, 10, 12, 11, 13, 14]
    assert sorted(order) == sorted(edges)


def test_long_duplicates_tie_across_blocks(spark):
    long_text = [f"long{n}" for n in range(9000)] * 8
    texts = [
        long_text if n % 20 == 3 else [f"pair{n // 2}", f"own{n}" * 20_000]
        for n in range(80)
    ]
    assert dict(
        to_sorted_tuples(exact_neighbours(*indexed(spark, texts), blocks=3))
    ) == reference_neighbours(texts)


def test_exact_search_shuffle_size_does_not_scale_with_block_count(spark):
    rng = random.Random(3)
    texts = [make_random_words(rng, 20 + n % 300, 3000) for n in range(2200)]
    (docs_df, corpus_stats), expected, shuffle_bytes = (
        indexed(spark, texts),
        reference_neighbours(texts, 100),
        [],
    )
    for num_blocks in 1, 12:
        with measured(spark) as metrics:
            actual = dict(
                to_sorted_tuples(exact_neighbours(docs_df, corpus_stats, num_blocks))
            )
        assert len(actual) == len(texts) and expected.items() <= actual.items()
        shuffle_bytes.append(metrics["shuffled_bytes"])
    assert shuffle_bytes[1] < 1.5 * shuffle_bytes[0]
