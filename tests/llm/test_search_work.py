"""Tests that the exact neighbour search prunes unnecessary work without changing its results."""

import json
import random

import numpy as np
import pyarrow as pa

from hireloom.llm import neighbour_shards
from hireloom.llm.index_blocks import best_neighbours, build_index_blocks
from tests.llm.support import make_random_words
from tests.llm.test_neighbour_shards import indexed
from tests.support import to_sorted_tuples


def test_skips_queries_when_candidate_block_cannot_reach_local_best_score(spark):
    # Documents 2 and up each have a duplicate in their own block. The other block contains
    # one more copy of documents 2 and 3, and shares only a common term with the rest.
    texts = [["the", "stranger"]] + [
        ["the", *(f"twin{max(n // 2, 1)}x{k}" for k in range(3))] for n in range(1, 4)
    ]
    texts += [["the", *(f"twin{n // 2}x{k}" for k in range(20))] for n in range(4, 40)]
    _, corpus_stats = indexed(spark, texts)
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": list(map(" ".join, texts))}
    )
    candidate_block, query_block = (
        block.to_struct_array()
        for block in build_index_blocks([batch[:2], batch[2:]], corpus_stats.value)
    )
    (result,) = best_neighbours(
        [pa.record_batch({"queries": query_block, "candidates": candidate_block})]
    )
    assert result.select(["doc_id", "neighbour"]).to_pydict() == {
        "doc_id": [2, 3],
        "neighbour": [1, 1],
    }


def test_blocks_are_filled_by_document_length_and_queries_omit_weights(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "meetings"

    def spy_best_neighbours(batches):
        batches = list(batches)
        with log_path.open("a") as file:
            for query_block in (
                row for batch in batches for row in batch["queries"].to_pylist()
            ):
                print(
                    json.dumps(
                        [
                            np.frombuffer(query_block["ids"], "<i8").tolist(),
                            "weights" in query_block,
                        ]
                    ),
                    file=file,
                )
        return best_neighbours(iter(batches))

    monkeypatch.setattr(neighbour_shards, "best_neighbours", spy_best_neighbours)
    monkeypatch.setattr(neighbour_shards, "MAX_BLOCK_BYTES", 10_000)
    # Including the 64-byte row overhead, the 50 short texts fill one block and the 50 long texts fill two.
    texts = [
        ["the", "the", f"own{n}".ljust(200 * (1 + n % 2) - 72, "x")] for n in range(100)
    ]
    assert (
        neighbour_shards.with_shards(*indexed(spark, texts), 1 << 20, None).count()
        == 100
    )
    expected_blocks = range(0, 100, 2), range(1, 50, 2), range(51, 100, 2)
    assert sorted(map(json.loads, log_path.read_text().splitlines())) == sorted(
        [[list(ids), False] for ids in expected_blocks] * 3
    )


def test_neighbours_match_full_score_matrix_for_mixed_lengths_and_languages(spark):
    rng = random.Random(4)

    def make_text(prefix: str) -> list[str]:
        count = int(rng.lognormvariate(2, 1.2))
        return (
            make_random_words(rng, count, 5)
            + make_random_words(rng, count, 60, prefix)
            + make_random_words(rng, count, 1500, prefix)
        )

    texts = [make_text(rng.choice("ab")) for _ in range(1500)]
    texts += texts[:200]
    docs_df, corpus_stats = indexed(spark, texts)
    terms, doc_ids, weights = corpus_stats.value.postings(
        pa.array(list(map(" ".join, texts)))
    )
    unique_terms, terms = np.unique(terms, return_inverse=True)
    term_doc_matrix = np.zeros((len(unique_terms), len(texts)))
    term_doc_matrix[terms, doc_ids] = np.rint(weights * 4096)
    scores = np.sign(term_doc_matrix).T @ term_doc_matrix
    np.fill_diagonal(scores, 0)
    expected = [
        (doc_id, row.argmax()) for doc_id, row in enumerate(scores) if row.any()
    ]

    ids_by_length = sorted(range(len(texts)), key=lambda doc_id: len(texts[doc_id]))
    block_ids_df = spark.createDataFrame(
        [(doc_id, n // 300) for n, doc_id in enumerate(ids_by_length)],
        "doc_id bigint, block int",
    )
    for block_col in None, "block":
        neighbours_df = neighbour_shards.exact_neighbours(
            docs_df.join(block_ids_df, "doc_id"), corpus_stats, 6, block_col
        )
        assert to_sorted_tuples(neighbours_df) == expected
