import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hireloom.llm import queries
from hireloom.llm.bm25 import K1, B, CorpusStatistics, ShardIndex
from hireloom.llm.retrieval_packing import pack_by_retrieval, build_training_sequences
from hireloom.llm.tokenization import Vocabulary
from hireloom.runtime import ship_package
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_columns,
    make_random_words,
    texts_by_id,
)
from tests.support import records, to_sorted_tuples

NAME = "byte_bpe_50k.json"


def validate_and_group_sequences(
    chunks: list[dict], rows: list[tuple], window: int
) -> dict[int, list[dict]]:
    """Group chunks by sequence ID, asserting that each token is packed exactly once and no sequence has gaps."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{NAME}")
    token_ids_by_doc = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in texts_by_id(rows).items()
    }
    packed_counts = Counter()
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(token_ids),
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
        expected_crc = zlib.crc32(
            np.array(token_ids[chunk["start"] : packed_counts[chunk["doc_id"]]], "<u4")
        )
        assert expected_crc == (
            zlib.crc32(chunk["ids"]) if "ids" in chunk else chunk["ids_crc32"]
        )
    assert packed_counts == {
        n: len(token_ids) for n, token_ids in token_ids_by_doc.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sum(
            previous["length"] for previous in sequences[chunk["sequence_id"]]
        )
        assert 0 < chunk["length"] <= window - chunk["offset"]
        sequences[chunk["sequence_id"]].append(chunk)
    for sequence_id, (*_, last_chunk) in sequences.items():
        assert (
            last_chunk["offset"] + last_chunk["length"] == window
            or sequence_id + 1 not in sequences
        )
    return sequences


def test_edge_cases_and_duplicates_are_packed_into_bounded_shards(spark):
    duplicates = [(n, "one and the same text, over and over " * 5) for n in range(800)]
    rows = duplicates + EDGE_CASE_DOCUMENTS
    chunks = records(
        pack_by_retrieval(
            documents(spark, rows), Vocabulary(NAME), 1, 128, shard_bytes=20_000
        )
    )
    validate_and_group_sequences(chunks, rows, 128)
    docs_per_shard = Counter(
        chunk["sequence_id"] >> 32 for chunk in chunks if chunk["start"] == 0
    )
    assert max(docs_per_shard.values()) < 130


def test_sequences_group_documents_by_topic(spark):
    rng = random.Random(0)
    topics = ["sea", "tax", "jazz", "moss", "chess"]
    rows = [
        (
            n,
            " ".join(
                make_random_words(rng, 20, 30, topics[n % 5])
                + make_random_words(rng, 20, 10)
            ),
        )
        for n in range(300)
    ]
    chunks = records(
        pack_by_retrieval(documents(spark, rows), Vocabulary(NAME), 1, 512)
    )
    sequences = validate_and_group_sequences(chunks, rows, 512).values()
    mixed_sequences = [
        sequence
        for sequence in sequences
        if len({chunk["doc_id"] % 5 for chunk in sequence}) > 1
    ]
    assert len(sequences) > 40 and len(mixed_sequences) <= len(topics)


def test_documents_sharing_many_low_weight_terms_are_colocated(spark):
    # Each of the first 100 documents shares nine high-weight terms with a decoy
    # and sixty lower-weight terms with its true nearest neighbour.
    def make_text(n: int) -> str:
        decoy_terms = [f"decoy{n % 100}x{k}" for k in range(9)] * 3
        return " ".join(
            decoy_terms + [f"pair{n // 2}x{k}" for k in range(60 * (n < 100))]
        )

    rows = [(n, make_text(n)) for n in range(200)]
    chunks = records(
        pack_by_retrieval(
            documents(spark, rows), Vocabulary(NAME), 1, 128, shard_bytes=40_000
        )
    )
    validate_and_group_sequences(chunks, rows, 128)
    shard_by_doc = {chunk["doc_id"]: chunk["sequence_id"] >> 32 for chunk in chunks}
    split_pairs = [
        n for n in range(0, 100, 2) if shard_by_doc[n] != shard_by_doc[n + 1]
    ]
    assert len(split_pairs) <= max(shard_by_doc.values()) == 3


def test_shard_index_scores_with_global_corpus_statistics(spark):
    rng = random.Random(1)
    texts = [
        make_random_words(rng, rng.randrange(30), 150) + make_random_words(rng, 5, 4)
        for _ in range(200)
    ]
    joined_texts = [" ".join(words) for words in texts]
    ship_package(spark)
    corpus_stats = CorpusStatistics.of(documents(spark, list(enumerate(joined_texts))))
    doc_freq = Counter(word for words in texts for word in set(words))
    doc_sizes = np.array([len(text) + 64 for text in joined_texts])

    def bm25_score(query_id: int, doc_id: int) -> float:
        length_norm = K1 * (1 - B + B * doc_sizes[doc_id] / doc_sizes.mean())
        term_freq = Counter(texts[doc_id])
        idf = {
            word: math.log(1 + (200.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            for word in texts[query_id]
        }
        return sum(
            idf[word] * term_freq[word] * (K1 + 1) / (term_freq[word] + length_norm)
            for word in idf
        )

    scores = ShardIndex(pa.array(joined_texts[:80]), corpus_stats).scores(0)
    assert scores[1:].tolist() == pytest.approx(
        [bm25_score(0, doc_id) for doc_id in range(1, 80)], rel=1e-5
    )


def test_greedy_order_matches_reference_including_ties(spark):
    rng = random.Random(5)
    texts = [" ".join(make_random_words(rng, 5 + n % 30, 100)) for n in range(60)]
    texts += texts[:5] * 2 + ["", ""]
    term_freqs = [Counter(text.split()) for text in texts]
    doc_sizes = np.array([len(text) + 64 for text in texts])
    doc_freq = Counter(word for words in term_freqs for word in words)
    idf = {
        word: math.log(1 + (len(texts) + 0.5 - freq) / (freq + 0.5))
        for word, freq in doc_freq.items()
    }

    def bm25_score(query_terms: Counter, doc_id: int) -> float:
        length_norm = K1 * (1 - B + B * doc_sizes[doc_id] / doc_sizes.mean())
        return sum(
            idf[word]
            * term_freqs[doc_id][word]
            / (term_freqs[doc_id][word] + length_norm)
            for word in query_terms
        )

    first_chunks_df = pack_by_retrieval(
        documents(spark, list(enumerate(texts))), Vocabulary(NAME), 1, 128
    ).filter("start = 0")
    token_counts = dict(
        row[2:]
        for row in to_sorted_tuples(
            first_chunks_df, "sequence_id", "offset", "doc_id", "doc_tokens"
        )
    )
    expected_order, query_terms, offset = [], Counter(), 0
    while remaining := token_counts.keys() - set(expected_order):
        expected_order.append(
            best_id := min(
                remaining,
                key=lambda doc_id: (
                    -bm25_score(query_terms, doc_id) if offset else 0,
                    doc_id,
                ),
            )
        )
        query_terms = (
            term_freqs[best_id]
            if not offset or offset + token_counts[best_id] > 128
            else query_terms
        )
        offset = (offset + token_counts[best_id]) % 128
    assert list(token_counts) == expected_order


def test_sequences_are_concatenated_in_order_and_padded(spark):
    def to_bytes(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    chunks = [
        (0, 5, 7, [9, 70_000, 1]),
        (0, 0, 8, [2, 3, 4, 5, 1]),
        (1, 0, 9, [6, 7, 1]),
        (2, 0, 3, [8, 1]),
    ]
    rows = [(*metadata, len(ids), to_bytes(*ids)) for *metadata, ids in chunks]
    chunks_df = spark.createDataFrame(
        rows,
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
    )
    sequences_df = build_training_sequences(chunks_df, pad_id=50_256, window=8).orderBy(
        "sequence_id"
    )
    assert list(map(tuple, sequences_df.collect())) == [
        (0, 8, to_bytes(2, 3, 4, 5, 1, 9, 70_000, 1), [8, 7], [0, 5]),
        (1, 3, to_bytes(6, 7, 1, *[50_256] * 5), [9], [0]),
        (2, 2, to_bytes(8, 1), [3], [0]),
    ]
    assert to_sorted_tuples(
        build_training_sequences(chunks_df, 0, window=2).selectExpr("length(ids) div 4")
    ) == [(2,), (3,), (8,)]


def test_rejects_zero_search_terms(spark):
    with pytest.raises(ValueError, match="at least one term"):
        pack_by_retrieval(documents(spark, []), Vocabulary(NAME), 1, search_terms=0)


def test_handles_empty_input(spark):
    chunks_df = pack_by_retrieval(documents(spark, []), Vocabulary(NAME), 1)
    assert records(chunks_df) == records(build_training_sequences(chunks_df, 0)) == []


def test_query_packs_each_token_exactly_once(spark, sample_dir):
    chunks = records(queries.packed_sequences(spark, sample_dir))
    sequences = validate_and_group_sequences(
        chunks, read_sample_columns(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert len(sequences) == math.ceil(sum(chunk["length"] for chunk in chunks) / 2048)
