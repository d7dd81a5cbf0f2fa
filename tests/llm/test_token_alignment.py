import base64
import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hireloom.llm import queries
from hireloom.llm.spelled_tokens import ByteLevelTokenizer, SentencePieceTokenizer
from hireloom.llm.token_alignment import align_tokens, link_counts, link_support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_columns,
    texts_by_id,
    with_clashing_columns,
)
from tests.support import assert_df_equal, records, to_sorted_tuples

FRAGMENTS = [
    *"aeinrst  \n\t\r.,'1é한😀\x00\xa0�",
    "the",
    "ing",
    "   ",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def libraries() -> tuple[Tokenizer, list[bytes], SentencePieceProcessor]:
    """Load the byte-level BPE tokenizer, its token bytes from the tiktoken rank file, and the SentencePiece model."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    byte_bpe = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    byte_bpe.encode_special_tokens = True
    token_bytes = [
        base64.b64decode(entry)
        for entry in (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().split()[::2]
    ]
    return (
        byte_bpe,
        token_bytes,
        SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model")),
    )


def reference_token_groups(text: str) -> list[tuple[list[int], list[int]]]:
    """Compute aligned token groups with a two-pointer scan over both token sequences."""
    byte_bpe, token_bytes, sentencepiece = libraries()
    ids_a = byte_bpe.encode(f" {text}", add_special_tokens=False).ids
    ids_b = sentencepiece.encode(text)
    bytes_a = [token_bytes[token_id] for token_id in ids_a]
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if sentencepiece.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, map(sentencepiece.id_to_piece, ids_b))
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return []
    ends_a, ends_b = (list(accumulate(map(len, side))) for side in (bytes_a, bytes_b))
    groups, start_a, start_b, index_b = [], 0, 0, 0
    for index_a, end in enumerate(ends_a):
        while ends_b[index_b] < end:
            index_b += 1
        if ends_b[index_b] == end:
            groups.append((ids_a[start_a : index_a + 1], ids_b[start_b : index_b + 1]))
            start_a, start_b = index_a + 1, index_b + 1
    return groups


def brute_force_alignment(rows: list[tuple]) -> list[dict]:
    groups_by_doc = {
        doc_id: reference_token_groups(text)
        for doc_id, text in texts_by_id(rows).items()
    }
    counts = Counter(
        (a[-1], b[-1]) for groups in groups_by_doc.values() for a, b in groups
    )
    max_counts = Counter()
    results = []
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    for doc_id, groups in groups_by_doc.items():
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_a": sum(len(a) for a, _ in groups),
                "n_b": sum(len(b) for _, b in groups),
                "n_groups": len(groups),
                "n_links": len(groups),
                "n_best": sum(
                    counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups
                ),
                "count_sum": sum(counts[a[-1], b[-1]] for a, b in groups),
                "groups_sha256": serialized
                and hashlib.sha256(serialized.encode()).hexdigest(),
            }
        )
    return results


def make_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25))) for _ in range(count)
    ]


def test_sentencepiece_ids_match_whole_text_encoding():
    texts = [*make_random_texts(5000), "a▁ ▁b", "▁"]
    ids, offsets = SentencePieceTokenizer("piece_bpe_32k.model").encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == libraries()[2].encode(texts)


def test_cuts_split_tokens_into_aligned_groups_with_one_link_each(spark):
    texts = make_random_texts(300)
    tokenizers = ByteLevelTokenizer("byte_bpe_50k.json"), SentencePieceTokenizer(
        "piece_bpe_32k.model"
    )
    rows = records(align_tokens(documents(spark, list(enumerate(texts))), *tokenizers))
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_token_groups(texts[row.pop("doc_id")])
        arrays = {name: np.frombuffer(packed, "<u4") for name, packed in row.items()}
        groups_per_side = (
            map(list, np.split(arrays[f"ids_{side}"], arrays[f"cuts_{side}"])[:-1])
            for side in "ab"
        )
        assert expected and list(zip(*groups_per_side)) == expected
        assert arrays["links"].reshape(-1, 2).tolist() == [
            [a[-1], b[-1]] for a, b in expected
        ]


def test_n_best_includes_all_links_tied_for_max_count(spark):
    links = {1: [[5, 9], [5, 9], [7, 9]], 2: [[6, 9], [6, 9], [5, 8]], 3: []}
    rows = [
        (doc_id, np.array(pairs, "<u4").tobytes(), "old")
        for doc_id, pairs in links.items()
    ]
    aligned_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, links binary, n_best string")
    )
    assert to_sorted_tuples(link_counts(aligned_df)) == [
        (5, 8, 1, 1),
        (5, 9, 2, 2),
        (6, 9, 2, 2),
        (7, 9, 1, 2),
    ]
    assert to_sorted_tuples(
        link_support(aligned_df), "doc_id", "n_best", "count_sum"
    ) == [(1, 2, 5), (2, 3, 5), (3, 0, 0)]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [*EDGE_CASE_DOCUMENTS, (1, "a▁b"), (2, "x <|endoftext|> <s>")]],
)
def test_handles_edge_case_documents(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = brute_force_alignment(rows)
    assert {row["doc_id"] for row in expected if not row["n_a"]} == {1, 900, 901} & {
        row[0] for row in rows
    }
    assert_df_equal(queries.aligned_tokens(spark, str(tmp_path)), expected)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_alignment(
        read_sample_columns(sample_dir, "documents", "doc_id", "text")
    )
    assert_df_equal(queries.aligned_tokens(spark, sample_dir), expected)
