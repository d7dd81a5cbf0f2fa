"""Pack documents into training sequences so that each context window holds lexically related documents.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization"
(2023). Each document is first co-located with its nearest neighbour across the corpus, in a shard
of bounded size. Each shard has a BM25 index that uses corpus-wide statistics. Shards are disjoint,
so each can track its unused documents locally. A window starts with a seed document and is filled
greedily with the seed's highest-scoring unused neighbours. The remainder of the document that
overflows becomes the seed of the next window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from hireloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    unpack_binary,
    release_memory,
    pack_binary,
)
from hireloom.llm.bm25 import MAX_SHARD_BYTES, CorpusStatistics, ShardIndex
from hireloom.llm.corpus import group_round_robin, document_texts
from hireloom.llm.neighbour_shards import with_shards
from hireloom.llm.tokenization import ID_TYPE, Vocabulary
from hireloom.runtime import ship_package

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 4 << 20,
    search_terms: int | None = None,
) -> DataFrame:
    """Pack documents into sequences of `window` tokens and return one row per document piece.

    A piece is a slice of `length` token ids from `start` in a document of `doc_tokens` tokens, including
    `end_id`. It sits at `offset` in sequence `sequence_id`, and `ids` stores it as little-endian unsigned
    32-bit integers. A sequence id holds the shard in its high 32 bits and a counter in its low 32 bits.
    Only the last sequence of a shard can be shorter than `window`.

    By default the cross-shard search finds each document's exact nearest neighbour using all its terms, in
    bounded memory and in time quadratic in the corpus size. Setting `search_terms` switches to a linear-time
    approximate search on that many top-weighted terms, which finds only clearly similar neighbours.
    Scoring within a shard always uses all terms, and every token is packed in either mode.

    Null or empty text yields only `end_id`, and a long text spans multiple sequences. Ties are broken by
    the smaller id. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
    maximum text. Other columns are ignored; empty input returns no rows.
    """
    if window < 1 or not 0 < shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"a window needs at least one token, and a shard from 1 to {MAX_SHARD_BYTES} bytes"
        )
    if search_terms is not None and search_terms < 1:
        raise ValueError(f"a search needs at least one term, not {search_terms}")
    ship_package(docs.sparkSession)
    texts = document_texts(docs)
    sc = docs.sparkSession.sparkContext
    stats_bc = sc.broadcast(CorpusStatistics.of(texts))
    vocabulary_bc = sc.broadcast(vocabulary)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        token_ids, doc_offsets = vocabulary_bc.value.encode(shard["text"], end_id)
        release_memory()
        order = _retrieval_order(
            ShardIndex(shard["text"], stats_bc.value),
            np.diff(doc_offsets).tolist(),
            window,
        )
        doc_ids = shard["doc_id"].to_numpy()[order]
        return _split_into_pieces(
            doc_ids,
            pack_binary(token_ids, doc_offsets).take(order),
            shard["shard"][0].as_py(),
            window,
        )

    return group_round_robin(
        with_shards(texts, stats_bc, shard_bytes, search_terms), "shard"
    ).applyInArrow(pack_shard, _PIECE_SCHEMA)


def build_training_sequences(
    pieces: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Assemble the `pieces` from `pack_by_retrieval` into one row per `sequence_id`, ready for a data loader.

    `ids` holds the `n_tokens` token ids in the same encoding, right-padded with `pad_id` to `window`. A
    sequence whose length is a power of two or exceeds `window` is not padded. `doc_ids` and `offsets`
    give each piece's document and start offset, for building attention masks. Empty input returns no rows.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(
        greatest(n_tokens, lit(window))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        n_tokens,
        rpad(token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _retrieval_order(index: ShardIndex, lengths: list[int], window: int) -> np.ndarray:
    """Return the document indices in greedy packing order."""
    order = np.empty(len(lengths), np.int64)
    used_penalty = np.zeros(len(lengths))
    scores, window_offset = used_penalty.copy(), 0
    for position in range(len(lengths)):
        order[position] = best_idx = scores.argmax()
        used_penalty[best_idx] = scores[best_idx] = -np.inf
        is_seed = window_offset == 0 or window_offset + lengths[best_idx] > window
        window_offset = (window_offset + lengths[best_idx]) % window
        if window_offset == 0:
            scores = used_penalty.copy()
        elif is_seed:
            scores = used_penalty + index.scores(best_idx)
    return order


def _split_into_pieces(
    doc_ids: np.ndarray, encoded_docs: pa.Array, shard_id: int, window: int
) -> pa.Table:
    """Split the concatenated token ids of `encoded_docs` at document and window boundaries."""
    token_ids, doc_offsets = unpack_binary(encoded_docs, ID_TYPE)
    split_points = distinct(
        np.concatenate([doc_offsets, np.arange(0, len(token_ids), window)])
    )
    starts = split_points[:-1]
    lengths = np.diff(split_points)
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    return pa.table(
        {
            "doc_id": doc_ids[doc_idx],
            "start": starts - doc_offsets[doc_idx],
            "length": lengths,
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": (shard_id << 32) + starts // window,
            "offset": starts % window,
            "ids": pack_binary(token_ids, lengths_to_offsets(lengths)),
        }
    )
