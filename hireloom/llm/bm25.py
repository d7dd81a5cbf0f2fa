"""BM25 over a sharded corpus: corpus-wide term statistics and a per-shard inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hireloom.llm.arrays import (
    lengths_to_offsets,
    unpack_binary,
    owners,
    concat_ranges,
    run_length_encode,
    split_text_batches,
    pack_binary,
)
from hireloom.llm.words import SPLIT_ON_ASCII_NON_ALPHANUMERIC, hash_words

K1, B = 1.2, 0.75
# Terms are hashed into slots, so the statistics have a fixed size without dropping any term.
_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS
# Two extra slots accumulate the document count and total bytes in the same pass.
_DOCUMENTS, _BYTES = _SLOTS, _SLOTS + 1
_SLOTS_PER_ROW = 1 << 12
_DOC_BITS = 22
_TERM_BITS = 64 - _DOC_BITS
# Per-document overhead added to the text size, so a shard of empty documents is also bounded.
_ROW_BYTES = 64
MAX_SHARD_BYTES = _ROW_BYTES << (_DOC_BITS - 1)
# Terms in more than 1/_DENSE_SHARE of a shard's documents store their postings as a dense row.
_DENSE_SHARE = 16
_DOC_FREQ_DTYPE = np.dtype([("slot", "<i4"), ("holders", "<i8")])


@dataclass(frozen=True)
class CorpusStatistics:
    """Global BM25 statistics shared by all shards. They take 4 MB regardless of corpus size."""

    idf: np.ndarray
    mean_bytes: float

    @classmethod
    def of(cls, texts: DataFrame) -> "CorpusStatistics":
        """Compute statistics over the `text` column, pre-aggregating in each task before the shuffle."""
        schema = "part bigint, tallies binary"
        partial_df = texts.select("text").mapInArrow(
            lambda rows: _summed(map(_count_doc_frequencies, split_text_batches(rows))),
            schema,
        )
        total_df = partial_df.repartition("part").mapInArrow(
            lambda rows: _summed(map(_unpacked, rows)), schema
        )
        slot_counts = _unpacked(total_df.toArrow())
        counts = np.zeros(_BYTES + 1, np.int64)
        counts[slot_counts["slot"]] = slot_counts["holders"]
        doc_freqs = counts[:_SLOTS]
        n_docs = counts[_DOCUMENTS]
        # A term that occurs in only one document cannot match any other, so its IDF is set to zero.
        idf = np.where(
            doc_freqs > 1, np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)), 0
        )
        return cls(idf.astype(np.float32), counts[_BYTES] / max(n_docs, 1))

    def postings(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, document index and BM25 weight of each posting in `texts`, sorted by term."""
        words, n_words = hash_words(texts, SPLIT_ON_ASCII_NON_ALPHANUMERIC)
        postings, term_freq = run_length_encode(
            np.sort(words >> _DOC_BITS << _DOC_BITS | owners(n_words).view(np.uint64))
        )
        term = postings >> _DOC_BITS
        doc = (postings & (1 << _DOC_BITS) - 1).view(np.int64)
        length_norm = K1 * (1 - B + B * _weights(texts) / self.mean_bytes)
        weight = (
            self.idf[term >> (_TERM_BITS - _SLOT_BITS)]
            * term_freq
            * (K1 + 1)
            / (term_freq + length_norm[doc])
        )
        return term, doc, weight.astype(np.float32)

    def summaries(self, docs: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each `doc_id` with its size in `bytes`, its top `k` `terms` and their BM25 `weights`.

        `theme` is the hash slot of the most frequent word, which documents of the same language and
        type tend to share.
        """
        words, n_words = hash_words(docs["text"], SPLIT_ON_ASCII_NON_ALPHANUMERIC)
        postings, term_freq = run_length_encode(
            np.sort(owners(n_words).view(np.uint64) << _TERM_BITS | words >> _DOC_BITS)
        )
        doc = (postings >> _TERM_BITS).view(np.int64)
        term = (postings & (1 << _TERM_BITS) - 1).view(np.int64)
        n_terms = np.bincount(doc, minlength=len(docs))
        sizes = _weights(docs["text"])
        length_norm = K1 * (1 - B + B * sizes / self.mean_bytes)
        weight = (
            self.idf[term >> (_TERM_BITS - _SLOT_BITS)]
            * term_freq
            * (K1 + 1)
            / (term_freq + length_norm[doc])
        )
        top_indices = _top_k_indices(weight, n_terms, k)
        offsets = lengths_to_offsets(np.minimum(n_terms, k)).astype(np.int32)
        top_term_slots = np.zeros(len(docs), np.int64)
        freq_keys = term_freq << _SLOT_BITS | term >> (_TERM_BITS - _SLOT_BITS)
        top_term_slots[n_terms > 0] = (
            np.maximum.reduceat(
                freq_keys, lengths_to_offsets(n_terms)[:-1][n_terms > 0]
            )
            % _SLOTS
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "bytes": sizes,
                "theme": top_term_slots,
                "terms": pa.ListArray.from_arrays(offsets, term[top_indices]),
                "weights": pa.ListArray.from_arrays(
                    offsets, weight[top_indices].astype(np.float32)
                ),
            }
        )


def _weights(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES


def _top_k_indices(weights: np.ndarray, lengths: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` weights in each list, quantized to 1/64; ties go to the lower index.

    List index, weight and position are packed into one integer, because sort is much faster than argsort.
    """
    inverted_weights = 0xFFF - np.minimum(weights * 64, 0xFFF).astype(np.uint64)
    keys = (owners(lengths).view(np.uint64) << 12 | inverted_weights) << 30 | np.arange(
        len(weights), dtype=np.uint64
    )
    keys.sort()
    return (
        keys[concat_ranges(lengths_to_offsets(lengths)[:-1], np.minimum(lengths, k))]
        & (1 << 30) - 1
    ).view(np.int64)


def _count_doc_frequencies(docs: pa.RecordBatch) -> np.ndarray:
    words, n_words = hash_words(docs["text"], SPLIT_ON_ASCII_NON_ALPHANUMERIC)
    slot_doc_pairs, _ = run_length_encode(
        np.sort((words >> (64 - _SLOT_BITS)).view(np.int64) << 32 | owners(n_words))
    )
    slots, doc_freqs = run_length_encode(slot_doc_pairs >> 32)
    totals = [len(docs), _weights(docs["text"]).sum()]
    return np.rec.fromarrays(
        [np.append(slots, [_DOCUMENTS, _BYTES]), np.append(doc_freqs, totals)],
        _DOC_FREQ_DTYPE,
    )


def _unpacked(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return unpack_binary(rows["tallies"], _DOC_FREQ_DTYPE)[0]


def _summed(partial_counts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_BYTES + 1, np.int64)
    for slot_counts in partial_counts:
        np.add.at(
            totals, slot_counts["slot"].astype(np.int64), slot_counts["holders"].copy()
        )
    used_slots = np.flatnonzero(totals)
    slot_counts = np.rec.fromarrays([used_slots, totals[used_slots]], _DOC_FREQ_DTYPE)
    parts, lengths = run_length_encode(used_slots // _SLOTS_PER_ROW)
    yield pa.record_batch(
        {
            "part": parts,
            "tallies": pack_binary(slot_counts, lengths_to_offsets(lengths)),
        }
    )


class ShardIndex:
    """An inverted index over one shard, with a precomputed BM25 weight in each posting."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, corpus: CorpusStatistics):
        terms, docs, weights = corpus.postings(texts)
        _, doc_freqs = run_length_encode(terms)
        # Drop terms that occur in only one document, since they cannot match any other.
        is_shared = np.repeat(doc_freqs > 1, doc_freqs)
        self._holders = doc_freqs[doc_freqs > 1]
        self._docs = docs[is_shared]
        self._weights = weights[is_shared]
        term = owners(self._holders)
        self._first = lengths_to_offsets(self._holders)

        is_common = self._holders * _DENSE_SHARE > len(texts)
        is_dense = is_common[term]
        row = (np.cumsum(is_common) - 1)[term]
        self._rows = np.zeros((is_common.sum(), len(texts)), np.float32)
        self._rows[row[is_dense], self._docs[is_dense]] = self._weights[is_dense]
        self._common_terms = _group_terms_by_document(
            self._docs[is_dense], row[is_dense], len(texts)
        )
        self._rare_terms = _group_terms_by_document(
            self._docs[~is_dense], term[~is_dense], len(texts)
        )

    def scores(self, query_index: int) -> np.ndarray:
        """Score every document against the distinct terms of the document at `query_index`."""
        rare_terms = self._rare_terms[query_index]
        postings = concat_ranges(self._first[rare_terms], self._holders[rare_terms])
        sparse_scores = np.bincount(
            self._docs[postings], self._weights[postings], self._rows.shape[1]
        )
        return sparse_scores + self._rows.take(
            self._common_terms[query_index], axis=0
        ).sum(axis=0)


def _group_terms_by_document(
    docs: np.ndarray, terms: np.ndarray, n_docs: int
) -> list[np.ndarray]:
    sorted_terms = np.sort(docs << 32 | terms) & 0xFFFFFFFF
    return np.split(sorted_terms, np.cumsum(np.bincount(docs, minlength=n_docs))[:-1])
