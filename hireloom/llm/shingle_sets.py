"""Represent documents as sets of word shingles, ranked by document frequency.

Frequencies cover the whole corpus. Documents are partitioned into batches of bounded size. Each
batch sends its local counts to hash buckets and receives the totals for shingles that occur in
more than one document. A shingle therefore costs one entry per batch however common it is. Entries
are exchanged through a `PackedShuffle`, so a batch emits a bounded number of rows at any scale.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hireloom.llm.arrays import (
    lengths_to_offsets,
    map_text_slices,
    splitmix64,
    owners,
    find_indices,
    concat_ranges,
    run_length_encode,
    pack_binary,
)
from hireloom.llm.packed_shuffle import PackedShuffle
from hireloom.llm.words import SPLIT_ON_WHITESPACE, hash_words

_SIGNATURE_HASHES = 3
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Used in both directions: local counts from batch to bucket, and totals from bucket back to batch.
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(["from", "to", "fingerprint", "count"], pa.uint32())
)


def build_ranked_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, batch_bytes: int
) -> DataFrame:
    """Return `n_shingles` and the `shared` shingles (packed hashes, rarest first) for each `doc_id`.

    A shingle unique to one document cannot contribute to an intersection, so it is only counted.
    `shared` is null if too few shingles remain to reach `threshold` with any document. `signature`
    is the sum of the smallest hashes, so similar documents tend to have the same signature.
    """
    shuffle = PackedShuffle(
        texts,
        _COUNTS_SCHEMA,
        lambda counts: (counts, counts["to"].to_numpy()),
        batch_bytes,
        row_bytes=8,
    )
    return shuffle.round_trip(
        texts,
        lambda batch: _count_batch(batch, width, shuffle.groups),
        _sum_bucket_counts,
        lambda batch, totals: _rank_batch(
            batch, totals, width, shuffle.groups, threshold
        ),
        "doc_id bigint, n_shingles bigint, signature bigint, shared binary",
    )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the count per text."""
    return map_text_slices(lambda text_slice: _hash_shingles(text_slice, width), texts)


def _hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, n_words = hash_words(texts, SPLIT_ON_WHITESPACE)
    # Pad non-empty texts shorter than `width` words so that they produce one shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(n_words), padding), 0)
    rolling_hashes = word_hashes.copy()
    for shift in range(1, width):
        rolling_hashes *= np.uint64(0xD1342543DE82EF95)
        rolling_hashes[:-shift] += word_hashes[shift:]
    n_shingles = np.maximum(n_words + padding - width + 1, 0)
    hashes = splitmix64(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles)
        ]
    )
    offsets = lengths_to_offsets(n_shingles)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.diff(lengths_to_offsets(is_first[:-1])[offsets])


def _counting_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack a bucket id and a 32-bit fingerprint into each key. Collisions only overcount, so no match is lost."""
    return ((hashes >> 32) * np.uint64(n_buckets) & ~_LOW_32_BITS_MASK) | (
        hashes & _LOW_32_BITS_MASK
    )


def _count_batch(batch: pa.Table, width: int, n_buckets: int) -> pa.Table:
    hashes, _ = shingle_sets(batch["text"], width)
    keys, counts = run_length_encode(np.sort(_counting_keys(hashes, n_buckets)))
    batch_address = np.full(len(keys), batch["address"][0].as_py(), np.uint32)
    return pa.table(
        [
            batch_address,
            *(column.astype(np.uint32) for column in (keys >> 32, keys, counts)),
        ],
        schema=_COUNTS_SCHEMA,
    )


def _sum_bucket_counts(entries: pa.Table) -> pa.Table:
    fingerprints = entries["fingerprint"].to_numpy()
    counts = entries["count"].to_numpy()
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << 32 | np.arange(len(counts), dtype=np.uint64)
    )
    order, (_, group_sizes) = (sorted_keys & _LOW_32_BITS_MASK).view(
        np.int64
    ), run_length_encode(sorted_keys >> 32)
    totals = np.empty(len(counts), np.uint32)
    group_sums = np.diff(
        lengths_to_offsets(counts[order])[lengths_to_offsets(group_sizes)]
    )
    totals[order] = np.repeat(
        np.minimum(group_sums, np.iinfo(np.uint32).max), group_sizes
    )
    return pa.table(
        [entries["to"], entries["from"], fingerprints, totals], schema=_COUNTS_SCHEMA
    ).filter(totals > 1)


def _rank_batch(
    batch: pa.Table, totals: pa.Table, width: int, n_buckets: int, threshold: Fraction
) -> pa.Table:
    hashes, n_shingles = shingle_sets(batch["text"], width)
    keys = (
        totals["from"].to_numpy().astype(np.uint64) << 32
        | totals["fingerprint"].to_numpy()
    )
    totals_idx = find_indices(keys, _counting_keys(hashes, n_buckets))
    n_shared = np.diff(
        lengths_to_offsets(totals_idx >= 0)[lengths_to_offsets(n_shingles)]
    )
    n_shared[n_shared * threshold.denominator < n_shingles * threshold.numerator] = 0
    keep_mask = (totals_idx >= 0) & np.repeat(n_shared > 0, n_shingles)
    hashes = hashes[keep_mask]
    doc_freqs = totals["count"].to_numpy()[totals_idx[keep_mask]]
    offsets = lengths_to_offsets(n_shared)
    signature = np.zeros(len(n_shingles), np.uint64)
    for rank in range(_SIGNATURE_HASHES):
        signature[n_shared > rank] += hashes[offsets[:-1][n_shared > rank] + rank]
    # The sort is stable, so shingles with equal frequency stay in hash order in every document.
    rarest_first = hashes[np.argsort(owners(n_shared) << 32 | doc_freqs, kind="stable")]
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": n_shingles,
            "signature": signature.view(np.int64),
            "shared": pc.if_else(
                n_shared > 0, pack_binary(rarest_first, offsets), None
            ),
        }
    )
