"""Find candidate pairs of segments where one may duplicate content from an earlier document.

Comparing every document with every shard of the corpus would take quadratic time. However, any
duplicated passage contains a duplicated word window, and one earlier occurrence of that window is
enough to match it. Windows are therefore grouped by fingerprint, and only segment pairs are kept.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hireloom.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    owners,
    find_indices,
    concat_ranges,
    run_length_encode,
)
from hireloom.llm.packed_shuffle import PackedShuffle
from hireloom.llm.words import SPLIT_ON_WHITESPACE_KEEP_CASE, hash_words
from hireloom.runtime import freeing_shuffles, stage

# A record is either a window not yet matched to an earlier document, or a segment pair with no fingerprint.
_PAIR_FIELDS = {
    "doc_id": pa.int64(),
    "segment": pa.int32(),
    "source_id": pa.int64(),
    "source_segment": pa.int32(),
}
_RECORD_SCHEMA = pa.schema({**_PAIR_FIELDS, "fingerprint": pa.uint64()})
_NO_SOURCE = -1
# The window records are larger than the input texts, so each pass writes only one fingerprint range to disk.
_PASSES = 3


def find_segment_sources(
    texts: DataFrame, window: int, segment_words: int, group_bytes: int
) -> DataFrame:
    """Return distinct pairs of (`doc_id`, `segment`) and (`source_id`, `source_segment`) with `source_id < doc_id`.

    Segment s of a text covers the windows starting from word `s * segment_words`. If a document
    with a smaller id contains one of those windows, so does one of the segment's sources. A segment
    has at most one source per window, however many documents share that window.

    Each pass groups one fingerprint range, and its shuffle files are freed before the next pass starts.
    """
    shuffle = PackedShuffle(
        texts, _RECORD_SCHEMA, _combine_records, group_bytes, passes=_PASSES
    )

    def find_sources_in_range(share: int) -> DataFrame:
        windows = shuffle.send(
            texts,
            partial(
                _fingerprint_windows,
                window=window,
                segment_words=segment_words,
                share=share,
            ),
        )
        pairs = shuffle.send_on(
            windows, lambda records: _pairs(_reduce_to_pairs(records))
        )
        return shuffle.gather(
            pairs,
            lambda records: _deduplicate_records(records).select(list(_PAIR_FIELDS)),
            "doc_id bigint, segment int, source_id bigint, source_segment int",
        )

    with freeing_shuffles(texts.sparkSession):
        pass_results = [stage(find_sources_in_range(share)) for share in range(_PASSES)]
    return reduce(DataFrame.union, pass_results).distinct()


def _fingerprint_windows(
    docs: pa.RecordBatch, window: int, segment_words: int, share: int
) -> pa.Table:
    """Return a record for each window whose fingerprint falls in the hash range with index `share`."""
    word_hashes, n_words = hash_words(docs["text"], SPLIT_ON_WHITESPACE_KEEP_CASE)
    rolling_hashes = word_hashes.copy()
    for shift in range(1, window):
        rolling_hashes *= np.uint64(0xD1342543DE82EF95)
        rolling_hashes[:-shift] += word_hashes[shift:]
    n_windows = np.maximum(n_words - window + 1, 0)
    fingerprints = splitmix64(
        rolling_hashes[concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows)]
    )
    window_idx = np.flatnonzero((fingerprints >> 32) * _PASSES >> 32 == share)
    doc_idx = owners(n_windows)[window_idx]
    columns = {
        "doc_id": docs["doc_id"].to_numpy()[doc_idx],
        "segment": (
            (window_idx - lengths_to_offsets(n_windows)[doc_idx]) // segment_words
        ).astype(np.int32),
        "source_id": np.zeros(len(window_idx), np.int64),
        "source_segment": np.full(len(window_idx), _NO_SOURCE, np.int32),
        "fingerprint": fingerprints[window_idx],
    }
    return pa.table(columns, _RECORD_SCHEMA)


def _combine_records(records: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the reduced records and their shuffle keys: a window's fingerprint, or a hash of a pair's later segment."""
    records = _reduce_to_pairs(records)
    doc_id, segment, _, source_segment, fingerprint = (
        column.to_numpy() for column in records.columns
    )
    segment_hash = splitmix64(
        splitmix64(doc_id.view(np.uint64)) + segment.astype(np.uint64)
    )
    return records, np.where(source_segment == _NO_SOURCE, fingerprint, segment_hash)


def _reduce_to_pairs(records: pa.Table) -> pa.Table:
    """For each fingerprint, keep one window per segment of the earliest document and convert later ones to pairs."""
    doc_id, segment, _, source_segment, fingerprint = (
        column.to_numpy() for column in records.columns
    )
    keep_mask = source_segment == _NO_SOURCE
    values, counts = run_length_encode(np.sort(fingerprint[keep_mask]))
    values = values[counts > 1]
    counts = counts[counts > 1]
    duplicate_idx = np.flatnonzero(keep_mask & (find_indices(values, fingerprint) >= 0))
    duplicate_idx = duplicate_idx[
        np.lexsort(
            (segment[duplicate_idx], doc_id[duplicate_idx], fingerprint[duplicate_idx])
        )
    ]
    first_idx = np.repeat(duplicate_idx[lengths_to_offsets(counts)[:-1]], counts)
    is_later = doc_id[duplicate_idx] > doc_id[first_idx]
    keep_mask[duplicate_idx] = ~is_later & (
        (duplicate_idx == first_idx)
        | (np.diff(segment[duplicate_idx], prepend=-1) != 0)
    )
    later_idx = duplicate_idx[is_later]
    first_idx = first_idx[is_later]
    pair_columns = [
        doc_id[later_idx],
        segment[later_idx],
        doc_id[first_idx],
        segment[first_idx],
        np.zeros(len(later_idx), np.uint64),
    ]
    pairs = _deduplicate_records(
        pa.concat_tables(
            [_pairs(records), pa.table(pair_columns, schema=_RECORD_SCHEMA)]
        )
    )
    return pa.concat_tables([records.filter(keep_mask), pairs])


def _pairs(records: pa.Table) -> pa.Table:
    return records.filter(pc.not_equal(records["source_segment"], _NO_SOURCE))


def _deduplicate_records(records: pa.Table) -> pa.Table:
    return records.group_by(_RECORD_SCHEMA.names, use_threads=False).aggregate([])
