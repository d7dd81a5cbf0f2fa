"""Positional inverted index over a corpus, with phrase and proximity search.

The index is a Parquet table of segments. Each segment holds the postings for a few megabytes of
documents, so even the most frequent term's posting list is evenly distributed, and neither indexing
nor searching shuffles postings. A search starts from the postings of a window's rarest term and
intersects them with those of the next rarest, each shifted by the term's offset in the window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hireloom.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    unpack_binary,
    owners,
    find_indices,
    slice_by_weight,
    concat_ranges,
    split_text_batches,
    pack_binary,
)
from hireloom.llm.corpus import document_texts
from hireloom.llm.words import SPLIT_ON_ASCII_NON_ALPHANUMERIC, hash_words
from hireloom.runtime import ship_package, create_temporary_folder
from hireloom.sources import filesystem

_SEGMENT_SCHEMA = "doc_ids array<bigint>, n_words array<bigint>, terms binary, counts binary, gaps binary"
_MATCH_SCHEMA_TEMPLATE = (
    "doc_id bigint, item_id {}, start bigint, end bigint, exact boolean"
)
# Segment rows are large, so the writer must check its buffer size after every row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
_CANDIDATE_BATCH_SIZE = 1 << 20


class PositionalIndex:
    """A positional inverted index stored in `folder`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and
    are compared by 64-bit hash.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(
            filesystem.literal(folder)
        )

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = CHUNK_BYTES
    ) -> "PositionalIndex":
        """Index every word of `docs` and write the index to `folder`, which must not exist yet.

        Null text has no words, and a long document is never split across segments. Rows with a null
        id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns
        are ignored; empty input produces an empty index.
        """
        ship_package(docs.sparkSession)
        segments = document_texts(docs).mapInArrow(
            lambda batches: map(
                _build_segment_row, split_text_batches(batches, segment_bytes)
            ),
            _SEGMENT_SCHEMA,
        )
        segments.write.options(**_WRITER_OPTIONS).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return `doc_id` and `n_words` for every indexed document."""
        return self._segments.select(inline(arrays_zip("doc_ids", "n_words"))).toDF(
            "doc_id", "n_words"
        )

    def matches(
        self, items: DataFrame, window: int, slop: int = 0, block_bytes: int = 16 << 20
    ) -> DataFrame:
        """Find the document spans that match any `window` consecutive words of `items` (`item_id`, `text`).

        A shorter item is a single window; an item with no words or a null id matches nothing.
        The words must occur in order, with at most `slop` intervening words in total. Overlapping
        occurrences are merged into one row with `doc_id`, `item_id` and the word range [`start`, `end`).
        `exact` is true if all of them are exact phrase matches.

        Duplicate items are dropped, and different texts with the same id are searched separately. Ids
        may be numeric or strings. Items are processed in blocks of about `block_bytes`. Each block is
        broadcast, searched and released before the next is collected, and its matches are written to disk.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "a window needs at least one word, and the slop cannot be negative"
            )
        spark = items.sparkSession
        items = items.select("item_id", "text").dropna().distinct()
        total_bytes = items.agg(
            F.sum(octet_length("text") + octet_length(col("item_id").cast("string")))
        ).first()[0]
        n_blocks = math.ceil((total_bytes or 1) / block_bytes)
        block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        folder = create_temporary_folder(spark, "matches").path
        schema = _MATCH_SCHEMA_TEMPLATE.format(dict(items.dtypes)["item_id"])
        for block_id in range(n_blocks):
            windows = spark.sparkContext.broadcast(
                _Windows.of(items.filter(block_col == block_id).toArrow(), window)
            )
            self._segments.mapInArrow(
                partial(_search_segments, windows, slop), schema
            ).write.mode("append").parquet(folder)
            windows.destroy()
        return spark.read.schema(schema).parquet(filesystem.literal(folder))


def _search_segments(
    windows: Broadcast, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            yield _Segment(batch.slice(row, 1)).matches(windows.value, slop)


def _build_segment_row(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode `docs` as one segment row. Positions are segment-wide, grouped by term and delta-encoded."""
    word_hashes, n_words = hash_words(docs["text"], SPLIT_ON_ASCII_NON_ALPHANUMERIC)
    encoded = pa.array(word_hashes).dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.uint32)
    list_columns = {"doc_ids": docs["doc_id"], "n_words": pa.array(n_words)}
    binary_columns = {
        "terms": encoded.dictionary.to_numpy(),
        "counts": np.bincount(term_ids).astype(np.uint32),
        "gaps": np.diff(positions, prepend=np.uint32(0)),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {
            name: pack_binary(values, [0, len(values)])
            for name, values in binary_columns.items()
        }
    )


@dataclass(frozen=True)
class _Windows:
    """Query windows. Window w is `lengths[w]` entries of `words` from `starts[w]`, in item `item_ids[items[w]]`."""

    terms: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        word_hashes, n_words = hash_words(
            items["text"], SPLIT_ON_ASCII_NON_ALPHANUMERIC
        )
        encoded = pa.array(word_hashes).dictionary_encode()
        n_windows = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
        return cls(
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy(),
            concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows).astype(np.int32),
            np.repeat(np.minimum(n_words, window), n_windows).astype(np.int32),
            owners(n_windows).astype(np.int32),
            items["item_id"].combine_chunks(),
        )


class _Segment:
    """A decoded index segment. Each posting holds a term id in its high 32 bits and a position in its low 32 bits."""

    def __init__(self, row: pa.RecordBatch):
        self._doc_ids = row["doc_ids"].flatten().to_numpy()
        self._doc_bounds = lengths_to_offsets(row["n_words"].flatten().to_numpy())
        self._terms = unpack_binary(row["terms"], np.uint64)[0]
        self._counts = unpack_binary(row["counts"], np.uint32)[0].astype(np.int64)
        self._first_postings = lengths_to_offsets(self._counts)
        positions = np.cumsum(unpack_binary(row["gaps"], np.uint32)[0], dtype=np.uint32)
        self._postings = np.append(owners(self._counts) << 32 | positions, 1 << 62)

    def matches(self, windows: _Windows, slop: int) -> pa.RecordBatch:
        term_ids = find_indices(self._terms, windows.terms).astype(np.int64)[
            windows.words
        ]
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        candidates = np.flatnonzero(
            missing_cumsum[windows.starts + windows.lengths]
            == missing_cumsum[windows.starts]
        )
        spans = [np.zeros((4, 0), np.int64)]
        width = windows.lengths.max(initial=1)
        for chunk in slice_by_weight(
            np.full(len(candidates), width), _CANDIDATE_BATCH_SIZE
        ):
            window_idx = candidates[chunk]
            lengths = windows.lengths[window_idx]
            # Pad shorter windows by repeating the last word, which adds no constraint.
            offsets = np.minimum(np.arange(width), lengths[:, None] - 1)
            for row, start, end in self._occurrences(
                term_ids[windows.starts[window_idx, None] + offsets], offsets, slop
            ):
                n_skipped = end - start - lengths[row]
                spans.append(
                    _merge_overlapping_spans(
                        np.stack(
                            [windows.items[window_idx[row]], start, end, n_skipped]
                        )
                    )
                )
        item_idx, start, end, n_skipped = _merge_overlapping_spans(
            np.concatenate(spans, axis=1)
        )
        doc_idx = self._document_at(start)
        doc_start = self._doc_bounds[doc_idx]
        return pa.record_batch(
            [
                self._doc_ids[doc_idx],
                windows.item_ids.take(item_idx),
                start - doc_start,
                end - doc_start,
                n_skipped == 0,
            ],
            ["doc_id", "item_id", "start", "end", "exact"],
        )

    def _occurrences(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> Iterator[tuple]:
        """Yield each occurrence's row in `terms`, start and end, in batches of bounded size."""
        rarity_order = np.argsort(self._counts[terms], axis=1)
        sorted_terms, sorted_offsets = (
            np.take_along_axis(values, rarity_order, 1).T for values in (terms, offsets)
        )
        anchor_counts = self._counts[sorted_terms[0]]
        for chunk in slice_by_weight(anchor_counts * (slop + 1), _CANDIDATE_BATCH_SIZE):
            row = owners(anchor_counts[chunk]) + chunk.start
            postings = self._postings[
                concat_ranges(
                    self._first_postings[sorted_terms[0, chunk]], anchor_counts[chunk]
                )
            ]
            latest_start = (postings & 0xFFFFFFFF) - sorted_offsets[0, row]
            row = np.repeat(row, slop + 1)
            start = (latest_start[:, None] - np.arange(slop + 1)).ravel()
            row, start = row[start >= 0], start[start >= 0]
            for term, offset in zip(sorted_terms[1:], sorted_offsets[1:]):
                min_position = start + offset[row]
                within_slop = (
                    self._next_position(term[row], min_position) <= min_position + slop
                )
                row, start = row[within_slop], start[within_slop]
            yield self._in_order(terms, offsets, row, start, slop)

    def _in_order(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        row: np.ndarray,
        start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the candidate starts from which the terms occur in order within a single document."""
        matches_first_term = self._next_position(terms[row, 0], start) == start
        row = row[matches_first_term]
        start = start[matches_first_term]
        end = start + 1
        for term_idx in range(1, terms.shape[1]):
            next_end = self._next_position(terms[row, term_idx], end) + 1
            end = np.where(offsets[row, term_idx] == term_idx, next_end, end)
            within_slop = end - start <= term_idx + 1 + slop
            row = row[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        within_doc = end <= self._doc_bounds[self._document_at(start) + 1]
        return row[within_doc], start[within_doc], end[within_doc]

    def _next_position(self, term: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_position`, or a value >= 2^32 if there is none."""
        return self._postings[
            np.searchsorted(self._postings, (term << 32) + min_position)
        ] - (term << 32)

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_bounds, positions, side="right") - 1


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per item. The four rows are item index, start, end and skipped word count."""
    item_idx, start, end, n_skipped = spans[:, np.argsort(spans[0] << 32 | spans[1])]
    is_group_start = np.ones(len(item_idx), bool)
    is_group_start[1:] = (item_idx << 32 | start)[1:] >= np.maximum.accumulate(
        item_idx << 32 | end
    )[:-1]
    first_idx = np.flatnonzero(is_group_start)
    return np.stack(
        [
            item_idx[first_idx],
            start[first_idx],
            *(np.maximum.reduceat(values, first_idx) for values in (end, n_skipped)),
        ]
    )
