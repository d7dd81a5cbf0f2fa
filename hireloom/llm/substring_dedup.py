"""Substring deduplication: remove passages that occur in an earlier document, using suffix automata.

Texts are split into overlapping segments. Segments that later documents may duplicate form the
reference set, which is partitioned into fixed-size shards with one suffix automaton each. Each query
segment is streamed through the automata of the shards containing its sources, and its matching
statistics give the maximal spans to remove. The most queried automata are broadcast, up to a byte
limit. The rest are built in the tasks that their segments are shuffled to.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hireloom.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    distinct,
    slice_by_weight,
    split_text_batches,
    pack_binary,
)
from hireloom.llm.corpus import group_round_robin, document_texts
from hireloom.llm.segment_sources import find_segment_sources
from hireloom.llm.suffix_automaton import BYTES_PER_WORD, SuffixAutomaton
from hireloom.llm.words import SPLIT_ON_WHITESPACE_KEEP_CASE, WordRanges, hash_words
from hireloom.operators.key_sets import KeySet
from hireloom.operators.skew import skew_join, ensure_parallelism
from hireloom.runtime import (
    freeing_shuffles,
    stage,
    stage_sequentially,
    get_shuffle_partitions,
)

_SEGMENT_SCHEMA = (
    "doc_id bigint, first_word bigint, shard int, is_reference boolean, text string"
)
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
_CLEANED_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    *,
    segment_words: int = 128,
    shard_segments: int = 1024,
    broadcast_bytes: int = 64 << 20,
    group_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared case-sensitively by 64-bit hash. Matches are
    computed against the original input, and repetition within a single document is not removed.
    Each output row has `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as zero-based
    word ranges [`start`, `end`), and the `text` without those spans and their trailing whitespace.
    The keyword-only arguments tune performance and do not affect the result.

    Null text is treated as empty, and very long texts are split into many segments. Among identical
    texts, the one with the smallest id is kept. Rows with a null id are dropped, and rows sharing an
    id are deduplicated to their maximum text. Other columns are ignored. Empty input gives empty output.
    """
    if min(min_words, segment_words, shard_segments) < 1:
        raise ValueError(
            "a passage and a segment need at least one word, and a shard one segment"
        )
    texts = document_texts(docs)
    matcher = _SegmentMatcher(min_words, segment_words)

    def build_shard_assignments(texts: DataFrame) -> DataFrame:
        sources = stage(
            find_segment_sources(
                ensure_parallelism(texts), min_words, segment_words, group_bytes
            )
        )
        return _assign_segments_to_shards(sources, shard_segments)

    def find_spans(segments: DataFrame) -> DataFrame:
        shard_stats = stage(
            segments.groupBy("shard").agg(
                count_if("is_reference").alias("size"),
                count_if(~col("is_reference")).alias("demand"),
            )
        )
        is_broadcast = col("shard").isin(
            matcher.most_wanted(shard_stats, broadcast_bytes)
        )
        spans = matcher.against_broadcast(segments.filter(is_broadcast)).union(
            matcher.against_joined(
                segments.filter(~is_broadcast), shard_stats, 8 * shard_segments
            )
        )
        return spans.groupBy("doc_id").agg(
            collect_set(struct("start", "end")).alias("spans")
        )

    with freeing_shuffles(docs.sparkSession):
        spans = stage_sequentially(
            texts,
            [build_shard_assignments, partial(matcher.segments, texts), find_spans],
        )
    texts_with_spans = KeySet(spans, "doc_id", stored=True).left_join(texts, spans)
    return texts_with_spans.mapInArrow(
        lambda batches: map(_remove_spans, split_text_batches(batches)), _CLEANED_SCHEMA
    )


def _assign_segments_to_shards(sources: DataFrame, shard_segments: int) -> DataFrame:
    """Return each document's segment-to-shard assignments, flagged as either reference or query."""
    n_references = sources.select("source_id", "source_segment").distinct().count()
    n_shards = max(math.ceil(n_references / shard_segments), 1)
    shard = (
        pmod(xxhash64("source_id", "source_segment"), lit(n_shards))
        .cast("int")
        .alias("shard")
    )
    queries = sources.select(
        "doc_id", "segment", shard, lit(False).alias("is_reference")
    )
    assignments = queries.union(
        sources.select("source_id", "source_segment", shard, lit(True))
    )
    return assignments.groupBy("doc_id").agg(
        collect_set(struct("segment", "shard", "is_reference")).alias("uses")
    )


@dataclass(frozen=True)
class _SegmentMatcher:
    """Matches segments that start `segment_words` apart and overlap so that every `min_words` window fits in one."""

    min_words: int
    segment_words: int

    def segments(self, texts: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return one row per segment assignment. Documents with no assignments are not shuffled."""
        assigned_texts = (
            KeySet(assignments, "doc_id", stored=True)
            .screen(texts)
            .join(assignments, "doc_id")
        )
        return assigned_texts.mapInArrow(self._cut, _SEGMENT_SCHEMA)

    def most_wanted(self, shard_stats: DataFrame, max_bytes: int) -> list[int]:
        """Return the most queried shards whose automata are guaranteed to fit in `max_bytes` in total."""
        max_segments = max_bytes // (
            BYTES_PER_WORD * (self.segment_words + self.min_words)
        )
        ranked = (
            shard_stats.orderBy(desc("demand"), "shard").limit(max_segments).toArrow()
        )
        return (
            ranked["shard"]
            .to_numpy()[np.cumsum(ranked["size"].to_numpy()) <= max_segments]
            .tolist()
        )

    def against_broadcast(self, segments: DataFrame) -> DataFrame:
        """Find duplicate spans map-side, using automata that are built on the executors and then broadcast."""

        def build_pickled_automaton(reference: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "shard": reference["shard"][:1],
                    "automaton": [pickle.dumps(_build_automaton(reference))],
                }
            )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_text_batches(batches):
                shard_ids = chunk["shard"].to_numpy()
                for shard_id in distinct(shard_ids):
                    yield self._spans(
                        automata[shard_id].value, chunk.filter(shard_ids == shard_id)
                    )

        references = group_round_robin(segments.filter("is_reference"), "shard")
        automata_df = stage(
            references.applyInArrow(
                build_pickled_automaton, "shard int, automaton binary"
            )
        )
        broadcast = segments.sparkSession.sparkContext.broadcast
        automata = {
            shard_id: broadcast(pickle.loads(data))
            for shard_id, data in automata_df.toLocalIterator()
        }
        return segments.filter("NOT is_reference").mapInArrow(
            match_batches, _SPAN_SCHEMA
        )

    def against_joined(
        self, segments: DataFrame, shard_stats: DataFrame, queries_per_task: int
    ) -> DataFrame:
        """Find duplicate spans by shuffling `segments` by shard. Hot shards are salted and built in several tasks."""

        def match_group(reference: pa.Table, queries: pa.Table) -> pa.Table:
            return pa.table(self._spans(_build_automaton(reference), queries))

        salt_counts = shard_stats.select(
            "shard", ceil(col("demand") / queries_per_task).alias("parts")
        )
        segments = skew_join(segments, salt_counts, ["shard"], ["doc_id", "first_word"])
        all_salts = expr("explode(sequence(0, parts - 1))")
        hashed_salt = pmod(xxhash64("doc_id", "first_word"), "parts")
        reference, queries = (
            segments.filter(condition)
            .select("shard", salt, "doc_id", "first_word", "text")
            .toDF("shard", "part", "doc_id", "first_word", "text")
            .repartition(get_shuffle_partitions(segments.sparkSession), "shard", "part")
            .groupBy("shard", "part")
            for condition, salt in (
                ("is_reference", all_salts),
                ("NOT is_reference", hashed_salt),
            )
        )
        return reference.cogroup(queries).applyInArrow(match_group, _SPAN_SCHEMA)

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in split_text_batches(batches):
            words, assignments, doc_idx = WordRanges(docs["text"]), *_flatten_lists(
                docs["uses"]
            )
            first_word = (
                assignments.field("segment").to_numpy().astype(np.int64)
                * self.segment_words
            )
            end_word = np.minimum(
                first_word + self.segment_words + self.min_words - 1,
                words.counts[doc_idx],
            )
            starts = words.starts[words.first[doc_idx] + first_word]
            ends = words.ends[words.first[doc_idx] + end_word - 1]
            rows = pa.record_batch(
                [
                    docs["doc_id"].take(doc_idx),
                    first_word,
                    assignments.field("shard"),
                    assignments.field("is_reference"),
                ],
                ["doc_id", "first_word", "shard", "is_reference"],
            )
            for row_slice in slice_by_weight(ends - starts, CHUNK_BYTES // 4):
                yield rows[row_slice].append_column(
                    "text", words.between(starts[row_slice], ends[row_slice])
                )

    def _spans(
        self, automaton: SuffixAutomaton, segments: pa.RecordBatch | pa.Table
    ) -> pa.RecordBatch:
        """Return the matches of at least `min_words` words that the next word does not extend."""
        word_hashes, n_words = hash_words(
            segments["text"], SPLIT_ON_WHITESPACE_KEEP_CASE
        )
        doc_ids = segments["doc_id"].to_numpy()
        offsets = lengths_to_offsets(n_words)
        match_lengths = automaton.matching_statistics(word_hashes, n_words, doc_ids)
        last_word_idx = np.flatnonzero(
            (match_lengths >= self.min_words) & (np.diff(match_lengths, append=0) <= 0)
        )
        segment_idx = np.searchsorted(offsets, last_word_idx, side="right") - 1
        end = (
            segments["first_word"].to_numpy()[segment_idx]
            + last_word_idx
            - offsets[segment_idx]
            + 1
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids[segment_idx],
                "start": end - match_lengths[last_word_idx],
                "end": end,
            }
        )


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    reference = reference.sort_by("doc_id")
    word_hashes, n_words = hash_words(reference["text"], SPLIT_ON_WHITESPACE_KEEP_CASE)
    return SuffixAutomaton.of(word_hashes, n_words, reference["doc_id"].to_numpy())


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the parent row index of each."""
    return lists.flatten(), lists.value_parent_indices().to_numpy()


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    words, spans, doc_idx = WordRanges(docs["text"]), *_flatten_lists(docs["spans"])
    doc_idx, start, end = _merge_spans(
        doc_idx, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    word_starts = np.append(words.starts, len(words.raw))
    byte_start = word_starts[words.first[doc_idx] + start]
    byte_end = np.minimum(
        word_starts[words.first[doc_idx] + end], words.bounds[doc_idx + 1]
    )
    run_lengths = np.diff(
        np.column_stack([byte_start, byte_end]).ravel(),
        prepend=0,
        append=len(words.raw),
    )
    retained_bytes = words.raw[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(end - start)[span_offsets]),
            "spans": pa.ListArray.from_arrays(
                span_offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
            ),
            "text": pack_binary(
                retained_bytes,
                words.bounds - lengths_to_offsets(byte_end - byte_start)[span_offsets],
            ).view(pa.string()),
        }
    )


def _merge_spans(
    doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the spans and merge overlapping or adjacent ones within each document."""
    order = np.argsort(doc_idx << 32 | start)
    doc_idx = doc_idx[order]
    start = start[order]
    end = end[order]
    is_new_span = np.ones(len(doc_idx), bool)
    is_new_span[1:] = (doc_idx << 32 | start)[1:] > np.maximum.accumulate(
        doc_idx << 32 | end
    )[:-1]
    return (
        doc_idx[is_new_span],
        start[is_new_span],
        np.maximum.reduceat(end, np.flatnonzero(is_new_span)),
    )
