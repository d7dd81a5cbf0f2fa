"""Token alignment between two tokenizers, for distilling a model into one with a different vocabulary.

Both tokenizations decode to the same bytes, so every token has an end offset in the same text. One
side's end offsets are indexed in a hash table and probed with the other side's. The shared offsets,
in ascending order, split both id lists into alignment groups, and each group yields one link.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from hireloom.llm.arrays import (
    lengths_to_offsets,
    unpack_binary,
    find_indices,
    slice_by_weight,
    release_memory,
    run_length_encode,
    split_text_batches,
    pack_binary,
)
from hireloom.llm.corpus import document_texts
from hireloom.llm.spelled_tokens import BaseTokenizer, add_prefix_space
from hireloom.llm.tokenization import ID_TYPE
from hireloom.operators.skew import ensure_parallelism
from hireloom.runtime import ship_package

_LIST_COLUMNS = ["ids_a", "ids_b", "cuts_a", "cuts_b", "links"]
# A link packed into one integer: the second tokenizer's id in the high 32 bits, the first's in the low.
_LINK_TYPE = np.dtype("<i8")
# Small enough for a batch's hash table of end offsets to fit in the CPU cache.
_ALIGN_BATCH_BYTES = 64 << 10
_LIST_BATCH_BYTES = 8 << 20


def align_tokens(
    docs: DataFrame, tokenizer_a: BaseTokenizer, tokenizer_b: BaseTokenizer
) -> DataFrame:
    """Return each `doc_id` with its `ids_a` and `ids_b` from two tokenizers, group boundaries and `links`.

    A group contains the tokens of both sides between two consecutive shared token boundaries. Group g
    ends before index `cuts_a[g]` in `ids_a` and `cuts_b[g]` in `ids_b`. A link is the id pair
    (`tokenizer_a` first) of two tokens that end at the same byte offset. All five lists are binary
    columns of little-endian unsigned 32-bit integers.

    The lists are empty if the text is null or empty, or does not round-trip byte for byte through both
    tokenizers. Long texts are never split or truncated. Rows with a null id are dropped, and duplicate
    ids are deduplicated by keeping the maximum text. Other columns are ignored; empty input produces
    empty output.
    """
    schema = ", ".join(["doc_id bigint", *(f"{name} binary" for name in _LIST_COLUMNS)])
    return _map_aligned(docs, (tokenizer_a, tokenizer_b), lambda batch: batch, schema)


def alignment_digests(
    docs: DataFrame, tokenizer_a: BaseTokenizer, tokenizer_b: BaseTokenizer
) -> DataFrame:
    """Return the rows of `align_tokens`, keeping `links` and reducing the other lists to lengths and a digest.

    Those lists are six times the size of the text, so they are summarized inside the Python worker.
    `groups_sha256` hashes the groups serialized as `a1,a2|b1;a3|b2,b3`, and is empty if there are none.
    """
    length_columns = {"n_a": "ids_a", "n_b": "ids_b", "n_groups": "cuts_a"}
    n_ids = max(len(tokenizer_a.spellings), len(tokenizer_b.spellings))

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        serialized = _format_groups(
            _terms(n_ids), *batch.select(_LIST_COLUMNS[:4]).columns
        ).to_pylist()
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **{
                    name: _byte_lengths(batch[column]) // ID_TYPE.itemsize
                    for name, column in length_columns.items()
                },
                "n_links": _byte_lengths(batch["links"]) // _LINK_TYPE.itemsize,
                "groups_sha256": [
                    hashlib.sha256(text[:-1]).hexdigest() if text else ""
                    for text in serialized
                ],
                "links": batch["links"],
            }
        )

    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("doc_id", *length_columns, "n_links")
    )
    return _map_aligned(
        docs,
        (tokenizer_a, tokenizer_b),
        summarize_batch,
        f"{bigint_fields}, groups_sha256 string, links binary",
    )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Count `links` across all rows by `id_a` and `id_b`, with the maximum `count` per `id_b` as `best`.

    When two tokens end at the same offset, one is a suffix of the other. The output row count is thus
    roughly bounded by the total size of both vocabularies in bytes, regardless of corpus size.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_link_batches(batches):
            links, counts = run_length_encode(
                np.sort(unpack_binary(chunk["links"], _LINK_TYPE)[0])
            )
            yield pa.record_batch(
                {"id_a": links & 0xFFFFFFFF, "id_b": links >> 32, "count": counts}
            )

    ship_package(aligned_df.sparkSession)
    partial_counts = aligned_df.select("links").mapInArrow(
        count_links, "id_a bigint, id_b bigint, count bigint"
    )
    counts = partial_counts.groupBy("id_a", "id_b").agg(F.sum("count").alias("count"))
    return counts.withColumn("best", expr("max(count) OVER (PARTITION BY id_b)"))


def link_support(aligned_df: DataFrame) -> DataFrame:
    """Replace `links` in a materialized table with metrics of their frequency across the whole table.

    `count_sum` is the sum of the global counts of a row's links. `n_best` is the number of its links
    with the maximum count for their `id_b`, including ties. Both are 0 for a row without links.
    """
    counts_table = link_counts(aligned_df).toArrow()
    id_a, id_b, count, max_count = (
        column.to_numpy() for column in counts_table.columns
    )
    broadcast_stats = aligned_df.sparkSession.sparkContext.broadcast(
        (id_b << 32 | id_a, count == max_count, count)
    )

    def add_support_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        link_keys, *metrics = broadcast_stats.value
        for chunk in _split_link_batches(batches):
            links, offsets = unpack_binary(chunk["links"], _LINK_TYPE)
            indices = find_indices(link_keys, links)
            result = chunk.drop_columns("links")
            for name, values in zip(("n_best", "count_sum"), metrics):
                result = result.append_column(
                    name,
                    pa.array(np.diff(lengths_to_offsets(values[indices])[offsets])),
                )
            yield result

    passthrough = struct("*").dropFields("links", "n_best", "count_sum").alias("row")
    schema = f"{aligned_df.select(passthrough).schema.toDDL()}, n_best bigint, count_sum bigint"
    return (
        aligned_df.select(passthrough, "links")
        .mapInArrow(add_support_metrics, schema)
        .select("row.*", "n_best", "count_sum")
    )


def _map_aligned(
    docs: DataFrame,
    tokenizers: tuple[BaseTokenizer, BaseTokenizer],
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    ship_package(docs.sparkSession)
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_sizes = [
            _byte_lengths(tokenizer.spellings)
            for tokenizer in broadcast_tokenizers.value
        ]
        for chunk in split_text_batches(batches):
            encodings = _encode_lossless(chunk["text"], broadcast_tokenizers.value)
            for rows in slice_by_weight(
                _byte_lengths(chunk["text"]), _ALIGN_BATCH_BYTES
            ):
                columns = _compute_alignment(
                    *(
                        _TokenizedTexts(ids[rows], sizes)
                        for ids, sizes in zip(encodings, token_sizes)
                    )
                )
                yield postprocess(
                    pa.record_batch(
                        [chunk["doc_id"][rows], *columns], ["doc_id", *_LIST_COLUMNS]
                    )
                )

    return ensure_parallelism(document_texts(docs)).mapInArrow(align_partition, schema)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def _split_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_weight(
                _byte_lengths(batch["links"]), _LIST_BATCH_BYTES
            )
        )
        release_memory()


def _encode_lossless(
    texts: pa.Array, tokenizers: tuple[BaseTokenizer, ...]
) -> list[pa.Array]:
    """Return each tokenizer's packed ids per text, or no ids if the text is empty or fails any round trip."""
    expected, is_lossless, encodings = (
        add_prefix_space(texts).cast(pa.binary()),
        pa.array(_byte_lengths(texts) > 0),
        [],
    )
    for tokenizer in tokenizers:
        ids, offsets = tokenizer.encode(texts)
        decoded, byte_offsets = unpack_binary(tokenizer.spellings.take(ids), np.uint8)
        is_lossless = pc.and_(
            is_lossless, pc.equal(pack_binary(decoded, byte_offsets[offsets]), expected)
        )
        encodings.append(pack_binary(ids, offsets))
        release_memory()
    return [pc.if_else(is_lossless, ids, b"") for ids in encodings]


class _TokenizedTexts:
    """One tokenizer's output for a batch: flat `ids`, per-text offsets (`bounds`) and token end bytes (`ends`)."""

    def __init__(self, packed: pa.Array, token_sizes: np.ndarray):
        self.packed = packed
        self.ids, self.bounds = unpack_binary(packed, ID_TYPE)
        self.ends = np.cumsum(token_sizes[self.ids])


def _compute_alignment(a: _TokenizedTexts, b: _TokenizedTexts) -> list[pa.Array]:
    """Compute the five list columns. Every text ends on a shared token boundary, so no group spans two texts."""
    index_in_b = find_indices(b.ends, a.ends)
    last_a = np.flatnonzero(index_in_b >= 0)
    last_b = index_in_b[last_a]
    group_offsets = np.searchsorted(last_a, a.bounds)
    cuts = (
        last + 1 - np.repeat(side.bounds[:-1], np.diff(group_offsets))
        for side, last in ((a, last_a), (b, last_b))
    )
    # A group has no shared boundary inside it, so its only link is between its last tokens.
    links = np.column_stack([a.ids[last_a], b.ids[last_b]]).ravel()
    return [
        a.packed,
        b.packed,
        *(pack_binary(side_cuts.astype(ID_TYPE), group_offsets) for side_cuts in cuts),
        pack_binary(links, 2 * group_offsets),
    ]


@lru_cache(maxsize=1)
def _terms(n_ids: int) -> pa.Array:
    """Build a lookup table in which entries 3n, 3n + 1 and 3n + 2 are id n followed by `,`, `|` and `;`."""
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in range(n_ids) for delimiter in ",|;"]
    )


def _format_groups(
    terms: pa.Array,
    ids_a: pa.Array,
    ids_b: pa.Array,
    cuts_a: pa.Array,
    cuts_b: pa.Array,
) -> pa.Array:
    """Serialize each row's groups as text, terminating every group with `;`."""
    term_indices, group_sizes, row_offsets = [], [], 0
    for delimiter_index, (packed_ids, packed_cuts) in enumerate(
        ((ids_a, cuts_a), (ids_b, cuts_b)), 1
    ):
        (ids, offsets), (cuts, group_offsets) = unpack_binary(
            packed_ids, ID_TYPE
        ), unpack_binary(packed_cuts, ID_TYPE)
        cuts = cuts + np.repeat(offsets[:-1], np.diff(group_offsets))
        term_indices.append(ids * 3)
        term_indices[-1][cuts - 1] += delimiter_index
        group_sizes.append(np.diff(cuts, prepend=0))
        row_offsets += offsets
    is_side_a = np.repeat(
        np.tile([True, False], len(group_sizes[0])),
        np.column_stack(group_sizes).ravel(),
    )
    interleaved = np.empty(len(is_side_a), ID_TYPE)
    interleaved[np.flatnonzero(is_side_a)], interleaved[np.flatnonzero(~is_side_a)] = (
        term_indices
    )
    text, byte_offsets = unpack_binary(terms.take(interleaved), np.uint8)
    return pack_binary(text, byte_offsets[row_offsets])
