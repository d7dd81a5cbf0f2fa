"""BM25 index blocks stored as rows, and exact nearest-neighbour search between two blocks.

The scores between two blocks form a matrix. Rare terms are accumulated first from their posting lists,
and terms shared by many pairs are added last by matrix multiplication. A query is pruned only when an
upper bound proves that no document in the block can reach the score of its current best neighbour.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from hireloom.llm.arrays import (
    lengths_to_offsets,
    owners,
    slice_by_weight,
    concat_ranges,
    release_memory,
    run_length_encode,
    split_text_batches,
    pack_binary,
)
from hireloom.llm.bm25 import CorpusStatistics

# These two limits bound the postings and matrices a task holds in memory. Overflow goes into the next block.
MAX_BLOCK_BYTES = 6 << 20
MAX_BLOCK_DOCUMENTS = 4096

_BLOCK_DTYPES = {
    "ids": "<i8",
    "terms": "<u8",
    "holders": "<u2",
    "docs": "<u2",
    "weights": "<f4",
    "floors": "<f8",
}
BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)
# Query terms are unweighted, so the query side does not need the weights.
QUERY_COLUMNS = [name for name in _BLOCK_DTYPES if name != "weights"]
# Matrix multiplication is faster for a term shared by more than 1 in this many query-document pairs.
_DENSE_SHARE = 200
_MAX_DENSE_TERMS = 2048
_QUERY_BATCH_SIZE = 256
_POSTINGS_PER_STEP = 1 << 16
# A posting list is read in fixed-width chunks, using the largest of these widths that it more than half fills.
_LINE_WIDTHS = np.array([1, 8])
_QUERY_BLOCK_CACHE_SIZE = 4
# Quantizing weights to this step makes their sums exact in any order, so identical documents tie across blocks.
_QUANTIZATION_STEP = 2.0**-12
_MAX_EXACT_FLOAT32 = _QUANTIZATION_STEP * 2**24


def build_index_blocks(
    batches: Iterator[pa.RecordBatch], corpus: CorpusStatistics
) -> Iterator[pa.RecordBatch]:
    """Index every `doc_id` and `text` in `batches`, yielding one `BLOCK_SCHEMA` row per block.

    `floors` holds each document's best score within its own block, a lower bound used for pruning.
    """
    for chunk in split_text_batches(batches, MAX_BLOCK_BYTES):
        for start in range(0, len(chunk), MAX_BLOCK_DOCUMENTS):
            arrays = _build_posting_lists(
                chunk.slice(start, MAX_BLOCK_DOCUMENTS).sort_by("doc_id"), corpus
            )
            _, arrays["floors"] = Block(arrays).best_for(
                Block(arrays), np.zeros(len(arrays["ids"]))
            )
            yield pa.record_batch(
                {
                    name: pack_binary(array, [0, len(array)])
                    for name, array in arrays.items()
                }
            )


def _build_posting_lists(
    texts: pa.RecordBatch, corpus: CorpusStatistics
) -> dict[str, np.ndarray]:
    terms, docs, weights = corpus.postings(texts["text"])
    is_shared = weights > 0
    weights = np.maximum(np.rint(weights / _QUANTIZATION_STEP), 1) * _QUANTIZATION_STEP
    arrays = (
        texts["doc_id"].to_numpy(),
        *run_length_encode(terms[is_shared]),
        docs[is_shared],
        weights[is_shared],
    )
    return {
        name: array.astype(dtype)
        for (name, dtype), array in zip(_BLOCK_DTYPES.items(), arrays)
    }


class Block:
    """Posting lists for documents with ascending `ids`. A query-only block needs just the `QUERY_COLUMNS`."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.ids = parts["ids"]
        self.terms = parts["terms"]
        self.docs = parts["docs"]
        self.holders = parts["holders"].astype(np.int64)
        self.weights = parts.get("weights")
        self.floors = parts.get("floors")

    @classmethod
    def of(cls, row: pa.StructScalar) -> "Block":
        """Create a view of one row produced by `build_index_blocks`."""
        return cls(
            {
                name: np.frombuffer(value.as_buffer(), _BLOCK_DTYPES[name])
                for name, value in row.items()
            }
        )

    @cached_property
    def first(self) -> np.ndarray:
        """The start offset of each term's postings, followed by the end offset of the last term."""
        return lengths_to_offsets(self.holders)

    @cached_property
    def strips(self) -> list["_Strip"]:
        """The documents as query batches, each small enough for its scores to fit in the CPU cache."""
        terms = owners(self.holders).take(np.argsort(self.docs, kind="stable"))
        query_indices = np.arange(len(self.ids))
        counts = np.bincount(self.docs, minlength=len(self.ids))
        splits = query_indices[_QUERY_BATCH_SIZE::_QUERY_BATCH_SIZE]
        batched = (
            np.split(query_indices, splits),
            np.split(counts, splits),
            np.split(terms, lengths_to_offsets(counts)[splits]),
        )
        return list(map(_Strip, *batched))

    def best_for(
        self, queries: "Block", min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and score of each query's best match in this block, excluding self-matches.

        Ties go to the smaller id. If no document reaches a query's entry in `min_scores`, the query may
        be pruned and get a score of 0.
        """
        best_indices = np.zeros(len(queries.ids), np.int64)
        best_scores = np.zeros(len(queries.ids))
        layouts = list(self._layouts(queries))
        self_indices = np.searchsorted(self.ids[:-1], queries.ids)
        max_remaining = np.cumsum(
            [layout.totals for layout in reversed(layouts)], axis=0
        ).max(axis=1)[::-1]
        # Cap the thresholds, because a sum that may have been rounded is not safe to prune on.
        thresholds = np.minimum(min_scores - max_remaining[:, None], _MAX_EXACT_FLOAT32)
        for batch in queries.strips:
            for dtype in np.float32, np.float64:
                query_indices, scores = self._scores(batch, layouts, thresholds, dtype)
                self_matches = np.flatnonzero(
                    self.ids[self_indices[query_indices]] == queries.ids[query_indices]
                )
                scores[self_matches, self_indices[query_indices[self_matches]]] = 0
                top_indices = scores.argmax(axis=1)
                if (
                    top_scores := scores[np.arange(len(query_indices)), top_indices]
                ).max(initial=0) < _MAX_EXACT_FLOAT32:
                    break
            best_indices[query_indices], best_scores[query_indices] = (
                top_indices,
                top_scores,
            )
        return self.ids[best_indices], best_scores

    def _scores(
        self,
        batch: "_Strip",
        layouts: list["_Lines | _Matrix"],
        thresholds: np.ndarray,
        dtype: type,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and final scores of the queries that meet their `thresholds` before each layout."""
        batch = batch.only(thresholds[0, batch.askers] <= 0)
        scores = np.zeros((len(batch.askers), len(self.ids)), dtype)
        for layout, threshold in zip(layouts, thresholds):
            if (threshold[batch.askers] > 0).any() and not (
                active := scores.max(axis=1) >= threshold[batch.askers]
            ).all():
                batch, scores = batch.only(active), scores[active]
            if len(scores):
                layout.add_to(scores, batch)
        return batch.askers, scores

    def _layouts(self, queries: "Block") -> Iterator["_Lines | _Matrix"]:
        """Partition the terms shared with `queries` into one sparse layout per chunk width and a dense matrix."""
        _, query_terms, block_terms = np.intersect1d(
            queries.terms, self.terms, assume_unique=True, return_indices=True
        )
        pair_counts = queries.holders[query_terms] * self.holders[block_terms]
        is_dense = pair_counts * _DENSE_SHARE > len(queries.ids) * len(self.ids)
        if is_dense.sum() > _MAX_DENSE_TERMS:
            is_dense = pair_counts > np.sort(pair_counts[is_dense])[-_MAX_DENSE_TERMS]
        widths = _LINE_WIDTHS[
            np.searchsorted(_LINE_WIDTHS, 2 * self.holders[block_terms]) - 1
        ]
        for width in _LINE_WIDTHS:
            selected = np.flatnonzero((widths == width) & ~is_dense)
            yield _Lines(
                queries, query_terms[selected], self, block_terms[selected], width
            )
        yield _TermWeightMatrix(
            queries, query_terms[is_dense], self, block_terms[is_dense]
        )


class _Strip:
    """A batch of queries: their indices, their term `counts` and their concatenated `terms`."""

    def __init__(
        self, query_indices: np.ndarray, counts: np.ndarray, terms: np.ndarray
    ):
        self.askers = query_indices
        self._counts = counts
        self.terms = terms
        self.rows = np.repeat(np.arange(len(query_indices), dtype=np.uint16), counts)

    def only(self, mask: np.ndarray) -> "_Strip":
        if mask.all():
            return self
        return _Strip(
            self.askers[mask],
            self._counts[mask],
            self.terms[np.repeat(mask, self._counts)],
        )


class _SharedTerms:
    """A subset of the terms two blocks share, given by the indices `query_terms` into the terms of `queries`.

    `totals` is their summed weight in each candidate document, an upper bound on what they add to any query's score.
    """

    totals: np.ndarray

    def __init__(self, queries: Block, query_terms: np.ndarray):
        self._has = np.zeros(len(queries.terms), bool)
        self._place = np.empty(len(queries.terms), np.int64)
        self._has[query_terms], self._place[query_terms] = True, np.arange(
            len(query_terms)
        )

    def _asked_by(self, batch: _Strip) -> tuple[np.ndarray, np.ndarray]:
        """Return the query row and local term index for each occurrence of these terms in `batch`."""
        matches = np.flatnonzero(self._has.take(batch.terms))
        return batch.rows.take(matches).astype(np.int64), self._place.take(
            batch.terms.take(matches)
        )


class _Lines(_SharedTerms):
    """The posting lists of `block_terms` in chunks of a fixed `width`, padded with zero-weight postings.

    Fetching a chunk costs little more than fetching a single posting.
    """

    def __init__(
        self,
        queries: Block,
        query_terms: np.ndarray,
        block: Block,
        block_terms: np.ndarray,
        width: int,
    ):
        super().__init__(queries, query_terms)
        self._width = width
        self._counts = -(-block.holders[block_terms] // width)
        self._first = lengths_to_offsets(self._counts)
        postings = concat_ranges(block.first[block_terms], self._counts * width)
        in_bounds = postings < np.repeat(
            block.first[block_terms + 1], self._counts * width
        )
        docs = block.docs.take(postings, mode="clip")
        weights = block.weights.take(postings, mode="clip") * in_bounds
        self._docs = docs.reshape(-1, width)
        self._weights = weights.reshape(-1, width)
        self.totals = np.bincount(docs, weights, len(block.ids))

    def add_to(self, scores: np.ndarray, batch: _Strip) -> None:
        rows, term_indices = self._asked_by(batch)
        row_starts = rows * scores.shape[1]
        chunk_starts = self._first.take(term_indices)
        counts = self._counts.take(term_indices)
        for span in slice_by_weight(counts, _POSTINGS_PER_STEP // self._width):
            chunks = concat_ranges(chunk_starts[span], counts[span])
            flat_indices = np.repeat(row_starts[span], counts[span] * self._width)
            flat_indices += self._docs.take(chunks, axis=0).ravel()
            np.add.at(
                scores.ravel(),
                flat_indices,
                self._weights.take(chunks, axis=0)
                .ravel()
                .astype(scores.dtype, copy=False),
            )


class _TermWeightMatrix(_SharedTerms):
    """A dense term-document matrix of the weights of `block_terms` in `block`."""

    def __init__(
        self,
        queries: Block,
        query_terms: np.ndarray,
        block: Block,
        block_terms: np.ndarray,
    ):
        super().__init__(queries, query_terms)
        self._lengths = block.holders[block_terms]
        postings = concat_ranges(block.first[block_terms], self._lengths)
        self._docs = block.docs.take(postings).astype(np.int64)
        self._weights = block.weights.take(postings)
        self.totals = np.bincount(self._docs, self._weights, len(block.ids))

    @cached_property
    def _offered(self) -> np.ndarray:
        weight_matrix = np.zeros((len(self._lengths), len(self.totals)), np.float32)
        weight_matrix.ravel()[
            owners(self._lengths) * len(self.totals) + self._docs
        ] = self._weights
        return weight_matrix

    def add_to(self, scores: np.ndarray, batch: _Strip) -> None:
        (rows, term_indices), query_matrix = self._asked_by(batch), np.zeros(
            (len(scores), len(self._lengths)), scores.dtype
        )
        query_matrix.ravel()[rows * len(self._lengths) + term_indices] = 1
        scores += query_matrix @ self._offered


def best_neighbours(meetings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the best `neighbour` and `score` for each `doc_id` in the `queries` blocks, across all their `candidates`.

    If the best match scores below the best in the document's own block, the row may be suboptimal or omitted.
    """
    results: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    # The same few query blocks recur, so cache them to split each into batches only once.
    block_cache: dict[int, Block] = {}
    for batch in meetings:
        for queries, candidates in zip(
            map(Block.of, batch["queries"]), map(Block.of, batch["candidates"])
        ):
            queries = block_cache.setdefault(queries.ids[0], queries)
            if len(block_cache) > _QUERY_BLOCK_CACHE_SIZE:
                del block_cache[next(iter(block_cache))]
            initial_result = (
                queries.ids.copy(),
                np.zeros_like(queries.ids),
                np.zeros(len(queries.ids)),
            )
            _, best_ids, best_scores = results.setdefault(
                queries.ids[0], initial_result
            )
            neighbour, score = candidates.best_for(
                queries, np.maximum(queries.floors, best_scores)
            )
            is_better = (score > best_scores) | (score == best_scores) & (
                neighbour < best_ids
            )
            best_ids[is_better], best_scores[is_better] = (
                neighbour[is_better],
                score[is_better],
            )
    block_cache.clear()
    for ids, best_ids, best_scores in results.values():
        yield pa.record_batch(
            {"doc_id": ids, "neighbour": best_ids, "score": best_scores}
        ).filter(best_scores > 0)
    release_memory()
