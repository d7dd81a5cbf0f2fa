"""Find each document's best BM25 neighbour in the corpus, and assign shards that co-locate the two.

Linking every document to its neighbour forms a forest. The trees are concatenated, each in depth-first
order, and the sequence is split into shards by byte size. A tree of any size can thus span as many shards
as it needs, and few links cross shards. Only ids, terms and sizes are shuffled until shards are assigned.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_union,
    arrays_zip,
    broadcast,
    col,
    desc,
    element_at,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    reverse,
    size,
    struct,
    zeroifnull,
)

from hireloom.llm.arrays import split_text_batches
from hireloom.llm.index_blocks import (
    BLOCK_SCHEMA,
    MAX_BLOCK_BYTES,
    MAX_BLOCK_DOCUMENTS,
    QUERY_COLUMNS,
    best_neighbours,
    build_index_blocks,
)
from hireloom.operators.ordered import OrderedGroups, sort_for_write, sum_before
from hireloom.operators.ranking import top_n_per_group
from hireloom.operators.skew import MAX_BROADCAST_IDS, skew_join
from hireloom.runtime import (
    observe_row_count,
    freeing_shuffles,
    single_row_arrow_batches,
    scratch_scope,
    stage,
    stage_with_count,
    store,
    create_temporary_folder,
)

_SUMMARY_SCHEMA = "doc_id bigint, bytes bigint, theme bigint, terms array<bigint>, weights array<float>"
# Each pass doubles the path length, so a path holds at most 129 ids.
_MAX_PASSES = 7


def with_shards(
    texts: DataFrame, corpus: Broadcast, shard_bytes: int, search_terms: int | None
) -> DataFrame:
    """Add a zero-based `shard` column to `texts`, which must be unique by `doc_id`.

    `corpus` holds their `CorpusStatistics`. If `search_terms` is None, the neighbour search is exact, using all
    terms at quadratic cost. Otherwise it is approximate, using that many top-weighted terms at linear cost.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            corpus.value.summaries(chunk, search_terms or 0)
            for chunk in split_text_batches(batches, 1 << 20)
        )

    with freeing_shuffles(texts.sparkSession):
        summaries, count = stage_with_count(
            texts.mapInArrow(summarize, _SUMMARY_SCHEMA)
        )
        maybe_broadcast = broadcast if count <= MAX_BROADCAST_IDS else lambda df: df
        if search_terms is None:
            block_assignments, num_blocks = _assign_blocks(summaries, count)
            links = exact_neighbours(
                texts.join(maybe_broadcast(block_assignments), "doc_id"),
                corpus,
                num_blocks,
                numbered_by="block",
            )
        else:
            links = find_neighbours_by_top_terms(summaries)
        ordered = _order_depth_first(summaries.join(links, "doc_id", "left"), count)
        with_offsets = OrderedGroups(ordered, [], ["place"], count).annotate(
            ordered, stored=True, start=sum_before(col("bytes"))
        )
        shards = stage(
            with_offsets.select(
                "doc_id", expr(f"int(start div {shard_bytes})").alias("shard")
            )
        )
    return texts.join(maybe_broadcast(shards), "doc_id")


def find_neighbours_by_top_terms(summaries: DataFrame) -> DataFrame:
    """Approximate the best `neighbour` of each `doc_id` with a term-partitioned index of all documents' top terms.

    Each term contributes its two highest-weighted postings, as one may be the query's own, and the weights
    are summed per candidate. Posting lists are truncated before the shuffle, and hot terms are salted.
    """
    postings = summaries.select("doc_id", inline(arrays_zip("terms", "weights"))).toDF(
        "doc_id", "term", "weight"
    )
    top_postings = top_n_per_group(
        postings, ["term"], [desc("weight"), "doc_id"], 2, "rank"
    )
    matches = skew_join(
        postings,
        top_postings.drop("rank").toDF("neighbour", "term", "gain"),
        ["term"],
        ["doc_id"],
    )
    candidates = (
        matches.filter("doc_id != neighbour")
        .select("doc_id", "neighbour", "gain")
        .repartition("doc_id")
    )
    return _select_best_neighbour(
        candidates.groupBy("doc_id", "neighbour").agg(F.sum("gain").alias("score"))
    )


def exact_neighbours(
    texts: DataFrame, corpus: Broadcast, blocks: int, numbered_by: str | None = None
) -> DataFrame:
    """Find the exact best `neighbour` of each `doc_id` in `texts`, using all terms and their full posting lists.

    The texts are indexed once into roughly `blocks` blocks, which are materialized and cross joined.
    Runtime is quadratic in corpus size; disk usage and shuffle volume are linear. `numbered_by` optionally
    names a column with each text's zero-based block number. It affects runtime but never the result.
    """
    blocks = max(blocks, 1)

    def build_index(texts: DataFrame) -> DataFrame:
        partitioned = (
            texts.repartitionById(blocks, numbered_by)
            if numbered_by
            else texts.repartition(blocks, "doc_id")
        )
        # Only the last text in a block may overflow its size limit, so sort the longest text last.
        ordered = partitioned.select("doc_id", "text").sortWithinPartitions(
            octet_length("text")
        )
        return ordered.mapInArrow(
            lambda batches: build_index_blocks(batches, corpus.value), BLOCK_SCHEMA
        )

    def search(index: DataFrame) -> DataFrame:
        queries = index.select(struct(*QUERY_COLUMNS).alias("queries"))
        candidates = index.select(struct("*").alias("candidates"))
        # Tasks read both sides directly from storage and emit one row per query document.
        block_pairs = queries.crossJoin(
            candidates.hint("shuffle_replicate_nl")
        ).coalesce(2 * blocks)
        return _select_best_neighbour(
            block_pairs.mapInArrow(
                best_neighbours, "doc_id bigint, neighbour bigint, score double"
            )
        )

    output_dir = create_temporary_folder(texts.sparkSession, "stage")
    with scratch_scope():
        index = stage(build_index(texts))
        with single_row_arrow_batches(texts.sparkSession):
            return store(search(index), output_dir.path)


def _assign_blocks(summaries: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Return the `block` of each `doc_id` in `summaries`, which has `count` rows, and the number of blocks.

    Blocks are filled sequentially, ordered by `theme` and then by length. Blocks with different themes share
    few terms, and between blocks of short texts only a few terms need matrix multiplication.
    """
    clamped_bytes = least(
        greatest("bytes", lit(MAX_BLOCK_BYTES // MAX_BLOCK_DOCUMENTS)),
        lit(MAX_BLOCK_BYTES),
    )
    with_offsets = OrderedGroups(
        summaries, [], ["theme", "bytes", "doc_id"], count
    ).annotate(summaries, stored=True, start=sum_before(clamped_bytes))
    assignments = stage(
        with_offsets.select(
            "doc_id", expr(f"int(start div {MAX_BLOCK_BYTES})").alias("block")
        )
    )
    return assignments, assignments.agg(zeroifnull(F.max("block") + 1)).first()[0]


def _select_best_neighbour(candidates: DataFrame) -> DataFrame:
    return top_n_per_group(
        candidates, ["doc_id"], [desc("score"), "neighbour"], 1, "rank"
    ).select("doc_id", "neighbour")


def _order_depth_first(docs: DataFrame, count: int) -> DataFrame:
    """Return `doc_id`, `bytes` and a depth-first sort key `place` for the `count` rows of `docs`.

    `neighbour` may be null. A path follows the links until they end or enter a cycle, whose minimum id
    becomes the root. Sorting by the reversed path puts each document before its descendants. Trees with
    the same `theme` are adjacent.
    """
    path, next_path = col("path"), col("onward")
    initial_path = array_compact(array("doc_id", "neighbour"))
    paths = stage(docs.select("doc_id", "bytes", "theme", initial_path.alias("path")))
    for _ in range(_MAX_PASSES):
        suffixes = paths.selectExpr(
            "doc_id AS end", "path AS onward", "theme AS root_theme"
        )
        prefixes = paths.select(
            "doc_id", "bytes", "theme", path, element_at(path, -1).alias("end")
        )
        joined = skew_join(prefixes, suffixes, ["end"], ["doc_id"], total=count)
        extended_path = array_union(path, next_path)
        joined, get_extended_count = observe_row_count(
            joined, size(extended_path) > size(path)
        )
        updates = {
            "path": extended_path,
            "theme": least("theme", "root_theme"),
            "root": array_min(next_path),
        }
        paths = stage(joined.withColumns(updates).drop("end", "onward"))
        if not count or not get_extended_count():
            break
    paths_from_root = paths.withColumn(
        "descent", reverse(F.slice(path, 1, expr("int(array_position(path, root))")))
    )
    ordered = sort_for_write(paths_from_root, ["root_theme", "root", "descent"])
    return stage(
        ordered.select("doc_id", "bytes", monotonically_increasing_id().alias("place"))
    )
