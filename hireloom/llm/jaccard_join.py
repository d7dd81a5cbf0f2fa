"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups of bounded size, and each group stores the union of
its tokens (Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021). The
token-group matrix is stored as a table. Two similar sets must share one of their rarest tokens, so
prefix filtering yields the candidate group pairs. A compact sketch of the unions prunes most of them
before any group is shuffled. For the rest, the union bounds each query's overlap with the whole group,
and only qualifying groups are verified member by member. No step introduces false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    bit_count,
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.llm.arrays import distinct
from hireloom.llm.corpus import document_texts, deduplicate_by_key, exclude_documents
from hireloom.llm.shingle_sets import build_ranked_shingle_sets
from hireloom.llm.token_groups import (
    GroupMember,
    TokenGroup,
    find_component_min_ids,
    partition,
)
from hireloom.operators.graphs import connected_components
from hireloom.operators.ordered import sort_for_write
from hireloom.operators.skew import KeyDistribution, skew_join, sample_key_distribution
from hireloom.runtime import (
    observe_row_count,
    stage,
    stage_with_count,
    get_shuffle_partitions,
)

_SKETCH_BITS = 2048
_TILE_GROUPS = 512
_ID_LIST_TYPE = pa.list_(pa.int64())
# A member's root is the minimum doc_id of its connected component within the group.
_GROUP_SCHEMA = pa.schema(
    {
        "group_id": pa.int64(),
        "doc_ids": _ID_LIST_TYPE,
        "roots": _ID_LIST_TYPE,
        "fewest_own": pa.int64(),
        "most_shared": pa.int64(),
        "union_bits": _ID_LIST_TYPE,
        "core_bits": _ID_LIST_TYPE,
        "indexed": _ID_LIST_TYPE,
        "probing": _ID_LIST_TYPE,
        "sizes": pa.binary(),
        "union": pa.binary(),
        "holds": pa.binary(),
    }
)


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    batch_bytes: int = 8 << 20,
    group_cells: int = 1 << 22,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least `threshold`. Shingles are compared by 64-bit
    hash. A text shorter than `shingle_words` is a single shingle; a null or blank text has no shingles
    and no links. Rows with a null id are dropped, and rows with the same id are deduplicated, keeping
    the maximum text. Other columns are ignored, and empty input gives empty output.

    `batch_bytes` and `group_cells` bound task memory, except that a single text is always held whole.
    They do not affect the result.
    """
    min_similarity = _validate_threshold(shingle_words, threshold)
    shingle_sets = stage(
        build_ranked_shingle_sets(
            document_texts(docs), shingle_words, min_similarity, batch_bytes
        )
    )
    groups = stage(_build_groups(shingle_sets, min_similarity, group_cells))
    roots = groups.select(inline(arrays_zip("doc_ids", "roots"))).toDF("doc_id", "node")
    components = roots.join(
        _find_root_components(groups, min_similarity), "node", "left"
    )
    return shingle_sets.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("least", "node", "doc_id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    batch_bytes: int = 8 << 20,
    group_cells: int = 1 << 22,
) -> tuple[DataFrame, DataFrame]:
    """Return all links, as defined by `similarity_components`, in two DataFrames.

    The first maps each `doc_id` to its `class_id`, the minimum id with the same non-empty shingle set.
    The second has `class_id`, a greater `other_id` and the `jaccard` similarity for each linked pair of
    classes. Exact duplicates add no pairs, but n distinct, mutually similar texts produce n^2 / 2.
    """
    min_similarity = _validate_threshold(shingle_words, threshold)
    shingle_sets = stage(
        build_ranked_shingle_sets(
            document_texts(docs), shingle_words, min_similarity, batch_bytes
        )
    )
    # A set containing a shingle unique to it cannot have an exact duplicate.
    content_key = when(_unshared_shingle_count() == 0, sha2("shared", 256)).otherwise(
        col("doc_id").cast("string")
    )
    keyed_docs = stage(shingle_sets.select("doc_id", content_key.alias("content")))
    classes = keyed_docs.groupBy("content").agg(F.min("doc_id").alias("class_id"))
    distinct_sets = shingle_sets.join(
        classes.selectExpr("class_id AS doc_id"), "doc_id", "left_semi"
    )
    groups = stage(_build_groups(distinct_sets, min_similarity, group_cells))
    targets = groups.select(
        col("group_id").alias("target_id"), explode("indexed").alias("token")
    )
    candidates = _join_candidate_groups(
        _find_group_pairs(_build_token_matrix(groups), targets, ["token"]),
        groups,
        "doc_ids",
        min_similarity,
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _find_all_links(queries.as_py(), target.as_py(), min_similarity)
                for queries, target in zip(*batch.columns)
            )

    members = skew_join(keyed_docs, classes, ["content"], ["doc_id"]).select(
        "doc_id", "class_id"
    )
    return members, candidates.mapInArrow(
        verify_candidates, "class_id bigint, other_id bigint, jaccard double"
    )


def link_counts(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `class_id` and `n_links`, given the output of `similar_pairs`.

    A document is linked to its exact duplicates and to every member of the classes linked to its own.
    Counts are derived from class sizes, so document pairs are never materialized.
    """
    members = stage(members)
    pairs = stage(pairs.select("class_id", "other_id"))
    sizes = members.groupBy("class_id").agg(F.count("*").alias("size"))
    symmetric_pairs = pairs.union(pairs.select("other_id", "class_id"))
    neighbour_sizes = skew_join(
        symmetric_pairs, sizes.toDF("other_id", "size"), ["other_id"], ["class_id"]
    )
    partial_counts = neighbour_sizes.select("class_id", "size").union(
        sizes.select("class_id", col("size") - 1)
    )
    totals = partial_counts.groupBy("class_id").agg(F.sum("size").alias("n_links"))
    return skew_join(members, totals, ["class_id"], ["doc_id"]).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the minimum id in each component and all its columns."""
    components = similarity_components(docs, shingle_words, threshold)
    return exclude_documents(
        deduplicate_by_key(docs), components.filter("doc_id != component_id")
    )


def _validate_threshold(shingle_words: int, threshold: float) -> Fraction:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _unshared_shingle_count() -> Column:
    return col("n_shingles") - octet_length("shared") / 8


def _build_groups(
    shingle_sets: DataFrame, threshold: Fraction, max_cells: int
) -> DataFrame:
    """Build one row per group. Range partitioning spreads a large cluster of duplicates across many tasks."""

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = (
                GroupMember(
                    row["doc_id"],
                    row["n_shingles"],
                    row["signature"],
                    np.frombuffer(row["shared"], "u8"),
                )
                for row in batch.to_pylist()
            )
            rows = [
                _build_group_row(group, threshold)
                for group in partition(members, max_cells)
            ]
            yield pa.RecordBatch.from_pylist(rows, _GROUP_SCHEMA)

    linkable_sets = shingle_sets.filter(col("shared").isNotNull()).withColumn(
        "own", _unshared_shingle_count()
    )
    return sort_for_write(linkable_sets, ["signature", "own", "doc_id"]).mapInArrow(
        group_batches, from_arrow_schema(_GROUP_SCHEMA)
    )


def _build_group_row(members: list[GroupMember], threshold: Fraction) -> dict:
    """Serialize a group, including its entries in the token-group matrix.

    The smaller of two similar sets overlaps the larger by at least 2t / (1 + t) of its size, so the
    `indexed` prefix is shorter than the `probing` prefix (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", 2008). Two groups are paired only on a token that one of them indexes.
    """
    group = TokenGroup.of(members)
    doc_ids = np.array([member.doc_id for member in members])
    index_prefix = distinct(
        np.concatenate([m.rarest(2 * threshold / (1 + threshold)) for m in members])
    )
    probe_prefix = distinct(np.concatenate([m.rarest(threshold) for m in members]))
    return {
        "group_id": doc_ids.min(),
        "doc_ids": doc_ids,
        "roots": find_component_min_ids(
            doc_ids, *group.links_from(group, threshold)[:2]
        ),
        "fewest_own": min(member.size - len(member.tokens) for member in members),
        "most_shared": max(len(member.tokens) for member in members),
        "union_bits": _build_sketch(group.union),
        "core_bits": _build_sketch(group.union[group.holds.all(axis=0)]),
        "indexed": index_prefix.view(np.int64),
        "probing": np.delete(
            probe_prefix, np.searchsorted(probe_prefix, index_prefix)
        ).view(np.int64),
        **group.packed(),
    }


def _build_sketch(tokens: np.ndarray) -> np.ndarray:
    """Build a fixed-size bitmap in which each token sets one bit. A group's core is the tokens all members share."""
    bits = np.zeros(_SKETCH_BITS, bool)
    bits[tokens % _SKETCH_BITS] = True
    return np.packbits(bits).view(np.int64)


def _find_root_components(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each root `node` to the minimum id (`least`) reachable through links between groups.

    The groups sharing a token are first compared only with its most representative group, the hub, which
    connects a cluster of duplicates in linear time. Those still disconnected are then compared pairwise.
    All groups in a cluster have the same rare tokens, so the tokens of large clusters are salted.
    """
    matrix = _build_token_matrix(groups)
    token_distribution = sample_key_distribution(matrix, ["token"])
    entries = stage(_shared_entries(matrix, token_distribution))
    hub_pairs = entries.select("group_id", col("hub").alias("target_id")).distinct()
    components = connected_components(_links(hub_pairs, groups, threshold))
    extra_links, get_link_count = observe_row_count(
        _links(
            _find_unconnected_pairs(entries, groups, components, token_distribution),
            groups,
            threshold,
        )
    )
    extra_links = stage(extra_links)
    return (
        connected_components(components.union(extra_links))
        if get_link_count()
        else components
    )


def _build_token_matrix(groups: DataFrame) -> DataFrame:
    """Build one row per group and prefix `token`. `indexes` is false if the group only probes with that token."""
    index_entries, probe_entries = (
        groups.select(
            "group_id",
            "fewest_own",
            explode(token_column).alias("token"),
            lit(is_indexed).alias("indexes"),
        )
        for token_column, is_indexed in (("indexed", True), ("probing", False))
    )
    return index_entries.union(probe_entries)


def _shared_entries(matrix: DataFrame, by_token: KeyDistribution) -> DataFrame:
    """Return the matrix entries whose token is indexed by another group, the token's `hub`."""
    hub_id = F.min(when(col("indexes"), struct("fewest_own", "group_id")))["group_id"]
    hubs = matrix.groupBy("token").agg(
        hub_id.alias("hub"), F.count("*").alias("groups")
    )
    entries = by_token.join(matrix, hubs.filter("groups > 1"), ["group_id"]).filter(
        "group_id != hub"
    )
    return entries.select("token", "group_id", "indexes", "hub")


def _find_unconnected_pairs(
    entries: DataFrame, groups: DataFrame, known: DataFrame, by_token: KeyDistribution
) -> DataFrame:
    """Return the group pairs that share a token, unless all their members are already in one component.

    Each group is labelled (`side`) with its component, or with its own id if it spans several. Groups are
    joined to a token's other labels first and only then to the groups with those labels, so pairs within
    a component are never generated.
    """
    component = coalesce("least", "node")
    is_single_component = F.min(component) == F.max(component)
    label = struct(
        is_single_component.alias("whole"),
        when(is_single_component, F.min(component)).otherwise(col("group_id")),
    )
    group_labels = (
        groups.select("group_id", explode(array_distinct("roots")).alias("node"))
        .join(known, "node", "left")
        .groupBy("group_id")
        .agg(label.alias("side"))
    )
    labelled_entries = stage(entries.drop("hub").join(group_labels, "group_id"))
    multi_label_tokens = (
        labelled_entries.select("token", "side")
        .distinct()
        .groupBy("token")
        .count()
        .filter("count > 1")
    )
    labelled_entries = stage(
        by_token.join(
            labelled_entries, multi_label_tokens.select("token"), ["group_id"]
        )
    )
    targets = labelled_entries.filter("indexes").selectExpr(
        "token", "side AS target_side", "group_id AS target_id"
    )
    join_keys = ["token", "target_side"]
    probes = _tiled_join(
        labelled_entries, stage(targets.select(*join_keys).distinct()), ["token"]
    ).filter("side != target_side")
    return _find_group_pairs(
        stage(probes.select("group_id", *join_keys)), targets, join_keys
    )


def _find_group_pairs(
    probes: DataFrame, targets: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the distinct unordered pairs of `group_id` and `target_id` that match on `join_keys`."""
    ordered_ids = greatest("group_id", "target_id"), least("group_id", "target_id")
    return (
        _tiled_join(probes, targets, join_keys)
        .select(*ordered_ids)
        .toDF("group_id", "target_id")
        .distinct()
    )


def _tiled_join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Inner join two materialized DataFrames that may both be skewed on the same key.

    Such a key has a small input but a large output, so adaptive query execution does not split it. Instead,
    its left rows are hashed into bands and its right rows into columns, and each tile is joined separately.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(ceil(F.count("*") / _TILE_GROUPS).alias(name))

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(f"{salt_axis}s")).alias(salt_axis)
        replica = explode(sequence(lit(0), col(f"{replica_axis}s") - 1)).alias(
            replica_axis
        )
        salted = skew_join(df, grid, join_keys, df.columns).select(
            *df.columns, salt, replica
        )
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)

    grid = stage(
        count_buckets(left, "bands").join(count_buckets(right, "columns"), join_keys)
    )
    tile_keys = [*join_keys, "band", "column"]
    return (
        assign_tiles(left, "band", "column")
        .join(assign_tiles(right, "column", "band"), tile_keys)
        .drop("band", "column")
    )


def _links(pairs: DataFrame, groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough links between roots to preserve the connectivity of the members of each group pair."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                _find_root_links(queries.as_py(), target.as_py(), threshold)
                for queries, target in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(np.concatenate(links, axis=1)), ["node", "least"]
            )

    return _join_candidate_groups(pairs, groups, "roots", threshold).mapInArrow(
        verify_candidates, "node bigint, least bigint"
    )


def _join_candidate_groups(
    pairs: DataFrame, groups: DataFrame, ids: str, threshold: Fraction
) -> DataFrame:
    """Return both serialized groups, with their `ids` column, for each pair that passes the sketch filter."""
    with_sketches = _with_both_groups(
        pairs, groups, "fewest_own", "most_shared", "union_bits", "core_bits"
    )
    candidates = with_sketches.filter(_passes_sketch_filter(threshold)).select(
        "group_id", "target_id"
    )
    return _with_both_groups(candidates, groups, ids, "sizes", "union", "holds").select(
        "queries", "target"
    )


def _with_both_groups(pairs: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
    """Add both groups' `columns` to `pairs` as `queries` and `target` structs. Groups in many pairs are salted."""
    pairs, count = stage_with_count(pairs)
    group_structs = groups.select("group_id", struct(*columns))
    joined = pairs if count else pairs.limit(0)
    for key, name, other_key in ("group_id", "queries", "target_id"), (
        "target_id",
        "target",
        "group_id",
    ):
        joined = sample_key_distribution(pairs, [key], total=count).join(
            joined, group_structs.toDF(key, name), [other_key]
        )
    return joined


def _passes_sketch_filter(threshold: Fraction) -> Column:
    """Check whether an upper bound on the Jaccard similarity of two groups' members reaches `threshold`.

    A bit set in one group's core but not in the other's union is a token that no cross-group pair shares.
    """
    max_overlaps, min_difference = [], 0
    for group, other in permutations([col("queries"), col("target")]):
        missing_bits = zip_with(
            group["core_bits"],
            other["union_bits"],
            lambda a, b: a.bitwiseAND(bitwise_not(b)),
        )
        missing_count = aggregate(
            missing_bits, lit(0), lambda acc, bits: acc + bit_count(bits)
        )
        max_overlaps.append(group["most_shared"] - missing_count)
        min_difference += group["fewest_own"] + missing_count
    return (
        least(*max_overlaps) * (threshold.denominator - threshold.numerator)
        >= min_difference * threshold.numerator
    )


def _find_root_links(queries: dict, target: dict, threshold: Fraction) -> np.ndarray:
    query_indices, target_indices, _ = TokenGroup.unpacked(target).links_from(
        TokenGroup.unpacked(queries), threshold
    )
    roots = np.array(queries["roots"] + target["roots"])
    min_ids = find_component_min_ids(
        roots, query_indices, target_indices + len(queries["roots"])
    )
    _, first_indices = np.unique(roots, return_index=True)
    return np.stack([roots, min_ids])[
        :, first_indices[roots[first_indices] != min_ids[first_indices]]
    ]


def _find_all_links(queries: dict, target: dict, threshold: Fraction) -> pa.RecordBatch:
    query_group = TokenGroup.unpacked(queries)
    target_group = TokenGroup.unpacked(target)
    query_indices, target_indices, overlap = target_group.links_from(
        query_group, threshold
    )
    query_ids = np.array(queries["doc_ids"])[query_indices]
    target_ids = np.array(target["doc_ids"])[target_indices]
    links = {
        "class_id": np.minimum(query_ids, target_ids),
        "other_id": np.maximum(query_ids, target_ids),
        "jaccard": overlap
        / (
            query_group.sizes[query_indices]
            + target_group.sizes[target_indices]
            - overlap
        ),
    }
    # Comparing a group with itself yields each link in both directions, so keep only one.
    return pa.record_batch(links).filter(
        (query_ids < target_ids) | (queries["doc_ids"] != target["doc_ids"])
    )
