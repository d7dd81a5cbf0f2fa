import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hireloom.llm import jaccard_join, packed_shuffle, queries
from hireloom.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    similar_pairs,
    similarity_components,
)
from hireloom.llm.token_groups import GroupMember, TokenGroup
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_random_words,
    texts_by_id,
)
from tests.support import assert_df_equal, run_duckdb_query, to_sorted_tuples


def shingles_by_id(rows, width: int) -> dict[int, set]:
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    return shingles


def brute_force_clusters(rows, width: int, threshold: Fraction) -> list[tuple]:
    shingles = shingles_by_id(rows, width)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate clusters of incrementally edited texts, plus short two-word-vocabulary texts with many near misses."""
    rng, texts = random.Random(seed), []
    for _ in range(25):
        cluster = [make_random_words(rng, rng.randrange(20, 200))]
        for _ in range(rng.randrange(12)):
            words, edit_pos = list(rng.choice(cluster)), rng.randrange(20)
            words[
                edit_pos * len(words) // 20 : edit_pos * len(words) // 20
                + rng.randrange(3)
            ] = make_random_words(rng, edit_pos % 3)
            cluster.append(words)
        texts += cluster
    texts += [
        make_random_words(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(120)
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    "width, threshold, group_cells",
    [(3, "0.9", 1 << 22), (5, "0.8", 1), (2, "0.5", 2000), (4, "1", 2000)],
)
def test_components_match_brute_force(spark, width, threshold, group_cells):
    rows = [
        *make_near_duplicates(width),
        *EDGE_CASE_DOCUMENTS,
        (907, LONG_TEXT + " and more"),
    ]
    components_df = similarity_components(
        documents(spark, rows),
        width,
        float(threshold),
        batch_bytes=50_000,
        group_cells=group_cells,
    )
    assert to_sorted_tuples(components_df) == brute_force_clusters(
        rows, width, Fraction(threshold)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [*make_near_duplicates(0), *EDGE_CASE_DOCUMENTS]
    members_df, pairs_df = similar_pairs(
        documents(spark, rows), 3, 0.75, group_cells=2000
    )
    shingles = shingles_by_id(rows, 3)
    canonical_ids = {
        n: next(m for m in shingles if m == n or shingles[m] == shingles[n] != set())
        for n in shingles
    }
    assert dict(to_sorted_tuples(members_df)) == canonical_ids
    scored_pairs = [
        (
            left,
            right,
            len(shingles[left] & shingles[right])
            / max(len(shingles[left] | shingles[right]), 1),
        )
        for left, right in combinations(sorted(set(canonical_ids.values())), 2)
    ]
    assert to_sorted_tuples(pairs_df) == [
        pair for pair in scored_pairs if pair[2] >= 0.75
    ]

    def is_similar(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return (
            left != right
            and overlap > 0
            and overlap >= 0.75 * (len(shingles[left]) + len(shingles[right]) - overlap)
        )

    assert to_sorted_tuples(link_counts(members_df, pairs_df)) == [
        (n, canonical_ids[n], sum(is_similar(n, m) for m in shingles)) for n in shingles
    ]


def test_deduplication_uses_inclusive_threshold_and_keeps_lowest_id_with_all_columns(
    spark,
):
    words = [f"w{i}" for i in range(14)]
    # Document 5 has ten shingles. Document 3 shares eight of them and document 8 shares six.
    texts = [
        (5, words),
        (3, words[:12]),
        (3, words[:12]),
        (8, words[:10]),
        (9, []),
        (10, []),
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in texts]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [(3,), (8,), (9,), (10,)]


def test_large_cluster_is_merged_without_comparing_all_group_pairs(spark, monkeypatch):
    rng = random.Random(0)
    base_words = make_random_words(rng, 300)
    pair_counts = []
    original_links = jaccard_join._links
    rows = [
        (
            n,
            " ".join(
                base_words[: n % 300] + [f"edit{n}"] * (n % 2) + base_words[n % 300 :]
            ),
        )
        for n in range(2000)
    ]

    def spy_links(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    components_df = similarity_components(documents(spark, rows), group_cells=5000)
    assert to_sorted_tuples(components_df.groupBy("component_id").count()) == [
        (0, 2000)
    ]
    num_groups = 2000 // 4
    assert sum(pair_counts) < 4 * num_groups


def test_hot_tokens_are_salted_without_losing_matches(
    spark, monkeypatch, split_small_groups
):
    base_words = make_random_words(random.Random(0), 14)
    token_shuffles = []
    original_shared_entries = jaccard_join._shared_entries
    # The truncated texts either join the large cluster transitively or fall just below the threshold.
    texts = [base_words] * 400 + [
        base_words[start:end]
        for start, end in combinations(range(15), 2)
        if end - start > 5
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]

    def spy_shared_entries(matrix, by_token):
        token_shuffles.append(by_token)
        return original_shared_entries(matrix, by_token)

    monkeypatch.setattr(jaccard_join, "_shared_entries", spy_shared_entries)
    components_df = similarity_components(documents(spark, rows), group_cells=1)
    assert to_sorted_tuples(components_df) == brute_force_clusters(
        rows, 5, Fraction("0.8")
    )
    assert token_shuffles[0].hot_hashes


def test_multi_stage_shuffle_of_counts_preserves_components(spark, monkeypatch):
    rows = make_near_duplicates(7)
    shuffle_stats = []
    original_relayed = packed_shuffle.PackedShuffle._relayed

    def spy_relayed(shuffle, packed):
        shuffle_stats.append(
            (
                shuffle.groups,
                packed.groupBy("sender").count().agg({"count": "max"}).first()[0],
            )
        )
        return original_relayed(shuffle, packed)

    monkeypatch.setattr(packed_shuffle, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(packed_shuffle.PackedShuffle, "_relayed", spy_relayed)
    components_df = similarity_components(documents(spark, rows), batch_bytes=5000)
    assert to_sorted_tuples(components_df) == brute_force_clusters(
        rows, 5, Fraction("0.8")
    )
    assert shuffle_stats and all(
        num_batches >= 27 and rows_per_batch <= 3
        for num_batches, rows_per_batch in shuffle_stats
    )


def test_tiled_join_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_GROUPS", 20)
    probes_df = spark.range(200).selectExpr("id AS group_id", "id div 199 AS token")
    targets_df = spark.range(300).selectExpr(
        "id AS target_id", "id div 298 * (id - 297) AS token"
    )
    joined_df = jaccard_join._tiled_join(probes_df, targets_df, ["token"])
    joined_rows = to_sorted_tuples(
        joined_df.selectExpr("group_id", "target_id", "spark_partition_id()")
    )
    assert [row[:2] for row in joined_rows] == to_sorted_tuples(
        probes_df.join(targets_df, "token"), "group_id", "target_id"
    )
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values())
        < len(joined_rows) / 4
    )


def make_boilerplate_documents(count: int) -> list[tuple]:
    """Generate documents that each sample 10 paragraphs from a shared pool of 40."""
    rng = random.Random(0)
    paragraphs = [" ".join(make_random_words(rng, 35)) for _ in range(40)]
    return [(n, "\n".join(rng.sample(paragraphs, 10))) for n in range(count)]


def test_groups_sharing_only_boilerplate_are_pruned_before_full_shuffle(
    spark, monkeypatch
):
    rows, pair_counts, original_with_both_groups = (
        make_boilerplate_documents(400),
        Counter(),
        jaccard_join._with_both_groups,
    )
    rows += [(-n - 1, text[: -20 * n - 1]) for n, text in rows[:25]]

    def spy_with_both_groups(pairs, groups, *columns):
        pair_counts["whole" if "holds" in columns else "sketched"] += pairs.count()
        return original_with_both_groups(pairs, groups, *columns)

    monkeypatch.setattr(jaccard_join, "_with_both_groups", spy_with_both_groups)
    assert to_sorted_tuples(
        similarity_components(documents(spark, rows))
    ) == brute_force_clusters(rows, 5, Fraction("0.8"))
    assert 0 < pair_counts["whole"] < pair_counts["sketched"] / 5


def test_threshold_applies_to_each_member_when_group_union_matches():
    def make_group(*token_sets):
        return TokenGroup.of(
            [
                GroupMember(0, len(tokens), 0, np.array(tokens, np.uint64))
                for tokens in token_sets
            ]
        )

    target_group = make_group(range(5), range(5, 10))
    probe_group = make_group(range(3, 8), range(5, 9), range(20, 25))
    probe_indices, member_indices, overlaps = TokenGroup.unpacked(
        target_group.packed()
    ).links_from(probe_group, Fraction(4, 5))
    assert (probe_indices.tolist(), member_indices.tolist(), overlaps.tolist()) == (
        [1],
        [1],
        [4],
    )


def test_handles_empty_input(spark):
    assert to_sorted_tuples(similarity_components(documents(spark, []))) == []
    members_df, pairs_df = similar_pairs(documents(spark, []))
    assert (
        to_sorted_tuples(members_df)
        == to_sorted_tuples(pairs_df)
        == to_sorted_tuples(link_counts(members_df, pairs_df))
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_df_equal(
        queries.similar_documents(spark, sample_dir),
        run_duckdb_query(sample_dir, queries.SIMILAR_DOCUMENTS_SQL),
    )
