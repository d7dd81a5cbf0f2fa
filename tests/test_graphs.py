"""Tests that compare chain resolution, traversal and connected components with sequential traversal results."""

from random import Random

import pytest

from hireloom.operators import graphs
from tests.support import to_sorted_tuples


@pytest.fixture(autouse=True)
def no_pass_that_only_counts(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda _: pytest.fail("a table was read only to count it"),
    )


def test_resolve_chains_resolves_up_to_max_hops(spark):
    edges = [(n, n - 1) for n in range(1, 12)] + [(20, 21), (21, 20)]
    chains = graphs.resolve_chains(
        spark.createDataFrame(edges, "source int, target int"), max_hops=8
    )
    assert to_sorted_tuples(chains.filter("hops <= 8")) == [
        (n, 0, n) for n in range(1, 9)
    ]
    assert len(to_sorted_tuples(chains)) == len(edges)


def test_traverse_from_allows_shared_nodes_and_stops_at_cycles(
    spark, split_small_groups
):
    edges_df = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 4), (4, 2)], "node int, successor int"
    )
    starts_df = spark.createDataFrame(
        [("a", 1), ("b", 4), ("c", 9)], "walker string, node int"
    )
    paths = {"a": [1, 2, 3, 4], "b": [4, 2, 3], "c": [9]}
    expected = [
        (walker, node, hop)
        for walker, nodes in paths.items()
        for hop, node in enumerate(nodes, 1)
    ]
    assert to_sorted_tuples(graphs.traverse_from(starts_df, edges_df)) == sorted(
        expected
    )


def test_walk_follows_non_consecutive_successors_and_stops_at_cycles(
    spark, split_small_groups
):
    rng, rows, expected = Random(3), [], []
    for group in range(40):
        nodes = range(rng.choice([1, 1, 1, 2]), rng.randrange(3, 40))
        successors = {
            n: rng.choice([min(n + 1, nodes[-1])] * 20 + [None, rng.choice(nodes)])
            for n in nodes
        }
        if group % 3 == 0:
            successors = {
                n: rng.choice([successors[n], rng.choice(nodes)]) for n in nodes
            }
        rows += [(group, node, successor) for node, successor in successors.items()]
        node, hop = 1, 1
        while node in successors:
            expected.append((group, node, hop))
            node, hop = successors.pop(node), hop + 1
    nodes = spark.createDataFrame(rows, "crawl int, page int, successor int")
    assert to_sorted_tuples(
        graphs.walk(nodes, "crawl", "page", 1), "crawl", "page", "hop"
    ) == sorted(expected)


def test_connected_components_converges_quickly_on_long_chain_and_hub(
    spark, split_small_groups, monkeypatch
):
    chain_nodes = Random(4).sample(range(1000), 1000)
    hub_edges = [(n, 9999) for n in range(2000, 3000)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *hub_edges,
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    stage_calls, original_stage = [], graphs.stage
    monkeypatch.setattr(
        graphs, "stage", lambda df: stage_calls.append(1) or original_stage(df)
    )
    components = graphs.connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    expected = [(n, 0) for n in range(1000)] + [(n, 2000) for n in range(2000, 3000)]
    assert to_sorted_tuples(components) == [
        *expected,
        (5000, 5000),
        (5001, 5000),
        (9999, 2000),
    ]
    assert len(stage_calls) <= 2 * 12
