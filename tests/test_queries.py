"""Tests that compare every exact query with an independent reference implementation on two datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hireloom.queries.catalog import QUERIES
from hireloom.queries.definitions import list_sql_queries
from hireloom.sources.tables import SCHEMAS
from tests import made_up
from tests.by_hand import companies, crawls, uploads
from tests.support import (
    Tables,
    run_reference_query,
    assert_rows_equal,
    records,
    force_hot_key_splitting,
    write_table,
)

REFERENCE_IMPLEMENTATIONS = {
    name: func
    for module in (crawls, companies, uploads)
    for name, func in vars(module).items()
    if getattr(func, "is_query", False)
}


@pytest.fixture(scope="module", params=["sf0.01", "made up"])
def run(request, spark, data_root, made_up_dir):
    """Yield the dataset directory and a future for each selected query's result, keyed by query name.

    Queries this small spend most of their time waiting on stage scheduling, so several run concurrently.
    """
    is_synthetic = request.param == "made up"
    data_dir = made_up_dir if is_synthetic else str(data_root / request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    ]

    def run_query(name: str) -> list[dict]:
        return records(QUERIES[name](spark, data_dir))

    with force_hot_key_splitting(is_synthetic), ThreadPoolExecutor(4) as pool:
        query_names = [
            case["name"] for case in selected_cases if case["run"] == request.param
        ]
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_reference(run, name):
    data_dir, futures = run
    expected = run_reference_query(data_dir, name)
    assert expected
    assert_rows_equal(futures[name].result(), expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(run, name):
    data_dir, futures = run
    expected = list(REFERENCE_IMPLEMENTATIONS[name](Tables.of(data_dir)))
    assert expected
    assert_rows_equal(futures[name].result(), expected)


def test_every_query_runs_on_empty_tables(spark, tmp_path):
    config_tables = {
        "prompt_templates": made_up.prompt_templates(),
        "profile_fields": made_up.profile_fields(),
    }
    for name in SCHEMAS:
        write_table(tmp_path / f"{name}.parquet", name, config_tables.get(name, []))
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda query: len(records(query(spark, str(tmp_path)))), QUERIES.values()
        )
        # The audit returns one row per template, including unused templates.
        assert {name: count for name, count in zip(QUERIES, row_counts) if count} == {
            "length_limit_audit": 12
        }
