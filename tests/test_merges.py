"""Tests that merges reach the same table state regardless of batching, ordering, replays or interruptions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, regexp_replace

from hireloom.plans import banks, datasets, directory, profiles, resumes
from hireloom.queries.inputs import load_fetches_and_fields, load_resume_inputs
from hireloom.sources.keyed_table import (
    KeyedTable,
    read_keyed_table,
    list_superseded_folders,
)
from hireloom.sources.tables import read_table, read_tables
from tests.by_hand import companies, crawls, uploads
from tests.support import (
    Tables,
    run_reference_query,
    assert_df_equal,
    measured,
    to_sorted_tuples,
)

SCHEMA = "key int, seen int, value string"


def make_out_of_order_batches(df, hash_col: str):
    """Split rows into two batches by hash, ignoring event time, then repeat the first batch."""
    return [df.filter(pmod(F.hash(hash_col), 2) == bucket) for bucket in (0, 1, 0)]


def test_upsert_delete_and_compaction(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"])
    expected = {}
    assert table.is_new() and to_sorted_tuples(table.read()) == []
    for step in range(9):
        rows = [(key, step, None) for key in (step % 4, step + 10)]
        delete_keys_df = spark.createDataFrame([(step + 8,), (step + 10,)], "key int")
        table.replace(
            table.read(only=delete_keys_df), spark.createDataFrame(rows, SCHEMA)
        )
        expected.pop(step + 8, None)
        expected |= {row[0]: row for row in rows}
    current_df = read_keyed_table(spark, output)
    assert to_sorted_tuples(current_df) == sorted(expected.values())
    active_folders = {Path(file).parent.name for file in current_df.inputFiles()}
    superseded_folders = {
        Path(folder).name for folder in list_superseded_folders(spark, output)
    }
    assert len(active_folders) <= 4
    assert (
        superseded_folders
        == {folder.name for folder in Path(output).iterdir()} - active_folders
    )


def test_unchanged_rows_are_not_rewritten(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([(1, None, None), (2, 1, "old")], SCHEMA))
    table.replace(
        table.read(), spark.createDataFrame([(1, None, None), (2, None, None)], SCHEMA)
    )
    assert to_sorted_tuples(table.read()) == [(1, None, None), (2, None, None)]
    assert to_sorted_tuples(
        spark.read.parquet(str(max(Path(output).iterdir()))), "key"
    ) == [(2,)]


def test_small_key_lookup_scans_only_matching_buckets(spark, output):
    table = KeyedTable(spark, output, "url string, value bigint", ["url"])
    df = spark.range(1_000_000).selectExpr(
        "concat('https://a.example/', hash(id), '/', id) AS url", "id AS value"
    )
    table.upsert(df)
    for num_urls, max_rows_read in (3, 20_000), (100, 300_000):
        lookup_df = spark.createDataFrame(df.limit(num_urls).toArrow())
        with measured(spark) as metrics:
            assert to_sorted_tuples(
                table.read(only=lookup_df.select("url"))
            ) == to_sorted_tuples(lookup_df)
        assert num_urls <= metrics["rows"] < max_rows_read


def test_late_row_does_not_overwrite_newer_row(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"], newest_by=["seen"])
    table.upsert(spark.createDataFrame([(1, 5, "new"), (2, 1, "old")], SCHEMA))
    table.upsert(spark.createDataFrame([(1, 4, "late"), (2, 2, "new")], SCHEMA))
    table.insert_missing(
        spark.createDataFrame([(2, 9, "present"), (3, 0, "new")], SCHEMA)
    )
    assert to_sorted_tuples(read_keyed_table(spark, output), "value") == [("new",)] * 3


def test_interrupted_upsert_leaves_table_unchanged(spark, output, monkeypatch):
    table = KeyedTable(spark, output, SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([(1, 1, "kept")], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("hireloom.sources.filesystem.mark_done", lambda *_: 1 / 0)
        table.upsert(spark.createDataFrame([(1, 2, "never finished")], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(1, 1, "kept")]
    table.upsert(spark.createDataFrame([(2, 3, "next")], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(1, 1, "kept"), (2, 3, "next")]


def test_question_bank_merge_matches_reference(spark, made_up_dir, output):
    tables = Tables.of(made_up_dir)
    store = banks.QuestionBanks(spark, output)
    for batch_df in make_out_of_order_batches(
        read_table(spark, made_up_dir, "question_files"), "file_id"
    ):
        store.merge(batch_df)
    assert_df_equal(store.read(), uploads.question_bank_upsert(tables))
    validation_results = uploads.question_file_validation(tables)
    invalid_files = sorted(
        (row["file_id"], row["status"])
        for row in validation_results
        if row["status"] != "ok"
    )
    assert to_sorted_tuples(store.rejected.read(), "file_id", "reason") == invalid_files


def test_backfill_never_overwrites_existing_records(spark, made_up_dir, output):
    questions_df, calls_df = read_tables(spark, made_up_dir, "questions", "model_calls")
    table = datasets.open_graded_table(spark, output)
    modified_calls_df = calls_df.withColumn(
        "text", regexp_replace("text", "NA", "another reply")
    )
    for batch_df in (
        calls_df.filter("attempt = 1"),
        calls_df.filter("attempt > 1"),
        modified_calls_df,
    ):
        datasets.backfill(table, questions_df, batch_df)
    assert_df_equal(
        table.read(), run_reference_query(made_up_dir, "graded_backfill_merge")
    )


def test_directory_merge_matches_reference(spark, made_up_dir, output):
    store = directory.StoredDirectory(spark, output)
    for batch_df in make_out_of_order_batches(
        read_table(spark, made_up_dir, "listing_pages"), "crawl_id"
    ):
        store.merge(batch_df)
    assert_df_equal(store.read(), crawls.directory_upsert(Tables.of(made_up_dir)))


def test_profile_merge_matches_reference(spark, made_up_dir, output):
    fetches_df, fields = load_fetches_and_fields(spark, made_up_dir)
    store = profiles.StoredProfiles(spark, output, fields)
    for batch_df in make_out_of_order_batches(fetches_df, "fetch_id"):
        store.merge(batch_df)
    assert_df_equal(store.read(), companies.profile_upsert(Tables.of(made_up_dir)))


def test_applicant_merge_matches_reference(spark, made_up_dir, output):
    files_df, template, model = load_resume_inputs(spark, made_up_dir)
    store = resumes.StoredApplicants(spark, output)
    for batch_df in make_out_of_order_batches(files_df, "doc_id"):
        store.merge(batch_df, template, model)
    expected = list(uploads.applicant_upsert(Tables.of(made_up_dir)))
    assert_df_equal(store.read(), expected)
    reasons = to_sorted_tuples(store.rejected.read(), "reason")
    assert len(set(reasons)) == 3
    assert len(reasons) + sum(row["resumes"] for row in expected) == files_df.count()
