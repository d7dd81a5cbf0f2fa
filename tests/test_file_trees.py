"""Tests for file filtering and distributed listing of directory trees. All files are synthetic."""

import gzip
import io
import json
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import shiftright

from hireloom.plans.banks import read_bank
from hireloom.plans.directory import read_link_list
from hireloom.sources import csv_files, file_trees
from hireloom.sources.document_folders import read_document_folder
from hireloom.sources.file_trees import OTHER_NAME, STREAM_LOG, UNCOMMITTED, scan_tree
from tests.support import measured, to_sorted_tuples

LINK_LIST_CSV = "기업명,링크\nA,https://a.example/1\nB,https://a.example/2\n"
IGNORED_FILES = {
    "_temporary/0/_temporary/attempt_1/part-00000.{}": UNCOMMITTED,
    "2025/.spark-staging-1/part-00000.{}": UNCOMMITTED,
    "late.{}._COPYING_": UNCOMMITTED,
    ".ipynb_checkpoints/a-checkpoint.{}": "hidden folder",
    "._a.{}": "macOS metadata",
    "__MACOSX/a.{}": "macOS metadata",
    "~$a.{}": "lock file",
    "a.{}.bak": OTHER_NAME,
}


def write_file_tree(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def by_name(df, base_dir: str) -> dict:
    return {
        path.removeprefix(f"file:{base_dir}/"): value
        for path, value in to_sorted_tuples(df)
    }


def test_csv_folder_skips_non_data_files(spark, tmp_path, output, caplog):
    data_files = {
        "_2025/b.csv": "기업명,링크\nZ,z",
        "a.csv": LINK_LIST_CSV,
        "c.CSV.gz": gzip.compress("기업명,링크\nC,c".encode()),
    }
    ignored_files = {
        name.format("csv"): reason for name, reason in IGNORED_FILES.items()
    }
    folder = write_file_tree(
        tmp_path / ".lists",
        data_files
        | dict.fromkeys([*ignored_files, "_SUCCESS", ".a.csv.crc"], LINK_LIST_CSV[:-9]),
    )
    links = to_sorted_tuples(
        read_link_list(spark, folder, quarantine=output), "link_id", "name", "fault"
    )
    assert links == [(n, name, None) for n, name in enumerate("ZABC", 1)]
    assert by_name(spark.read.parquet(output), folder) == ignored_files
    assert "7 files that are not data" in caplog.text


def test_document_folder_skips_non_data_files(spark, tmp_path, output):
    ignored_files = {
        name.format("pdf"): reason for name, reason in IGNORED_FILES.items()
    }
    folder = write_file_tree(
        tmp_path / "uploads",
        dict.fromkeys(["a.pdf", "50% #1?.pdf", *ignored_files], "text"),
    )
    files = read_document_folder(spark, folder, quarantine=output).drop("doc_id")
    assert by_name(files, folder) == {"a.pdf": b"text", "50% #1?.pdf": b"text"}
    assert by_name(spark.read.parquet(output), folder) == ignored_files


def test_read_bank_raises_when_folder_has_no_data_files(spark, tmp_path):
    with pytest.raises(ValueError, match="holds no CSV file"):
        read_bank(spark, write_file_tree(tmp_path, {"._bank.csv": b"\x00\x05\x16\x07"}))


def test_streaming_output_includes_only_files_in_metadata_log(spark, tmp_path):
    def make_sink_log(name: str) -> str:
        return "v1\n" + json.dumps(
            {"path": f"file:///written/elsewhere/{name}", "action": "add"}
        )

    part_files = {
        f"out/{name}": ""
        for name in ("day=1/part-a.csv", "day=1/part-b.csv", "part-c.csv")
    }
    log_files = {
        "out/_spark_metadata/9.compact": make_sink_log("day=1/part-a.csv"),
        "out/_spark_metadata/.10.tmp": make_sink_log("part-c.csv"),
    }
    folder = write_file_tree(tmp_path, {"own.csv": "", **part_files, **log_files})
    tree = scan_tree(spark, folder, "*.csv")
    assert (tree.count, sorted(by_name(tree.contents, folder))) == (
        2,
        ["out/day=1/part-a.csv", "own.csv"],
    )
    expected_skipped = dict.fromkeys(list(part_files)[1:], UNCOMMITTED) | dict.fromkeys(
        log_files, STREAM_LOG
    )
    assert by_name(tree.skipped, folder) == expected_skipped


def test_wide_tree_is_listed_in_parallel_without_collecting_paths_to_driver(
    spark, tmp_path
):
    def measure_scan(files_per_dir: int):
        names = [
            f"{dir_no}/{dir_no % 3}/{'x' * 200}{hash((dir_no, n))}.pdf"
            for dir_no in range(100)
            for n in range(files_per_dir)
        ]
        folder = write_file_tree(
            tmp_path / str(files_per_dir), dict.fromkeys(names, "")
        )
        with measured(spark) as metrics:
            tree = scan_tree(spark, folder)
            assert tree.count == tree.contents.count() == len(names)
        assert not any(folder in file for file in tree.contents.inputFiles())
        assert len(tree.contents.inputFiles()) > 2
        return metrics

    small_metrics = measure_scan(1)
    large_metrics = measure_scan(100)
    assert large_metrics["jobs"] == small_metrics["jobs"]
    assert large_metrics["largest_result"] < small_metrics["largest_result"] + 2000


def test_csv_file_numbering_is_distributed_across_partitions(
    spark, tmp_path, split_small_groups, monkeypatch
):
    def spy_in_name_order(files, in_name_order=csv_files._in_name_order):
        ordered_dfs.append(in_name_order(files))
        return ordered_dfs[-1]

    ordered_dfs = []
    min_partition_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    cells_by_file = {
        f"{n // 50}/part-{n}.csv": [f"{n}.{row}" for row in range(n % 3)]
        for n in range(600)
    }
    folder = write_file_tree(
        tmp_path,
        {name: "\n".join(["cell", *cells]) for name, cells in cells_by_file.items()},
    )
    monkeypatch.setattr(csv_files, "_in_name_order", spy_in_name_order)
    spark.conf.set(min_partition_size_key, "1")
    try:
        rows = to_sorted_tuples(
            csv_files.read_csv(spark, folder, {"cell": "cell"}), "row_no", "cell"
        )
    finally:
        spark.conf.unset(min_partition_size_key)
    assert rows == list(enumerate(sum(cells_by_file.values(), []), 1))
    assert (
        max(
            size
            for _, size in to_sorted_tuples(
                ordered_dfs[0].groupBy(shiftright("place", 33)).count()
            )
        )
        < len(cells_by_file) / 4
    )


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    folder = write_file_tree(
        tmp_path, {"a.csv": LINK_LIST_CSV, "_temporary/0/part-0.csv": LINK_LIST_CSV}
    )
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lists.link./in", f"file://{folder}"
    )
    assert to_sorted_tuples(
        read_link_list(spark, "viewfs://lists/in"), "link_id", "name"
    ) == [(1, "A"), (2, "B")]


@given(st.text("a\n", max_size=30), st.integers(1, 8))
def test_splits_read_each_line_exactly_once(text, split_size):
    offsets = range(0, len(text) or 1, split_size)
    content = text.encode()
    splits = (
        file_trees._read_split_lines(io.BytesIO(content), offset, split_size)
        for offset in offsets
    )
    assert [
        line for split in splits for batch in split for line in batch
    ] == content.removesuffix(b"\n").split(b"\n")
