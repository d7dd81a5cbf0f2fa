"""Read directory trees as DataFrames, listing them level by level and reading files on the executors.

Spark's readers collect every path on the driver, and silently skip empty files and names that start
with a dot or an underscore. This module treats a file as user data unless it is a known tool artifact
or uncommitted output, and reports each skipped file with a reason.
"""

import codecs
import io
import logging
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get_json_object,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    substring_index,
    when,
    zeroifnull,
)

from hireloom.runtime import (
    create_empty_df,
    ship_package,
    stage,
    store,
    get_shuffle_partitions,
)
from hireloom.sources import filesystem

log = logging.getLogger(__name__)

UNCOMMITTED = "uncommitted output"
OTHER_NAME = "name does not match"
STREAM_LOG = "commit log of a stream"
# Name patterns of tool-generated folders and files, mapped to the reason they are skipped.
IGNORED_FOLDER_PATTERNS = {
    r"_temporary(-[0-9a-f]+)?|__magic(_job-.*)?|\.(spark|hive)-staging.*": UNCOMMITTED,
    "_spark_metadata": STREAM_LOG,
    "__MACOSX": "macOS metadata",
    r"\..*": "hidden folder",
}
IGNORED_FILE_PATTERNS = {
    r"\._.*": "macOS metadata",
    r"~\$.*|\.~lock\..*": "lock file",
    r".*\._COPYING_": UNCOMMITTED,
}
# Maximum number of subfolders a task lists itself; the rest are deferred to the next level.
FOLDERS_PER_TASK = 64

_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)$"
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "reason": pa.string()}
)
_BATCH_BYTES = 8 << 20
# Estimated cost of opening a file, measured in bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 256 << 10


@dataclass(frozen=True)
class FileTree:
    """The result of scanning a directory tree.

    Attributes:
        count: Number of files to read.
        contents: The `path` and `content` of each file.
        lines: Each `line` of each `file`, without its LF or a leading byte-order mark. `split` and
            `place` give the line order, since large files are split across tasks.
        skipped: The `path` and `reason` of each skipped file.
    """

    count: int
    contents: DataFrame
    lines: DataFrame
    skipped: DataFrame


def scan_tree(
    spark: SparkSession,
    path: str,
    pattern: str = "*",
    quarantine_dir: str | None = None,
) -> FileTree:
    """Recursively scan `path` for files whose names match `pattern`. A single file is read regardless of name.

    If `quarantine_dir` is given, the list of skipped files is written there as a table.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    ship_package(spark)
    root = filesystem.qualify_path(spark, path)
    pattern = "*" if filesystem.is_file(spark, path) else pattern
    tree = (
        _scan_with_pyarrow if filesystem.is_arrow_supported(root) else _scan_with_spark
    )(spark, root, pattern)
    if quarantine_dir:
        store(tree.skipped, quarantine_dir)
    return tree


def _scan_with_pyarrow(spark: SparkSession, root: str, pattern: str) -> FileTree:
    folders = spark.range(0, 1, 1, 1).select(
        lit(root).alias("path"), lit(None).cast("string").alias("reason")
    )
    levels, totals = [], Counter()
    while True:
        entries = folders.mapInArrow(
            partial(_list_folders, root, pattern),
            "path string, size bigint, reason string",
        )
        level, counts = _stage_listing_with_counts(entries)
        levels.append(level.dropna(subset="size"))
        totals += counts
        if not counts["folders"]:
            break
        folders = level.filter(isnull("size")).repartition(
            min(counts["folders"], get_shuffle_partitions(spark)), "path"
        )
    listing = reduce(DataFrame.union, levels)
    split_bytes = filesystem.get_max_split_bytes(spark)
    num_partitions = math.ceil(
        (totals["bytes"] + totals["files"] * _FILE_OPEN_COST_BYTES) / split_bytes
    )
    num_partitions = max(
        num_partitions, min(totals["files"], spark.sparkContext.defaultParallelism), 1
    )
    if totals["logs"]:
        commit_log = _build_lines_df(
            root,
            listing.filter(col("reason") == STREAM_LOG),
            split_bytes,
            num_partitions,
        )
        listing, totals = _stage_listing_with_counts(
            _exclude_uncommitted_files(listing, commit_log)
        )
    if totals["foreign"]:
        log.warning(
            "%s holds %d files that are not data, such as uncommitted output",
            root,
            totals["foreign"],
        )
    files = listing.filter(isnull("reason"))
    contents = files.repartition(num_partitions, "path").mapInArrow(
        partial(_read_files, root), "path string, content binary"
    )
    skipped = listing.dropna(subset="reason").select("path", "reason")
    return FileTree(
        totals["files"],
        contents,
        _build_lines_df(root, files, split_bytes, num_partitions),
        skipped,
    )


def _scan_with_spark(spark: SparkSession, root: str, pattern: str) -> FileTree:
    log.warning(
        "only Spark can open %s, so its hidden and empty files are neither read nor reported",
        root,
    )
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    path = filesystem.literal(root)
    contents = spark.read.load(path, "binaryFile", **options).select("path", "content")
    lines = spark.read.text(path, lineSep="\n", **options).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        "value",
    )
    skipped = create_empty_df(spark, "path string, reason string")
    return FileTree(
        contents.count(),
        contents,
        lines.toDF("file", "split", "place", "line"),
        skipped,
    )


def _stage_listing_with_counts(listing: DataFrame) -> tuple[DataFrame, Counter]:
    """Stage `listing` and return it with the metrics observed during the write. Folders have a null `size`."""
    observation = Observation()
    reason = col("reason")
    is_file = isnotnull("size")
    metrics = {
        "folders": count_if(~is_file),
        "files": count_if(is_file & reason.isNull()),
        "bytes": zeroifnull(F.sum(when(reason.isNull(), col("size")))),
        "logs": count_if(is_file & (reason == STREAM_LOG)),
        "foreign": count_if(is_file & ~reason.isin(OTHER_NAME, STREAM_LOG)),
    }
    staged = stage(
        listing.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged, Counter(observation.get)


def _exclude_uncommitted_files(listing: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Clear the `UNCOMMITTED` skip reason of files recorded in `commit_log`, leaving the rest skipped.

    A streaming sink writes part files in place, so only its log shows which ones were committed.
    """
    name = substring_index("path", "/", -1)
    log_entries = commit_log.filter(col("file").rlike(r"/[0-9]+(\.compact)?$"))
    committed = log_entries.select(
        get_json_object("line", "$.path").alias("path")
    ).select(name.alias("logged"))
    joined = listing.join(committed.distinct(), name == col("logged"), "left")
    is_committed = (col("reason") == UNCOMMITTED) & isnotnull("logged")
    return joined.select(
        "path", "size", when(~is_committed, col("reason")).alias("reason")
    )


def _list_folders(
    root: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the given folders and up to `FOLDERS_PER_TASK` subfolders. Entries inherit their folder's skip `reason`."""
    (arrow_fs, base_path), folder_budget = (
        filesystem.resolve_arrow_path(root),
        FOLDERS_PER_TASK,
    )
    for batch in batches:
        pending = batch.to_pylist()
        while pending:
            folder = pending.pop()
            entries = list(
                _entries(
                    arrow_fs, base_path + folder["path"][len(root) :], folder, pattern
                )
            )
            subfolders = [entry for entry in entries if entry["size"] is None]
            if len(subfolders) <= folder_budget:
                folder_budget, entries = folder_budget - len(subfolders), [
                    entry for entry in entries if entry["size"] is not None
                ]
                pending += subfolders
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _entries(
    arrow_fs: fs.FileSystem, path: str, folder: dict, pattern: str
) -> Iterator[dict]:
    if (path_info := arrow_fs.get_file_info(path)).is_file:
        yield {"path": folder["path"], "size": path_info.size}
        return
    children = arrow_fs.get_file_info(fs.FileSelector(path, allow_not_found=True))
    names = {entry.base_name for entry in children}
    inherited_reason = folder["reason"] or (
        UNCOMMITTED if "_spark_metadata" in names else None
    )
    for entry in children:
        name = entry.base_name
        if entry.type == fs.FileType.Directory:
            reason = (
                folder["reason"]
                or _get_skip_reason(name, IGNORED_FOLDER_PATTERNS)
                or inherited_reason
            )
            yield {"path": f"{folder['path']}/{name}", "size": None, "reason": reason}
        elif entry.is_file and not _MARKER_FILE_PATTERN.fullmatch(name):
            mismatch_reason = (
                None
                if inherited_reason == STREAM_LOG or _matches_glob(name, pattern)
                else OTHER_NAME
            )
            reason = (
                _get_skip_reason(name, IGNORED_FILE_PATTERNS)
                or mismatch_reason
                or inherited_reason
            )
            yield {
                "path": f"{folder['path']}/{name}",
                "size": entry.size,
                "reason": reason,
            }


def _get_skip_reason(name: str, reasons: Mapping[str, str]) -> str | None:
    return next(
        (
            reason
            for regex, reason in reasons.items()
            if re.fullmatch(regex, name, re.DOTALL)
        ),
        None,
    )


def _matches_glob(name: str, pattern: str) -> bool:
    if brace_match := re.fullmatch(r"(.*)\{([^{}]*)\}(.*)", pattern):
        return any(
            _matches_glob(name, brace_match[1] + option + brace_match[3])
            for option in brace_match[2].split(",")
        )
    return fnmatchcase(name, pattern)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = filesystem.resolve_arrow_path(root)
    for batch in batches:
        for path in batch["path"].to_pylist():
            with arrow_fs.open_input_file(base_path + path[len(root) :]) as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})


def _build_lines_df(
    root: str, files: DataFrame, split_bytes: int, num_partitions: int
) -> DataFrame:
    length = when(~col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), split_bytes).cast(
        "bigint"
    )
    offsets = coalesce(
        sequence(lit(0), greatest(col("size") - 1, lit(0)), length), array(lit(0))
    )
    splits = files.select(
        "path", explode(offsets).alias("start"), length.alias("length")
    )
    lines = splits.repartition(num_partitions, "path", "start").mapInArrow(
        partial(_read_lines, root),
        "file string, split bigint, first bigint, lines array<binary>",
    )
    return lines.select("*", posexplode("lines")).selectExpr(
        "file", "split", "first + pos AS place", "string(col) AS line"
    )


def _read_lines(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = filesystem.resolve_arrow_path(root)
    for batch in batches:
        for path, start, length in zip(*batch.to_pydict().values()):
            stream = (
                arrow_fs.open_input_file if length else arrow_fs.open_input_stream
            )(base_path + path[len(root) :])
            with io.BufferedReader(stream, _FILE_OPEN_COST_BYTES) as file:
                line_offset = 0
                for lines in _read_split_lines(file, start, length or math.inf):
                    yield pa.record_batch(
                        {
                            "file": [path],
                            "split": [start],
                            "first": [line_offset],
                            "lines": [lines],
                        }
                    )
                    line_offset += len(lines)


def _read_split_lines(
    file: io.BufferedReader, start: int, length: float
) -> Iterator[list[bytes]]:
    """Yield batches of the lines that begin within `length` bytes of `start`. An empty file yields one empty line."""
    position = file.seek(start - 1) + len(file.readline(length + 1)) if start else 0
    while position < start + length and (
        chunk := file.read(min(start + length - position, _BATCH_BYTES))
    ):
        chunk += b"" if chunk.endswith(b"\n") else file.readline()
        yield chunk.removeprefix(b"" if position else codecs.BOM_UTF8).removesuffix(
            b"\n"
        ).split(b"\n")
        position += len(chunk)
    if not position:
        yield [b""]
