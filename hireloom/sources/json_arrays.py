"""Read and write indented JSON array files, one per batch, named `batch_<number>.json`."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    endswith,
    expr,
    format_string,
    from_json,
    isnull,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
)

from hireloom.runtime import stage, get_shuffle_partitions
from hireloom.sources import exports
from hireloom.sources.file_trees import scan_tree

_BATCH_FILE_GLOB = "*batch_*.json"
_ARRAY_SUFFIX = "\n]\n"


def with_batch_no(records: DataFrame, batch_size: int) -> DataFrame:
    """Add `batch_no`: 1 for `record_no` 1 to `batch_size`, 2 for the next `batch_size` records, and so on."""
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one record, not {batch_size}")
    return records.withColumn("batch_no", expr(f"(record_no - 1) div {batch_size} + 1"))


def render_batches(
    records: DataFrame, json_keys: Mapping[str, str], indent: int, *group_cols: str
) -> DataFrame:
    """Return one row per `batch_no` whose `value` is the JSON array of its records, ordered by `record_no`.

    `json_keys` maps the exported columns to their JSON keys. Non-ASCII text is not escaped. The batch
    size bounds the data collected per file. Batch numbers are scoped to each group of `group_cols`.
    """
    record_indent = " " * indent
    field_indent = " " * 2 * indent
    fields = []
    for column, key in json_keys.items():
        array_json = to_json(F.array(column))
        key_prefix = f"{field_indent}{json.dumps(key, ensure_ascii=False)}: "
        fields.append(
            concat(lit(key_prefix), substring(array_json, 2, length(array_json) - 2))
        )
    record = concat(
        lit(record_indent + "{\n"),
        concat_ws(",\n", *fields),
        lit(f"\n{record_indent}}}"),
    )
    rendered = records.select(
        *group_cols,
        "batch_no",
        struct("record_no", record.alias("text")).alias("record"),
    )
    body = array_join(sort_array(collect_list("record"))["text"], ",\n")
    return (
        rendered.repartition(
            get_shuffle_partitions(records.sparkSession), *group_cols, "batch_no"
        )
        .groupBy(*group_cols, "batch_no")
        .agg(concat(lit("[\n"), body, lit(_ARRAY_SUFFIX)).alias("value"))
    )


def write_batches(batches: DataFrame, folder: str, prefix: Column | str = "") -> None:
    """Atomically publish rendered batches as the export in `folder`.

    `prefix` is prepended to each file name and may include a subfolder.
    """
    exports.publish_export(_to_export_files(batches, prefix), folder)


def write_missing_batches(batches: DataFrame, folder: str) -> None:
    """Publish rendered batches, writing only those missing from the latest version in `folder`.

    A file is complete only if its digest matches its batch, so truncated files are rewritten.
    A version containing any other batch file belongs to a different export and is replaced entirely.
    """
    spark = batches.sparkSession
    files = _to_export_files(batches)
    if not (latest_version := next(exports.versions(spark, folder), None)):
        exports.resume_export(files, folder, kept=0)
        return
    existing_files = scan_tree(
        spark, latest_version.folder, _BATCH_FILE_GLOB
    ).contents.select(
        _relative_file_name(latest_version).alias("name"),
        sha2("content", 256).alias("digest"),
        endswith("content", lit(_ARRAY_SUFFIX.encode())).alias("is_whole"),
    )
    digest_matches = sha2("value", 256).eqNullSafe(col("digest"))
    compared = stage(
        files.join(existing_files, "name", "full").withColumn(
            "finished", digest_matches
        )
    )
    is_conflict = isnull("value") | (col("is_whole") & ~col("finished"))
    num_complete, num_conflicts = compared.agg(
        count_if("finished"), count_if(is_conflict)
    ).first()
    if num_conflicts:
        exports.publish_export(compared.dropna(subset="value"), folder)
    else:
        exports.resume_export(compared.filter("NOT finished"), folder, num_complete)


def read_batches(
    spark: SparkSession,
    folder: str,
    json_keys: Mapping[str, str],
    types: Mapping[str, str],
) -> DataFrame:
    """Read a snapshot of the currently published export, unaffected by versions published later.

    `json_keys` maps columns to JSON keys and `types` maps them to SQL types. Each record also has its `file`
    within the export, its `batch_no` and its 1-based `position` in the batch. Corrupt or missing files raise.
    """
    version = exports.get_current_version(spark, folder)
    tree = scan_tree(spark, version.folder, _BATCH_FILE_GLOB)
    if tree.count < version.files:
        raise FileNotFoundError(
            f"{version.folder} has only {tree.count} of its {version.files} files"
        )
    fields_ddl = ", ".join(
        f"`{key}`: {types[column]}" for column, key in json_keys.items()
    )
    array = from_json(
        col("content").cast("string"),
        f"array<struct<{fields_ddl}>>",
        {"mode": "FAILFAST"},
    )
    array = coalesce(array, raise_error(concat("path", lit(" is empty"))))
    batch_no = regexp_extract("path", r"([0-9]+)\.json$", 1).try_cast("bigint")
    # Batches being appended to a version are not visible until its next commit.
    records = tree.contents.filter(batch_no <= version.files).select(
        _relative_file_name(version), batch_no, posexplode(array)
    )
    return records.toDF("file", "batch_no", "place", "record").select(
        *(col("record")[key].alias(column) for column, key in json_keys.items()),
        "batch_no",
        "file",
        (col("place") + 1).alias("position"),
    )


def _to_export_files(batches: DataFrame, prefix: Column | str = "") -> DataFrame:
    return batches.select(
        format_string("%sbatch_%d.json", lit(prefix), "batch_no").alias("name"), "value"
    )


def _relative_file_name(version: exports.Version) -> Column:
    return substr("path", lit(len(version.folder) + 2))
