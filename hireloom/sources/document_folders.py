"""Read a directory tree of uploaded documents into a DataFrame with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from hireloom.sources.file_trees import scan_tree


def read_document_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.pdf",
    quarantine: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `path` and `content` for the user files under `folder` whose names match `pattern`.

    `doc_id` is a hash of the path, so it is stable when other files are added or removed. If
    `quarantine` is given, all skipped files are listed in that folder.
    """
    files_df = scan_tree(spark, folder, pattern, quarantine).contents
    return files_df.select(xxhash64("path").alias("doc_id"), "path", "content")
