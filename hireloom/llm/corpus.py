"""Corpus table loading and DataFrame transformations shared by several operators."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from hireloom.operators.skew import materialize_ids
from hireloom.runtime import get_shuffle_partitions
from hireloom.sources import filesystem


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(filesystem.literal(f"{data_dir}/{name}.parquet"))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep one row per key, choosing the greatest `content`.

    The duplicate check reads only the key column, so a table without duplicates avoids a full shuffle.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("copies")).filter("copies > 1").isEmpty():
        return df
    rank = struct(content, xxhash64(to_json(struct("*"))))
    ranked_df = df.select(key, struct("*").alias("row"), rank.alias("rank"))
    return (
        ranked_df.groupBy(key).agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` of each document, once. Null text is empty; a row without an id is no document."""
    return deduplicate_by_key(
        docs.select(
            col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
        )
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `excluded_df`."""
    ids_df = materialize_ids(excluded_df, "doc_id")
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")


def group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group `df` by an integer column that numbers equal-sized groups from 0.

    Groups are assigned to partitions round-robin; hash partitioning would give some tasks several
    times their share of the data.
    """
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), group_id_col
    ).groupBy(group_id_col)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` rows for model fitting, taking those with the lowest hash of `key`.

    The sample does not depend on partitioning. Rows are pre-filtered on the hash, so only slightly
    more than `size` rows in total reach the sort.
    """
    normalized_hash = pmod(xxhash64(key), lit(1 << 53)) / (1 << 53)
    fraction = (1.2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction).orderBy(normalized_hash, key).limit(size)
    )
