"""Batching for paid or slow external calls, so that each batch is persisted before the next one starts."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hireloom.operators.ordered import sort_for_write
from hireloom.runtime import create_empty_df, stage
from hireloom.sources import filesystem


def iter_portions(
    df: DataFrame, batch_id_col: Column, sort_keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one DataFrame per batch in order of `batch_id_col`, starting at 0.

    Rows are first staged sorted by batch id and `sort_keys`, so each batch reads only its own row groups.
    """
    staged_df = stage(
        sort_for_write(
            df.withColumn("_portion", batch_id_col), ["_portion", *sort_keys]
        )
    )
    max_batch_id = staged_df.agg(F.max("_portion")).first()[0]
    for batch_id in range(0 if max_batch_id is None else max_batch_id + 1):
        yield staged_df.filter(col("_portion") == batch_id).drop("_portion")


def read_appended_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the Parquet rows currently in `folder`, or return an empty DataFrame if it does not exist yet."""
    if filesystem.exists(spark, folder):
        return spark.read.schema(schema).parquet(filesystem.literal(folder))
    return create_empty_df(spark, schema)
