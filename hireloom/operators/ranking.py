"""Select the first or last rows of each group, reducing map-side to avoid shuffle skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from hireloom.runtime import get_shuffle_partitions

# Spark applies the window group limit before the shuffle only up to this rank.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
_PARTITIONS_PER_MERGE = 128


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by `order_by`."""
    return _one_per_group(df, keys, lambda row: max_by(row, struct(*order_by)))


def earliest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by `order_by`."""
    return _one_per_group(df, keys, lambda row: min_by(row, struct(*order_by)))


def _one_per_group(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(non_key_struct).alias("row"))
        .select(*keys, "row.*")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `rank_col`.

    Each map task emits at most `n` rows per group, but Spark applies this optimization only for small
    `n`. For larger values, groups are salted and reduced in passes with progressively fewer salts.
    """

    def take_top_n(df: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)

    num_salts = (
        get_shuffle_partitions(df.sparkSession)
        if n > _WINDOW_GROUP_LIMIT_THRESHOLD
        else 1
    )
    while num_salts > 1:
        df = take_top_n(df, pmod(xxhash64(*df.columns), lit(num_salts))).drop(rank_col)
        num_salts //= _PARTITIONS_PER_MERGE
    return take_top_n(df)
