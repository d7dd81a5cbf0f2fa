"""Hot key detection and salted joins for skewed data."""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from hireloom.runtime import stage_with_count, get_shuffle_partitions

SLICES_PER_TASK = 4
MAX_SLICES = 8192
MIN_SLICE_ROWS = 1000
SAMPLES_PER_SLICE = 64
# A single task processes a group of this size quickly, regardless of its share of the table.
SMALL_GROUP_ROWS = 20_000
# 32 MB of 64-bit ids.
MAX_BROADCAST_IDS = 4_000_000


@dataclass(frozen=True)
class KeyDistribution:
    """A table's hot keys and the range boundaries that split their rows into even slices.

    `place` is a row's sort key: an array of its key hash and position values. `cuts` holds the
    boundaries as ascending sort keys. Both only affect partitioning, so a poor estimate causes
    imbalance but never changes a result.
    """

    keys: Sequence[str]
    slices: int
    place: Column
    hot_hashes: Sequence[int] = ()
    cuts: Sequence[Sequence[int]] = ()

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return expr(
            f"{_key_hash(self.keys)} IN ({', '.join(map(str, self.hot_hashes))})"
        )

    def slice_number(self) -> Column:
        """Return the number of boundaries at or before a row's sort key, or -1 if its key is not hot."""
        boundaries = from_json(lit(json.dumps(self.cuts)), "array<array<bigint>>")
        strides = [
            1 << bit for bit in reversed(range(len(self.cuts).bit_length() or 1))
        ]

        def binary_search_step(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return when(
                try_element_at(boundaries, next_index) <= self.place, next_index
            ).otherwise(index)

        return when(
            self.is_hot(), aggregate(lit(strides), lit(0), binary_search_step)
        ).otherwise(-1)

    def join(
        self,
        facts: DataFrame,
        dimension_df: DataFrame,
        salt_columns: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on the keys, salting hot keys in `facts` and replicating their dimension rows per salt."""
        if not self.hot_hashes:
            return facts.join(dimension_df, list(self.keys), how)
        num_salts = when(self.is_hot(), self.slices).otherwise(1)
        salted_df = facts.withColumn(
            "_salt", pmod(xxhash64(*salt_columns), num_salts).cast("int")
        )
        replicated_df = dimension_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def sample_key_distribution(
    df: DataFrame,
    keys: Sequence[str],
    positions: Sequence[Column] = (),
    *,
    slices: int | None = None,
    total: int | None = None,
) -> KeyDistribution:
    """Estimate how the `total` rows of `df` are distributed over `keys` and integer `positions`.

    As in range partitioning, this collects the sort keys of a fixed number of random rows per slice.
    A key is hot if it would fill more than two slices. Without keys, the table is one hot group.
    """
    sort_key = array(expr(f"bigint({_key_hash(keys)})"), *positions)
    total = df.count() if total is None else total
    if slices is None:
        slices = min(
            SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            MAX_SLICES,
            total // MIN_SLICE_ROWS + 1,
        )
    if keys and total <= SMALL_GROUP_ROWS:
        return KeyDistribution(keys, slices, sort_key)
    fraction = min(1.0, SAMPLES_PER_SLICE * slices / max(total, 1))
    samples = sorted(
        row[0] for row in df.sample(fraction, seed=0).select(sort_key).collect()
    )
    samples_per_slice = max(1, math.ceil(len(samples) / slices))
    hot_threshold = max(2 * samples_per_slice, SMALL_GROUP_ROWS * fraction)
    key_counts = Counter(sample[0] for sample in samples)
    hot_hashes = (
        {key_hash for key_hash, count in key_counts.items() if count > hot_threshold}
        if keys
        else {0}
    )
    boundaries = [sample for sample in samples if sample[0] in hot_hashes][
        samples_per_slice::samples_per_slice
    ]
    return KeyDistribution(keys, slices, sort_key, sorted(hot_hashes), boundaries)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0"


def skew_join(
    facts: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    guide: DataFrame | None = None,
    total: int | None = None,
) -> DataFrame:
    """Join `facts` to `dimension_df`, which has few rows per key, salting the hot keys.

    Rows with a hot key are salted by a hash of `salt_columns`; all other rows join normally.
    `guide` is a cheaper DataFrame to sample for hot keys, such as the source scan of `facts`.
    Pass the sampled DataFrame's row count as `total` to avoid a count. `how` must be a join type
    driven by the left side (inner, left, semi or anti).
    """
    return sample_key_distribution(
        facts if guide is None else guide, on, total=total
    ).join(facts, dimension_df, salt_columns, how)


def materialize_ids(df: DataFrame, column: str) -> DataFrame:
    """Materialize the ids in `column` for a semi or anti join against a wide table.

    Small id sets are broadcast to avoid shuffling the wide rows.
    """
    ids, count = stage_with_count(df.select(column))
    return broadcast(ids) if count <= MAX_BROADCAST_IDS else ids


def ensure_parallelism(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition `df` for expensive per-row work if its source `scan` has too few partitions.

    Large inputs already have enough partitions and are not shuffled.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_partitions < parallelism else df
