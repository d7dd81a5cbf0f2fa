"""Assign rows to shards with Maglev consistent hashing.

Based on Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard's name determines a permutation of the slots in a prime-sized lookup table, and the shards
claim their next free slot in round-robin order. Slot counts therefore differ by at most one, and
few rows move when a shard is added or removed. Each row's key is hashed to a slot.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from hireloom.llm.expressions import constant_array
from hireloom.sources import filesystem

# The lookup table is broadcast as two integers per slot.
MAX_SLOTS = 1 << 21


class SlotTable:
    """Lookup table that maps each of `size` slots to an index into the sorted `shards`.

    `size` must be prime and should be at least 100 times the number of shards.
    """

    def __init__(self, shards: Sequence[str], size: int = 65537):
        self.shards = sorted(shards)
        if not shards or not all(shards) or len(set(shards)) < len(shards):
            raise ValueError(
                "shards need distinct, non-empty names, and there must be at least one"
            )
        if not max(len(shards), 2) <= size <= MAX_SLOTS or not _is_prime(size):
            raise ValueError(
                f"the size must be a prime between the number of shards and {MAX_SLOTS}"
            )
        self.owners: list[int | None] = [None] * size
        permutations = [_slot_permutation(name, size) for name in self.shards]
        for shard_idx, slots in islice(cycle(enumerate(permutations)), size):
            self.owners[next(slot for slot in slots if self.owners[slot] is None)] = (
                shard_idx
            )

    def place(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add `slot` and `shard` columns derived from `key_col`, without a shuffle.

        Assignment depends only on the key, so rows with equal keys share a shard, including
        duplicates and rows with a null key. Empty input gives empty output. Existing `slot` and
        `shard` columns are replaced, and all other columns are preserved.
        """
        size = len(self.owners)
        lookup_df = df.sparkSession.createDataFrame(
            pa.table(
                {
                    "slot": pa.array(range(size), pa.int32()),
                    "owner": pa.array(self.owners, pa.int32()),
                }
            )
        )
        slot = pmod(xxhash64(key_col), lit(size)).cast("int").alias("slot")
        slotted_df = df.select(
            struct("*").dropFields("slot", "shard").alias("row"), slot
        )
        shard = constant_array(self.shards, "string")[col("owner")].alias("shard")
        return slotted_df.join(broadcast(lookup_df), "slot").select(
            "row.*", "slot", shard
        )


def write_shards(
    df: DataFrame, key_col: str, slot_table: SlotTable, output_dir: str
) -> DataFrame:
    """Write `df` to the new `output_dir` as Parquet partitioned by `shard`, and read it back.

    Spark splits a large shard, such as one with a hot key, across several tasks and files.
    """
    sharded_df = slot_table.place(df, key_col)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(
        filesystem.literal(output_dir)
    )


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. `size` is prime, so any step visits each slot once."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
