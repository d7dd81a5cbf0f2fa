"""Filter wide rows by a set of keys on the map side to avoid shuffling non-matching rows.

A small set is broadcast directly. A large set is broadcast as a Bloom filter of bounded size, which
keeps all matching rows and a few false positives; the exact join then shuffles only those rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from hireloom.operators import skew
from hireloom.runtime import stage, stage_with_count

MAX_FILTER_BYTES = 256 << 20
BITS_PER_KEY = 16

_WORDS_PER_ROW = 64


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of `words` 64-bit words, stored in `table` with 64 words per row.

    Each key sets `probes` bits in a single word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
    Filters", 2007), so the filter is built with `bit_or` and queried with one join and one array lookup.
    """

    table: DataFrame
    words: int
    probes: int

    @classmethod
    def of(cls, keys: DataFrame, column: str, n_keys: int) -> "BloomFilter":
        """Build a filter for `n_keys` keys. The false positive rate is about 0.5%, or higher at the size cap."""
        words = min(
            math.ceil(max(n_keys, 1) * BITS_PER_KEY / 64), MAX_FILTER_BYTES // 8
        )
        probes = min(max(round(math.log(2) * 64 * words / max(n_keys, 1)), 1), 6)
        positions = keys.select(*_place(col(column), words, probes)).toDF(
            "_row", "word", "mask"
        )
        word_masks = positions.groupBy("_row", "word").agg(bit_or("mask").alias("mask"))
        masks_by_word = map_from_entries(collect_list(struct("word", "mask")))
        filter_rows = word_masks.groupBy("_row").agg(masks_by_word.alias("by_word"))
        bits = array(
            *(
                zeroifnull(col("by_word")[word_index])
                for word_index in range(_WORDS_PER_ROW)
            )
        )
        return cls(
            stage(filter_rows.select("_row", bits.alias("_bits"))), words, probes
        )

    def join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        """Apply a `left_semi` or `left_anti` join between `df` and the keys the filter might contain."""
        row_index, word_index, mask = _place(df[column], self.words, self.probes)
        might_contain = (self.table["_row"] == row_index) & (
            self.table["_bits"][word_index].bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self.table), might_contain, how)


def _place(key: Column, words: int, probes: int) -> tuple[Column, Column, Column]:
    """Hash a key to its filter row, its word index within that row and its bit mask within that word."""
    key_hash = xxhash64(key.cast("bigint"))
    word_index = pmod(key_hash, lit(words))
    probe_hash = xxhash64(key_hash)
    mask = 0
    for probe in range(probes):
        # A 64-bit shift uses only the lowest six bits of the shift amount.
        bit_index = shiftrightunsigned(probe_hash, 6 * probe).bitwiseAND(63).cast("int")
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index).bitwiseOR(
            mask
        )
    return (
        call_function("div", word_index, lit(_WORDS_PER_ROW)),
        (word_index % _WORDS_PER_ROW).cast("int"),
        mask,
    )


class KeySet:
    """A set of integer keys from `column` of `table`, materialized first unless `stored` is true."""

    def __init__(self, table: DataFrame, column: str, stored: bool = False):
        self._column = column
        keys = table.select(col(column).alias("_key"))
        self._keys, n_keys = (keys, keys.count()) if stored else stage_with_count(keys)
        self._filter = (
            BloomFilter.of(self._keys, "_key", n_keys)
            if n_keys > skew.MAX_BROADCAST_IDS
            else None
        )

    @property
    def screens_exactly(self) -> bool:
        """Whether `screen` is guaranteed to return no false positives."""
        return self._filter is None

    def screen(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to rows whose key is in the set, without a shuffle. May include false positives."""
        return self._screened(df, "left_semi")

    def semi_join(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows of `df` whose key is in the set."""
        df = self.screen(df)
        if self.screens_exactly:
            return df
        return df.join(
            self._keys.hint("merge"),
            df[self._column] == self._keys["_key"],
            "left_semi",
        )

    def left_join(self, df: DataFrame, details: DataFrame) -> DataFrame:
        """Left join `df` to `details`, whose keys must be in the set.

        Scans `df` twice but shuffles only the rows that pass the prefilter.
        """
        joined = self.screen(df).join(details, self._column, "left")
        return joined.unionByName(
            self._screened(df, "left_anti"), allowMissingColumns=True
        )

    def _screened(self, df: DataFrame, how: str) -> DataFrame:
        if self._filter is None:
            return df.join(
                broadcast(self._keys), df[self._column] == self._keys["_key"], how
            )
        return self._filter.join(df, self._column, how)
