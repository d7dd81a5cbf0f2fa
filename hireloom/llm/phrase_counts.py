"""Count frequent phrases (n-grams) of all lengths from a single count of the longest windows.

Each word starts one sliding window: lead columns that hold the word and its successors, padded at
the end of the text segment. A phrase's count is the number of windows that have it as a prefix, so a
ROLLUP over the columns yields the counts of all shorter phrases, down to the total word count.

Most windows are rare, and the ROLLUP would expand them only for them to be filtered out. They are
therefore pre-aggregated by leading bigram and padded from the point where they can no longer form a
frequent phrase. This pruning does not affect any count that reaches the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
)

from hireloom.llm.arrays import CHUNK_BYTES, splitmix64, owners
from hireloom.llm.corpus import deduplicate_by_key
from hireloom.llm.packed_shuffle import PackedShuffle
from hireloom.llm.words import WordRanges, hash_strings
from hireloom.operators.skew import ensure_parallelism

UNDETERMINED_LANG = "und"
# Delimiters end a text segment, which no phrase may cross; separators only end a word.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_SEPARATORS = " \t"
# A bigram that starts more distinct windows than this in one task is a hot key, and is salted across all groups.
HOT_PAIR_WINDOWS = 256
_PAD = ""


def phrase_counts(
    docs: DataFrame, max_words: int, min_count: int, group_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Count, per `lang`, the phrases of up to `max_words` words that occur at least `min_count` times.

    Returns `lang`, `words` and `count`. The empty phrase is always included and holds the total word
    count. A-Z are lowercased, and occurrences may overlap. Null text is treated as empty and a null
    language as `und`. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
    the maximum text. Other columns are ignored; input without words returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "phrases need room for two words, and must occur at least once"
        )
    text = coalesce("text", lit("")).alias("text")
    lang = coalesce("lang", lit(UNDETERMINED_LANG)).alias("lang")
    texts = deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), text, lang))
    lead_cols = [f"word_{position}" for position in range(1, max_words + 1)]
    counter = _WindowCounter(lead_cols, min_count, HOT_PAIR_WINDOWS)
    shuffle = PackedShuffle(texts, counter.schema, counter.combined, group_bytes)
    schema = ", ".join(
        ["lang string", *(f"{name} string" for name in lead_cols), "count bigint"]
    )
    windows = shuffle.gather(
        shuffle.send(ensure_parallelism(texts), counter.windows),
        counter.finished,
        schema,
    )
    prefixes = (
        windows.rollup("lang", *lead_cols)
        .agg(F.sum("count").alias("count"))
        .filter(isnotnull("lang"))
    )
    for name in lead_cols:
        prefixes = prefixes.filter(~col(name).eqNullSafe(_PAD))
    frequent = prefixes.filter(isnull(lead_cols[0]) | (col("count") >= min_count))
    return frequent.select(
        "lang", array_compact(array(*lead_cols)).alias("words"), "count"
    )


@dataclass(frozen=True)
class _WindowCounter:
    """Counts windows within tasks. `spread` flags windows whose leading bigram is salted across groups."""

    leads: list[str]
    min_count: int
    hot_pair_windows: int

    @property
    def schema(self) -> pa.Schema:
        string_fields = dict.fromkeys(["lang", *self.leads], pa.string())
        return pa.schema({**string_fields, "count": pa.int64(), "spread": pa.int8()})

    def windows(self, docs: pa.RecordBatch) -> pa.Table:
        """Build one window per word. Words are already ordered, so each lead column is a shift and needs no sort."""
        ranges = WordRanges(
            pc.ascii_lower(docs["text"]), PHRASE_DELIMITERS + WORD_SEPARATORS
        )
        doc_idx = owners(ranges.counts)
        word_idx = np.arange(len(ranges.starts))
        segment_ends = np.flatnonzero(
            np.isin(ranges.raw, list(PHRASE_DELIMITERS.encode()), kind="table")
        )
        segment_idx = doc_idx + np.searchsorted(segment_ends, ranges.starts)
        words = pa.concat_arrays(
            [ranges.between(ranges.starts, ranges.ends), pa.array([_PAD])]
        )
        columns = {
            "lang": docs["lang"].take(doc_idx),
            "count": np.ones_like(doc_idx),
            "spread": np.zeros(len(doc_idx), np.int8),
        }
        for offset, name in enumerate(self.leads):
            in_segment = segment_idx.take(word_idx + offset, mode="clip") == segment_idx
            columns[name] = words.take(
                np.where(
                    in_segment,
                    np.minimum(word_idx + offset, len(doc_idx)),
                    len(doc_idx),
                )
            )
        return pa.table(columns, self.schema)

    def combined(self, windows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Pre-aggregate windows and return them with their shuffle keys, hashed from the leading bigram.

        Hot bigrams are salted, except for one window that keeps its key to tell that group about the salting.
        """
        windows = self._summed(windows)
        keys, bigram_idx, is_salted = self._pairs(windows)
        is_salted |= (np.bincount(bigram_idx) > self.hot_pair_windows)[bigram_idx]
        is_first = np.diff(np.maximum.accumulate(bigram_idx), prepend=-1) > 0
        salted_keys = splitmix64(keys + np.arange(len(keys), dtype=np.uint64))
        windows = windows.drop_columns("spread").append_column(
            "spread", pa.array(is_salted.view(np.int8))
        )
        return windows, np.where(is_salted & ~is_first, salted_keys, keys)

    def finished(self, windows: pa.Table) -> pa.Table:
        """Aggregate and prune windows: pad a rare window's last word, or all but the first if its bigram is rare."""
        windows = self._summed(windows)
        _, bigram_idx, is_salted = self._pairs(windows)
        count = windows["count"].to_numpy()
        keep_bigram = (
            is_salted | (np.bincount(bigram_idx, count) >= self.min_count)[bigram_idx]
        )
        keep_masks = dict.fromkeys(self.leads[1:], keep_bigram) | {
            self.leads[-1]: is_salted | (count >= self.min_count)
        }
        for name, keep_mask in keep_masks.items():
            windows = windows.drop_columns(name).append_column(
                name, pc.if_else(keep_mask, windows[name], _PAD)
            )
        return self._summed(windows).drop_columns("spread")

    def _summed(self, windows: pa.Table) -> pa.Table:
        groups = windows.group_by(["lang", *self.leads], use_threads=False)
        return groups.aggregate([("count", "sum"), ("spread", "max")]).rename_columns(
            self.schema.names
        )

    def _pairs(self, windows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, index in order of first appearance, and salted flag of each window's leading bigram.

        Hash collisions, such as the same bigram in two languages, can only overestimate a bigram's frequency.
        """
        keys = splitmix64(hash_strings(windows[self.leads[0]])) + hash_strings(
            windows[self.leads[1]]
        )
        bigram_idx = pa.array(keys).dictionary_encode().indices.to_numpy()
        return (
            keys,
            bigram_idx,
            (np.bincount(bigram_idx, windows["spread"].to_numpy()) > 0)[bigram_idx],
        )
