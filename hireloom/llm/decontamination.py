"""Detect and remove training documents that overlap with benchmark passages."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    zeroifnull,
)

from hireloom.llm.corpus import deduplicate_by_key, exclude_documents
from hireloom.llm.positional_index import PositionalIndex
from hireloom.runtime import create_temporary_folder


def build_temp_index(docs: DataFrame) -> PositionalIndex:
    """Index `docs` in a shared temporary folder with the same lifetime as the output of `stage`."""
    return PositionalIndex.build(
        docs, f"{create_temporary_folder(docs.sparkSession, 'index').path}/postings"
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document matches word windows from `benchmark` items.

    `n_hit` is the number of words, out of `n_words`, covered by any match. Each word counts once, even
    if several items or duplicate items cover it. `item_ids` lists the matching items. A document is
    `contaminated` if it has a match and `n_hit` is at least `share` of its words (inclusive).
    Documents with no words are never flagged, and an empty benchmark flags nothing.
    """
    preceding_matches = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_matches)), lit(0)
    )
    hits_df = (
        index.matches(benchmark, window, slop)
        .withColumn("fresh", n_newly_covered)
        .groupBy("doc_id")
        .agg(
            F.sum("fresh").alias("n_hit"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = zeroifnull("n_hit")
    threshold = Fraction(share).limit_denominator(10**6)
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return (
        index.documents()
        .join(hits_df, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Return the uncontaminated documents with all their columns, deduplicated by `doc_id`."""
    report_df = measure_contamination(
        build_temp_index(docs), benchmark, window, share, slop
    )
    return exclude_documents(deduplicate_by_key(docs), report_df.filter("contaminated"))
