"""Collocation mining: find the phrases with strongly associated words in each language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    struct,
)

from hireloom.llm.phrase_counts import phrase_counts
from hireloom.operators.ranking import top_n_per_group
from hireloom.operators.skew import skew_join
from hireloom.runtime import stage

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000
_PHRASE_KEYS = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    top: int = 2000,
    covered_percent: int = 80,
) -> DataFrame:
    """Return the `top` phrases per `lang` with 2 to `max_words` words and at least `min_count` occurrences.

    See `phrase_counts` for tokenization and `rank_collocations` for the output columns.

    Null text is treated as empty, long texts are not truncated, and a null language becomes `und`.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text;
    identical texts with different ids are all counted. Score ties are broken by higher frequency,
    then by byte order. Other columns are ignored, and empty input produces empty output.
    """
    return rank_collocations(
        stage(phrase_counts(docs, max_words, min_count)), top, covered_percent
    )


def rank_collocations(
    counts_df: DataFrame, top: int, covered_percent: int
) -> DataFrame:
    """Return the `top` phrases per `lang` from materialized `phrase_counts`, with a 1-based `rank`.

    Each phrase is scored by its lowest-scoring two-way split, with ties going to the earliest split.
    `score` is the Dice coefficient of the phrase's `count` and the `left_count` and `right_count` of
    the two parts, in integer millionths. `n_words` is the total word count of the language. A phrase is
    dropped if a longer phrase containing it accounts for at least `covered_percent` of its count. All
    arithmetic is exact.
    """
    phrases_df = counts_df.withColumn("phrase", array_join("words", " "))
    candidates_df = phrases_df.filter(F.size("words") >= 2)
    scored_df = _find_weakest_splits(
        _drop_subsumed_phrases(candidates_df, covered_percent),
        phrases_df.select(*_PHRASE_KEYS, "count"),
    )
    top_df = top_n_per_group(
        scored_df, ["lang"], [desc("score"), desc("count"), "phrase"], top, "rank"
    )
    totals_df = counts_df.filter(F.size("words") == 0).select(
        "lang", col("count").alias("n_words")
    )
    return top_df.join(totals_df, "lang").select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(20, 0)")


def _part(start: Column | int, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _drop_subsumed_phrases(candidates_df: DataFrame, covered_percent: int) -> DataFrame:
    size, length = F.size("words"), col("length")
    subphrases_df = (
        candidates_df.filter(size > 2)
        .withColumn("length", explode(sequence(lit(2), size - 1)))
        .withColumn("start", explode(sequence(lit(1), size - length + 1)))
        .groupBy("lang", _part(col("start"), length).alias("phrase"))
        .agg(F.max("count").alias("longer"))
    )
    is_not_subsumed = isnull("longer") | (
        100 * _to_decimal("longer") < covered_percent * _to_decimal("count")
    )
    return candidates_df.join(subphrases_df, _PHRASE_KEYS, "left").filter(
        is_not_subsumed
    )


def _find_weakest_splits(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. The joins are salted because common words cause key skew."""
    size, split_pos = F.size("words"), col("cut")
    splits_df = candidates_df.withColumn(
        "cut", explode(sequence(lit(1), size - 1))
    ).select(
        *_PHRASE_KEYS,
        "count",
        "cut",
        _part(1, split_pos).alias("left_part"),
        _part(split_pos + 1, size).alias("right_part"),
    )
    joined_df = splits_df = stage(splits_df)
    for side in "left", "right":
        part_counts_df = counts_df.toDF("lang", f"{side}_part", f"{side}_count")
        joined_df = skew_join(
            joined_df,
            part_counts_df,
            ["lang", f"{side}_part"],
            ["phrase"],
            guide=splits_df,
        )
    score = call_function(
        "div",
        2 * MAX_SCORE * _to_decimal("count"),
        _to_decimal("left_count") + _to_decimal("right_count"),
    )
    weakest_split = F.min(
        struct(score.alias("score"), "cut", "left_count", "right_count")
    )
    return (
        joined_df.groupBy(*_PHRASE_KEYS, "count")
        .agg(weakest_split.alias("weakest"))
        .select(*_PHRASE_KEYS, "count", "weakest.*")
    )
