"""URL filtering with explicit allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Its weights
are inlined into a column expression, so scoring is a single pass in the JVM without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from hireloom.llm.corpus import hash_sample
from hireloom.llm.expressions import constant_array
from hireloom.operators.skew import skew_join
from hireloom.runtime import stage
from hireloom.sources import filesystem

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
MAX_INLINE_RULES = 100
_RULE_PRIORITY_TYPE = "struct<shortness: int, allows: boolean, name: string>"
_URL_PARTS_PATTERN = "://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class Rule:
    """A `verdict` for URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the `host` (after the first `://`, with A-Z lowercased) and the `path` from a URL.

    Neither includes the query or fragment. Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def hashed_ngrams(url_part: Column) -> Column:
    """Return a 64-bit hash of each character n-gram of a host or path, padded with boundary markers."""
    padded = concat(lit("^"), lower(url_part), lit("$"))
    ngrams = concat(
        *(
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
            for size in NGRAM_SIZES
        )
    )
    return transform(ngrams, lambda ngram: xxhash64(ngram))


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with an intercept and one host and one path weight per hash bucket."""

    intercept: float
    host_weights: Sequence[float] = (0.0,)
    path_weights: Sequence[float] = (0.0,)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        buckets: int = 1 << 14,
        max_examples: int = 200_000,
        penalty: float = 1e-5,
    ) -> "UrlModel":
        """Train on at most `max_examples` rows with a `url` and a boolean `blocked` label.

        Rows with a null in either column are dropped, and a duplicate URL is labelled blocked if any of
        its rows is. With no blocked examples the model allows every URL; with only blocked ones it blocks all.
        """
        by_url = labelled_df.select("url", "blocked").dropna().groupBy("url")
        train_df = hash_sample(
            by_url.agg(F.max("blocked").cast("double").alias("label")),
            "url",
            max_examples,
        )
        parts = host_and_path(col("url"))
        train_df = stage(
            train_df.select(
                "label", *(hashed_ngrams(parts[name]).alias(name) for name in parts)
            )
        )
        positive_rate = train_df.agg(zeroifnull(avg("label"))).first()[0]
        if positive_rate in (0, 1):
            return cls(float("inf") if positive_rate else float("-inf"))
        stages = [
            *(
                HashingTF(
                    inputCol=name,
                    outputCol=f"{name}_set",
                    numFeatures=buckets,
                    binary=True,
                )
                for name in parts
            ),
            *(
                Normalizer(inputCol=f"{name}_set", outputCol=f"{name}_unit")
                for name in parts
            ),
            VectorAssembler(
                inputCols=[f"{name}_unit" for name in parts], outputCol="features"
            ),
            LogisticRegression(regParam=penalty, standardization=False, maxIter=60),
        ]
        lr_model = Pipeline(stages=stages).fit(train_df).stages[-1]
        weights = lr_model.coefficients.toArray().round(4).tolist()
        return cls(lr_model.intercept, weights[:buckets], weights[buckets:])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a single Parquet row to `folder`, which must not exist yet."""
        spark.range(0, 1, 1, 1).select(
            lit(float(self.intercept)).alias("intercept"),
            constant_array(self.host_weights, "double").alias("host_weights"),
            constant_array(self.path_weights, "double").alias("path_weights"),
        ).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UrlModel":
        """Load a model that `save` wrote to `folder`."""
        return cls(**spark.read.parquet(filesystem.literal(folder)).first().asDict())

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        margin = (
            self.intercept
            + _linear_score(host, self.host_weights)
            + _linear_score(path, self.path_weights)
        )
        return 1 / (1 + exp(-margin))


def _linear_score(url_part: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of `weights` and the L2-normalized binary features, bucketed as in `HashingTF`."""
    weight_array = constant_array(weights, "double")
    buckets = transform(
        hashed_ngrams(url_part), lambda ngram: pmod(F.hash(ngram), lit(len(weights)))
    )
    return aggregate(
        array_distinct(buckets),
        struct(lit(0.0).alias("total"), lit(0).alias("count")),
        lambda acc, i: struct(
            (acc["total"] + weight_array[i]).alias("total"),
            (acc["count"] + 1).alias("count"),
        ),
        lambda acc: acc["total"] / sqrt(greatest(acc["count"], lit(1))),
    )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding its `host`, `path`, matching `rule`, `score` and `verdict`.

    `rules` is a sequence or a DataFrame with the three `Rule` fields, of any size. A short sequence is
    inlined into the expression; anything else is joined. The longest matching rule wins, with ties going
    to block rules and then to the first in byte order. If no rule matches, `rule` is null and a score of
    at least `threshold` blocks the URL. Each row, including duplicates, is classified independently on
    its full URL; empty input gives empty output. A null URL has an empty host and path. Existing columns
    with one of the five output names are overwritten, and all others are preserved.
    """
    host = col("host")
    path = col("path")
    df = df.withColumns(host_and_path(col("url")))
    if isinstance(rules, DataFrame):
        with_rule_df = _join_rules(df, rules)
    elif len(rules) > MAX_INLINE_RULES:
        rule_array = constant_array(
            [*map(vars, rules)], "struct<verdict: string, host: string, path: string>"
        )
        with_rule_df = _join_rules(
            df, df.sparkSession.range(0, 1, 1, 1).select(inline(rule_array))
        )
    else:
        sorted_rules = sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
        )
        matches = (
            when(
                rule.fits(host, path), _rule_priority(lit(str(rule)), lit(rule.verdict))
            )
            for rule in sorted_rules
        )
        with_rule_df = df.withColumn(
            "rule", coalesce(*matches, lit(None).cast(_RULE_PRIORITY_TYPE))
        )
    is_blocked = coalesce(~col("rule.allows"), col("score") >= threshold)
    return with_rule_df.withColumn("score", model.score(host, path)).withColumns(
        {"rule": col("rule.name"), "verdict": when(is_blocked, BLOCK).otherwise(ALLOW)}
    )


def _rule_priority(name: Column, verdict: Column) -> Column:
    """Build a sort key for a rule; the smallest key has the highest priority."""
    return struct(-length(name), verdict == ALLOW, name).cast(_RULE_PRIORITY_TYPE)


def _join_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the highest-priority matching `rule` to each row by joining on host suffix and path prefix.

    Each host suffix is first joined to the path lengths of its rules, which give the prefixes to look up.
    A URL is therefore joined only to the rules that match it, however many rules its host has.
    """
    valid_verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    verdict = valid_verdict.otherwise(raise_error(f"a rule must {ALLOW} or {BLOCK}"))
    rules_df = rules_df.groupBy(
        col("host").alias("ending"), col("path").alias("beginning")
    )
    rules_df = stage(
        rules_df.agg(
            F.min(_rule_priority(concat("host", "path"), verdict)).alias("rule")
        )
    )
    url_cols = ["host", "path"]
    host_labels = split("host", r"\.")
    suffixes = transform(
        host_labels,
        lambda _, i: call_function("substring_index", col("host"), lit("."), -i - 1),
    )
    keys_df = stage(
        df.select(*url_cols).distinct().withColumn("ending", explode(suffixes))
    )
    lengths_df = rules_df.select(
        "ending", length("beginning").alias("length")
    ).distinct()
    keys_df = stage(
        skew_join(keys_df, lengths_df, ["ending"], url_cols).withColumn(
            "beginning", left("path", "length")
        )
    )
    best_rule_df = (
        skew_join(keys_df, rules_df, ["ending", "beginning"], url_cols)
        .groupBy(*url_cols)
        .agg(F.min("rule").alias("rule"))
    )
    packed_df = df.select(*url_cols, struct("*").alias("row")).withColumn(
        "content", xxhash64(to_json("row"))
    )
    joined_df = skew_join(packed_df, best_rule_df, url_cols, ["content"], "left")
    return joined_df.select(
        col("row").withField("rule", col("rule")).alias("row")
    ).select("row.*")
