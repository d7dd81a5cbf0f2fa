"""Detect credentials in text, using a random forest to filter out false positives.

A broad regex extracts candidates. The forest scores each one on its length, character transitions,
dictionary word coverage, document path and surrounding words. The fitted trees are compiled to a
SQL expression, so a scan is a single pass in the JVM with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hireloom.llm.corpus import hash_sample
from hireloom.llm.expressions import constant_array, running_totals
from hireloom.runtime import disable_whole_stage_codegen, stage
from hireloom.sources import filesystem

MASK = "[SECRET]"
# Number of characters on either side of a candidate to search for context words.
CONTEXT_CHARACTERS = 40

# Words that are common in identifiers, placeholders and paths, but rare in random keys.
COMMON_WORDS = (
    "access account address admin api app auth base build cache change class client code config "
    "create data default demo dummy environ error event example fake field file get handler here "
    "http image index input insert item key list load local login manager message model name none "
    "null number object page pass path placeholder private product public read redacted replace "
    "report request response sample secret server service session set store string system table "
    "test text the this time todo token type update user value version view with word write your"
).split()
# Context words that indicate a credential, a harmless digest or id, or an example value.
SECRET_WORDS = "auth|bearer|credential|key|passw|passphrase|(?<![a-z])pass(?![a-z])|pwd|secret|token"
DIGEST_WORDS = (
    r"checksum|commit|digest|etag|hash|integrity|md5|revision|sha\d|uuid|(?<![a-z])id\b"
)
EXAMPLE_WORDS = r"\b(dummy|fake|placeholder|sample)\b"
# Prefixes of well-known credential formats.
KNOWN_PREFIXES = "AKIA|ASIA|AIza|eyJ|gh[opsu]_|glpat-|sk-|sk_live_|xox[abp]-"

_TOKEN = "[A-Za-z0-9+/_-]"
_SECRET_NAMES = "(?i:password|passwd|passphrase|(?<![a-z])pass|pwd|secret|token|credentials?|[._-]key|apikey)|[a-z]Key"
_ASSIGNMENT = (
    rf"""(?:{_SECRET_NAMES})(?:>|["']?\]?[ \t]{{0,32}}(?:=>|:=|[=:])[ \t]{{0,16}})"""
)
_KEY_NAME = "[A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)? ?-{4,5}"
_KEY_START = f"-{{4,5}} ?BEGIN {_KEY_NAME}|Private-Lines: [0-9]++"
# Separators allowed between the lines of a key in a file, string literal, comment or quoted email.
_KEY_GAP = r"""(?:\\++[nr]?|[\s"',>#*]|(?:\+|//)(?=\s))*+"""
# Match a private key through its END line or, if that is missing, through its headers and Base64 lines.
_KEY_BLOCK = (
    rf"(?:{_KEY_START})(?=(?s:.{{0,400}}?)[A-Za-z0-9+/]{{16}})"
    rf"(?:(?:[^-]++|-(?!---))*+-{{4,5}} ?END {_KEY_NAME}"
    rf"|(?:{_KEY_GAP}(?:[A-Za-z-]++: [^\n\\]*+{_KEY_GAP})*+[A-Za-z0-9+/]{{16,}}+=*+)++"
    rf"""(?:{_KEY_GAP}[A-Za-z0-9+/=]++(?![^\r\n\\"']))?)"""
)
_CANDIDATE_PATTERNS = (
    # A quoted or unquoted assignment value, or the password in a URL.
    r"""(?=\S)(?<![A-Za-z] )(?<=[=:>][ \t]{0,16}["'`]?)(?:"""
    rf"""(?<={_ASSIGNMENT}["'`])[^"'`\n]{{6,}}+(?=["'`])"""
    rf"""|(?<={_ASSIGNMENT})[^\s"'`,;=>][^\s"'`,;<]{{5,}}+"""
    r"|(?<=://[\w.%-]{0,64}:)[^\s/@]{4,}+(?=@))",
    # A long token with a digit or mixed case, plus any long dot-separated parts that follow it.
    rf"(?<!{_TOKEN})(?={_TOKEN}{{16}})(?={_TOKEN}*?(?:[0-9]|[a-z][A-Z])){_TOKEN}++(?:\.{_TOKEN}{{8,}}+)*+={{0,2}}",
)
CANDIDATE = f"{_KEY_BLOCK}|(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_PATTERNS)})"
_TREE_SQL_PATTERN = re.compile(r"(?:if\(x\[\d+\] <= [-.\dE]+D|[01), ])+")


def candidate_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the numeric feature array used to classify a candidate."""
    length = greatest(F.length(candidate), lit(1))
    before = regexp_replace(
        F.right(before, lit(3 * CONTEXT_CHARACTERS)), r"[ \t]+", " "
    )
    before = lower(F.right(before, lit(CONTEXT_CHARACTERS)))
    after = lower(F.left(after, lit(CONTEXT_CHARACTERS)))
    common_words_pattern = "|".join(sorted(COMMON_WORDS, key=len, reverse=True))

    def match_ratio(pattern: str, text: Column = candidate) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    features = {
        "length": length,
        "class transitions": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "letter and digit transitions": match_ratio(
            "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
        ),
        "repeated characters": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]+"),
        "separators": match_ratio(r"[-_/.\s]+"),
        "hexadecimal": candidate.rlike("^[0-9A-Fa-f-]++$"),
        "brackets": candidate.rlike(r"[<{(\[]|^\$"),
        "known start": candidate.rlike(f"^(?:{KNOWN_PREFIXES})|{_KEY_START}"),
        "private key": candidate.rlike(_KEY_START),
        "dictionary coverage": match_ratio(common_words_pattern, lower(candidate)),
        "test or documentation path": path.rlike(
            r"(?i)(^|[/_.])(tests?|fixtures?|examples?|docs?)[/_.]"
        ),
        "settings path": path.rlike(
            r"(?i)config|settings|\.(env|ini|properties|toml|ya?ml)$"
        ),
        "secret word just before": before.rlike(
            rf"(?:{SECRET_WORDS})\w*\W{{1,5}}$|://[\w.%-]*:$"
        ),
        "digest word just before": before.rlike(rf"(?:{DIGEST_WORDS})\w*\W{{1,5}}$"),
        "assigned": before.rlike(r"""[=:>] ?["'`]?$"""),
        "secret word nearby": concat(before, after).rlike(SECRET_WORDS),
        "example word nearby": concat_ws(" ", before, after).rlike(EXAMPLE_WORDS),
    }
    return array(*(feature.cast("double") for feature in features.values()))


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as SQL over a feature array `x`; each tree votes 1 for a secret and 0 otherwise."""

    trees: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        *,
        max_examples: int = 200_000,
        trees: int = 25,
        depth: int = 9,
    ) -> "SecretForest":
        """Train on at most `max_examples` distinct labelled findings.

        `findings` has a `candidate`, the text `before` and `after` it, a `path` and the boolean label
        `is_secret`. Null strings are treated as empty, and unlabelled rows are ignored. With no training
        examples there are no known false positives, so every candidate is classified as a secret.
        """
        text_cols = (
            coalesce(name, lit("")).alias(name)
            for name in ("candidate", "before", "after", "path")
        )
        # Materialize the findings; otherwise Spark inlines their upstream expressions into each filter below.
        with disable_whole_stage_codegen(findings.sparkSession):
            labelled = stage(
                findings.select(
                    struct(*text_cols).alias("finding"), col("is_secret").cast("double")
                )
            )
        sampled = hash_sample(labelled.dropna().distinct(), "finding", max_examples)
        features = candidate_features(
            *(col("finding")[name] for name in ("candidate", "before", "after", "path"))
        )
        examples = stage(
            sampled.select(array_to_vector(features).alias("features"), "is_secret")
        )
        if examples.isEmpty():
            return cls(["1"])
        classifier = RandomForestClassifier(
            labelCol="is_secret",
            numTrees=trees,
            maxDepth=depth,
            featureSubsetStrategy="0.4",
            seed=0,
        )
        return cls.of(classifier.fit(examples))

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "SecretForest":
        """Convert a fitted Spark ML random forest to SQL expressions."""
        return cls(
            [
                _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
                for tree in model.trees
            ]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the forest as a single Parquet row to `folder`, which must not exist yet."""
        spark.range(0, 1, 1, 1).select(
            constant_array(self.trees, "string").alias("trees")
        ).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretForest":
        """Load a forest written by `save`. It is executed as SQL, so anything but tree expressions is rejected."""
        trees = spark.read.parquet(filesystem.literal(folder)).first().trees
        if not trees or not all(map(_TREE_SQL_PATTERN.fullmatch, trees)):
            raise ValueError(f"{folder} does not hold a forest")
        return cls(trees)

    def scores(self, features_col: str) -> Column:
        """Return the fraction of positive votes for each feature array in the array column `features_col`."""
        return expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert Spark's preorder tree dump (`If`, `Else` and `Predict` lines) to nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return str(round(float(line.split()[-1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return (
        left if left == right else f"if(x[{feature}] <= {threshold}D, {left}, {right})"
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan the full `text` of `docs` for secrets and add `findings` and `redacted` columns.

    Each finding has the candidate's `start` (a zero-based character offset), `length`, `score` and
    `is_secret`, which is true when the score is at least `threshold`. Secrets are replaced by `MASK`.
    `path` optionally names the column with each text's source path; null is treated as an empty path.

    Rows are scanned independently, including duplicates; empty input returns no rows. Null text has no
    findings and stays null. Existing `findings` and `redacted` columns are overwritten; all others are preserved.
    """
    passthrough = col("row").dropFields("findings", "redacted").alias("row")
    scanned = _scan_and_redact(docs, forest, path, threshold).select(
        passthrough, "findings", "redacted"
    )
    return scanned.select("row.*", "findings", "redacted")


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Mask the secrets in `text` as `scan_secrets` does, leaving all other columns unchanged."""
    redacted = col("row").withField("text", col("redacted")).alias("row")
    return (
        _scan_and_redact(docs, forest, path, threshold).select(redacted).select("row.*")
    )


def _scan_and_redact(
    docs: DataFrame, forest: SecretForest, path: str | None, threshold: float
) -> DataFrame:
    """Split each text into candidates and gaps, score the candidates, and reassemble it with secrets masked."""
    text = col("row.text")
    n_candidates = size("candidate")
    source_path = coalesce(col("row")[path], lit("")) if path else lit("")
    candidates = regexp_extract_all(coalesce(text, lit("")), lit(CANDIDATE), 0)
    gaps = when(n_candidates > 0, split(text, CANDIDATE)).otherwise(array(text))
    before = F.slice("gaps", 1, n_candidates).alias("before")
    after = F.slice("gaps", 2, n_candidates).alias("after")
    features = transform(
        "spot",
        lambda match: candidate_features(
            match["candidate"], match["before"], match["after"], source_path
        ),
    )
    end_offsets = running_totals(
        transform(
            "spot",
            lambda match: F.length(match["before"]) + F.length(match["candidate"]),
        )
    )

    def build_finding(scored_match: Column) -> Column:
        length = F.length(scored_match["spot"]["candidate"])
        score = scored_match["score"]
        fields = {
            "start": scored_match["end"] - length,
            "length": length,
            "score": score,
            "is_secret": score >= threshold,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def mask_if_secret(match: Column, score: Column) -> Column:
        return concat(
            when(score >= threshold, MASK).otherwise(match["candidate"]), match["after"]
        )

    return (
        docs.select(struct("*").alias("row"))
        .withColumn("candidate", candidates)
        .withColumn("gaps", gaps)
        .withColumn("spot", arrays_zip(before, col("candidate"), after))
        .withColumns({"features": features, "end": end_offsets})
        .withColumn("score", forest.scores("features"))
        .select(
            "row",
            transform(arrays_zip("spot", "score", "end"), build_finding).alias(
                "findings"
            ),
            concat(
                col("gaps")[0],
                array_join(zip_with("spot", "score", mask_if_secret), ""),
            ).alias("redacted"),
        )
    )
