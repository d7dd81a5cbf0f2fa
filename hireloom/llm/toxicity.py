"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is also learned from the labels. To prevent target leakage, the examples are split into
folds, and each example's features are computed with out-of-fold lexicon weights. One fold is also
held out from tree training and used to calibrate the trees' output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hireloom.llm.arrays import split_text_batches
from hireloom.llm.corpus import hash_sample
from hireloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    dense_features,
    term_counts,
)
from hireloom.operators.skew import ensure_parallelism
from hireloom.runtime import observe_row_count, ship_package, stage

THRESHOLD = 0.3
MAX_TERMS = 1_000_000
_FOLDS = 5
_ALL_FOLDS = _FOLDS
_CALIBRATION_FOLD = 0
_ROWS_PER_TRAINING_TASK = 20_000
# The lower bound on a term's toxic rate must close this fraction of the gap between the base rate and 1.
_MIN_LIFT = 0.2
_STORED_TYPES = {
    "base_rate": pa.float64(),
    "terms": pa.list_(pa.string()),
    "weights": pa.list_(pa.float64()),
}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Without training examples of both classes, it has no trees and predicts `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 50_000,
        trees: int = 20,
        depth: int = 3,
    ) -> "ToxicityModel":
        """Train on at most `max_examples` documents whose `toxic` value in `labels` is 0 or 1.

        Null labels and labels with no matching document are ignored. Identical texts are deduplicated
        into one example, which is toxic if any of its labels is. With no examples, the base rate is 0.
        """
        examples_df = stage(_build_training_examples(docs, labels, max_examples))
        n_examples, base_rate = examples_df.agg(
            count("*"), zeroifnull(avg("label"))
        ).first()
        is_training = col("fold") != _CALIBRATION_FOLD
        if examples_df.filter(is_training).select("label").distinct().count() < 2:
            return cls(base_rate)
        spark = docs.sparkSession
        examples_df = ensure_parallelism(examples_df)
        ship_package(spark)
        lexicon = _learn_lexicon(examples_df, base_rate)
        features_df = examples_df.select(
            "label", "fold", _build_feature_vector(spark, lexicon, col("fold"))
        )
        features_df = stage(
            features_df.repartition(n_examples // _ROWS_PER_TRAINING_TASK + 1)
        )
        # The features are sparse, so many bins are needed to get split candidates among the nonzero values.
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=depth, maxBins=256, minInstancesPerNode=5, seed=0
        )
        gbt_model = classifier.fit(features_df.filter(is_training))
        # Anchor points at (0, 0) and (1, 1) keep the calibration curve defined even with very few examples.
        anchors_df = spark.range(0, 2, 1, 1).selectExpr(
            "double(id) AS raw", "double(id) AS label"
        )
        holdout_df = (
            _predict_raw_scores(gbt_model, features_df.filter(~is_training))
            .select("raw", "label")
            .union(anchors_df)
        )
        return cls(
            base_rate,
            lexicon,
            gbt_model,
            IsotonicRegression(featuresCol="raw").fit(holdout_df),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new `folder`."""
        model_data = {"base_rate": [self.base_rate]}
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
            self.calibration.save(f"{folder}/calibration")
            model_data |= {
                "terms": [self.lexicon.terms.to_pylist()],
                "weights": [self.lexicon.weights.ravel()],
            }
        schema = pa.schema({name: _STORED_TYPES[name] for name in model_data})
        spark.createDataFrame(pa.table(model_data, schema)).write.parquet(
            f"{folder}/lexicon"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model that `save` wrote to `folder`."""
        model_data = spark.read.parquet(f"{folder}/lexicon").first()
        if "terms" not in model_data:
            return cls(model_data.base_rate)
        lexicon = Lexicon(
            pa.array(model_data.terms, pa.string()),
            np.reshape(model_data.weights, (-1, _FOLDS + 1)),
        )
        trees = GBTClassificationModel.load(f"{folder}/trees")
        return cls(
            model_data.base_rate,
            lexicon,
            trees,
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column to `docs` with the probability, from 0 to 1, that the full `text` is toxic.

        Rows are scored independently, including duplicates and rows with a null id; empty input
        produces empty output. Null texts are treated as empty. An existing `score` column is
        overwritten and all other columns are preserved.
        """
        passthrough = col("row").dropFields("score").alias("row")
        return self._scored(docs).select(passthrough, "score").select("row.*", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score strictly below `threshold`, with their columns unchanged."""
        return self._scored(docs).filter(col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        row = struct("*").alias("row")
        if self.trees is None:
            return docs.select(row, lit(self.base_rate).alias("score"))
        ship_package(docs.sparkSession)
        features_df = ensure_parallelism(docs).select(
            row, _build_feature_vector(docs.sparkSession, self.lexicon, lit(_ALL_FOLDS))
        )
        calibrated_df = self.calibration.transform(
            _predict_raw_scores(self.trees, features_df)
        )
        # The isotonic curve has flat segments, so blend in a little of the raw score to break ties.
        return calibrated_df.select(
            "row", (0.999 * col("prediction") + 0.001 * col("raw")).alias("score")
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels_df = labels.select("doc_id", col("toxic").cast("double")).filter(
        col("toxic").isin(0, 1)
    )
    sample_df = hash_sample(
        valid_labels_df.dropna().groupBy("doc_id").agg(F.max("toxic").alias("label")),
        "doc_id",
        limit,
    )
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples_df = (
        texts_df.join(broadcast(sample_df), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return examples_df.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))


def _learn_lexicon(examples_df: DataFrame, base_rate: float) -> Lexicon:
    """Weight each term by the Wilson lower bound on the toxic rate of the texts that contain it."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            yield from term_counts(
                chunk["text"], chunk["class"].to_numpy()
            ).to_batches()

    def compute_weight(excluded_fold: int) -> Column:
        doc_count = when(shiftright("class", 1) != excluded_fold, col("texts"))
        lower_bound = _wilson_lower_bound(
            F.sum(doc_count * (col("class") % 2)), F.sum(doc_count)
        )
        return when(
            lower_bound >= base_rate + _MIN_LIFT * (1 - base_rate), lower_bound
        ).otherwise(0.0)

    terms = (
        examples_df.select(
            "text", (2 * col("fold") + col("label").cast("bigint")).alias("class")
        )
        .mapInArrow(count_terms, "term string, class bigint, texts bigint")
        .groupBy("term")
        .agg(array(*map(compute_weight, range(_FOLDS + 1))).alias("weights"))
        .filter(array_max("weights") > 0)
    )
    terms, get_row_count = observe_row_count(terms)
    terms = stage(terms)
    if get_row_count() > MAX_TERMS:
        raise ValueError(
            f"a lexicon of {get_row_count()} terms is too large to broadcast; learn from fewer examples"
        )
    terms = terms.toArrow()
    weights = (
        terms["weights"].combine_chunks().flatten().to_numpy().reshape(-1, _FOLDS + 1)
    )
    return Lexicon(terms["term"].combine_chunks(), weights)


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    margin = z * sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _build_feature_vector(
    spark: SparkSession, lexicon: Lexicon, excluded_fold: Column
) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, excluded_folds: pa.Array) -> pa.Array:
        chunks = split_text_batches(
            [pa.record_batch({"text": texts, "view": excluded_folds})]
        )
        features = [
            dense_features(
                chunk["text"], broadcast_lexicon.value, chunk["view"].to_numpy()
            )
            for chunk in chunks
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), np.concatenate(features).ravel()
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into a filter on the score.
    return array_to_vector(
        extract_features.asNondeterministic()("text", excluded_fold)
    ).alias("features")


def _predict_raw_scores(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).select(
        *features_df.columns, vector_to_array(col("probability"))[1].alias("raw")
    )
