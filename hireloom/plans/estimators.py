"""Small MLlib models that validate generated answer levels and impute missing company profile values.

Every fifth ID is `held_out`: these rows get predictions like all others, but are excluded from all
fitting, including the encoders. Each job writes its `predictions` and an evaluation `report` on
the held-out rows under its output folder.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RFormula, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    nullif,
    translate,
)

from hireloom.functions.figures import amount_won, headcount
from hireloom.functions.text import sentence_count, words
from hireloom.operators.call_log import belongs_to_preset, get_request_replies
from hireloom.operators.extraction import Field, is_blank_profile, select_fields
from hireloom.operators.fetch_log import get_latest_profiles
from hireloom.operators.generation import filter_successful_replies
from hireloom.presets import ANSWER, GRADED
from hireloom.runtime import checkpoint, store

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
# A classifier has one weight per class and hash bucket, 256 MB at most. No word is out of vocabulary.
TERM_BUCKETS = 1 << 14
MAX_CLASSES = 2048

_SMOOTHING = 0.05
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class FitResult:
    """Predictions for all rows and evaluation metrics for the held-out rows."""

    predictions: DataFrame
    report: DataFrame


def predict_answer_levels(calls: DataFrame, output: str) -> FitResult:
    """Predict each graded answer's level from its words and sentence count, and report accuracy per level.

    Low accuracy for a level means its prompt needs work. The holdout split is by question, to
    prevent leakage from other answers to the same question.
    """
    answer_calls = calls.filter(belongs_to_preset(GRADED) & (col("stage") == ANSWER))
    length_token = concat(sentence_count("text"), lit(" sentences"))
    answers = filter_successful_replies(
        get_request_replies(answer_calls), "text"
    ).select(
        "question_id",
        "level",
        _is_held_out("question_id"),
        array_append(words("text"), length_token).alias("terms"),
        col("level").cast("string").alias("label"),
    )
    predicted_level = coalesce(col("predicted").cast("int"), lit(GRADED.levels[0]))
    predictions = _classify(answers).select(
        "question_id", "level", "held_out", predicted_level.alias("predicted_level")
    )
    is_correct = col("level") == col("predicted_level")
    return _save_and_evaluate(
        predictions, output, accuracy=is_correct.cast("double"), by=["level"]
    )


def predict_company_categories(
    fetches: DataFrame, fields: Sequence[Field], output: str
) -> FitResult:
    """Predict each company's category from the words in its business summary and keywords."""
    category = nullif("category", lit(""))
    companies = (
        get_latest_profiles(
            fetches, select_fields(fields, "category", "business_summary", "keywords")
        )
        .filter(col("business_summary") != "")
        .select(
            "url",
            "category",
            _is_held_out("fetch_id"),
            words(
                translate(concat_ws(" ", "business_summary", "keywords"), ",", " ")
            ).alias("terms"),
            category.alias("label"),
        )
    )
    predictions = _classify(companies).select(
        "url", "category", "held_out", col("predicted").alias("predicted_category")
    )
    return _save_and_evaluate(
        predictions,
        output,
        accuracy=(category == col("predicted_category")).cast("double"),
    )


def predict_average_salaries(
    fetches: DataFrame, fields: Sequence[Field], output: str
) -> FitResult:
    """Predict average salary from category, company type, headcount and revenues.

    Salary is modelled on a log scale, so feature effects are multiplicative. Predictions are clipped
    to the training range, and each size feature has a missing-value indicator.
    """
    size_features = {
        "staff": headcount("employees"),
        "separate": amount_won("revenue_separate"),
        "consolidated": amount_won("revenue_consolidated"),
    }
    features = {name: concat(lit("is "), name) for name in ("category", "company_type")}
    for name, size in size_features.items():
        features[f"log_{name}"] = coalesce(log1p(size), lit(0.0))
        features[f"no_{name}"] = size.isNull().cast("double")
    profiles = get_latest_profiles(fetches, fields).filter(~is_blank_profile(fields))
    companies = profiles.select(
        "url",
        amount_won("average_salary").alias("average_salary_won"),
        _is_held_out("fetch_id"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    salary_won = col("average_salary_won")
    companies = checkpoint(
        companies.withColumn("log_won", F.log(greatest(salary_won, lit(1))))
    )
    train_df = companies.filter(salary_won.isNotNull() & ~col("held_out"))
    min_log_won, max_log_won = train_df.agg(F.min("log_won"), F.max("log_won")).first()
    log_estimate = lit(min_log_won).cast("double")
    if min_log_won != max_log_won:
        encoder = RFormula(
            formula=f"log_won ~ {' + '.join(features)}", handleInvalid="keep"
        )
        model = Pipeline(stages=[encoder, LinearRegression(regParam=_L2_PENALTY)]).fit(
            train_df
        )
        companies = model.transform(companies)
        log_estimate = least(greatest("prediction", log_estimate), lit(max_log_won))
    predictions = companies.select(
        "url", salary_won, "held_out", exp(log_estimate).alias("predicted_won")
    )
    return _save_and_evaluate(
        predictions,
        output,
        mean_absolute_error=F.abs(salary_won - col("predicted_won")),
    )


def _is_held_out(id_column: str) -> Column:
    return (col(id_column) % HOLDOUT_MODULUS == 0).alias("held_out")


def _classify(df: DataFrame) -> DataFrame:
    """Fit naive Bayes on `terms` and `label` and add a `predicted` column, null if there are no training rows."""
    df = checkpoint(df)
    train_df = df.filter(isnotnull("label") & ~col("held_out"))
    if (num_classes := train_df.select("label").distinct().count()) > MAX_CLASSES:
        raise ValueError(
            f"a classifier tells at most {MAX_CLASSES} classes apart, not {num_classes}"
        )
    indexer = StringIndexer(inputCol="label", outputCol="class").fit(train_df)
    labels = list(indexer.labels)
    if len(labels) < 2:
        return df.withColumn(
            "predicted", lit(labels[0] if labels else None).cast("string")
        )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            binary=True,
            numFeatures=TERM_BUCKETS,
        ),
        NaiveBayes(labelCol="class", smoothing=_SMOOTHING),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df)).transform(df)


def _save_and_evaluate(
    predictions: DataFrame, output: str, by: Sequence[str] = (), **metrics: Column
) -> FitResult:
    """Write the predictions and each metric's held-out mean, skipping rows without ground truth (null metric)."""
    predictions = store(predictions, f"{output}/predictions")
    scored = (
        predictions.filter("held_out").withColumns(metrics).dropna(subset=list(metrics))
    )
    report = scored.groupBy(*by).agg(
        count("*").alias("held_out_rows"), *(avg(name).alias(name) for name in metrics)
    )
    report = store(report, f"{output}/report")
    log.info(
        "held-out results: %s",
        [row.asDict() for row in report.take(len(GRADED.levels))],
    )
    return FitResult(predictions, report)
