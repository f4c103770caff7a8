"""Classifiers trained on the human-labelled comments with Spark ML.

A text's features are hashed counts of its lower-cased words (from the cleaned
text) and of its particle-stripped noun tokens, so Korean words match across
particles. Sentiment uses multinomial Naive Bayes whose smoothing is chosen by
3-fold cross-validation on the training rows; emotion, with 28 classes and
sparser evidence, a multinomial logistic regression on binary features. Both
train on the labelled rows whose ``sample_id`` is not a multiple of five and
report accuracy on the others, which take no part in training or tuning. Training and prediction are distributed ML
pipeline stages; the fitted pipeline and its held-out accuracy are saved.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.text import EDGE_WS, capitalize, clean_text, noun_tokens, words
from trendlens.operators.comments import IDENTITY
from trendlens.session import new_model_dir
from trendlens.sources.tables import Tables

SENTIMENT_LABELS = ["Positive", "Negative", "Neutral"]
EMOTION_LABELS = [
    "Admiration", "Amusement", "Anger", "Annoyance", "Approval", "Caring", "Confusion", "Curiosity",
    "Desire", "Disappointment", "Disapproval", "Disgust", "Embarrassment", "Excitement", "Fear",
    "Gratitude", "Grief", "Joy", "Love", "Nervousness", "Optimism", "Pride", "Realization", "Relief",
    "Remorse", "Sadness", "Surprise", "Neutral",
]
HASH_FEATURES = 1 << 16
# A model below this held-out accuracy is reported with a warning.
LEAST_ACCURACY = {"sentiment": 0.70, "emotion": 0.55}


def tidy_label(col: F.Column) -> F.Column:
    """Trim white space and capitalize a human label."""
    return capitalize(F.regexp_replace(col, EDGE_WS, ""))


def with_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Adds ``tokens``: lower-cased words plus particle-stripped stems."""
    clean = clean_text(F.col(text_col))
    stems = F.transform(noun_tokens(clean), lambda t: F.concat(F.lit("n:"), F.lower(t)))
    return df.withColumn("tokens", F.concat(words(F.lower(clean)), stems))


def _labels(target: str) -> list[str]:
    return SENTIMENT_LABELS if target == "sentiment" else EMOTION_LABELS


def _pipeline(target: str, alike: bool = False) -> Pipeline:
    """The untrained stages; ``alike`` says that all training rows have the same tokens."""
    if target == "sentiment":
        tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES)
        clf = NaiveBayes(smoothing=0.3, modelType="multinomial")
    else:
        # Only features that vary in the training rows get a weight. Without the others the
        # weights are stored densely, so a prediction looks up its own words' weights
        # instead of going through those of all words.
        tf = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=HASH_FEATURES, binary=True)
        varying = VarianceThresholdSelector(featuresCol="hashed", outputCol="features", varianceThreshold=0.0)
        clf = LogisticRegression(maxIter=100, regParam=0.02, family="multinomial")
        return Pipeline(stages=[tf, clf.setFeaturesCol("hashed")] if alike else [tf, varying, clf])
    return Pipeline(stages=[tf, clf])


@dataclass
class TrainedClassifier:
    target: str
    model: PipelineModel
    accuracy: float


def train(labelled: DataFrame, target: str) -> TrainedClassifier:
    """Train on sample_id % 5 != 0; measure accuracy on sample_id % 5 == 0."""
    allowed = _labels(target)
    rows = labelled.select("sample_id", "text", tidy_label(F.col(target)).alias("gold")).where(F.col("gold").isin(*allowed))
    # Labels are indexed by their place in the fixed label list, so a label
    # missing from the training rows still has its index.
    index = (F.array_position(F.lit(allowed), F.col("gold")) - 1).cast("double")
    rows = with_tokens(rows, "text").withColumn("label", index).persist()
    training = rows.where(F.col("sample_id") % 5 != 0)
    pipeline = _pipeline(target, training.select(F.array_sort(F.array_distinct("tokens"))).distinct().limit(2).count() < 2)
    if target == "sentiment":
        nb = pipeline.getStages()[-1]
        grid = ParamGridBuilder().addGrid(nb.smoothing, [0.1, 0.2, 0.3, 0.5, 1.0]).build()
        evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
        tuned = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=3, seed=5)
        model = tuned.fit(training).bestModel
    else:
        model = pipeline.fit(training)
    held_out = model.transform(rows.where(F.col("sample_id") % 5 == 0))
    accuracy = held_out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
    rows.unpersist()
    return TrainedClassifier(target, model, float(accuracy))


def predict(trained: TrainedClassifier, comments: DataFrame) -> DataFrame:
    """One predicted label per distinct comment identity with non-NULL text."""
    distinct = comments.where(F.col("text_display").isNotNull()).select(*IDENTITY).distinct()
    scored = trained.model.transform(with_tokens(distinct, "text_display"))
    name = F.element_at(F.lit(_labels(trained.target)), F.col("prediction").cast("int") + 1)
    return scored.select(*IDENTITY, name.alias(trained.target))


def save(trained: TrainedClassifier, path: str) -> None:
    """Save the fitted pipeline in ``path``, which must not exist yet, and its
    held-out accuracy beside it."""
    trained.model.save(path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(trained.target, trained.accuracy)], "target string, held_out_accuracy double").coalesce(1).write.json(
        f"{path}_metrics"
    )


def learned_labels(spark: SparkSession, tables_dir: str, target: str, model_dir: str | None = None) -> tuple[DataFrame, float]:
    t = Tables(spark, tables_dir)
    trained = train(t.labelled, target)
    save(trained, model_dir or new_model_dir(spark, f"learned_{target}"))
    log = logging.getLogger(__name__)
    report = log.info if trained.accuracy >= LEAST_ACCURACY[target] else log.warning
    report("learned_%s held-out accuracy: %.4f (at least %.2f expected)", target, trained.accuracy, LEAST_ACCURACY[target])
    return predict(trained, t.comments), trained.accuracy


def run_learned_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learned_labels(spark, tables_dir, "sentiment")[0]


def run_learned_emotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learned_labels(spark, tables_dir, "emotion")[0]
