"""Classify review sentiment from text, using naive Bayes on hashed terms."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    element_at,
    lit,
    regexp_extract_all,
)

from starsift.functions.labels import POSITIVE
from starsift.functions.text import normalize_text
from starsift.operators.derive import with_sentiment
from starsift.storage.scratch import Scratch

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 2**17

# Matches a word along with any preceding negation, so that "not bad" is a single term.
_TERM_PATTERN = r"(?:not |never |no )?\p{L}++(?:'t \p{L}++)?"


def _with_terms(reviews: DataFrame) -> DataFrame:
    text = normalize_text(concat_ws(". ", "title", "text"))
    return reviews.withColumn("_terms", regexp_extract_all(text, lit(_TERM_PATTERN), 0))


def _fit(labelled: DataFrame) -> PipelineModel:
    class_counts = dict(sorted(labelled.groupBy("sentiment").count().collect()))
    if not class_counts:
        fallback_sql = f"SELECT *, '{POSITIVE}' AS predicted_sentiment FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=fallback_sql)])

    class_pos = array_position(lit(list(class_counts)), col("sentiment")).cast("int")
    weights = [
        sum(class_counts.values()) / len(class_counts) / count
        for count in class_counts.values()
    ]
    examples = _with_terms(labelled).select(
        "_terms",
        (class_pos - 1).alias("label"),
        element_at(lit(weights), class_pos).alias("weight"),
    )
    stages = [
        HashingTF(
            inputCol="_terms",
            outputCol="_features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(
            featuresCol="_features",
            weightCol="weight",
            predictionCol="_label",
            rawPredictionCol="",
            probabilityCol="",
        ),
        IndexToString(
            inputCol="_label",
            outputCol="predicted_sentiment",
            labels=list(class_counts),
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def train_sentiment_model(reviews: DataFrame, path: str) -> None:
    """Train a classifier on the titles and texts of rated reviews and save it to ``path``.

    Class weights are balanced to compensate for the rarity of neutral reviews.
    If the training set is empty, the model always predicts positive.
    """
    with Scratch(reviews.sparkSession) as scratch:
        model = _fit(
            scratch.store(with_sentiment(reviews).select("sentiment", "title", "text"))
        )
    model.write().overwrite().save(path)


def predict_sentiment(reviews: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_sentiment`` from title and text alone, using the model saved at ``path``."""
    predictions = PipelineModel.load(path).transform(_with_terms(reviews))
    return predictions.select(*reviews.columns, "predicted_sentiment")
