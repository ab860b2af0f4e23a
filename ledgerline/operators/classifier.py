"""A trainable offline second tier: learn accounts from rule-categorized lines.

Features are the normalized description's word tokens, each also crossed
with the amount's sign (the rules' sign correction makes the account depend
on both), hashed into a fixed-size vector. The model is Spark MLlib's
multinomial Naive Bayes: training is one distributed aggregation of feature
counts per account, and prediction is a map over the lines, so both scale
with the data and the model's size is fixed by the hash width and the
number of accounts.

Labels are the rule-categorized lines whose line_id is not a multiple of 5;
the multiples of 5 are held out to measure accuracy, and the pending lines
(left Uncategorized by the rules) are the lines to predict.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.constants import BY_RULES, UNCATEGORIZED
from ledgerline.functions.text import normalize_description

HASH_FEATURES = 1 << 16


def with_features_input(lines: DataFrame) -> DataFrame:
    """Adds `tokens`: description words, the sign, and each word crossed with the sign."""
    words = F.filter(F.split(normalize_description(F.col("description")), r"[^\p{L}\p{N}]+"),
                     lambda w: F.length(w) > 0)
    sign = F.when(F.col("amount") >= 0, F.lit("IN")).otherwise(F.lit("OUT"))
    crossed = F.transform(words, lambda w: F.concat(sign, F.lit(":"), w))
    tokens = F.concat(F.coalesce(words, F.array().cast("array<string>")),
                      F.coalesce(crossed, F.array().cast("array<string>")),
                      F.array(F.concat(F.lit("SIGN:"), sign)))
    return lines.withColumn("tokens", tokens)


def split_for_training(categorized: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(labels, holdout, pending) from the categorized lines."""
    ruled = (F.col("categorized_by") == BY_RULES) & (F.col("account") != UNCATEGORIZED)
    held = F.col("line_id") % 5 == 0
    return (categorized.filter(ruled & ~held), categorized.filter(ruled & held),
            categorized.filter(F.col("account") == UNCATEGORIZED))


def train(labels: DataFrame):
    """Fit the token-hashing Naive Bayes pipeline on labelled lines."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="account", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])
    return pipeline.fit(with_features_input(labels))


def predict(model, lines: DataFrame) -> DataFrame:
    """line_id, predicted_account and score (the predicted account's probability)."""
    labels = model.stages[0].labels
    scored = model.transform(with_features_input(lines).drop("label"))
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_account", labels=labels).transform(scored)
    return decoded.select("line_id", "predicted_account",
                          F.array_max(vector_to_array("probability")).alias("score"))


def account_classifier(categorized: DataFrame) -> DataFrame:
    """Train on rule-categorized lines; predict held-out and pending lines."""
    labels, holdout, pending = split_for_training(categorized)
    model = train(labels)
    return (predict(model, holdout).withColumn("split", F.lit("holdout"))
            .unionByName(predict(model, pending).withColumn("split", F.lit("pending")))
            .select("line_id", "split", "predicted_account", "score"))
