"""A quality classifier on TF-IDF features: logistic regression on hashed, unit-length vectors.

Features, training and scoring are Spark ML jobs. Documents stay whole from text to vector, so only the
counts of documents per feature are shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.operators.text import record_tokens


def hashed_features(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text", num_features: int = 1 << 18) -> DataFrame:
    """``doc, features``: TF-IDF of the lower-cased filtered tokens of each text, hashed into ``num_features`` slots.

    Vectors have length one; documents without tokens, null texts included, get zeros.
    """
    tokens = record_tokens(docs.select(doc_col, text_col), text_col=text_col).select(doc_col, F.transform("tokens", F.lower).alias("tokens"))
    counts = HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="counts").transform(tokens)
    weighted = IDF(inputCol="counts", outputCol="weights").fit(counts).transform(counts)
    return Normalizer(inputCol="weights", outputCol="features").transform(weighted).select(doc_col, "features")


def train_and_score(features: DataFrame, labels: DataFrame, doc_col: str = "doc_id", label_col: str = "quality",
                    reg: float = 0.01, iterations: int = 50):
    """Fit on labelled documents, score all: ``doc, label, probability, prediction``; returns (scores, model)."""
    data = features.join(labels.select(doc_col, F.col(label_col).cast("double").alias("label")), doc_col, "left")
    model = LogisticRegression(maxIter=iterations, regParam=reg).fit(data.where(F.col("label").isNotNull()))
    out = model.transform(data)
    return out.select(doc_col, F.col("label").cast("int").alias(label_col),
                      vector_to_array("probability")[1].alias("probability"),
                      F.col("prediction").cast("int").alias("prediction")), model
