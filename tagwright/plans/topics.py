"""Topics of the question texts themselves, whatever tags their askers chose."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import extract_terms
from ..session import new_work_dir
from .workspace import workspace

PASSES = 40  # how often each text is read, on average
BATCH = 20_000  # texts in one step: beyond this many, a step samples them


def term_counts(rows: DataFrame, text: str, terms: list[str]) -> DataFrame:
    """``rows`` with ``counts``: how often each of ``terms`` occurs in ``text``."""
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="__terms", outputCol="counts")
    return counter.transform(rows.withColumn("__terms", extract_terms(F.col(text)))).drop("__terms")


def fit_topics(counts: DataFrame, n_topics: int = 20, seed: int = 0) -> LDAModel:
    """Latent Dirichlet allocation over ``counts``, by variational steps over samples of at most about BATCH texts."""
    counts = counts.select("counts").persist()
    try:
        share = min(1.0, BATCH / max(1, counts.count()))
        steps = round(PASSES / share) if share == 1 else max(PASSES, round(2 / share))
        lda = LDA(k=n_topics, seed=seed, featuresCol="counts", optimizer="online", maxIter=steps, subsamplingRate=share, learningOffset=10.0)
        return lda.fit(counts)
    finally:
        counts.unpersist()


def topic_terms(model: LDAModel) -> np.ndarray:
    """Each topic's probability of each term, one row for each topic."""
    weights = model.topicsMatrix().toArray().T
    return weights / weights.sum(axis=1, keepdims=True)


def question_topics(spark: SparkSession, folder: str, n_topics: int = 20, seed: int = 0, shares: str | None = None) -> DataFrame:
    """Learn topics from the training texts; list every topic's probability of every vocabulary term.

    The topic shares of every text, held-out ones included, are written to ``shares``: question_id and an array
    with one share for each topic, all 0 for a text without a known term.  No text or no term gives no topics.
    """
    ws = workspace(spark, folder)
    rows, schema = ws.training().rows, "topic int, term string, probability double"
    terms = list(ws.features().vocabulary.terms)
    if not terms or rows.where("not held_out").isEmpty():
        return spark.createDataFrame([], schema)
    counts = term_counts(rows.select("question_id", "held_out", "combined_text"), "combined_text", terms)
    model = fit_topics(counts.where("not held_out"), n_topics, seed)
    model.setTopicDistributionCol("mixture")
    mixed = model.transform(counts).select("question_id", vector_to_array("mixture").alias("shares"))
    mixed.write.parquet(shares or os.path.join(new_work_dir(spark, "topics"), "shares"))
    found = topic_terms(model)
    return spark.createDataFrame([(k, t, float(p)) for k, row in enumerate(found) for t, p in zip(terms, row)], schema)
