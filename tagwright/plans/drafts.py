"""Tags predicted for drafts of questions, against those their askers gave when they posted them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import tags as tf
from ..operators import model as mo
from ..session import new_work_dir, prepare, spread
from ..sources import bundle, table_path
from ..sources.schemas import DRAFT_REQUESTS, read_strict
from . import pipeline as pl
from .workspace import workspace


def last_valid_drafts(drafts: DataFrame) -> DataFrame:
    """(question_id, request_id, received_at, question): the last usable request for each question; later tries replace earlier ones."""
    valid = pl.parse_requests(drafts.where("question_id is not null"), ("question_id", "received_at")).where("valid")
    last = F.max_by(F.struct("request_id", "received_at", "question"), F.struct("received_at", "request_id"))
    return valid.groupBy("question_id").agg(last.alias("r")).select("question_id", "r.*")


def compare_tags(
    spark: SparkSession, drafts: DataFrame, current: DataFrame, trained_on: DataFrame, model: mo.LinearModel, lex
) -> DataFrame:
    """Predicted and given tags of every question in ``current`` (question_id, tags) that had a usable draft."""
    posted = last_valid_drafts(drafts).join(current, "question_id")
    scored = pl.predict_questions(spark, posted.withColumnRenamed("tags", "given"), model, lex, "question_id", carry=("request_id", "received_at", "given"))
    given = tf.decode(tf.binarize(tf.split_tags(F.col("given")), model.classes), model.classes)
    seen = trained_on.select("question_id").distinct().withColumn("seen", F.lit(True))
    out = scored.withColumn("given_tags", given).withColumnRenamed("tags", "pred_tags").join(seen, "question_id", "left")
    both, either = F.size(F.array_intersect("pred_tags", "given_tags")), F.size(F.array_union("pred_tags", "given_tags"))
    return out.select(
        "question_id", "request_id", F.to_date("received_at").alias("day"), "pred_tags", "given_tags", both.alias("n_both"),
        F.when(either > 0, both / either).alias("jaccard"), F.coalesce("seen", F.lit(False)).alias("trained_on"),
    )


def daily_agreement(compared: DataFrame) -> DataFrame:
    """(day, n_questions, jaccard): mean agreement over the questions that the model was not trained on."""
    new = compared.where("not trained_on and jaccard is not null")
    return new.groupBy("day").agg(F.count("*").alias("n_questions"), F.avg("jaccard").alias("jaccard"))


def predicted_vs_given_tags(spark: SparkSession, folder: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Agreement of predicted and given tags for each posted draft.

    Writes the tables ``questions`` (which is returned) and ``days`` to the new folder ``out``.  The model is that of the bundle
    at ``model_path``, or else a newly learnt one.
    """
    prepare(spark)
    ws = workspace(spark, folder)
    model = bundle.load(spark, bundle.resolve(spark, model_path) if model_path else ws.published("trained"))
    drafts = spread(read_strict(spark, table_path(folder, "draft_requests"), DRAFT_REQUESTS), "request_id")
    trained_on = ws.training().rows.where("not held_out")
    out = out or new_work_dir(spark, "draft-agreement")
    compare_tags(spark, drafts, ws.current("tags"), trained_on, model, ws.lexicon()).write.parquet(os.path.join(out, "questions"))
    compared = spark.read.parquet(os.path.join(out, "questions"))
    daily_agreement(compared).write.parquet(os.path.join(out, "days"))
    return compared
