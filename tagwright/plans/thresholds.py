"""A decision threshold for each class, chosen on validation rows and stored with the model."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model as mo
from ..operators.ranking import running_sums
from ..sources import bundle
from . import pipeline as pl
from .workspace import workspace

TEST_BELOW, VALID_BELOW = 20, 40


def f1(both, predicted, given):
    """2 * both / (predicted + given) over counts, null where nothing is predicted or given."""
    return F.when(predicted + given > 0, 2 * both / (predicted + given))


def best_thresholds(cells: DataFrame) -> DataFrame:
    """(tag, n_valid, threshold, f1_valid): the margin from which on predicting each tag gives the best F1.

    ``cells`` has tag, margin and given (0 or 1).  Every margin is tried: counts of rows at or above it are
    running sums over the margins in falling order.  Of equal F1 the greatest margin wins.  A tag that no row
    has gets threshold 0 and no F1.
    """
    margins = cells.groupBy("tag", "margin").agg(F.sum("given").alias("both"), F.count("*").alias("predicted"))
    total = cells.groupBy("tag").agg(F.sum("given").alias("n_valid"))
    tried = running_sums(margins, "tag", F.desc("margin"), ["both", "predicted"]).join(total, "tag")
    quality = f1(F.col("both"), F.col("predicted"), F.col("n_valid"))
    best = tried.groupBy("tag", "n_valid").agg(F.max(F.struct(quality.alias("f1"), "margin")).alias("best"))
    known = F.col("n_valid") > 0
    return best.select(
        "tag", "n_valid", F.when(known, F.col("best.margin")).otherwise(0.0).alias("threshold"), F.when(known, F.col("best.f1")).alias("f1_valid")
    )


def tune_tag_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Thresholds of all classes with their F1 on validation rows, and on test rows against the common cut at 0.

    The model is fitted on the rows that are in neither set, and published with its thresholds;
    jobs that score with that version use them.
    """
    ws = workspace(spark, folder)
    data, feats = ws.training(), ws.features()
    pl.check_trainable(data, feats)
    model = pl.train_model(spark, data, feats, ws.params.c, ws.params.max_iter, rows=f"bucket >= {VALID_BELOW}")
    held = feats.vectors.where(F.col("bucket") < VALID_BELOW)
    names = F.array(*[F.lit(c) for c in model.classes])
    cells = (
        mo.score_margins(held, model)
        .join(data.rows.select("question_id", "bucket", "tags"), "question_id")
        .select("bucket", "tags", F.explode(F.arrays_zip(names.alias("tag"), F.col("margins").alias("margin"))).alias("cell"))
        .select("bucket", "cell.tag", "cell.margin", F.array_contains("tags", F.col("cell.tag")).cast("long").alias("given"))
    )
    chosen = best_thresholds(cells.where(F.col("bucket") >= TEST_BELOW))
    rows = {r["tag"]: r for r in chosen.collect()}  # one for each class
    model.thresholds = np.array([rows[t]["threshold"] if t in rows else 0.0 for t in model.classes])

    listed = [(t, *((r["n_valid"], r["threshold"], r["f1_valid"]) if (r := rows.get(t)) else (0, 0.0, None))) for t in model.classes]
    classes = spark.createDataFrame(listed, "tag string, n_valid bigint, threshold double, f1_valid double")
    tested = cells.where(F.col("bucket") < TEST_BELOW).join(F.broadcast(classes.select("tag", "threshold")), "tag")
    scores = {}
    for name, predicted in (("f1_default", F.col("margin") > 0), ("f1_tuned", F.col("margin") >= F.col("threshold"))):
        scores[name] = f1(F.count_if(predicted & (F.col("given") == 1)), F.count_if(predicted), F.sum("given"))
    tested = tested.groupBy("tag").agg(*[v.alias(k) for k, v in scores.items()])

    n_train = model.info["n_train"]
    run = pl.TrainedRun(data, feats, model, ws.params)
    settings = pl.settings_row(run, ws.snapshot().count()) | {"n_train": n_train, "n_test": data.n_labelled - n_train}
    bundle.publish(spark, model, os.path.join(ws.root, "bundles-tuned"), settings, feats.vocab)
    return classes.join(tested, "tag", "left").select("tag", "n_valid", "threshold", "f1_valid", "f1_default", "f1_tuned")
