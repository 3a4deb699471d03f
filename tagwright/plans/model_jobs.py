"""Model jobs over a folder of source tables: fit, publish, load, score, evaluate."""

from __future__ import annotations

import dataclasses
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import tags as tf
from ..operators import model as mo
from ..operators.passes import PassLog, rows_id
from ..session import new_work_dir, prepare, spread
from ..sources import bundle
from . import pipeline as pl
from .workspace import workspace

EDGE = 1e-4  # margins this close to 0 may fall on either side of the decision


# ------------------------------------------------------------------ fit and bundle


def _coef_rows(model: mo.LinearModel):
    for c, tag in enumerate(model.classes):
        for i, term in enumerate(model.terms):
            yield (tag, term, float(model.coef[i, c]))
        yield (tag, None, float(model.intercept[c]))


def fit_one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of one L2 logistic regression per class; term null holds the intercept."""
    model = workspace(spark, folder).trained()
    return spark.createDataFrame(list(_coef_rows(model)), "tag string, term string, coef double")


class Stopped(RuntimeError):
    """A fit was stopped on purpose."""


class StoppingLog(PassLog):
    """Stops the fit after some passes, as a crash would."""

    def __init__(self, *args, stop_after: int):
        super().__init__(*args)
        self.stop_after = stop_after

    def passed(self, objective: np.ndarray) -> None:
        super().passed(objective)
        if self.at == self.stop_after:
            raise Stopped


def resume_tag_training(spark: SparkSession, folder: str, work: str | None = None, stop_after: int = 4) -> DataFrame:
    """A drill: stop a fit after a few passes, go on from what was stored, and publish the finished model.

    Lists each class's objective where the second run took over, and at its end.
    """
    ws = workspace(spark, folder)
    data, feats, p = ws.training(), ws.features(), ws.params
    pl.check_trainable(data, feats)
    root = os.path.join(work or new_work_dir(spark, "fit"), "passes")
    used = pl.labels_frame(feats.vectors.where("not held_out"), data.classes).select("question_id", "idx", "val", "labels")
    fit = f"{rows_id(used)} {data.classes} {p.c} {p.max_iter}"
    try:
        pl.train_model(spark, data, feats, p.c, p.max_iter, log=StoppingLog(spark, root, fit, stop_after=stop_after))
    except Stopped:
        pass
    log = PassLog(spark, root, fit)
    model = pl.train_model(spark, data, feats, p.c, p.max_iter, log=log)
    run = pl.TrainedRun(data, feats, model, p)
    bundle.publish(spark, model, os.path.join(ws.root, "bundles-resumed"), pl.settings_row(run, ws.snapshot().count()), feats.vocab)
    stopped = log.resumed_from if log.resumed_from is not None else model.info["objective"]
    rows = [(t, float(a), float(b)) for t, a, b in zip(model.classes, stopped, model.info["objective"])]
    return spark.createDataFrame(rows, "tag string, objective_stopped double, objective double")


def train_tag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train from the snapshot, publish the bundle, and list the classes learnt."""
    ws = workspace(spark, folder)
    ws.publish("trained")
    model = ws.trained()
    pos = model.info.get("n_positive", [0] * len(model.classes))
    rows = [(t, i, int(pos[i]), float(model.intercept[i])) for i, t in enumerate(model.classes)]
    return spark.createDataFrame(rows, "tag string, tag_index int, n_positive bigint, intercept double")


def refresh_tag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild: extract, train from the written snapshot, publish a new version."""
    ws = workspace(spark, folder)
    path, run = pl.refresh_model(spark, folder, os.path.join(ws.root, "refresh"), ws.params)
    return spark.read.parquet(os.path.join(path, "settings"))


def publish_model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Write the learnt model as a new bundle version, and count the rows of its tables."""
    path = workspace(spark, folder).publish("trained")
    tables = bundle.read_tables(spark, path)
    rows = [(name, tables[name].count()) for name in bundle.TABLES]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def load_model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of a published bundle with their coefficient counts (refuses incomplete bundles)."""
    path = workspace(spark, folder).published("trained")
    t = bundle.read_tables(spark, path)
    n_coef = t["coefficients"].groupBy("tag").agg(F.count(F.lit(1)).alias("n_coef"))
    return t["classes"].join(n_coef, "tag", "left").select(
        "tag", "tag_index", "intercept", F.coalesce("n_coef", F.lit(0)).cast("long").alias("n_coef")
    )


def model_roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the written model against those of the reloaded bundle."""
    ws = workspace(spark, folder)
    model = ws.trained()
    reloaded = bundle.load(spark, ws.published("trained"))
    held = ws.features().vectors.where("held_out")
    a = pl.score_vectors(held, model).select("question_id", F.col("tags").alias("a"))
    b = pl.score_vectors(held, reloaded).select("question_id", F.col("tags").alias("b"))
    return a.join(b, "question_id").select("question_id", (F.col("a") == F.col("b")).alias("same"))


# ------------------------------------------------------------------ fixed-weight scoring


def predict_labels(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return pl.score_vectors(ws.features().vectors, ws.fixed_model()).select("question_id", "tags")


def question_margins(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    model = ws.fixed_model()
    m = mo.score_margins(ws.features().vectors, model)
    names = F.array(*[F.lit(c) for c in model.classes])
    pairs = F.arrays_zip(names.alias("tag"), F.col("margins").alias("margin"))
    out = m.select("question_id", F.explode(pairs).alias("p"))
    return out.select("question_id", "p.tag", "p.margin", (F.col("p.margin") > 0).alias("predicted"))


def model_for_scoring(spark: SparkSession, folder: str, which: str, model_path: str | None = None) -> mo.LinearModel:
    """The model of a stored bundle, or one built from the folder's questions if no ``model_path`` is given.

    ``model_path`` is a bundle version, or a folder of versions whose newest complete one
    counts.  With it, no question is read and nothing is trained.
    """
    prepare(spark)
    return bundle.load(spark, bundle.resolve(spark, model_path) if model_path else workspace(spark, folder).published(which))


def scored_requests(
    spark: SparkSession, folder: str, which: str, model_path: str | None, clean_markup: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every request scored by a bundle (loaded once), with the columns of ``carry``."""
    model = model_for_scoring(spark, folder, which, model_path)
    req = pl.parse_requests(spread(pl.scan_requests(spark, folder), "request_id")).select("request_id", "question", *carry)
    return pl.predict_questions(spark, req, model, pl.lexicon(spark, folder), "request_id", clean_markup, carry)


def serve_latest_bundle(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Tags of every request by the model last published to ``models`` (or else ``folder``), and its version."""
    prepare(spark)
    model = bundle.load_from_registry(spark, models or folder)
    requests = pl.parse_requests(spread(pl.scan_requests(spark, folder), "request_id"))
    scored = pl.predict_questions(spark, requests, model, pl.lexicon(spark, folder), "request_id")
    return scored.select("request_id", F.lit(model.info["settings"]["version"]).alias("version"), "tags")


def predict_tags_cleaned(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Tags of every request, by the bundle at ``model_path`` or else by the fixed-weight model."""
    return scored_requests(spark, folder, "fixed", model_path).select("request_id", "tags")


def predict_tags_trained(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Tags of every request and their number, by the bundle at ``model_path`` or else by a newly learnt model."""
    out = scored_requests(spark, folder, "trained", model_path)
    return out.select("request_id", "tags", F.size("tags").alias("n_tags")).withColumn(
        "n_tags", F.when(F.col("tags").isNotNull(), F.col("n_tags")).cast("int")
    )


def predict_tags_batch(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Raw request text scored as the service does, without markup cleaning."""
    return scored_requests(spark, folder, "trained", model_path, clean_markup=False).select("request_id", "tags")


def tag_response_json(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The service response shape: {"tags":[[...]]}, null for an invalid request."""
    scored = predict_tags_cleaned(spark, folder, model_path)
    body = F.to_json(F.struct(F.array(F.col("tags")).alias("tags")))
    return scored.select("request_id", F.when(F.col("tags").isNotNull(), body).alias("response"))


# ------------------------------------------------------------------ evaluation


def _heldout(ws, model=None) -> DataFrame:
    model = model or ws.trained()
    held = ws.features().vectors.where("held_out")
    scored = pl.score_vectors(held, model)
    classes = model.classes
    truth = held.select("question_id", tf.decode(tf.binarize(F.col("tags"), classes), classes).alias("true_tags"))
    return truth.join(scored.select("question_id", F.col("tags").alias("pred_tags"), "margins"), "question_id")


def heldout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _heldout(workspace(spark, folder)).select("question_id", "true_tags", "pred_tags")


def _per_class(h: DataFrame, classes: list[str]) -> DataFrame:
    names = F.array(*[F.lit(c) for c in classes])
    cells = h.select(
        F.explode(
            F.transform(
                names,
                lambda t: F.struct(
                    t.alias("tag"),
                    F.array_contains("true_tags", t).alias("y"),
                    F.array_contains("pred_tags", t).alias("p"),
                ),
            )
        ).alias("c")
    )
    return cells.groupBy(F.col("c.tag").alias("tag")).agg(
        F.count(F.when(F.col("c.y") & F.col("c.p"), 1)).alias("tp"),
        F.count(F.when(~F.col("c.y") & F.col("c.p"), 1)).alias("fp"),
        F.count(F.when(F.col("c.y") & ~F.col("c.p"), 1)).alias("fn"),
    )


def _ratios(df: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return df.select(
        "tag",
        "tp",
        "fp",
        "fn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).alias("f1"),
    )


def evaluate_tag_model(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    classes = ws.trained().classes
    if not classes:
        return spark.createDataFrame([], "tag string, tp bigint, fp bigint, fn bigint, precision double, recall double, f1 double")
    return _ratios(_per_class(_heldout(ws), classes))


def _summary(ws, model) -> dict:
    classes = model.classes
    h = _heldout(ws, model).persist()
    try:
        per = _ratios(_per_class(h, classes)).collect() if classes else []
        tot = h.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("true_tags") == F.col("pred_tags"), 1)).alias("exact"),
            F.count(F.when(F.size("pred_tags") == 0, 1)).alias("empty"),
        ).first()
        # Baseline: predict only the class with most training positives (ties by name).
        pos = model.info.get("n_positive") or [0] * len(classes)
        best = sorted(range(len(classes)), key=lambda i: (-pos[i], classes[i]))[0] if classes else None
        base = h.agg(
            F.count(F.when(F.array_contains("true_tags", classes[best]), 1)).alias("tp"),
            F.count(F.when(~F.array_contains("true_tags", classes[best]), 1)).alias("fp"),
            F.sum(F.size("true_tags")).alias("n_true"),
        ).first() if classes else None
    finally:
        h.unpersist()
    n = tot["n"]
    TP = sum(r["tp"] for r in per)
    FP = sum(r["fp"] for r in per)
    FN = sum(r["fn"] for r in per)
    f1s = [r["f1"] for r in per if r["f1"] is not None]
    micro = (2 * TP / (2 * TP + FP + FN)) if (2 * TP + FP + FN) else None
    base_micro = None
    if base is not None:
        btp, bfp = base["tp"], base["fp"]
        bfn = (base["n_true"] or 0) - btp
        base_micro = (2 * btp / (2 * btp + bfp + bfn)) if (2 * btp + bfp + bfn) else None
    cells = n * len(classes)
    return {
        "n_test": n,
        "micro_f1": micro,
        "macro_f1": (sum(f1s) / len(f1s)) if f1s else None,
        "subset_accuracy": (tot["exact"] / n) if n else None,
        "hamming_loss": ((FP + FN) / cells) if cells else None,
        "empty_share": (tot["empty"] / n) if n else None,
        "baseline_micro_f1": base_micro,
    }


SUMMARY_SCHEMA = (
    "n_test bigint, micro_f1 double, macro_f1 double, subset_accuracy double, hamming_loss double, "
    "empty_share double, baseline_micro_f1 double"
)


def evaluate_tag_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    s = _summary(ws, ws.trained())
    return spark.createDataFrame([tuple(s[k.split()[0]] for k in SUMMARY_SCHEMA.split(", "))], SUMMARY_SCHEMA)


def suggest_missing_tags(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    model = ws.trained()
    scored = pl.score_vectors(ws.features().vectors, model)
    names = F.array(*[F.lit(c) for c in model.classes])
    given = ws.features().vectors.select("question_id", F.col("tags").alias("given"))
    pairs = scored.join(given, "question_id").select(
        "question_id", "given", F.explode(F.arrays_zip(names.alias("tag"), F.col("margins").alias("margin"))).alias("p")
    )
    return pairs.where((F.col("p.margin") > 0) & ~F.array_contains("given", F.col("p.tag"))).select(
        "question_id", "p.tag", "p.margin"
    )


def tag_untagged_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict tags for snapshot rows that carry no frequent tag (the rows training drops)."""
    ws = workspace(spark, folder)
    model = ws.trained()
    lex = ws.lexicon()
    from ..operators.text import with_combined_text

    snap = ws.snapshot()
    top = ws.top_list()
    untagged = snap.where(F.size(tf.keep_tags(tf.split_tags(F.col("tags")), top)) == 0)
    text = with_combined_text(untagged, lex, "text").select("question_id", "text")
    scored = mo.score_texts(text, model, "question_id", "text")
    return scored.select("question_id", mo.predicted_tags(F.col("margins"), model.classes).alias("tags"))


def tune_regularization(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    rows = []
    for c in (0.1, 1.0, 10.0):
        model = ws.trained(c)
        s = _summary(ws, model)
        pos = np.array(model.info.get("n_positive") or [])
        n = model.info.get("n_train", 0)
        varying = [i for i in range(len(model.classes)) if 0 < pos[i] < n] if len(pos) else []
        norms = [float(np.linalg.norm(model.coef[:, i])) for i in varying]
        rows.append((float(c), s["micro_f1"], s["macro_f1"], (sum(norms) / len(norms)) if norms else None))
    return spark.createDataFrame(rows, "c double, micro_f1 double, macro_f1 double, mean_coef_norm double")


def tag_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The model of six months earlier against the current one, on today's held-out rows.

    Both models (each with its own classes and vocabulary) score the current
    held-out texts; per class of either model: whether each model has it, its
    intercepts, and its held-out F1 under each model (null where a model lacks
    the class).  status is added, removed or kept.  A refresh that loses F1 on
    kept classes, or drops classes still in use, deserves a look before it goes
    live.
    """
    ws = workspace(spark, folder)
    six_months_ago = (pd.Timestamp(ws.params.as_of) - pd.DateOffset(months=6)).date()
    new = ws.trained()
    old = ws.trained_for(dataclasses.replace(ws.params, as_of=six_months_ago))
    held = ws.training().rows.where("held_out").select("question_id", F.array_distinct("tags").alias("true_tags"))
    texts = ws.training().rows.where("held_out").select("question_id", "combined_text")

    def f1_per_class(model, suffix):
        scored = mo.score_texts(texts, model, "question_id", "combined_text")
        pred = scored.select("question_id", mo.predicted_tags(F.col("margins"), model.classes).alias("pred_tags"))
        h = held.join(pred, "question_id")
        per = _ratios(_per_class(h, model.classes)).select("tag", F.col("f1").alias(f"f1_{suffix}"))
        b = spark.createDataFrame(
            [(t, float(model.intercept[i])) for i, t in enumerate(model.classes)], f"tag string, intercept_{suffix} double"
        )
        return b.join(per, "tag", "left").withColumn(f"in_{suffix}", F.lit(True))

    out = f1_per_class(old, "old").join(f1_per_class(new, "new"), "tag", "full")
    in_old = F.coalesce(F.col("in_old"), F.lit(False))
    in_new = F.coalesce(F.col("in_new"), F.lit(False))
    status = F.when(in_old & in_new, "kept").when(in_new, "added").otherwise("removed")
    return out.select(
        "tag", in_old.alias("in_old"), in_new.alias("in_new"), "intercept_old", "intercept_new", "f1_old", "f1_new",
        status.alias("status"),
    )
