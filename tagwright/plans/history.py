"""Refreshes seen over time: the export as it stood, what changes between snapshots, and how models age."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import tags as tf
from ..operators import model as mo
from ..operators import select as se
from ..operators.text import with_combined_text
from ..session import checkpoint, new_work_dir, spread
from ..sources import bundle
from ..sources.schemas import SNAPSHOT_COLUMNS
from ..sources.snapshot import read_snapshot, write_snapshot
from . import pipeline as pl
from .workspace import workspace

CUTS = (dt.date(2023, 4, 1), dt.date(2023, 7, 1), dt.date(2023, 10, 1))
MONTHS = 3
REFRESHES = (dt.date(2023, 7, 31), dt.date(2023, 10, 31), dt.date(2024, 1, 31))


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_it_stood(questions: DataFrame, day: dt.date) -> DataFrame:
    """The rows that an export at the beginning of ``day`` (UTC) held: nothing created or changed since."""
    return questions.where((F.col("creation_date") < F.lit(midnight(day))) & (F.col("last_activity_date") < F.lit(midnight(day))))


# ------------------------------------------------------------------ changes between snapshots


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """(question_id, status, changed_columns) of every question that two snapshots don't hold alike; nulls are equal."""
    columns = [c for c in SNAPSHOT_COLUMNS if c != "question_id"]
    both = old.select("question_id", F.struct(*columns).alias("old")).join(
        new.select("question_id", F.struct(*columns).alias("new")), "question_id", "full"
    )
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    out = both.select("question_id", status.alias("status"), F.array_compact(F.array(*differs)).alias("changed"))
    return out.where((F.col("status") != "changed") | (F.size("changed") > 0)).select(
        "question_id", "status", F.when(F.col("status") == "changed", F.col("changed")).alias("changed_columns")
    )


def explain_changes(changes: DataFrame, old_export: DataFrame, new_export: DataFrame, p: pl.Params) -> DataFrame:
    """Add why a question entered or left the snapshot, from the narrow columns of both exports.

    ``p`` are the parameters of the newer snapshot.
    """
    known = old_export.select("question_id").distinct().withColumn("known", F.lit(True))
    current = se.current_versions(new_export, ["creation_date"], with_versions=False)
    seen = changes.join(known, "question_id", "left").join(current, "question_id", "left")
    added = F.when(F.col("known"), "now_qualifies").otherwise("new_question")
    removed = F.when(se.is_recent(p.as_of, p.days), "no_longer_qualifies").otherwise("aged_out")
    reason = F.when(F.col("status") == "added", added).when(F.col("status") == "removed", removed)
    return seen.select("question_id", "status", reason.alias("reason"), "changed_columns")


def snapshot_changes(spark: SparkSession, folder: str, before: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """What changed between the snapshot of the day ``before`` and that of the session's reference date, and why."""
    ws = workspace(spark, folder)
    root = new_work_dir(spark, "snapshot-changes")
    exports, snapshots = [], []
    for day in (before, se.as_date(ws.params.as_of)):
        exports.append(as_it_stood(ws.questions(), day + dt.timedelta(days=1)))
        rows = pl.snapshot_frame(exports[-1], dataclasses.replace(ws.params, as_of=day))
        snapshots.append(read_snapshot(spark, write_snapshot(rows, os.path.join(root, day.isoformat()))))
    return explain_changes(compare_snapshots(*snapshots), *exports, ws.params)


# ------------------------------------------------------------------ models over time


@dataclass
class Agreement:
    """Counts behind a micro F1: tags in both, given only, predicted only."""

    both: int = 0
    given: int = 0
    predicted: int = 0

    @property
    def f1(self) -> float | None:
        total = 2 * self.both + self.given + self.predicted
        return 2 * self.both / total if total else None


def train_as_of(spark: SparkSession, questions: DataFrame, lex, p: pl.Params) -> pl.TrainedRun | None:
    """The model that a refresh from ``questions`` gives, or None if no row is left to train on."""
    path = os.path.join(new_work_dir(spark, "snapshot-then"), "rows")
    snapshot = read_snapshot(spark, write_snapshot(pl.snapshot_frame(questions, p), path))
    data = pl.training_rows(spark, spread(snapshot, "question_id"), lex, p)
    if data.rows.where("not held_out").isEmpty():
        return None
    feats = pl.build_features(spark, data, p.max_features)
    return pl.TrainedRun(data, feats, pl.train_model(spark, data, feats, p.c, p.max_iter), p, path, snapshot.count())


def score_ages(model: mo.LinearModel, asked: DataFrame) -> dict[int, tuple[int, Agreement, Agreement]]:
    """By age: questions with a class of the model, its agreement with their tags, and that of the commonest class alone."""
    classes = model.classes
    common = min(zip(model.info["n_positive"], classes), key=lambda x: (-x[0], x[1]))[1]
    own = asked.withColumn("given", tf.decode(tf.binarize(F.col("tags"), classes), classes)).where(F.size("given") > 0)
    scored = mo.score_texts(own, model, "question_id", "text", carry=("age", "given"))
    pred = mo.predicted_tags(F.col("margins"), classes)
    counted = scored.select("age", "given", pred.alias("pred")).groupBy("age").agg(
        F.count("*").alias("n"),
        F.sum(F.size("given")).alias("given"),
        F.sum(F.size("pred")).alias("pred"),
        F.sum(F.size(F.array_intersect("given", "pred"))).alias("both"),
        F.count_if(F.array_contains("given", F.lit(common))).alias("common"),
    )
    agreement = lambda given, predicted, both: Agreement(both, given - both, predicted - both)
    return {
        r["age"]: (r["n"], agreement(r["given"], r["pred"], r["both"]), agreement(r["given"], r["n"], r["common"]))
        for r in counted.collect()  # at most one row for each age
    }


def backtest_tag_model(spark: SparkSession, folder: str, cuts: tuple[dt.date, ...] = CUTS, months: int = MONTHS) -> DataFrame:
    """How well models trained at past dates tag the questions asked in each month afterwards.

    Each model sees only what the export held at its date.  The questions asked afterwards are
    cleaned and normalised once for all models.
    """
    ws = workspace(spark, folder)
    lex = ws.lexicon()
    month = lambda c: F.year(c) * 12 + F.month(c)
    later = ws.current("creation_date", "answer_count", "score", "title", "body", "tags")
    asked = se.filter_quality(later, ws.params.answers_above, ws.params.score_above).where(
        F.col("creation_date") >= F.lit(midnight(min(cuts)))
    )
    wanted = [c.year * 12 + c.month + i for c in cuts for i in range(months)]
    asked = pl.clean_snapshot_text(asked.withColumn("month", month("creation_date")).where(F.col("month").isin(wanted)))
    asked = checkpoint(
        with_combined_text(asked, lex, "text").select("question_id", "month", tf.distinct_tags(F.col("tags")).alias("tags"), "text")
    )
    n_new = {r["month"]: r["count"] for r in asked.groupBy("month").count().collect()}
    rows = []
    for cut in cuts:
        first = cut.year * 12 + cut.month
        run = train_as_of(spark, as_it_stood(ws.questions(), cut), lex, dataclasses.replace(ws.params, as_of=cut))
        aged = asked.withColumn("age", F.col("month") - first + 1).where(F.col("age").between(1, months))
        scores = score_ages(run.model, aged) if run else {}
        n_train = run.model.info["n_train"] if run else 0
        for age in range(1, months + 1):
            n_test, own, common = scores.get(age, (0, Agreement(), Agreement()))
            rows.append((cut, age, n_train, n_new.get(first + age - 1, 0), n_test, own.f1, common.f1))
    return spark.createDataFrame(
        rows, "cut date, age int, n_train bigint, n_new bigint, n_test bigint, micro_f1 double, baseline_micro_f1 double"
    )


def agreement_on(rows: DataFrame, model: mo.LinearModel, classes: list[str]) -> Agreement:
    """Of a model's tags with those among ``classes`` that the rows (question_id, given, text) have."""
    given = rows.select("question_id", "text", tf.decode(tf.binarize(F.col("given"), classes), classes).alias("given"))
    scored = mo.score_texts(given, model, "question_id", "text", carry=("given",))
    pred = mo.predicted_tags(F.col("margins"), model.classes, model.thresholds)
    n = scored.select("given", pred.alias("pred")).agg(
        *[F.coalesce(F.sum(F.size(x)), F.lit(0)) for x in (F.array_intersect("given", "pred"), "given", "pred")]
    ).first()
    return Agreement(n[0], n[1] - n[0], n[2] - n[0])


def gated_model_refresh(
    spark: SparkSession, folder: str, days: tuple[dt.date, ...] = REFRESHES, bundles: str | None = None
) -> DataFrame:
    """Refresh the model at each date, and put the new version into service unless it does worse on its held-out rows.

    Every candidate is a version of its own under ``bundles``; scoring jobs that are given this folder load the one
    in service.  A refresh that fails changes nothing.
    """
    ws = workspace(spark, folder)
    lex = ws.lexicon()
    bundles = bundles or os.path.join(new_work_dir(spark, "gated"), "bundles")
    rows = []
    for day in days:
        live = bundle.promoted_version(spark, bundles)
        serving = bundle.load(spark, live) if live else None
        run = train_as_of(spark, as_it_stood(ws.questions(), day + dt.timedelta(days=1)), lex, dataclasses.replace(ws.params, as_of=day))
        n_test, scores, promoted = 0, [None, None], False
        if run:
            path = bundle.publish(spark, run.model, bundles, pl.settings_row(run, run.n_snapshot), run.feats.vocab)
            given = read_snapshot(spark, run.snapshot_path).select("question_id", tf.distinct_tags(F.col("tags")).alias("given"))
            held = run.data.rows.where("held_out").select("question_id", F.col("combined_text").alias("text")).join(given, "question_id")
            n_test = held.count()
            classes = sorted({*run.model.classes, *(serving.classes if serving else ())})
            scores = [agreement_on(held, m, classes).f1 if m else None for m in (run.model, serving)]
            promoted = None in scores or scores[0] >= scores[1]
            if promoted:
                bundle.promote(spark, path)
                serving = run.model
                serving.info["settings"] = {"as_of": day}
        rows.append((day, n_test, *scores, promoted, serving.info["settings"]["as_of"] if serving else None))
    return spark.createDataFrame(
        rows, "as_of date, n_test bigint, f1_candidate double, f1_serving double, promoted boolean, serving_as_of date"
    )
