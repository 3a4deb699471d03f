"""Jobs over a folder of source tables, one function per job.

Each function takes ``(spark, folder)``, where ``folder`` holds the source tables
as ``<name>.parquet`` (question_posts, tag_requests, stop_words, verb_lemmas,
verb_exceptions, pages), and returns a DataFrame.  Jobs that write (snapshots,
bundles, quarantine tables) write under the shared work folder of the session.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import tags as tf
from ..functions import text as tx
from ..operators import features as fe
from ..operators import model as mo
from ..operators import select as se
from ..operators import tags as tg
from ..operators import text as nt
from ..operators.hot_keys import join_totals
from ..sources import bundle, table_path
from ..sources.schemas import SNAPSHOT_COLUMNS
from ..sources.snapshot import read_snapshot, write_snapshot
from . import pipeline as pl
from ..session import checkpoint, prepare
from .workspace import workspace

# ------------------------------------------------------------------ sources and selection


def scan_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored question row, projected to the extract's columns plus the key."""
    prepare(spark)
    return se.project_questions(pl.scan_questions(spark, folder))


def current_question_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per question, with the number of distinct versions seen."""
    return workspace(spark, folder).current()


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    cur = ws.current("answer_count", "score")
    return se.filter_quality(cur, ws.params.answers_above, ws.params.score_above).select("question_id", "answer_count", "score")


def filter_recent(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    cur = ws.current("creation_date")
    return se.filter_recent(cur, ws.params.as_of, ws.params.days).select("question_id", "creation_date")


def extract_question_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot (replacing the previous one) and return what was written."""
    ws = workspace(spark, folder)
    path = os.path.join(ws.root, "snapshot")
    pl.extract_snapshot(spark, folder, path, ws.params)
    return read_snapshot(spark, path)


def read_question_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot as headed CSV parts, then read every part back."""
    ws = workspace(spark, folder)
    path = os.path.join(ws.root, "snapshot-csv")
    write_snapshot(ws.snapshot(), path, fmt="csv")
    return read_snapshot(spark, path, fmt="csv")


def quarantine_question_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every stored row; write accepted and quarantined rows to two tables."""
    ws = workspace(spark, folder)
    annotated = se.quarantine_reasons(pl.scan_questions(spark, folder))
    clean = os.path.join(ws.root, "questions-clean")
    held = os.path.join(ws.root, "questions-quarantine")
    se.write_quarantine(annotated, clean, held)
    cols = ["question_id", "last_activity_date", "copy", "reason", "accepted"]
    accepted = spark.read.parquet(clean).select(
        "question_id", "last_activity_date", "copy", F.lit(None).cast("string").alias("reason"), F.lit(True).alias("accepted")
    )
    return accepted.unionByName(spark.read.parquet(held).select(*cols))


def snapshot_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each step from raw export to training rows."""
    ws = workspace(spark, folder)
    p = ws.params
    raw = pl.scan_questions(spark, folder).count()
    cur = ws.current("answer_count", "score", "creation_date")
    quality = F.col("answer_count") > p.answers_above
    quality = quality & (F.col("score") > p.score_above)
    recent = F.col("creation_date") >= F.lit(se.recency_cut(p.as_of, p.days))
    c = cur.agg(
        F.count(F.lit(1)).alias("current"),
        F.count(F.when(quality, 1)).alias("quality"),
        F.count(F.when(quality & recent, 1)).alias("recent"),
    ).first()
    split = mo.split_train_test(ws.labelled().select("question_id"), p.seed)
    s = split.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("held_out"), 1)).alias("test")).first()
    steps = [
        (1, "raw", raw),
        (2, "current", c["current"]),
        (3, "quality", c["quality"]),
        (4, "recent", c["recent"]),
        (5, "labelled", s["n"]),
        (6, "train", s["n"] - s["test"]),
        (7, "test", s["test"]),
    ]
    rows = [(i, name, int(n), (n / raw) if raw else None) for i, name, n in steps]
    return spark.createDataFrame(rows, "step_no int, step string, n_rows bigint, share double")


# ------------------------------------------------------------------ text


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    cur = workspace(spark, folder).current("body", "title")
    return cur.select(
        "question_id", tx.html_to_text(F.col("body")).alias("body_text"), tx.html_to_text(F.col("title")).alias("title_text")
    )


def html_to_text_pages(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    pages = spark.read.parquet(table_path(folder, "pages"))
    return pages.select("page_id", tx.html_to_text(F.col("html")).alias("text"))


def delete_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    cur = workspace(spark, folder).current("title")
    return cur.select("question_id", tx.delete_punctuation(F.col("title")).alias("title_clean"))


def lower_trim(spark: SparkSession, folder: str) -> DataFrame:
    snap = workspace(spark, folder).snapshot()
    return snap.select("question_id", tx.lower_trim(F.col("body")).alias("body_lower"))


def tokenize_training_text(spark: SparkSession, folder: str) -> DataFrame:
    snap = workspace(spark, folder).snapshot()
    return snap.select("question_id", tx.tokenize_clean(tx.lower_trim(F.col("body"))).alias("tokens"))


def tokenize_raw_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw request text tokenized as the scoring service does, before token filtering."""
    req = workspace(spark, folder).parsed_requests().where("valid")
    return req.select("request_id", tx.tokenize_raw(tx.lower_trim(F.col("question"))).alias("tokens"))


def _dropped_tokens(snap: DataFrame) -> DataFrame:
    return snap.select("question_id", tx.drop_punct_tokens(tx.tokenize_clean(tx.lower_trim(F.col("body")))).alias("tokens"))


def drop_punct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return _dropped_tokens(workspace(spark, folder).snapshot())


def lemmatize_verbs(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    lex = ws.lexicon()
    d = _dropped_tokens(ws.snapshot())
    return d.select("question_id", tx.lemmatize_tokens("tokens", list(lex.verbs), lex.exceptions).alias("tokens"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    snap = ws.snapshot()
    return nt.with_tokens(snap, nt.body_text(F.col("body")), "tokens", ws.lexicon()).select("question_id", "tokens")


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    lex = ws.lexicon()
    return nt.normalize_text(ws.snapshot(), lex).select("question_id", "title_norm", "body_norm")


def combine_text(spark: SparkSession, folder: str) -> DataFrame:
    return workspace(spark, folder).training().rows.select("question_id", "tags", "combined_text")


# ------------------------------------------------------------------ tags


def split_tags(spark: SparkSession, folder: str) -> DataFrame:
    snap = workspace(spark, folder).snapshot_tags()
    return snap.select("question_id", tf.split_tags(F.col("tags")).alias("tags"))


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tg.explode_tags(workspace(spark, folder).snapshot_tags())


def distinct_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tg.distinct_tags(workspace(spark, folder).snapshot_tags())


def tag_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return tg.tag_frequencies(workspace(spark, folder).snapshot_tags())


def top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most common tags among recent, answered, well-scored questions."""
    return workspace(spark, folder).top()


def restrict_tags(spark: SparkSession, folder: str) -> DataFrame:
    return workspace(spark, folder).labelled().select("question_id", "tags")


def binarize_tags(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return tg.binarize_tags(ws.labelled(), ws.classes())


def decode_tags(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    classes = ws.classes()
    return tg.decode_tags(tg.binarize_tags(ws.labelled(), classes), classes)


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return tg.tag_cooccurrence(workspace(spark, folder).current("tags").persist())


def tag_hygiene_audit(spark: SparkSession, folder: str) -> DataFrame:
    return tg.tag_hygiene_audit(workspace(spark, folder).current("tags"))


def tags_per_question_histogram(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    top = ws.top_list()
    lists = ws.snapshot_tags().select(tf.split_tags(F.col("tags")).alias("t"))
    sizes = lists.select(F.size("t").alias("raw"), F.size(tf.keep_tags(F.col("t"), top)).alias("restricted"))
    raw = sizes.groupBy(F.col("raw").alias("n_tags")).agg(F.count(F.lit(1)).alias("n_raw"))
    res = sizes.groupBy(F.col("restricted").alias("n_tags")).agg(F.count(F.lit(1)).alias("n_restricted"))
    out = raw.join(res, "n_tags", "full")
    return out.select(
        F.col("n_tags").cast("int"), F.coalesce("n_raw", F.lit(0)).alias("n_raw"), F.coalesce("n_restricted", F.lit(0)).alias("n_restricted")
    )


# ------------------------------------------------------------------ features


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return workspace(spark, folder).features().vocab.select("term", "term_index", "term_count", "doc_freq")


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    return workspace(spark, folder).features().vocab.select("term", "doc_freq", "n", "idf")


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    return workspace(spark, folder).features().long.select("question_id", "term", "tf", "weight")


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return mo.split_train_test(ws.labelled().select("question_id"), ws.params.seed)


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per training text: term occurrences, how many the vocabulary knows, coverage."""
    ws = workspace(spark, folder)
    rows = ws.training().rows
    terms = list(ws.features().vocabulary.terms)
    t = fe.extract_terms(F.col("combined_text"))
    known = F.filter(t, lambda x: x.isin(terms)) if terms else F.array().cast("array<string>")
    out = rows.select(
        "question_id",
        F.size(t).cast("long").alias("n_terms"),
        F.size(known).cast("long").alias("n_known"),
        F.size(F.array_distinct(known)).cast("long").alias("n_distinct_known"),
    )
    return out.withColumn("coverage", F.when(F.col("n_terms") > 0, F.col("n_known") / F.col("n_terms")))


def top_terms_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    f = ws.features()
    rows = ws.training().rows.select("question_id", F.explode(F.array_distinct("tags")).alias("tag"))
    per = f.long.select("question_id", "term", "tf").join(rows, "question_id")
    n = per.groupBy("tag", "term").agg(F.sum("tf").alias("n"))
    w = Window.partitionBy("tag").orderBy(F.desc("n"), F.asc("term"))
    return n.withColumn("rank", F.row_number().over(w).cast("int")).where("rank <= 10").select("tag", "rank", "term", "n")


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of six months earlier against the current one."""
    import dataclasses
    import datetime as dt

    ws = workspace(spark, folder)
    old_p = dataclasses.replace(ws.params, as_of=dt.date(2023, 7, 31))

    def ranked(p):
        f = ws.features(p)
        w = Window.orderBy(F.desc("term_count"), F.asc("term"))
        return f.vocab.select("term", F.row_number().over(w).cast("int").alias("rank"))

    old = ranked(old_p).withColumnRenamed("rank", "rank_old")
    new = ranked(ws.params).withColumnRenamed("rank", "rank_new")
    out = old.join(new, "term", "full")
    status = F.when(F.col("rank_old").isNull(), "entered").when(F.col("rank_new").isNull(), "left").otherwise("kept")
    return out.select("term", "rank_old", "rank_new", status.alias("status"))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    classes = ws.classes()
    split = mo.split_train_test(ws.labelled().select("question_id", "tags"), ws.params.seed)
    per = split.select("held_out", F.explode(F.array_distinct("tags")).alias("tag"))
    pos = per.groupBy("tag").agg(
        F.count(F.when(~F.col("held_out"), 1)).alias("pos_train"), F.count(F.when(F.col("held_out"), 1)).alias("pos_test")
    )
    totals = split.agg(
        F.count(F.when(~F.col("held_out"), 1)).alias("n_train"), F.count(F.when(F.col("held_out"), 1)).alias("n_test")
    ).first()
    cls = spark.createDataFrame([(c,) for c in classes], "tag string")
    out = cls.join(pos, "tag", "left").select(
        "tag",
        F.lit(totals["n_train"]).cast("long").alias("n_train"),
        F.lit(totals["n_test"]).cast("long").alias("n_test"),
        F.coalesce("pos_train", F.lit(0)).cast("long").alias("pos_train"),
        F.coalesce("pos_test", F.lit(0)).cast("long").alias("pos_test"),
    )
    return out.select(
        "*",
        F.when(F.col("n_train") > 0, F.col("pos_train") / F.col("n_train")).alias("share_train"),
        F.when(F.col("n_test") > 0, F.col("pos_test") / F.col("n_test")).alias("share_test"),
        ((F.col("pos_train") == 0) | (F.col("pos_train") == F.col("n_train"))).alias("constant"),
    )


def exact_duplicate_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot questions whose normalised title and body are identical."""
    ws = workspace(spark, folder)
    lex = ws.lexicon()
    # Stored once, so that texts are not normalised again for the join.
    keyed = checkpoint(nt.with_combined_text(ws.snapshot(), lex, "text").select("question_id", F.sha2("text", 256).alias("h")))
    groups = keyed.groupBy("h").agg(F.min("question_id").alias("group_id"), F.count(F.lit(1)).alias("n")).where("n >= 2")
    return join_totals(keyed, groups, "h", keyed.count()).select("question_id", "group_id", F.col("n").alias("group_size"))


# ------------------------------------------------------------------ requests


def parse_tag_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's payload parsed once: the question, or the reason it is unusable."""
    req = workspace(spark, folder).parsed_requests()
    return req.select("request_id", "received_at", "question", "reason", "valid")
