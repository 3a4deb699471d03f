"""The extract -> train -> publish -> predict pipeline as Spark jobs.

Extract is one narrow pass plus two shuffles: a tiny one on (question_id,
last_activity_date) to find each question's newest version, and one carrying
text for the rows that pass the (scan-pushed) filters only.  Training hash-
partitions the labelled rows on question_id once and checkpoints them; every
later per-question step (term bags, unit-length weights, sparse vectors, the
gradient passes, scoring) reuses that partitioning without another shuffle.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field, fields

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.hashing import FIXED_INTERCEPT, fixed_coefficient
from ..operators import features as fe
from ..operators import model as mo
from ..operators import select as se
from ..operators import tags as tg
from ..operators.passes import PassLog
from ..operators.text import combine_text, with_normalized
from ..session import checkpoint, collect_bounded
from ..sources import bundle, table_path
from ..sources.lexicon import Lexicon, load_lexicon
from ..sources.schemas import QUESTION_POSTS, SNAPSHOT_COLUMNS, TAG_REQUESTS, check_schema, read_strict
from ..sources.snapshot import read_snapshot, write_snapshot
from ..sources.store import list_names, touch


@dataclass(frozen=True)
class Params:
    as_of: dt.date = se.DEFAULT_AS_OF
    days: int = se.DEFAULT_DAYS
    answers_above: int = 0
    score_above: int = 3
    k: int = 50
    max_features: int = 1000
    c: float = 1.0
    seed: int = 0
    max_iter: int = 1000


def session_params(spark: SparkSession) -> Params:
    """The defaults, with what the session sets as ``spark.tagwright.<field>``; as_of may be ``today``."""
    own = {}
    for f in fields(Params):
        text = spark.conf.get(f"spark.tagwright.{f.name}", None)
        if text and f.name == "as_of":
            own[f.name] = se.as_date(None if text == "today" else text)
        elif text:
            own[f.name] = type(f.default)(text)
    return Params(**own)


# ------------------------------------------------------------------ sources

QUESTIONS_CONF = "spark.tagwright.question_posts"


def scan_questions(spark: SparkSession, folder: str) -> DataFrame:
    """question_posts with its explicit schema (fails on a missing or mistyped column).

    If the session sets ``spark.tagwright.question_posts``, that catalog table is read instead of the folder's.
    """
    if name := spark.conf.get(QUESTIONS_CONF, None):
        return check_schema(spark.table(name), QUESTION_POSTS, name)
    return read_strict(spark, table_path(folder, "question_posts"), QUESTION_POSTS)


def scan_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_strict(spark, table_path(folder, "tag_requests"), TAG_REQUESTS)


def lexicon(spark: SparkSession, folder: str) -> Lexicon:
    return load_lexicon(spark, folder)


# ------------------------------------------------------------------ extract


def passing_current_rows(questions: DataFrame, p: Params = Params()) -> DataFrame:
    """Current versions that pass the quality and recency filters, all columns.

    The filters reach the Parquet scan; only passing rows carry their text into
    the shuffle.  A passing row is kept only if it is its question's newest
    version (a newer failing version removes the question).
    """
    latest = questions.select("question_id", "last_activity_date").groupBy("question_id").agg(
        F.max("last_activity_date").alias("_latest")
    )
    passing = se.select_snapshot_rows(questions, p.as_of, p.days, p.answers_above, p.score_above)
    joined = passing.join(latest, "question_id").where(F.col("last_activity_date") >= F.col("_latest"))
    return joined.drop("_latest").dropDuplicates(["question_id"])


def clean_snapshot_text(df: DataFrame) -> DataFrame:
    """Strip markup, decode references and delete ASCII punctuation in body and title."""
    return df.withColumn("body", tx.clean_markup_text(F.coalesce(F.col("body"), F.lit("")))).withColumn(
        "title", tx.clean_markup_text(F.col("title"))
    )


def snapshot_frame(questions: DataFrame, p: Params = Params()) -> DataFrame:
    """The snapshot rows, cleaned, in snapshot column order."""
    return clean_snapshot_text(passing_current_rows(questions, p)).select(*SNAPSHOT_COLUMNS)


def extract_snapshot(spark: SparkSession, folder: str, out_path: str, p: Params = Params(), fmt: str = "parquet") -> str:
    """Extract job: scan, select current passing rows, clean, write (replacing the last run)."""
    return write_snapshot(snapshot_frame(scan_questions(spark, folder), p), out_path, fmt)


# ------------------------------------------------------------------ labels and text


@dataclass
class TrainingData:
    rows: DataFrame  # question_id, tags, combined_text, bucket, held_out (checkpointed, partitioned by id)
    classes: list[str]
    top: DataFrame
    n_snapshot: int | None = None
    n_labelled: int = 0
    extra: dict = field(default_factory=dict)


def top_tag_frame(snapshot: DataFrame, k: int) -> DataFrame:
    return tg.top_tags(tg.tag_frequencies(snapshot), k)


def labelled_rows(snapshot: DataFrame, top_list: list[str]) -> DataFrame:
    return tg.restrict_tags(snapshot, top_list)


def training_rows(spark: SparkSession, snapshot: DataFrame, lex: Lexicon, p: Params = Params()) -> TrainingData:
    """Labelled rows with combined text and split, partitioned on question_id and checkpointed."""
    top = top_tag_frame(snapshot, p.k)
    top_list = tg.top_tag_list(top, p.k)
    labelled = labelled_rows(snapshot, top_list)
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = combine_text(labelled.repartition(parts, "question_id"), lex)
    rows = mo.split_train_test(rows, p.seed)
    rows = checkpoint(rows)
    classes = sorted(top_list)
    return TrainingData(rows=rows, classes=classes, top=top, n_labelled=rows.count())


# ------------------------------------------------------------------ features


@dataclass
class FeatureSet:
    vocab: DataFrame  # term, term_index, term_count, doc_freq, n, idf
    vocabulary: fe.Vocabulary
    long: DataFrame  # question_id, term, term_index, tf, weight
    vectors: DataFrame  # question_id, tags, bucket, held_out, idx, val (every training row)


def build_features(spark: SparkSession, data: TrainingData, max_features: int = 1000) -> FeatureSet:
    bag = fe.bag_of_terms(data.rows)
    vocab = fe.fit_idf(fe.fit_vocabulary(bag, max_features), data.n_labelled)
    vocabulary = fe.collect_vocabulary(vocab)
    vocab_small = vocabulary.frame(spark)
    long = fe.tfidf_long(bag, vocab_small)
    vec = fe.sparse_vectors(long)
    vectors = data.rows.join(vec, "question_id", "left")
    vectors = vectors.withColumn("idx", F.coalesce("idx", F.array().cast("array<int>"))).withColumn(
        "val", F.coalesce("val", F.array().cast("array<double>"))
    )
    return FeatureSet(vocab=vocab, vocabulary=vocabulary, long=long, vectors=vectors)


# ------------------------------------------------------------------ models


def fixed_weight_model(spark: SparkSession, classes: list[str], vocabulary: fe.Vocabulary) -> mo.LinearModel:
    """Reproducible weights from md5('tag:term'), intercept -0.1234567 for every class."""
    terms = list(vocabulary.terms)
    coef = np.zeros((len(terms), len(classes)))
    if classes and terms:
        vocab_df = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, term_index int")
        grid = vocab_df.select("term", "term_index", F.explode(F.array(*[F.lit(c) for c in classes])).alias("tag"))
        # The grid is classes x vocabulary: bounded by k * max_features by construction.
        rows = collect_bounded(
            grid.select("tag", "term_index", fixed_coefficient(F.col("tag"), F.col("term")).alias("coef")),
            bundle.MAX_PARAMETERS,
            "fixed coefficients",
        )
        c_index = {c: i for i, c in enumerate(classes)}
        for r in rows:
            coef[r["term_index"], c_index[r["tag"]]] = r["coef"]
    return mo.LinearModel(
        classes=list(classes),
        terms=terms,
        idf=list(vocabulary.idf),
        coef=coef,
        intercept=np.full(len(classes), FIXED_INTERCEPT),
    )


def labels_frame(vectors: DataFrame, classes: list[str]) -> DataFrame:
    from ..functions.tags import binarize

    return vectors.withColumn("labels", binarize(F.col("tags"), classes))


def train_model(
    spark: SparkSession,
    data: TrainingData,
    feats: FeatureSet,
    c_value: float = 1.0,
    max_iter: int = 1000,
    start: mo.LinearModel | None = None,
    rows: str = "not held_out",
    log: PassLog | None = None,
) -> mo.LinearModel:
    """Fit one logistic regression per class on the rows not held out, or on others that meet the condition ``rows``."""
    train = labels_frame(feats.vectors.where(rows), data.classes).select("idx", "val", "labels")
    warm = (start.coef, start.intercept) if start is not None else None
    coef, intercept, info = mo.fit_one_vs_rest(
        train, data.classes, len(feats.vocabulary.terms), c_value=c_value, max_iter=max_iter, start=warm, log=log
    )
    return mo.LinearModel(
        classes=list(data.classes),
        terms=list(feats.vocabulary.terms),
        idf=list(feats.vocabulary.idf),
        coef=coef,
        intercept=intercept,
        info=info,
    )


# ------------------------------------------------------------------ scoring


def score_vectors(vectors: DataFrame, model: mo.LinearModel, key: str = "question_id") -> DataFrame:
    """(key, margins, tags) for every row of a (key, idx, val) frame."""
    m = mo.score_margins(vectors, model, key)
    return m.withColumn("tags", mo.predicted_tags(F.col("margins"), model.classes, model.thresholds))


def text_vectors(df: DataFrame, text: str, model: mo.LinearModel, key: str, spark: SparkSession) -> DataFrame:
    vocab = fe.Vocabulary(tuple(model.terms), tuple(model.idf)).frame(spark)
    return fe.text_vectors(df, text, vocab, key)


def normalized_request_text(df: DataFrame, lex: Lexicon, clean_markup: bool = True) -> DataFrame:
    """Add ``norm_text``: cleaned and normalised question text (the snapshot body chain)."""
    q = F.col("question")
    if clean_markup:
        return with_normalized(df, tx.clean_markup_text(q), "norm_text", lex)
    # The service path without cleaning: raw tokenizer, re-tokenised after each step.
    t = "__request_tokens"
    df = df.withColumn(t, tx.drop_punct_tokens(tx.tokenize_raw(tx.lower_trim(q))))
    df = df.withColumn(t, tx.tokenize_raw(tx.join_tokens(F.col(t))))
    df = df.withColumn(t, tx.lemmatize_tokens(t, list(lex.verbs), lex.exceptions))
    df = df.withColumn(t, tx.tokenize_raw(tx.join_tokens(F.col(t))))
    df = df.withColumn(t, tx.remove_stop_words(t, list(lex.stop_words)))
    return df.withColumn("norm_text", tx.join_tokens(F.col(t))).drop(t)


def predict_questions(
    spark: SparkSession, df: DataFrame, model: mo.LinearModel, lex: Lexicon, key: str, clean_markup: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Tag a (key, question, *carry) frame row by row: (key, *carry, tags, margins); a null question gets null tags.

    Normalising, weighting and scoring are all per row, so the frame keeps its
    partitioning and nothing is shuffled.
    """
    normed = normalized_request_text(df.select(key, "question", *carry), lex, clean_markup)
    normed = normed.withColumn("__ok", F.col("question").isNotNull())
    scored = mo.score_texts(normed, model, key, "norm_text", carry=("__ok", *carry))
    tags = F.when(F.col("__ok"), mo.predicted_tags(F.col("margins"), model.classes, model.thresholds))
    return scored.select(key, *carry, tags.alias("tags"), F.when(F.col("__ok"), F.col("margins")).alias("margins"))


# ------------------------------------------------------------------ requests


def parse_requests(requests: DataFrame, carry: tuple[str, ...] = ("client_id", "sent_at", "received_at")) -> DataFrame:
    """One row per request_id with the decoded question, or the reason it is unusable."""
    reqs = requests.dropDuplicates(["request_id"])
    payload = F.col("payload")
    keys = F.json_object_keys(payload)
    question = F.get_json_object(payload, "$.question")
    # One complete JSON value: inside a longer object it adds no keys, and a strict parser takes it.
    alone = F.json_object_keys(F.concat(F.lit('{"p":'), payload, F.lit(',"end":1}'))) == F.array(F.lit("p"), F.lit("end"))
    whole = F.coalesce(alone, F.lit(False)) & F.try_parse_json(payload).isNotNull()
    reason = (
        F.when(payload.isNull(), "null_payload")
        .when(keys.isNull() | ~whole, "malformed_json")
        .when(~F.array_contains(keys, "question"), "missing_question")
        .when(question.isNull(), "null_question")
        .when(question == "", "empty_question")
    )
    out = reqs.withColumn("reason", reason)
    return out.select(
        "request_id",
        *carry,
        F.when(F.col("reason").isNull(), question).alias("question"),
        "reason",
        F.col("reason").isNull().alias("valid"),
    )


# ------------------------------------------------------------------ full rebuild


@dataclass
class TrainedRun:
    data: TrainingData
    feats: FeatureSet
    model: mo.LinearModel
    params: Params
    snapshot_path: str | None = None
    n_snapshot: int | None = None


def check_trainable(data: TrainingData, feats: FeatureSet | None = None) -> None:
    """Raise if there is nothing to learn from."""
    if data.n_labelled == 0:
        raise ValueError("no labelled row: no snapshot row carries a top tag")
    if feats is not None and not feats.vocabulary.terms:
        raise ValueError("empty vocabulary: the training texts hold no term")


def train_from_snapshot(spark: SparkSession, snapshot: DataFrame, lex: Lexicon, p: Params = Params()) -> TrainedRun:
    data = training_rows(spark, snapshot, lex, p)
    check_trainable(data)
    feats = build_features(spark, data, p.max_features)
    check_trainable(data, feats)
    model = train_model(spark, data, feats, p.c, p.max_iter)
    return TrainedRun(data=data, feats=feats, model=model, params=p)


def settings_row(run: TrainedRun, n_snapshot: int) -> dict:
    counts = run.data.rows.groupBy("held_out").count().collect()
    by = {r["held_out"]: r["count"] for r in counts}
    return {
        "as_of": se.as_date(run.params.as_of),
        "days": run.params.days,
        "k": run.params.k,
        "max_features": run.params.max_features,
        "c": float(run.params.c),
        "n_snapshot": n_snapshot,
        "n_labelled": run.data.n_labelled,
        "n_train": by.get(False, 0),
        "n_test": by.get(True, 0),
        "n_classes": len(run.model.classes),
        "n_terms": len(run.model.terms),
    }


PUBLISHED = "_PUBLISHED"


def unfinished_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest snapshot under ``root`` if it is complete and no model was published from it."""
    names = list_names(spark, root)
    marks = list_names(spark, os.path.join(root, names[-1])) if names else []
    return os.path.join(root, names[-1]) if "_SUCCESS" in marks and PUBLISHED not in marks else None


def refresh_model(
    spark: SparkSession, folder: str, work: str, p: Params = Params(), fmt: str = "parquet"
) -> tuple[str, TrainedRun]:
    """Extract, then train from the written snapshot, then publish a new bundle version.

    A step that fails raises before the next starts; the previous bundle version
    stays current because a version is only complete once its settings exist.
    A refresh that follows one that stopped after its extract goes on from that snapshot.
    """
    key = f"as_of={se.as_date(p.as_of).isoformat()}-days={p.days}-answers={p.answers_above}-score={p.score_above}-{fmt}"
    snap_path = unfinished_snapshot(spark, os.path.join(work, "snapshots", key))
    if not snap_path:
        snap_path = os.path.join(work, "snapshots", key, bundle.new_version_id())
        extract_snapshot(spark, folder, snap_path, p, fmt)
    snapshot = read_snapshot(spark, snap_path, fmt)
    n_snapshot = snapshot.count()
    run = train_from_snapshot(spark, snapshot, load_lexicon(spark, folder), p)
    run.snapshot_path = snap_path
    run.n_snapshot = n_snapshot
    path = bundle.publish(spark, run.model, os.path.join(work, "bundles"), settings_row(run, n_snapshot), run.feats.vocab)
    touch(spark, os.path.join(snap_path, PUBLISHED))
    return path, run
