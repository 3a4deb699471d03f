"""Incremental snapshot maintenance: merge export batches by question_id.

Each stored row is the newest version of its question, with a ``passes`` flag
for the extract's filters; the snapshot is the passing rows.  Keeping failing
newest versions in the store (without their text) is what lets a later batch
remove a question whose newest version stopped qualifying, and stops an older
version that arrives late from bringing it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import select as se
from ..sources.schemas import SNAPSHOT_COLUMNS
from ..sources.store import QuestionStore
from . import pipeline as pl

STORE_COLUMNS = SNAPSHOT_COLUMNS + ["last_activity_date", "passes"]


def store_rows(questions: DataFrame, p: pl.Params = pl.Params()) -> DataFrame:
    """Raw question rows as store rows: text cleaned for passing rows, dropped otherwise."""
    quality = (F.col("answer_count") > p.answers_above) & (F.col("score") > p.score_above)
    recent = F.col("creation_date") >= F.lit(se.recency_cut(p.as_of, p.days))
    flagged = questions.withColumn("passes", F.coalesce(quality & recent, F.lit(False)))
    cleaned = pl.clean_snapshot_text(flagged)
    return cleaned.select(
        *[
            F.when(F.col("passes"), F.col(c)).alias(c) if c in ("body", "title") else F.col(c)
            for c in SNAPSHOT_COLUMNS
        ],
        "last_activity_date",
        "passes",
    )


def upsert(store: QuestionStore, batch: DataFrame, batch_key: str, p: pl.Params = pl.Params()) -> bool:
    """Merge one export batch into the store (idempotent per batch key)."""
    return store.merge(store_rows(batch, p), batch_key)


def snapshot_view(store: QuestionStore) -> DataFrame:
    """The snapshot held by the store: passing newest versions, with last_activity_date."""
    rows = store.read()
    if rows is None:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame(
            [],
            "question_id bigint, body string, answer_count bigint, creation_date timestamp, tags string, "
            "score bigint, title string, last_activity_date timestamp",
        )
    return rows.where("passes").select(*SNAPSHOT_COLUMNS, "last_activity_date")


def replay_in_batches(
    spark: SparkSession, questions: DataFrame, store_root: str, cut: dt.datetime, p: pl.Params = pl.Params()
) -> QuestionStore:
    """Merge the rows before ``cut`` (by last_activity_date) and then the rest."""
    store = QuestionStore(spark, store_root)
    lad = F.col("last_activity_date")
    upsert(store, questions.where(lad < F.lit(cut)), "before", p)
    upsert(store, questions.where(lad >= F.lit(cut)), "after", p)
    return store
