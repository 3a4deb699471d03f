"""Streaming jobs run to completion over a folder of source tables.

Each function consumes everything available and returns the final result read back
from the job's output.  A run starts afresh, in a new folder under the session's shared
work folder; the request streams also take a ``work`` folder of their own, and a later
call with the same one goes on where the last ended.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import incremental
from ..plans.model_jobs import model_for_scoring
from ..plans.pipeline import lexicon, refresh_model, scan_requests
from ..plans.workspace import workspace
from ..session import new_work_dir
from ..sources import table_path
from . import jobs


def _dirs(spark: SparkSession, purpose: str, work: str | None = None) -> tuple[str, str]:
    root = work or new_work_dir(spark, purpose)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _scored_run(spark: SparkSession, folder: str, model_path: str | None, work: str | None) -> str:
    model = model_for_scoring(spark, folder, "fixed", model_path)  # loaded once, before the stream starts
    out, cp = _dirs(spark, "score-stream", work)
    jobs.score_stream(spark, jobs.request_stream(spark, folder), model, lexicon(spark, folder), out, cp)
    return out


def predict_tags_stream(spark: SparkSession, folder: str, model_path: str | None = None, work: str | None = None) -> DataFrame:
    """Tags of every request, by the bundle at ``model_path`` or else by the fixed-weight model."""
    return jobs.scored_requests(spark, _scored_run(spark, folder, model_path, work))


def stream_predicted_tag_counts(
    spark: SparkSession, folder: str, model_path: str | None = None, work: str | None = None
) -> DataFrame:
    return jobs.hourly_tag_counts(spark, _scored_run(spark, folder, model_path, work))


def serve_through_release(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    released: dt.datetime = dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc),
    as_of: tuple[dt.date, dt.date] = (dt.date(2023, 7, 31), dt.date(2024, 1, 31)),
) -> DataFrame:
    """Serve requests while a new model version is released: each is answered once, by the version in service when it came.

    Requests received before ``released`` arrive first and are scored by a model as of the first date; then one
    as of the second is published, the rest arrives, and the stream goes on.  ``work`` takes the landed
    requests, the bundles, the output and the checkpoint.
    """
    ws = workspace(spark, folder)
    root = work or new_work_dir(spark, "release")
    landing, bundles, out, cp = (os.path.join(root, x) for x in ("landing", "refresh/bundles", "out", "checkpoint"))
    early = F.col("received_at") < F.lit(released)
    for day, arrived in zip(as_of, (early, ~early)):
        refresh_model(spark, folder, os.path.join(root, "refresh"), dataclasses.replace(ws.params, as_of=day))
        scan_requests(spark, folder).where(arrived).write.mode("append").parquet(table_path(landing, "tag_requests"))
        jobs.serve_stream(spark, jobs.request_stream(spark, landing), bundles, ws.lexicon(), out, cp)
    return jobs.served_requests(spark, out).select("request_id", "model_as_of", "tags")


def stream_dedupe_requests(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "dedupe-stream", work)
    jobs.dedupe_stream(jobs.request_stream(spark, folder), out, cp)
    return jobs.deduplicated(spark, out)


def stream_request_counts_windowed(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "window-stream", work)
    jobs.windowed_counts_stream(jobs.request_stream(spark, folder), out, cp)
    return jobs.windowed_counts(spark, out)


def stream_late_requests(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "late-stream", work)
    jobs.late_requests_stream(jobs.request_stream(spark, folder), out, cp)
    return jobs.late_requests(spark, out)


def stream_question_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _dirs(spark, "ingest-stream")
    store = jobs.ingest_stream(spark, jobs.question_stream(spark, folder), out, cp, workspace(spark, folder).params)
    return incremental.snapshot_view(store)


def stream_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _dirs(spark, "tag-count-stream")
    store = jobs.tag_state_stream(spark, jobs.question_stream(spark, folder), out, cp)
    return jobs.live_tag_counts(store)


def upsert_question_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export into an empty snapshot in two batches split at 2023-07-01."""
    ws = workspace(spark, folder)
    root = new_work_dir(spark, "upsert")
    cut = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    store = incremental.replay_in_batches(spark, ws.questions(), root, cut, ws.params)
    return incremental.snapshot_view(store)
