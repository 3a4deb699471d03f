"""Structured Streaming jobs over the request log and the question export.

Every job reads its source with an explicit schema, checkpoints its progress,
and writes each micro-batch through ``foreachBatch`` into an output folder keyed
by batch id (replaced if the batch is replayed after a restart), so output is
written exactly once.  Each batch is handled for itself; requests that are delivered
again in a later batch, and counts that are spread over batches, are brought together
when the output is read.  So no request is lost in whatever order they arrive, and
nothing is remembered about past ones.  Only live feeds keep state, for as long as the
lateness allowance.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.model import LinearModel
from ..plans import pipeline as pl
from ..sources import bundle, table_path
from ..sources.lexicon import Lexicon
from ..sources.schemas import QUESTION_POSTS, TAG_REQUESTS
from ..sources.store import BatchSink, QuestionStore, is_dir

DEFAULT_ALLOWANCE = "1 hour"
#: Bytes of files that a micro-batch takes at a time.
BATCH_BYTES = 1 << 30


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder`` with an explicit schema.

    A table may be a single ``<name>.parquet`` file or a folder of part files;
    new files added to a folder are picked up by later micro-batches.  A micro-batch takes
    files up to ``batch_bytes``, and at least one: each has a fixed cost, which many small files would multiply.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop (resumable)."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ------------------------------------------------------------------ scoring


SCORED_SCHEMA = "request_id bigint, received_at timestamp, tags array<string>"


def score_stream(spark: SparkSession, requests: DataFrame, model: LinearModel, lex: Lexicon, out_root: str, checkpoint: str) -> None:
    """Score requests with a model loaded before the stream starts."""
    sink = BatchSink(out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = pl.predict_questions(spark, pl.parse_requests(batch), model, lex, "request_id", carry=("received_at",))
        sink.write(scored.select("request_id", "received_at", "tags"), batch_id)

    run_to_end(requests, handle, checkpoint)


def first_of_each(rows: DataFrame) -> DataFrame:
    """One row for each request of a sink's output: that of the earliest batch."""
    columns = [c for c in rows.columns if c not in ("request_id", "batch_id")]
    return rows.groupBy("request_id").agg(F.min_by(F.struct(*columns), "batch_id").alias("r")).select("request_id", "r.*")


def scored_requests(spark: SparkSession, out_root: str) -> DataFrame:
    rows = BatchSink(out_root).read(spark, SCORED_SCHEMA + ", batch_id int")
    return first_of_each(rows).select("request_id", "tags")


def hourly_tag_counts(spark: SparkSession, out_root: str) -> DataFrame:
    rows = first_of_each(BatchSink(out_root).read(spark, SCORED_SCHEMA + ", batch_id int"))
    tagged = rows.select(F.date_trunc("hour", "received_at").alias("hour"), F.explode("tags").alias("tag"))
    return tagged.groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("n_requests"))


# ------------------------------------------------------------------ scoring across releases


SERVED_SCHEMA = "request_id bigint, received_at timestamp, model_version string, model_as_of date, tags array<string>"


def serve_stream(spark: SparkSession, requests: DataFrame, bundles: str, lex: Lexicon, out_root: str, checkpoint: str) -> None:
    """Score what has arrived with the newest complete version under ``bundles``, and stamp every row with it.

    Later runs with the same output and checkpoint go on where the last ended, each with the version
    that is newest then.  A batch that a stopped run left half done is scored again as a whole.  Nothing is
    remembered about past requests; ``served_requests`` drops repeats.
    """
    model = bundle.load(spark, bundle.resolve(spark, bundles))
    settings, sink = model.info["settings"], BatchSink(out_root)
    stamp = F.lit(settings["version"]).alias("model_version"), F.lit(settings["as_of"]).alias("model_as_of")

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = pl.predict_questions(spark, pl.parse_requests(batch), model, lex, "request_id", carry=("received_at",))
        sink.write(scored.select("request_id", "received_at", *stamp, "tags"), batch_id)

    run_to_end(requests, handle, checkpoint)


def served_requests(spark: SparkSession, out_root: str) -> DataFrame:
    """One row for each request: its first answer."""
    return first_of_each(BatchSink(out_root).read(spark, SERVED_SCHEMA + ", batch_id int"))


# ------------------------------------------------------------------ request log


REQUEST_COLUMNS = [f.name for f in TAG_REQUESTS.fields]
DEDUPED_SCHEMA = (
    "request_id bigint, client_id bigint, sent_at timestamp, received_at timestamp, payload string, n_copies bigint"
)


def dedupe_stream(requests: DataFrame, out_root: str, checkpoint: str, allowance: str = DEFAULT_ALLOWANCE) -> None:
    """Pass each request on once to a live feed, and count its copies.

    The feed forgets a request once the newest one was received ``allowance`` later, and leaves out
    what arrives even later than that.  The stored counts, which ``deduplicated`` adds up, hold every request.
    """
    counts, feed = (BatchSink(os.path.join(out_root, x)) for x in ("counts", "feed"))
    row = F.any_value(F.struct(*REQUEST_COLUMNS[1:])).alias("r")

    def count(batch: DataFrame, batch_id: int) -> None:
        copies = batch.groupBy("request_id").agg(row, F.count(F.lit(1)).alias("n_copies"))
        counts.write(copies.select("request_id", "r.*", "n_copies"), batch_id)

    run_to_end(requests, count, os.path.join(checkpoint, "counts"))
    once = requests.withWatermark("received_at", allowance).dropDuplicatesWithinWatermark(["request_id"])
    run_to_end(once, feed.write, os.path.join(checkpoint, "feed"))


def deduplicated(spark: SparkSession, out_root: str) -> DataFrame:
    """Every request once, with the number of its copies in all batches."""
    rows = BatchSink(os.path.join(out_root, "counts")).read(spark, DEDUPED_SCHEMA)
    row = F.any_value(F.struct(*REQUEST_COLUMNS[1:])).alias("r")
    total = rows.groupBy("request_id").agg(row, F.sum("n_copies").cast("int").alias("n_copies"))
    return total.select("request_id", "r.*", "n_copies")


def request_feed(spark: SparkSession, out_root: str) -> DataFrame:
    """What the live feed has passed on."""
    return BatchSink(os.path.join(out_root, "feed")).read(spark, TAG_REQUESTS.simpleString()[7:-1]).select(*REQUEST_COLUMNS)


def in_windows(requests: DataFrame, window: str, lateness: str) -> DataFrame:
    """Requests with a send time, their window, and whether they came more than ``lateness`` after it closed."""
    rows = requests.where("sent_at is not null").withColumn("window", F.window("sent_at", window))
    return rows.withColumn("late", F.col("received_at") > F.col("window.end") + F.expr(f"INTERVAL {lateness}"))


def windowed_counts_stream(
    requests: DataFrame, out_root: str, checkpoint: str, window: str = "10 minutes", lateness: str = "1 hour"
) -> None:
    """Per client and send-time window: requests counted, and those that came too late.

    A window's count goes to a live feed once ``lateness`` has passed since it closed, by the send
    times seen; until then its state is kept.  Requests that follow go into the stored rows only,
    which ``windowed_counts`` adds up.
    """
    stored, feed = (BatchSink(os.path.join(out_root, x)) for x in ("requests", "feed"))

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = in_windows(batch, window, lateness).dropDuplicates(["request_id"])
        stored.write(rows.select("request_id", "client_id", F.col("window.start").alias("window_start"), "late"), batch_id)

    run_to_end(requests, store, os.path.join(checkpoint, "requests"))
    timed = requests.where("sent_at is not null").withWatermark("sent_at", lateness)
    once = in_windows(timed.dropDuplicatesWithinWatermark(["request_id"]), window, lateness).where("not late")
    closed = once.groupBy("window", "client_id").agg(F.count(F.lit(1)).alias("n_requests"))
    closed = closed.select("client_id", F.col("window.start").alias("window_start"), "n_requests")
    run_to_end(closed, feed.write, os.path.join(checkpoint, "feed"))


def windowed_counts(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "request_id bigint, client_id bigint, window_start timestamp, late boolean"
    rows = BatchSink(os.path.join(out_root, "requests")).read(spark, schema).dropDuplicates(["request_id"])
    total = rows.groupBy("client_id", "window_start").agg(
        F.count_if(~F.col("late")).alias("n_requests"), F.count_if("late").alias("n_late_dropped")
    )
    return total.where("n_requests > 0")


def window_feed(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts that the live feed has given out, each window once."""
    schema = "client_id bigint, window_start timestamp, n_requests bigint"
    return BatchSink(os.path.join(out_root, "feed")).read(spark, schema).select("client_id", "window_start", "n_requests")


LATE_SCHEMA = "request_id bigint, client_id bigint, sent_at timestamp, received_at timestamp, lag_seconds double"


def late_requests_stream(requests: DataFrame, out_root: str, checkpoint: str, threshold_seconds: float = 3600.0) -> None:
    """Requests without a send time, or received more than the threshold after sending."""
    sink = BatchSink(out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lag = F.col("received_at").cast("double") - F.col("sent_at").cast("double")
        out = batch.select("request_id", "client_id", "sent_at", "received_at", lag.alias("lag_seconds"))
        sink.write(out.where(F.col("sent_at").isNull() | (F.col("lag_seconds") > threshold_seconds)), batch_id)

    run_to_end(requests, handle, checkpoint)


def late_requests(spark: SparkSession, out_root: str) -> DataFrame:
    rows = BatchSink(out_root).read(spark, LATE_SCHEMA).dropDuplicates(["request_id"])
    return rows.select(*[c.split()[0] for c in LATE_SCHEMA.split(", ")])


# ------------------------------------------------------------------ question export


def ingest_stream(spark: SparkSession, questions: DataFrame, store_root: str, checkpoint: str, p: pl.Params = pl.Params()) -> QuestionStore:
    """Upsert every micro-batch of the question export into the snapshot store."""
    from ..plans.incremental import upsert

    store = QuestionStore(spark, store_root)
    run_to_end(questions, lambda df, bid: upsert(store, df, f"b{bid}", p), checkpoint)
    return store


def tag_state_stream(spark: SparkSession, questions: DataFrame, store_root: str, checkpoint: str) -> QuestionStore:
    """Keep each question's newest tag string; a later version replaces the old tags."""
    store = QuestionStore(spark, store_root)
    cols = ["question_id", "last_activity_date", "tags"]
    run_to_end(questions.select(*cols), lambda df, bid: store.merge(df, f"b{bid}"), checkpoint)
    return store


def live_tag_counts(store: QuestionStore) -> DataFrame:
    from ..functions.tags import distinct_tags

    rows = store.read()
    if rows is None:
        return SparkSession.getActiveSession().createDataFrame([], "tag string, n_questions bigint")
    return (
        rows.select(F.explode(distinct_tags(F.col("tags"))).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_questions"))
    )


def question_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return table_stream(spark, folder, "question_posts", QUESTION_POSTS, batch_bytes)


def request_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return table_stream(spark, folder, "tag_requests", TAG_REQUESTS, batch_bytes)
