"""Versioned tables on plain files: an upsertable question store and per-batch sinks.

``QuestionStore`` keeps the newest version of every question seen so far.  Each
merge appends a delta folder and then a commit marker named after the merge's
batch key; readers only trust committed deltas, so a merge that stops midway
changes nothing, and merging a batch key that is already committed does nothing.
That makes batch merges and streaming micro-batch merges idempotent and safe to
rerun after a stop, at a cost proportional to the batch.

``BatchSink`` gives each micro-batch its own output folder keyed by batch id,
overwritten if the batch is replayed, so a restart never writes a row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


class QuestionStore:
    """Newest version per question_id, merged batch by batch (log-structured).

    A merge reduces its batch to the newest row per key and appends it as a
    delta folder, then writes a commit marker named after the batch key: the cost
    of a merge is proportional to the batch, not to the store.  Readers take the
    latest compacted base plus every committed delta after it and keep, per key,
    the row with the greatest ``latest`` (last_activity_date).  Every
    ``compact_every`` merges the deltas are folded into a new base.  Rows with
    equal keys and equal ``latest`` are copies, so ties change nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str = "question_id",
        latest: str = "last_activity_date",
        compact_every: int = 16,
    ):
        self.spark = spark
        self.root = root
        self.key = key
        self.latest = latest
        self.compact_every = compact_every

    def _markers(self, kind: str) -> list[str]:
        return [n for n in list_names(self.spark, os.path.join(self.root, kind)) if not n.startswith(".")]

    def committed_keys(self) -> set[str]:
        return {n.split("-", 1)[1] for n in self._markers("_commits")}

    def _newest(self, df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c != self.key]
        out = df.groupBy(self.key).agg(F.max_by(F.struct(*cols), self.latest).alias("r"))
        return out.select(self.key, *[F.col("r")[c].alias(c) for c in cols])

    def _parts(self) -> list[str]:
        bases = self._markers("_bases")
        base_seq = int(bases[-1]) if bases else 0
        paths = [os.path.join(self.root, "bases", bases[-1])] if bases else []
        for m in self._markers("_commits"):
            seq = int(m.split("-", 1)[0])
            if seq > base_seq:
                paths.append(os.path.join(self.root, "deltas", m))
        return paths

    def read(self) -> DataFrame | None:
        paths = self._parts()
        if not paths:
            return None
        return self._newest(self.spark.read.parquet(*paths))

    def merge(self, batch: DataFrame, batch_key: str) -> bool:
        """Merge ``batch`` under ``batch_key``; returns False when that key was already merged."""
        if "-" in batch_key or "/" in batch_key:
            raise ValueError("batch keys may not contain '-' or '/'")
        if batch_key in self.committed_keys():
            return False
        seq = len(self._markers("_commits")) + 1
        name = f"{seq:08d}-{batch_key}"
        self._newest(batch).write.mode("overwrite").parquet(os.path.join(self.root, "deltas", name))
        touch(self.spark, os.path.join(self.root, "_commits", name))
        if seq % self.compact_every == 0:
            self.compact(seq)
        return True

    def compact(self, seq: int) -> None:
        """Fold the base and all deltas up to ``seq`` into a new base (readers switch atomically)."""
        rows = self.read()
        if rows is None:
            return
        rows.write.mode("overwrite").parquet(os.path.join(self.root, "bases", f"{seq:08d}"))
        touch(self.spark, os.path.join(self.root, "_bases", f"{seq:08d}"))


class BatchSink:
    """One output folder per micro-batch id, replaced when the batch is replayed."""

    def __init__(self, root: str):
        self.root = root

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        if not path_exists(spark, self.root) or not [n for n in list_names(spark, self.root) if n.startswith("batch_id=")]:
            return spark.createDataFrame([], schema)
        return spark.read.option("basePath", self.root).parquet(os.path.join(self.root, "batch_id=*"))
