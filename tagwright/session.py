"""Session helpers: the shared work folder, the bounded-collect guard, and what Python workers keep in memory."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
Batch = TypeVar("Batch")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, snapshots, model bundles or streaming
    checkpoints put them under this folder so that every executor sees them.  On a
    cluster the setting must be present; only a local-mode session without it gets
    a fresh private folder, which is then also registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tagwright-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared work root for one run of a job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (survives lost executors).

    The checkpoint job runs with adaptive execution switched off so that the
    checkpointed table remembers its hash partitioning: later aggregations, windows
    and joins on the same key then run without another shuffle.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(key, before)


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a table that is small by construction, failing loudly if it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to bring it to the driver")
    return rows


def returning_memory(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The same batches; after each, what Arrow has freed in this Python worker goes back to the system.

    Spark keeps workers for later tasks, and what idle ones hold counts towards the executor's memory.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def prepare(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and make this package importable by Python workers.

    Reports and filters are defined on UTC calendar days and months.  A zip of the
    package is built in a temporary folder of the driver and given to ``addPyFile``;
    Spark carries it to the executors, whatever file system the work folder is on.
    Texts can be long, so batches sent to Python are limited to a few megabytes.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    sc = spark.sparkContext
    if getattr(sc, "_tagwright_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="tagwright-"), "tagwright")
    sc.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(package), os.path.basename(package)))
    sc._tagwright_shipped = True


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scanned table on ``key`` when it arrives in fewer splits than cores.

    Text normalisation is CPU-heavy per row; a small table stored in one or two
    files would otherwise run it on one or two cores.  Large inputs already have
    many splits and are returned unchanged (no extra shuffle).  Call it on scans,
    where counting partitions is only planning.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want, key)
    return df
