"""Model bundles: four plain Parquet tables in a version folder.

``vocabulary`` (term, term_index, term_count, doc_freq, idf), ``classes`` (tag,
tag_index, intercept), ``coefficients`` (tag, term, coef) and a one-row
``settings``.  Each publish writes a new version folder and writes ``settings``
last, so a reader that finds ``settings`` finds a complete bundle; earlier
versions are never touched.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.model import LinearModel
from ..session import collect_bounded
from . import table_path
from .store import list_names, touch

TABLES = ("vocabulary", "classes", "coefficients", "settings")
MAX_PARAMETERS = 20_000_000
PROMOTED = "_promoted"
WITHDRAWN = "_withdrawn"

SETTINGS_SCHEMA = (
    "version string, as_of date, days int, k int, max_features int, c double, n_snapshot bigint, "
    "n_labelled bigint, n_train bigint, n_test bigint, n_classes int, n_terms int"
)


class IncompleteBundleError(FileNotFoundError):
    """A bundle folder lacks one of its four tables."""


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def new_version_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, model: LinearModel, root: str, settings: dict, vocab_stats: DataFrame | None = None) -> str:
    """Write ``model`` into a new version folder under ``root``; returns its path.

    A model with decision thresholds of its own has them in a fifth table.
    """
    version = settings.get("version") or new_version_id()
    path = os.path.join(root, version)
    if _fs_exists(spark, path):
        raise FileExistsError(f"bundle version {path} already exists")
    vocab = spark.createDataFrame(
        [(t, i, float(v)) for i, (t, v) in enumerate(zip(model.terms, model.idf))], "term string, term_index int, idf double"
    )
    if vocab_stats is not None:
        vocab = vocab.join(vocab_stats.select("term", "term_count", "doc_freq"), "term", "left")
    else:
        vocab = vocab.withColumn("term_count", F.lit(None).cast("long")).withColumn("doc_freq", F.lit(None).cast("long"))
    vocab.select("term", "term_index", "term_count", "doc_freq", "idf").coalesce(1).write.parquet(
        os.path.join(path, "vocabulary")
    )
    spark.createDataFrame(list(model.class_rows()), "tag string, tag_index int, intercept double").coalesce(1).write.parquet(
        os.path.join(path, "classes")
    )
    spark.createDataFrame(list(model.coefficient_rows()), "tag string, term string, coef double").write.parquet(
        os.path.join(path, "coefficients")
    )
    if model.thresholds is not None:
        rows = [(t, float(x)) for t, x in zip(model.classes, model.thresholds)]
        spark.createDataFrame(rows, "tag string, threshold double").coalesce(1).write.parquet(os.path.join(path, "thresholds"))
    row = dict(settings, version=version)
    spark.createDataFrame([tuple(row.get(f.split()[0]) for f in SETTINGS_SCHEMA.split(", "))], SETTINGS_SCHEMA).coalesce(
        1
    ).write.parquet(os.path.join(path, "settings"))
    return path


def check_complete(spark: SparkSession, path: str) -> None:
    missing = [t for t in TABLES if not _fs_exists(spark, os.path.join(path, t, "_SUCCESS"))]
    if missing:
        raise IncompleteBundleError(f"model bundle {path} is missing table(s): {', '.join(missing)}")


def read_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The four tables of a complete bundle (validated before anything is read)."""
    check_complete(spark, path)
    return {t: spark.read.parquet(os.path.join(path, t)) for t in TABLES}


def load(spark: SparkSession, path: str) -> LinearModel:
    """Load a complete bundle into a driver-side model (its size is bounded by k x terms)."""
    model = model_of(read_tables(spark, path), path)
    if _fs_exists(spark, os.path.join(path, "thresholds")):
        own = {r["tag"]: r["threshold"] for r in spark.read.parquet(os.path.join(path, "thresholds")).collect()}
        model.thresholds = np.array([own[t] for t in model.classes])
    return model


def registry_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(table_path(folder, f"bundle_{t}")) for t in TABLES}


def versions_in_service(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """(published_at in microseconds, version) of a registry's complete versions, in the order they were published.

    Versions that lack rows in any of the four tables, and withdrawn ones, are passed over.
    """
    tables = registry_tables(spark, folder)
    complete = tables["settings"]
    for t in TABLES[:-1]:
        complete = complete.join(tables[t].select("version").distinct(), "version", "left_semi")
    known = complete.select(F.unix_micros("published_at").alias("at"), "version")
    gone = set(list_names(spark, os.path.join(folder, WITHDRAWN)))
    found = collect_bounded(known, MAX_PARAMETERS, "versions")
    return sorted((r["at"], r["version"]) for r in found if str(r["version"]) not in gone)


def withdraw(spark: SparkSession, folder: str, version: int) -> None:
    """Keep a registry's version from being loaded as the latest one ever again."""
    touch(spark, os.path.join(folder, WITHDRAWN, str(version)))


def load_from_registry(spark: SparkSession, folder: str, version: int | None = None) -> LinearModel:
    """A model of ``folder``, whose tables bundle_settings, bundle_classes... hold all versions.

    Without a ``version`` it is the one last published among the complete ones that were not withdrawn.
    """
    if version is None:
        versions = versions_in_service(spark, folder)
        if not versions:
            raise IncompleteBundleError(f"{folder} holds no complete model version")
        version = versions[-1][1]
    return model_of({t: df.where(F.col("version") == version) for t, df in registry_tables(spark, folder).items()}, folder)


def model_of(tables: dict[str, DataFrame], path: str) -> LinearModel:
    vocab = sorted(collect_bounded(tables["vocabulary"], MAX_PARAMETERS, "vocabulary"), key=lambda r: r["term_index"])
    classes = sorted(collect_bounded(tables["classes"], MAX_PARAMETERS, "classes"), key=lambda r: (r["tag_index"], r["tag"]))
    terms = [r["term"] for r in vocab]
    tags = [r["tag"] for r in classes]
    if len(terms) * max(1, len(tags)) > MAX_PARAMETERS:
        raise ValueError("model too large to score with a dense coefficient matrix")
    coef = np.zeros((len(terms), len(tags)))
    t_index = {t: i for i, t in enumerate(terms)}
    c_index = {c: i for i, c in enumerate(tags)}
    for r in collect_bounded(tables["coefficients"], MAX_PARAMETERS, "coefficients"):
        if r["term"] is not None and r["term"] in t_index and r["tag"] in c_index:
            coef[t_index[r["term"]], c_index[r["tag"]]] = r["coef"]
    settings = tables["settings"].first().asDict()
    return LinearModel(
        classes=tags,
        terms=terms,
        idf=[float(r["idf"]) for r in vocab],
        coef=coef,
        intercept=np.array([float(r["intercept"]) for r in classes]),
        info={"settings": settings, "path": path},
    )


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version under ``root`` (by version id), or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    for name in reversed(names):
        full = os.path.join(root, name)
        if all(_fs_exists(spark, os.path.join(full, t, "_SUCCESS")) for t in TABLES):
            return full
    return None


def promote(spark: SparkSession, path: str) -> None:
    """Put the version at ``path`` into service among those of its folder."""
    check_complete(spark, path)
    root, version = os.path.split(path)
    n = len([x for x in list_names(spark, os.path.join(root, PROMOTED)) if not x.startswith(".")])
    touch(spark, os.path.join(root, PROMOTED, f"{n:06d}={version}"))


def promoted_version(spark: SparkSession, root: str) -> str | None:
    """The version of ``root`` that was last put into service, or None."""
    names = [n for n in list_names(spark, os.path.join(root, PROMOTED)) if not n.startswith(".")]
    return os.path.join(root, names[-1].split("=", 1)[1]) if names else None


def resolve(spark: SparkSession, path: str) -> str:
    """``path`` itself if it is a bundle version, else the promoted or, if none was, the newest complete version in it."""
    if _fs_exists(spark, os.path.join(path, "settings")):
        return path
    found = promoted_version(spark, path) or latest_version(spark, path)
    if found is None:
        raise IncompleteBundleError(f"{path} holds no complete model bundle")
    return found
