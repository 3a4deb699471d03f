"""Withdraw a faulty model version from service and correct the answers that it gave."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, prepare, spread
from ..sources import bundle, table_path
from ..sources.lexicon import Lexicon
from ..sources.store import QuestionStore
from . import pipeline as pl

GIVEN = "given"


def answer_store(spark: SparkSession, root: str) -> QuestionStore:
    """Answers by request: the version that gave each, and what a withdrawn version had answered before."""
    return QuestionStore(spark, root, key="request_id", latest="revision")


def answers(spark: SparkSession, requests: DataFrame, registry: str, version: int, lex: Lexicon, carry: tuple[str, ...] = ()) -> DataFrame:
    model = bundle.load_from_registry(spark, registry, version)
    scored = pl.predict_questions(spark, pl.parse_requests(requests, carry), model, lex, "request_id", carry=carry)
    return scored.select("request_id", *carry, F.lit(version).cast("long").alias("version"), "tags")


def answer_as_received(spark: SparkSession, requests: DataFrame, registry: str, lex: Lexicon, store: QuestionStore) -> None:
    """Answer every request by the version that was the latest when it came; requests before the first get no answer."""
    versions = bundle.versions_in_service(spark, registry)
    ends = [at for at, _ in versions[1:]] + [None]
    parts = []
    for (start, version), end in zip(versions, ends):
        came = F.col("received_at") >= F.timestamp_micros(F.lit(start))
        if end is not None:
            came &= F.col("received_at") < F.timestamp_micros(F.lit(end))
        if start != end:
            parts.append(answers(spark, requests.where(came), registry, version, lex))
    if parts:
        first = {"revision": F.lit(0), "withdrawn": F.lit(None).cast("long"), "tags_before": F.lit(None).cast("array<string>")}
        store.merge(reduce(DataFrame.unionByName, parts).withColumns(first), GIVEN)


def recall(spark: SparkSession, requests: DataFrame, registry: str, lex: Lexicon, store: QuestionStore, version: int) -> DataFrame:
    """Withdraw ``version``, let the latest other one answer its requests again, and list the answers that changed.

    A recall that stopped half-way goes on when it is repeated; one that had finished changes nothing.
    Without another complete version it raises, and the version stays in service.
    """
    others = [v for _, v in bundle.versions_in_service(spark, registry) if v != version]
    if not others:
        raise bundle.IncompleteBundleError(f"{registry} holds no complete model version to replace {version}")
    bundle.withdraw(spark, registry, version)
    key = f"without{version}"
    stored = store.read()
    if stored is not None and key not in store.committed_keys():
        wrong = stored.where(F.col("version") == version).select("request_id", F.col("tags").alias("tags_before"), "revision")
        again = answers(spark, requests.join(wrong, "request_id"), registry, others[-1], lex, ("tags_before", "revision"))
        corrected = {"revision": F.col("revision") + 1, "withdrawn": F.lit(version).cast("long")}
        store.merge(again.withColumns(corrected), key)
    return changed_answers(spark, store, version)


def changed_answers(spark: SparkSession, store: QuestionStore, version: int) -> DataFrame:
    """(request_id, tags_before, tags_after) of the answers that differ since ``version`` was withdrawn."""
    stored = store.read()
    if stored is None:
        return spark.createDataFrame([], "request_id long, tags_before array<string>, tags_after array<string>")
    differs = (F.size(F.array_except("tags", "tags_before")) > 0) | (F.size(F.array_except("tags_before", "tags")) > 0)
    return stored.where((F.col("withdrawn") == version) & differs).select("request_id", "tags_before", F.col("tags").alias("tags_after"))


def recall_model_version(spark: SparkSession, folder: str, models: str | None = None, work: str | None = None) -> DataFrame:
    """Answer the requests as they came, then withdraw the latest version and correct what it had answered.

    ``models`` is the registry to withdraw from.  Without it the folder's own is copied to ``work`` first, so
    that the source tables stay as they are.  ``work`` keeps the answers.
    """
    prepare(spark)
    root = work or new_work_dir(spark, "recall")
    if not models:
        models = os.path.join(root, "models")
        for name, rows in bundle.registry_tables(spark, folder).items():
            rows.write.mode("overwrite").parquet(table_path(models, f"bundle_{name}"))
    versions = bundle.versions_in_service(spark, models)
    if not versions:
        raise bundle.IncompleteBundleError(f"{models} holds no complete model version")
    requests, lex, store = spread(pl.scan_requests(spark, folder), "request_id"), pl.lexicon(spark, folder), answer_store(spark, os.path.join(root, "answers"))
    answer_as_received(spark, requests, models, lex, store)
    return recall(spark, requests, models, lex, store, versions[-1][1])
