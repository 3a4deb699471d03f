"""A per-folder workspace that shares the expensive steps between jobs.

Several reports and jobs read the same snapshot, training rows, features and
fitted model.  The workspace computes each once per Spark application and
folder (training rows are checkpointed to the shared work folder) so that a
batch of reports does not refit the model for every report.
"""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import select as se
from ..session import prepare, spread, work_root
from ..sources.snapshot import read_snapshot
from ..sources import bundle
from . import pipeline as pl

SOURCES = "{question_posts,tag_requests,stop_words,verb_lemmas,verb_exceptions}.parquet"
_LOCK = threading.Lock()
_SPACES: dict[tuple, "Workspace"] = {}


class Workspace:
    def __init__(self, spark: SparkSession, folder: str, params: pl.Params = pl.Params(), version: str = "any"):
        self.spark = spark
        self.folder = folder
        self.params = params
        self._memo: dict = {}
        self.root = os.path.join(work_root(spark), "workspaces", _slug(folder), version)

    # -- memo helper
    def _get(self, key, make):
        if key not in self._memo:
            self._memo[key] = make()
        return self._memo[key]

    # -- sources
    def questions(self) -> DataFrame:
        return pl.scan_questions(self.spark, self.folder)

    def requests(self) -> DataFrame:
        return spread(pl.scan_requests(self.spark, self.folder), "request_id")

    def lexicon(self):
        return self._get("lexicon", lambda: pl.lexicon(self.spark, self.folder))

    # -- selection
    def current(self, *columns: str) -> DataFrame:
        """Current versions; with ``columns``, only those are carried (and no n_versions)."""
        if columns:
            return se.current_versions(self.questions(), list(columns), with_versions=False)
        return se.current_versions(self.questions())

    def snapshot(self, params: pl.Params | None = None) -> DataFrame:
        """The cleaned snapshot, extracted once per parameter set and read back.

        Downstream jobs read the written table (as training does in production)
        instead of repeating the extract and its markup cleaning.
        """
        p = params or self.params

        def make():
            key = f"as_of={pl.se.as_date(p.as_of).isoformat()}-days={p.days}-a={p.answers_above}-s={p.score_above}"
            path = os.path.join(self.root, "snapshots", key, new_id())
            pl.extract_snapshot(self.spark, self.folder, path, p)
            return path

        path = self._get(("snapshot", p.as_of, p.days, p.answers_above, p.score_above), make)
        return spread(read_snapshot(self.spark, path), "question_id")

    def snapshot_tags(self, params: pl.Params | None = None) -> DataFrame:
        """(question_id, tags) of the snapshot rows, planned from the narrow columns only.

        Tag jobs need no text: this plan reads question_id, last_activity_date,
        tags and the filter columns, and never runs markup cleaning.
        """
        p = params or self.params
        return pl.passing_current_rows(self.questions(), p).select("question_id", "tags")

    def top(self, params: pl.Params | None = None) -> DataFrame:
        return pl.top_tag_frame(self.snapshot_tags(params), (params or self.params).k)

    def top_list(self, params: pl.Params | None = None) -> list[str]:
        p = params or self.params
        return self._get(("top_list", p), lambda: pl.tg.top_tag_list(self.top(p), p.k))

    def classes(self) -> list[str]:
        return sorted(self.top_list())

    def labelled(self, params: pl.Params | None = None) -> DataFrame:
        """(question_id, tags) of the labelled rows: tags restricted to the top tags."""
        return pl.labelled_rows(self.snapshot_tags(params), self.top_list(params))

    # -- training
    def training(self, params: pl.Params | None = None) -> pl.TrainingData:
        p = params or self.params
        return self._get(("training", p), lambda: pl.training_rows(self.spark, self.snapshot(p), self.lexicon(), p))

    def features(self, params: pl.Params | None = None) -> pl.FeatureSet:
        p = params or self.params
        return self._get(("features", p), lambda: pl.build_features(self.spark, self.training(p), p.max_features))

    def trained(self, c_value: float | None = None) -> pl.mo.LinearModel:
        p = self.params
        c = p.c if c_value is None else c_value
        # Other strengths start from the default optimum: same optimum, fewer passes.
        start = None if c == p.c else self.trained()
        return self._get(
            ("trained", c), lambda: pl.train_model(self.spark, self.training(), self.features(), c, p.max_iter, start)
        )

    def trained_for(self, params: pl.Params) -> pl.mo.LinearModel:
        """The model trained from the snapshot, labels and vocabulary of ``params``."""
        if params == self.params:
            return self.trained()
        return self._get(
            ("trained_for", params),
            lambda: pl.train_model(self.spark, self.training(params), self.features(params), params.c, params.max_iter),
        )

    def fixed_model(self) -> pl.mo.LinearModel:
        return self._get(
            "fixed", lambda: pl.fixed_weight_model(self.spark, self.classes(), self.features().vocabulary)
        )

    def publish(self, which: str = "trained") -> str:
        """Write this workspace's model as a new bundle version; returns its path.

        A learnt model needs a labelled row and a term; without them this raises.
        """
        if which == "trained":
            pl.check_trainable(self.training())
            pl.check_trainable(self.training(), self.features())
        model = self.trained() if which == "trained" else self.fixed_model()
        run = pl.TrainedRun(self.training(), self.features(), model, self.params)
        n_snapshot = self.snapshot().count()
        path = bundle.publish(
            self.spark, model, os.path.join(self.root, f"bundles-{which}"), pl.settings_row(run, n_snapshot),
            self.features().vocab,
        )
        self._memo["published", which] = path
        return path

    def published(self, which: str = "trained") -> str:
        """Path of the bundle version last published from this workspace's model."""
        return self._get(("published", which), lambda: self.publish(which))

    def vectors_with_margins(self, model) -> DataFrame:
        f = self.features()
        return pl.score_vectors(f.vectors, model)

    def parsed_requests(self) -> DataFrame:
        return pl.parse_requests(self.requests())


def new_id() -> str:
    return uuid.uuid4().hex[:12]


def _slug(folder: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in os.path.abspath(folder)).strip("_")[-80:]


def input_version(spark: SparkSession, folder: str) -> str:
    """A hash of the source tables' file names, sizes and times: results are shared only while it is the same.

    A catalog table may change unseen, so with one nothing is shared.
    """
    if spark.conf.get(pl.QUESTIONS_CONF, None):
        return new_id()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(os.path.join(folder, SOURCES))
    seen = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{seen[0]}-{(seen[1] or 0) % 2**64:016x}"


def workspace(spark: SparkSession, folder: str) -> Workspace:
    prepare(spark)
    version = input_version(spark, folder)
    params = pl.session_params(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), version, params)
    with _LOCK:
        ws = _SPACES.get(key)
        if ws is None or ws.spark is not spark:
            ws = Workspace(spark, folder, params, version)
            _SPACES[key] = ws
        return ws
