"""Keep what the passes of a fit have found, so that a stopped fit goes on where it was."""

from __future__ import annotations

import os
from collections.abc import Callable
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import list_names

SCHEMA = "fit string, pass int, point long, sums binary, objective binary"


class OtherFitError(ValueError):
    """Stored passes belong to a fit on other rows or with other parameters."""


def rows_id(train: DataFrame) -> str:
    """A checksum of all training rows, whatever their order."""
    found = train.agg(F.count("*"), F.bit_xor(F.xxhash64(*train.columns)), F.sum(F.crc32(F.to_json(F.struct(*train.columns)).cast("binary")))).first()
    return "-".join(map(str, found))


class PassLog:
    """The sums of every pass over the training rows, stored ``every`` few passes under ``root``.

    The solver only depends on those sums.  A fit that starts again is given the stored ones,
    so it comes to the point where the last one was stored without reading a row.
    """

    def __init__(self, spark: SparkSession, root: str, fit: str, every: int = 2):
        self.spark, self.root, self.fit, self.every = spark, root, fit, every
        self.done, self.new, self.at = [], [], 0
        #: The objective of each class where this run took over, if it did.
        self.resumed_from: np.ndarray | None = None
        if list_names(spark, root):
            rows = spark.read.schema(SCHEMA).parquet(os.path.join(root, "after=*")).orderBy("pass").collect()  # one row for each pass
            if {r["fit"] for r in rows} - {fit}:
                raise OtherFitError(f"{root} holds passes of another fit")
            self.done = rows

    def sums(self, point: np.ndarray, read_rows: Callable[[], np.ndarray]) -> np.ndarray:
        """The sums at ``point``: stored ones, or else those of a new pass."""
        self.at += 1
        own = crc32(point.tobytes())
        if self.at <= len(self.done):
            if self.done[self.at - 1]["point"] != own:
                raise OtherFitError(f"{self.root} holds passes of a fit that went another way")
            return np.frombuffer(self.done[self.at - 1]["sums"])
        found = read_rows()
        self.new.append([self.fit, self.at, own, found.tobytes()])
        return found

    def passed(self, objective: np.ndarray) -> None:
        """Take note of the objective after a pass, and store what is new."""
        if self.at == len(self.done):
            self.resumed_from = objective.copy()
        if self.new:
            self.new[-1][4:] = [objective.tobytes()]
        if len(self.new) == self.every:
            self.store()

    def store(self) -> None:
        if self.new:
            path = os.path.join(self.root, f"after={self.new[-1][1]:06d}")
            self.spark.createDataFrame([tuple(r) for r in self.new], SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
            self.new = []
