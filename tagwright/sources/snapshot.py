"""The question snapshot hand-off between extract and training.

Parquet by default; headed CSV on request, written and read multi-line safe
(quotes doubled, bodies with newlines stay one record).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SNAPSHOT, SNAPSHOT_COLUMNS, check_schema

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "encoding": "UTF-8"}


class MissingSnapshotError(FileNotFoundError):
    """The snapshot folder holds no data part."""


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write the snapshot, replacing the previous one at ``path``."""
    writer = df.select(*SNAPSHOT_COLUMNS).write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported snapshot format {fmt!r}")
    return path


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read every part of a snapshot folder with explicit types, ignoring other files."""
    if fmt == "csv":
        df = spark.read.schema(SNAPSHOT).options(**CSV_OPTIONS).option("pathGlobFilter", "*.csv").csv(path)
    elif fmt == "parquet":
        try:
            df = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
        except Exception as exc:  # an empty or missing folder cannot even be planned
            raise MissingSnapshotError(f"no snapshot part under {path}") from exc
        df = check_schema(df, SNAPSHOT, path)
    else:
        raise ValueError(f"unsupported snapshot format {fmt!r}")
    if not df.inputFiles():
        raise MissingSnapshotError(f"no {fmt} snapshot part under {path}")
    return df


def union_parts(parts: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; a column missing from a part is null there."""
    if not parts:
        raise MissingSnapshotError("no snapshot parts to union")
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return out.select(*[F.col(c) for c in SNAPSHOT_COLUMNS if c in out.columns])
