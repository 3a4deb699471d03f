"""Mergeable heavy-hitter summaries over token arrays.

Each partition counts its own tokens exactly (vectorised, in pandas), keeps its
``k`` most frequent with their counts and records ``m_p``, the (k+1)-th largest
count: every token it dropped occurs at most ``m_p`` times there.  Summaries
merge by addition: a token's estimate is the sum of its kept counts plus
``m_p`` for every partition that dropped it, i.e.

    n_est = sum over partitions keeping it of (count - m_p)  +  sum of all m_p.

That is never below the true count and exceeds it by at most sum(m_p) <= N/(k+1).
Only ``k`` rows per partition cross the shuffle, whatever the number of distinct
tokens, and hot tokens are pre-counted before they move.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counters_for(error: float) -> int:
    """Counters per partition so that the count error stays below ``error * N``."""
    return max(1, math.ceil(1.0 / error))


def heavy_hitters(tokens: DataFrame, column: str, support: float, k: int) -> DataFrame:
    """(token, n_est, rank) for tokens whose estimate reaches ``support * N``."""

    def summarise(batches):
        counts = None
        n = 0
        for batch in batches:
            flat = batch.column(column).flatten().to_pandas()
            n += len(flat)
            vc = flat.value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or counts.empty:
            yield pa.RecordBatch.from_pydict(
                {"token": [None], "delta": [0], "floor": [0], "n": [n]},
                schema=pa.schema([("token", pa.string()), ("delta", pa.int64()), ("floor", pa.int64()), ("n", pa.int64())]),
            )
            return
        top = counts.astype("int64").nlargest(k + 1)
        floor = int(top.iloc[k]) if len(top) > k else 0
        kept = top.iloc[:k]
        tokens_out = list(kept.index) + [None]
        delta = list((kept - floor).astype("int64")) + [0]
        yield pa.RecordBatch.from_pydict(
            {"token": tokens_out, "delta": delta, "floor": [0] * len(kept) + [floor], "n": [0] * len(kept) + [n]},
            schema=pa.schema([("token", pa.string()), ("delta", pa.int64()), ("floor", pa.int64()), ("n", pa.int64())]),
        )

    parts = tokens.select(column).mapInArrow(summarise, "token string, delta long, floor long, n long").persist()
    try:
        totals = parts.where(F.col("token").isNull()).agg(F.sum("floor").alias("m"), F.sum("n").alias("n")).first()
        m_total, n_total = int(totals["m"] or 0), int(totals["n"] or 0)
        est = parts.where(F.col("token").isNotNull()).groupBy("token").agg((F.sum("delta") + F.lit(m_total)).alias("n_est"))
        heavy = est.where(F.col("n_est") >= F.lit(support * n_total))
        rows = heavy.collect()  # at most 1 / support rows (each holds support * N occurrences)
    finally:
        parts.unpersist()
    spark = tokens.sparkSession
    ordered = sorted(((r["token"], int(r["n_est"])) for r in rows), key=lambda t: (-t[1], t[0].encode("utf-8")))
    return spark.createDataFrame(
        [(t, n, i + 1) for i, (t, n) in enumerate(ordered)], "token string, n_est bigint, rank int"
    )
