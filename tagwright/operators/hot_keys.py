"""Joins of rows with what was counted for their key, however many rows share one key."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Keys are split so that none leaves much more than this share of all rows to one task.
SHARE = 1 / 1000


def join_totals(rows: DataFrame, totals: DataFrame, key: str, n_rows: int, how: str = "inner", least_rows: int = 10_000) -> DataFrame:
    """``rows`` with the columns of ``totals``, which has one row for each ``key`` and counts the key's rows in ``n``.

    Totals grouped by a key already lie where the join needs them, so Spark leaves all
    rows of a common key to one task.  Here a key with more than a thousandth of
    ``n_rows``, and more than ``least_rows``, is dealt over several: its rows by their
    hash, its totals as copies.  Fewer keys than ``1 / SHARE`` can be that common, so the
    list of them is small enough to broadcast at any size.  ``how`` is inner or left.
    """
    most = max(int(n_rows * SHARE), least_rows)
    parts = F.ceil(F.col("n") / most).cast("int")
    common = totals.where(F.col("n") > most).select(key, parts.alias("__parts"))
    dealt = rows.join(F.broadcast(common), key, "left").withColumn(
        "__part", F.pmod(F.xxhash64(*rows.columns), F.coalesce("__parts", F.lit(1))).cast("int")
    )
    copies = totals.withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("__parts").join(copies, [key, "__part"], how).drop("__part")
