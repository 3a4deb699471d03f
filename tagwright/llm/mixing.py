"""Mix sources to target weights by weighted fair queueing over shuffled documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagwright.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 50_000


def word_count(text: str) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """(source, source_size, n_rows, target): how much of each source the mix should hold.

    Sources in order of name (null last) take ``weights`` in turn and share ``share``
    times the total size.  A target stops at ``repeats`` times the source's size and
    the rest is shared again by weight, which comes to one common level per unit of
    weight: sources are lined up by the level at which they are used up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    used_up = Window.orderBy("full_at", "rank")
    before = used_up.rowsBetween(Window.unboundedPreceding, -1)
    onwards = used_up.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    levels = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
        .withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", turn[(F.col("rank") - 1) % len(weights)])
        .withColumn("most", F.col("source_size") * float(repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(Window.partitionBy()) * float(share))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
    )
    open_level = F.when(F.col("level") <= F.col("full_at"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(
        used_up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.withColumn("common", level).select(
        "source",
        "rank",
        "source_size",
        "n_rows",
        F.coalesce(F.least("most", F.col("common") * F.col("weight")), F.col("most")).alias("target"),
    )


def _running(rows: DataFrame, lane: list[str], order: list[str], slice_: str) -> DataFrame:
    """Add ``upto``: the sum of size within ``lane`` up to each row, in the order of slice and then ``order``.

    Slices are summed first and their offsets joined back, so that a lane of any
    length is added up in parallel.
    """
    keys = [*lane, slice_]
    earlier = Window.partitionBy(*lane).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(F.sum("size").alias("slice_size"))
    offsets = sums.select(*keys, F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(offsets, keys).withColumn("upto", F.col("offset") + F.sum("size").over(within)).drop("offset")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 7
) -> DataFrame:
    """One row per document and repeat: (doc_id, size, source_size, target, repeat, finish, position, taken).

    ``docs`` has doc_id, source and size (a null size counts as 0; other columns are
    ignored).  Each source is shuffled by a keyed hash, once per repeat.  A row's
    ``finish`` is its virtual finish time: what its source has given so far, divided
    by the source's target.  All sources are merged in that order, ``position`` is the
    total size so far, and rows are ``taken`` until the budget is reached.  Rows that
    cannot be reached, and rows of size 0, have no position and are not taken.
    Repeated rows are mixed like any others; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, repeats).checkpoint()
    total = targets.agg(F.coalesce(F.sum("n_rows"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    slots, budget = 1 + total[0] * repeats // ROWS_PER_SLICE, total[1]
    known = sizes.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.doc_id", "s.size", "t.*")
    drawn = (
        known.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "repeat", "doc_id"))
        .withColumn("unit", F.shiftrightunsigned("draw", 11) / F.lit(2.0**53))
        .withColumn("slice", F.floor(F.col("unit") * (1 + F.floor(F.col("n_rows") / ROWS_PER_SLICE))))
    )
    queued = _running(drawn.where("size > 0"), ["rank", "repeat"], ["unit", "doc_id", "size"], "slice")
    finish = (F.col("repeat") * F.col("source_size") + F.col("upto")) / F.col("target")
    timed = queued.withColumns({"finish": finish, "start": finish - F.col("size") / F.col("target")}).drop("upto")
    columns = ["doc_id", "source", "size", "source_size", "target", "repeat", "finish"]
    merged = (
        _running(
            timed.where("start < 1").withColumn("slot", F.least(F.floor(F.col("finish") * slots), F.lit(slots))),
            [],
            ["finish", "rank", "doc_id"],
            "slot",
        )
        .withColumnRenamed("upto", "position")
        .select(*columns, "position", (F.col("position") <= budget).alias("taken"))
    )
    unreached = timed.where("start >= 1").select(*columns)
    empty = drawn.where("size = 0").withColumn("finish", F.lit(None).cast("double")).select(*columns)
    rest = unreached.union(empty).select("*", F.lit(None).cast("long").alias("position"), F.lit(False).alias("taken"))
    return merged.union(rest)


def source_mix(docs: DataFrame, **parameters) -> DataFrame:
    """Per document: (doc_id, size, source_size, target, taken), ``taken`` being its words in the mix, repeats counted."""
    return (
        mix_sources(docs.withColumn("size", word_count("text")), **parameters)
        .groupBy("doc_id")
        .agg(
            F.first("size").alias("size"),
            F.first("source_size").alias("source_size"),
            F.first("target").alias("target"),
            F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken"),
        )
    )
