"""Chat formatting: keep the longest log of each conversation and render it as training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

PREFIX = ["n_turns", "prefix_a", "prefix_b"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, prefix_a, prefix_b, last): a rolling 128-bit hash of the first 1, 2, ... turns.

    A turn's hash is taken with its position, and the hashes so far are combined by
    exclusive or, so one pass over narrow rows gives every prefix.
    """
    content = [F.col("role").isNull(), F.col("text").isNull(), F.col("role"), F.col("text")]
    hashed = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit("a"), *content).alias("a"),
        F.xxhash64(F.lit("b"), *content).alias("b"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.struct("turn", "a", "b")
    once = hashed.withColumn("logged_twice", F.lag(here).over(order).eqNullSafe(here)).where("not logged_twice")
    placed = once.withColumn("n_turns", F.row_number().over(order))
    return placed.select(
        "conv_id",
        "n_turns",
        F.bit_xor(F.xxhash64("n_turns", "a")).over(so_far).alias("prefix_a"),
        F.bit_xor(F.xxhash64("n_turns", "b")).over(so_far).alias("prefix_b"),
        F.lead("n_turns").over(order).isNull().alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_logs): conversations that no longer one begins with.

    Of logs with the same turns, the smallest conv_id stands for all ``n_logs``.
    """
    prefixes = turn_prefixes(turns)
    whole = prefixes.where("last").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logs"))
    continued = prefixes.where("not last").select(*PREFIX).distinct()
    return whole.join(continued, PREFIX, "left_anti").select("conv_id", "n_turns", "n_logs")


def format_conversations(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """(conv_id, n_turns, n_logs, text): each maximal conversation rendered turn by turn.

    Input columns are conv_id, turn, role and text; others are ignored.  Turns are
    ordered by number (null first), ties by their text, and a turn logged twice
    counts once.  A null role is rendered as ``unknown`` and a null text as empty;
    turns without a conv_id belong to no conversation and are left out.  The start
    and end marks inside a text lose their first character, so that a text cannot
    open a turn.
    """
    text = F.coalesce("text", F.lit(""))
    for mark in (start, end):
        text = F.replace(text, F.lit(mark), F.lit(mark[1:]))
    rendered = F.concat(
        F.lit(start), F.coalesce("role", F.lit("unknown")), F.lit("\n"), text, F.lit(end + "\n")
    )
    kept = maximal_conversations(turns)
    said = turns.select("conv_id", F.struct("turn", rendered.alias("rendered")).alias("said"))
    return (
        said.join(kept, "conv_id")
        .groupBy("conv_id")
        .agg(
            F.first("n_turns").alias("n_turns"),
            F.first("n_logs").alias("n_logs"),
            F.array_join(F.sort_array(F.collect_set("said"))["rendered"], "").alias("text"),
        )
    )
