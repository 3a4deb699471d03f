"""Tag operators: explode, count, top-k, restriction to the top tags, multi-hot
encoding, co-occurrence and hygiene checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import tags as tf
from ..functions.text import WS
from ..session import collect_bounded

# Top-k lists are compiled into hash-set expressions; beyond this they would be joins.
MAX_TOP_K = 100_000


def with_tag_list(df: DataFrame, source: str = "tags", target: str = "tags") -> DataFrame:
    """Replace the pipe-delimited tag string by its list (null gives [])."""
    return df.withColumn(target, tf.split_tags(F.col(source)))


def explode_tags(df: DataFrame) -> DataFrame:
    """One row per tag occurrence: (question_id, position, tag)."""
    return df.select("question_id", F.posexplode(tf.split_tags(F.col("tags"))).alias("position", "tag")).withColumn(
        "position", F.col("position").cast("int")
    )


def tag_frequencies(df: DataFrame) -> DataFrame:
    """Occurrences of each tag over all rows (a repeat within a row counts twice)."""
    return (
        df.select(F.explode(tf.split_tags(F.col("tags"))).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_tags(df: DataFrame) -> DataFrame:
    return tag_frequencies(df).select("tag")


def top_tags(freq: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent tags, n descending then tag ascending; rank from 1.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject); the
    rank window then runs over at most k rows.
    """
    top = freq.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("tag"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tag", "n")


def top_tag_list(top: DataFrame, k: int) -> list[str]:
    rows = collect_bounded(top.select("tag"), min(k, MAX_TOP_K), "top tags")
    return [r["tag"] for r in rows]


def restrict_tags(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Keep only allowed tags in each row's list (order, repeats kept); drop rows left empty."""
    kept = df.withColumn("tags", tf.keep_tags(tf.split_tags(F.col("tags")), allowed))
    return kept.where(F.size("tags") > 0)


def binarize_tags(df: DataFrame, classes: list[str]) -> DataFrame:
    """Multi-hot labels over ``classes`` (sorted by name)."""
    return df.select(
        "question_id",
        F.array(*[F.lit(c) for c in classes]).cast("array<string>").alias("classes"),
        tf.binarize(F.col("tags"), classes).alias("labels"),
    )


def decode_tags(df: DataFrame, classes: list[str], labels: str = "labels") -> DataFrame:
    return df.select("question_id", tf.decode(F.col(labels), classes).alias("tags"))


def question_tag_sets(current: DataFrame) -> DataFrame:
    """(question_id, tag) for each distinct tag of each current question."""
    return current.select("question_id", F.explode(tf.distinct_tags(F.col("tags"))).alias("tag"))


def tag_cooccurrence(current: DataFrame) -> DataFrame:
    """Pairs of different tags on the same question, with counts and Jaccard.

    Pairs are formed within each question's own (small) tag set and counted with
    map-side partial aggregation; per-tag question counts join back on tag.
    """
    tags = tf.distinct_tags(F.col("tags"))
    pairs = F.filter(
        F.flatten(F.transform(tags, lambda a: F.transform(tags, lambda b: F.struct(a.alias("a"), b.alias("b"))))),
        lambda p: p["a"] < p["b"],
    )
    pair_counts = (
        current.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    singles = question_tag_sets(current).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    a = singles.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b"))
    out = pair_counts.join(a, "tag_a").join(b, "tag_b")
    return out.select(
        "tag_a",
        "tag_b",
        "n_both",
        "n_a",
        "n_b",
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("jaccard"),
    )


HYGIENE_KINDS = ("null_tags", "empty_element", "repeated_tag", "not_lower", "outer_space", "placeholder")


def tag_hygiene_audit(current: DataFrame) -> DataFrame:
    """Questions whose tag strings are malformed, per kind, in one aggregation pass."""
    tags = tf.split_tags(F.col("tags"))
    flags = {
        "null_tags": F.col("tags").isNull(),
        "empty_element": F.col("tags").isNotNull() & F.array_contains(tags, ""),
        "repeated_tag": F.size(F.array_distinct(tags)) < F.size(tags),
        "not_lower": F.exists(tags, lambda t: t != F.lower(t)),
        "outer_space": F.exists(tags, lambda t: t.rlike(f"^[{WS}]|[{WS}]$")),
        "placeholder": F.col("tags").isin("null", "nan"),
    }
    aggs = []
    for k, cond in flags.items():
        aggs.append(F.count(F.when(cond, 1)).alias(f"n_{k}"))
        aggs.append(F.min(F.when(cond, F.col("question_id"))).alias(f"f_{k}"))
    row = current.agg(*aggs)
    stack = ", ".join(f"'{k}', n_{k}, f_{k}" for k in flags)
    return row.selectExpr(f"stack({len(flags)}, {stack}) AS (kind, n_questions, first_id)")
