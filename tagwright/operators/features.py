"""TF-IDF features: vocabulary, smoothed idf, unit-length weights.

Everything is derived from one "bag" table (question_id, term, tf).  When the
input is hash-partitioned on question_id (as the training rows are), building
the bag, normalising each question's weights and regrouping them into sparse
vectors need no shuffle at all; only the vocabulary count shuffles, on term,
after map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import extract_terms
from ..session import collect_bounded

# Vocabulary tables are broadcast and collected; they must stay this small.
MAX_VOCABULARY = 1_000_000


def bag_of_terms(df: DataFrame, text_col: str = "combined_text", key: str = "question_id") -> DataFrame:
    """(key, term, tf): occurrences of each term in each text."""
    return (
        df.select(key, F.explode(extract_terms(F.col(text_col))).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def fit_vocabulary(bag: DataFrame, max_features: int = 1000) -> DataFrame:
    """The max_features terms with the highest total count (ties by term), indexed by term order."""
    if max_features > MAX_VOCABULARY:
        raise ValueError(f"max_features above {MAX_VOCABULARY} is not supported")
    stats = bag.groupBy("term").agg(F.sum("tf").alias("term_count"), F.count(F.lit(1)).alias("doc_freq"))
    top = stats.orderBy(F.desc("term_count"), F.asc("term")).limit(max_features)
    idx = (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    return top.select("term", idx.alias("term_index"), "term_count", "doc_freq")


def idf_value(n, doc_freq):
    """Smoothed idf: ln((1 + n) / (1 + df)) + 1 (a Column or a number)."""
    if isinstance(n, (int, float)) and isinstance(doc_freq, (int, float)):
        return math.log((1 + n) / (1 + doc_freq)) + 1
    return F.log((F.lit(1) + n) / (F.lit(1) + doc_freq)) + F.lit(1.0)


def fit_idf(vocabulary: DataFrame, n: int) -> DataFrame:
    return vocabulary.withColumn("n", F.lit(n).cast("long")).withColumn(
        "idf", idf_value(F.col("n"), F.col("doc_freq")).cast("double")
    )


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary held on the driver (at most max_features entries)."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    def frame(self, spark) -> DataFrame:
        rows = [(t, i, float(v)) for i, (t, v) in enumerate(zip(self.terms, self.idf))]
        return spark.createDataFrame(rows, "term string, term_index int, idf double")


def collect_vocabulary(vocab_idf: DataFrame) -> Vocabulary:
    rows = collect_bounded(vocab_idf.select("term", "term_index", "idf"), MAX_VOCABULARY, "vocabulary")
    rows = sorted(rows, key=lambda r: r["term_index"])
    return Vocabulary(tuple(r["term"] for r in rows), tuple(float(r["idf"]) for r in rows))


def tfidf_long(bag: DataFrame, vocab: DataFrame, key: str = "question_id") -> DataFrame:
    """(key, term, term_index, tf, weight): tf * idf scaled to unit length per key.

    ``vocab`` (term, term_index, idf) is bounded by max_features and broadcast.
    Keys with no vocabulary term have no rows.
    """
    joined = bag.join(F.broadcast(vocab.select("term", "term_index", "idf")), "term")
    raw = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(raw * raw).over(Window.partitionBy(key)))
    return joined.select(key, "term", "term_index", "tf", (raw / norm).alias("weight"))


def sparse_vectors(long: DataFrame, key: str = "question_id") -> DataFrame:
    """(key, idx array<int>, val array<double>) sorted by term index."""
    pairs = F.sort_array(F.collect_list(F.struct("term_index", "weight")))
    return long.groupBy(key).agg(pairs.alias("p")).select(
        key, F.col("p.term_index").alias("idx"), F.col("p.weight").alias("val")
    )


def text_vectors(df: DataFrame, text_col: str, vocab: DataFrame, key: str) -> DataFrame:
    """Sparse unit-length vectors for every row of ``df``; rows with no known term get empty arrays."""
    vec = sparse_vectors(tfidf_long(bag_of_terms(df, text_col, key), vocab, key), key)
    empty_i = F.array().cast("array<int>")
    empty_d = F.array().cast("array<double>")
    return df.join(vec, key, "left").withColumn("idx", F.coalesce("idx", empty_i)).withColumn(
        "val", F.coalesce("val", empty_d)
    )
