"""From raw documents to packed training sequences.

Low-quality text goes first, then near duplicates; what is left has its personal data
replaced, is mixed by source, and is packed into sequences of tokens.  Each stage takes
(spark, docs, folder) and works on all that the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagwright.llm import mixing, packing, perplexity, pseudonyms, simhash
from tagwright.llm.queries import CAPACITY, END_ID, table
from tagwright.session import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising for their language, and empty ones."""
    judged = perplexity.quality_by_perplexity(docs, table(spark, folder, "labels"))
    return judged.where("kept").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest hash of id and text.

    Groups are told apart by text, so that different texts with one doc_id, or without any, are judged each for itself.
    """
    keyed = docs.withColumn("row ", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.select(F.col("row ").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row ")).distinct()
    return keyed.join(kept, "row ").dropDuplicates(["row "]).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Exchange personal data for pseudonyms of the same format."""
    replaced = pseudonyms.pseudonymise_documents(docs, pseudonyms.session_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source, up to twice each, until the mix has its size; a document taken twice has two rows."""
    keyed = docs.withColumn("row ", F.xxhash64("doc_id", "text"))
    mix = mixing.mix_sources(keyed.select(F.col("row ").alias("doc_id"), "source", mixing.word_count("text").alias("size")))
    rows = F.count(F.when(F.col("repeat") == 0, 1))
    copies = mix.groupBy(F.col("doc_id").alias("row ")).agg(F.ceil(F.count_if("taken") / rows).cast("int").alias("copies "))
    taken = keyed.join(copies.where("`copies ` > 0"), "row ")
    return taken.withColumn("copy ", F.explode(F.sequence(F.lit(1), F.col("copies ")))).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in sequences of 1024 tokens."""
    return packing.pack_documents(docs, CAPACITY, END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mix", mix_by_source),
    ("pack", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written under ``spark.checkpoint.dir`` and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
