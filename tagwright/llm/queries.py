"""The operators as jobs over a folder of tables: documents, labels and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagwright.llm import (
    chat, mixing, notices, packing, passages, pseudonyms, relevance, retrieval, rules, simhash,
)

CAPACITY, END_ID = 1024, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every conversation that no longer log continues."""
    return chat.format_conversations(table(spark, folder, "conversations"))


def document_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to trusted text than to the corpus, in loss per word."""
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return relevance.score_relevance(table(spark, folder, "documents"), trusted.select("doc_id"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data exchanged for pseudonyms, under the session's key."""
    return pseudonyms.pseudonymise_documents(table(spark, folder, "documents"), pseudonyms.session_key(spark))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.source_mix(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id it is linked to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", simhash.hex_print(F.col("print")).alias("fingerprint"), "component_id")


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, and whether the quality rules keep it."""
    judged = rules.quality_by_rules(table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "p_good")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    docs = table(spark, folder, "documents")
    packing.prepare(spark)
    pieces = packing.cut_documents(docs, CAPACITY, END_ID).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, CAPACITY)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte passages takes from each document, and the rest with a checksum.

    In ``text``, characters that a cut divides are replaced by U+FFFD; the checksum is over the bytes.
    """
    left = passages.remove_repeats(table(spark, folder, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    rest = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return left.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"), rest)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return retrieval.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, and which it seems to carry judging by notices with small mistakes."""
    found = notices.scan_licenses(table(spark, folder, "documents"))
    base = F.transform("names", lambda x: x["label"])
    starts = F.transform("names", lambda x: x["first_word"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("notices", lambda x: x["label"]))).alias("labels"), "score",
        F.col("notices").alias("spans"),
    )
