"""Explicit schemas of every boundary, and a strict reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUESTION_POSTS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("answer_count", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("last_activity_date", T.TimestampType()),
        T.StructField("owner_user_id", T.LongType()),
    ]
)

# The columns the extract needs, in snapshot order, plus the key.
SNAPSHOT = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("answer_count", T.LongType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("tags", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

TAG_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

DRAFT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])
VERB_LEMMAS = T.StructType([T.StructField("lemma", T.StringType())])
VERB_EXCEPTIONS = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)


class SchemaError(ValueError):
    """A source lacks a required column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select ``schema``'s columns in order, failing clearly on a missing or mistyped one."""
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name!r}")
        elif got != f.dataType:
            problems.append(f"column {f.name!r} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaError(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_strict(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and check it against ``schema`` before any work is planned."""
    df = spark.read.format(fmt).load(path)
    return check_schema(df, schema, path)
