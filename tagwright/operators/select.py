"""Row selection over the question export: current versions, quality and recency
filters, validation with reasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.tags import split_tags
from ..sources.schemas import QUESTION_POSTS, SNAPSHOT_COLUMNS

DEFAULT_AS_OF = dt.date(2024, 1, 31)
DEFAULT_DAYS = 600


def as_date(value) -> dt.date:
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def recency_cut(as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> dt.datetime:
    """Midnight UTC at the start of the day ``as_of - days``."""
    d = as_date(as_of) - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def project_questions(df: DataFrame) -> DataFrame:
    """The snapshot columns, in snapshot order (key first)."""
    return df.select(*SNAPSHOT_COLUMNS)


def current_versions(df: DataFrame, columns: list[str] | None = None, with_versions: bool = True) -> DataFrame:
    """One row per question_id: its row with the greatest last_activity_date.

    Re-deliveries are identical rows and collapse; ``n_versions`` counts the
    distinct last_activity_date values of the id.  Pass ``columns`` to carry only
    the columns a job needs: the newest row is chosen before the shuffle's
    reduce side, so every carried column crosses the network once.  With
    ``n_versions`` the rows are hash-partitioned on question_id once and both
    aggregations run inside that partitioning (one shuffle); without it the
    newest row is chosen with map-side partial aggregation.
    """
    all_cols = [f.name for f in QUESTION_POSTS.fields if f.name != "question_id"]
    cols = [c for c in (columns or all_cols) if c != "question_id"]
    carry = cols if "last_activity_date" in cols else cols + ["last_activity_date"]
    src = df.select("question_id", *carry)
    latest = F.max_by(F.struct(*carry), "last_activity_date")
    if with_versions:
        versions = (
            src.repartition("question_id")
            .groupBy("question_id", "last_activity_date")
            .agg(F.first(F.struct(*carry)).alias("r"))
            .groupBy("question_id")
            .agg(F.max_by("r", "last_activity_date").alias("r"), F.count(F.lit(1)).cast("int").alias("n_versions"))
        )
        return versions.select("question_id", *[F.col("r")[c].alias(c) for c in cols], "n_versions")
    out = src.groupBy("question_id").agg(latest.alias("r"))
    return out.select("question_id", *[F.col("r")[c].alias(c) for c in cols])


def is_good(answers_above: int = 0, score_above: int = 3) -> Column:
    """Answered and well scored; null or false if not."""
    return (F.col("answer_count") > answers_above) & (F.col("score") > score_above)


def is_recent(as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> Column:
    """Created at or after midnight UTC of as_of - days."""
    return F.col("creation_date") >= F.lit(recency_cut(as_of, days))


def filter_quality(df: DataFrame, answers_above: int = 0, score_above: int = 3) -> DataFrame:
    """answer_count > answers_above AND score > score_above; a null fails."""
    return df.where(is_good(answers_above, score_above))


def filter_recent(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """creation_date at or after midnight UTC of as_of - days; no upper bound."""
    return df.where(is_recent(as_of, days))


def select_snapshot_rows(
    current: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS, answers_above: int = 0, score_above: int = 3
) -> DataFrame:
    """Current versions that pass both the quality and the recency filters."""
    return filter_recent(filter_quality(current, answers_above, score_above), as_of, days)


QUARANTINE_REASONS = (
    "duplicate_row",
    "null_body",
    "null_tags",
    "null_answer_count",
    "null_score",
    "empty_tag",
    "superseded",
)


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Annotate every stored row with the first reason it cannot be used, or null.

    Rows are numbered within (question_id, last_activity_date) as ``copy``; one
    repartition on question_id serves both windows.
    """
    by_version = Window.partitionBy("question_id", "last_activity_date").orderBy(F.monotonically_increasing_id())
    by_question = Window.partitionBy("question_id")
    x = (
        df.repartition("question_id")
        .withColumn("copy", F.row_number().over(by_version).cast("int"))
        .withColumn("latest", F.max("last_activity_date").over(by_question))
    )
    reason = (
        F.when(F.col("copy") > 1, "duplicate_row")
        .when(F.col("body").isNull(), "null_body")
        .when(F.col("tags").isNull(), "null_tags")
        .when(F.col("answer_count").isNull(), "null_answer_count")
        .when(F.col("score").isNull(), "null_score")
        .when(F.array_contains(split_tags(F.col("tags")), ""), "empty_tag")
        .when(F.col("last_activity_date") < F.col("latest"), "superseded")
    )
    return x.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("latest")


def write_quarantine(annotated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Accepted rows to the clean table, the rest with their reason to the quarantine table."""
    annotated.where("accepted").drop("reason", "accepted").write.mode("overwrite").parquet(clean_path)
    annotated.where("NOT accepted").write.mode("overwrite").parquet(quarantine_path)
