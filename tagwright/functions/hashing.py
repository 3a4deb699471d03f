"""Deterministic hashes: the reproducible split and the fixed-weight model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """The first eight hex digits of md5(UTF-8 text), read as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def split_bucket(question_id: Column, seed: int = 0) -> Column:
    """Bucket 0-99 of a question, from md5('<seed>:<question_id>')."""
    key = F.concat(F.lit(f"{seed}:"), question_id.cast("string"))
    return (md5_prefix_int(key) % 100).cast("int")


def fixed_coefficient(tag: Column, term: Column) -> Column:
    """A reproducible coefficient in [-1, 1] for (tag, term): (h mod 2001 - 1000) / 1000."""
    h = md5_prefix_int(F.concat(tag, F.lit(":"), term))
    return ((h % 2001) - 1000).cast("double") / F.lit(1000.0)


FIXED_INTERCEPT = -0.1234567
