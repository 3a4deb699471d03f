"""Tag-list functions over ``array<string>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags are joined by a literal pipe; as a regex it must be escaped.
TAG_SEP = r"\|"


def split_tags(c: Column) -> Column:
    """Split on the literal pipe, in order, keeping empty elements; null gives []."""
    return F.coalesce(F.split(c, TAG_SEP, -1), F.array().cast("array<string>"))


def distinct_tags(c: Column) -> Column:
    """The split tag list with repeats removed (first occurrence order)."""
    return F.array_distinct(split_tags(c))


def keep_tags(tags: Column, allowed: list[str]) -> Column:
    """Elements that belong to ``allowed``, in order, repeats kept (hash-set lookup)."""
    allowed = sorted(set(allowed))
    if not allowed:
        return F.array().cast("array<string>")
    return F.filter(tags, lambda t: t.isin(allowed))


def binarize(tags: Column, classes: list[str]) -> Column:
    """0/1 vector over ``classes`` (in the given order): 1 when the list holds the class."""
    return F.array(*[F.array_contains(tags, F.lit(c)).cast("int") for c in classes]) if classes else F.array().cast("array<int>")


def decode(labels: Column, classes: list[str]) -> Column:
    """Names of the classes whose entry is 1, in class order."""
    if not classes:
        return F.array().cast("array<string>")
    names = F.array(*[F.lit(c) for c in classes])
    return F.filter(names, lambda _t, i: F.element_at(labels, i + 1) == 1)
