"""Spelling variants: words that differ by one character, led back to the form that is written far more often."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagwright.session import checkpoint, prepare

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it passes them on.
HELD = 300_000
#: Most words of one index; larger groups are cut into slices.
SLICE = 20_000


def count_words(docs: DataFrame, shortest: int) -> DataFrame:
    """(word, n): how often each run of at least ``shortest`` letters occurs in the texts, A-Z read as a-z."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                runs = LETTERS.finditer((text.as_py() or "").encode().lower().decode())
                counts.update(w for w in map(re.Match.group, runs) if len(w) >= shortest)
                if len(counts) > HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """For each place and letter, the set of words that have the letter there, as the bits of one integer."""

    def __init__(self, words: list[str], places: range):
        self.words = words
        self.all = (1 << len(words)) - 1
        self.sets: dict[tuple[int, str], int] = defaultdict(int)
        for i, word in enumerate(words):
            for place in places:
                self.sets[place, word[place]] |= 1 << i

    def members(self, bits: int) -> Iterator[str]:
        while bits:
            lowest = bits & -bits
            yield self.words[lowest.bit_length() - 1]
            bits ^= lowest


def compare(word: str, index: PositionIndex, places: range, shift: int) -> tuple[int, int]:
    """The sets of indexed words that agree with ``word`` in ``places`` with no error and with one.

    All words of the index advance together, a letter at a time.  With ``shift`` 0 the error
    is another letter; with 1 it is a letter more, after which the indexed words run one place behind.
    """
    find = index.sets.get
    exact, one = index.all, 0
    for i in places:
        here = find((i, word[i]), 0)
        one = (one | exact) & find((i + 1, word[i]), 0) if shift else one & here | exact & ~here
        exact &= here
        if not (exact or one):
            break
    return exact, one


def near_in_group(size: int, front: bool, rows: list[tuple[str, int, bool]]) -> Iterator[tuple[str, str]]:
    """Both orders of each pair of near words in a group, whose words have ``size`` letters or one more.

    The words of a group share their first half (``front``) or the rest, so only the other part
    is compared.  A pair that shares both, as "aab" and "aaab" do, is left to its front group.
    """
    half = size // 2
    places = range(half, size) if front else range(half)
    asked = [word for word, _, _ in rows if len(word) == size]
    for shift in (0, 1):
        indexed = [word for word, _, stored in rows if stored and len(word) == size + shift]
        if not (asked and indexed):
            continue
        index = PositionIndex(indexed, range(places.start, places.stop + shift))
        for word in asked:
            exact, one = compare(word, index, places, shift)
            found = one & ~exact if not front else one | exact if shift else one
            for other in index.members(found):
                yield word, other
                if shift:
                    yield other, word


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows in order of their group: each word's number of near words there, and the most frequent of them."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    found: list[tuple] = []
    for (size, front, _, _), members in groupby(rows(), key=lambda r: r[:4]):
        group = [r[4:] for r in members]
        if len(group) < 2:
            continue
        n = {word: count for word, count, _ in group}
        best: dict[str, tuple[int, int, str]] = {}
        for word, other in near_in_group(size, front, group):
            seen, least, form = best.get(word, (0, 1, ""))
            best[word] = (seen + 1, *min((least, form), (-n[other], other)))
        found += ((word, *b) for word, b in best.items())
        if len(found) > SLICE:
            yield _near_rows(found)
            found = []
    yield _near_rows(found)


def _near_rows(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found) if found else ((), (), (), ())
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "minus_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): for words with near ones, how many, and the most frequent (ties: the first in order).

    One changed, added or missing letter leaves the first half of the shorter word as it
    is, or the rest.  So every word goes to the groups of its halves, once by its own length
    and once by that of a word with a letter less.  A group of more than ``SLICE`` words is
    indexed in slices, and its words are looked up in each.  Hot groups are few: there
    are at most four rows for each word, so no more than their number divided by ``SLICE``.
    """
    length = F.length("word")
    keys = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        keys += [
            F.struct(size.alias("size"), F.lit(True).alias("front"), F.substring("word", F.lit(1), half).alias("part")),
            F.struct(size.alias("size"), F.lit(False).alias("front"), F.substring("word", length - size + half + 1, size - half).alias("part")),
        ]
    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.*")
    group = ["size", "front", "part"]
    crowded = keyed.groupBy(*group).count().where(F.col("count") > SLICE)
    placed = (
        keyed.join(F.broadcast(crowded), group, "left")
        .withColumn("slices", F.ceil(F.coalesce("count", F.lit(1)) / SLICE).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(*group, "slice", "word", "n", (F.col("own") == F.col("slice")).alias("stored"))
    )
    found = (
        placed.repartition(*group, "slice")
        .sortWithinPartitions(*group, "slice")
        .mapInArrow(_near, "word string, n_near long, minus_n long, form string")
    )
    best = F.min(F.struct("minus_n", "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.minus_n")).alias("form_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's forms end.  Forms are ever more frequent, so there are few steps."""
    nexts = forms.select(F.col("word").alias("at"), F.col("form").alias("next"))
    going = forms.select("word", F.col("form").alias("at"))
    ended = None
    while ended is None or not going.isEmpty():
        step = checkpoint(going.join(nexts, "at", "left"))
        done = step.where("next is null").select("word", F.col("at").alias("root"))
        ended = done if ended is None else ended.union(done)
        going = step.where("next is not null").select("word", F.col("next").alias("at"))
    return ended


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the texts (column ``text``; others are ignored).

    Words are runs of Latin letters with A-Z read as a-z, of at least ``shortest`` letters
    and ``fewest`` occurrences.  Words are near if one changed, added or missing letter
    tells them apart.  A word's form is its most frequent near word (of equal ones the first
    in code-point order), if that occurs at least ``ratio`` times as often; root is the last form
    reached from the word, or the word itself.  form and form_n are null without a form.
    Null and empty texts have no words, and repeated rows count as often as they occur.
    """
    prepare(docs.sparkSession)
    words = checkpoint(count_words(docs, shortest).where(F.col("n") >= fewest))
    judged = words.join(near_words(words), "word", "left")
    known = F.col("form_n") >= ratio * F.col("n")
    judged = checkpoint(
        judged.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n"),
        )
    )
    ends = roots(judged.where("form is not null").select("word", "form"))
    return judged.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
