"""Remove long passages that occur more than once anywhere in the corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagwright.llm.minhash import ODD, _mix
from tagwright.operators.hot_keys import join_totals
from tagwright.session import ensure_checkpoint_dir, prepare

GRAM = 8
REACH = 128
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


class Powers:
    """Powers of one odd number and of its inverse, modulo 2 to the 64th; grows as texts ask for it."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            factors = np.full((2, max(n, 2 * len(self.up))), ODD)
            factors[1], factors[:, 0] = INVERSE, 1
            self.up, self.down = np.multiply.accumulate(factors, axis=1)


class Bytes:
    """A text's bytes, with hashes of any of its strings of at least ``GRAM`` bytes."""

    def __init__(self, data: bytes, powers: Powers):
        n = len(data) - GRAM + 1
        grams = np.empty(n, np.uint64)
        for i in range(GRAM):
            own = len(range(i, n, GRAM))
            grams[i::GRAM] = np.frombuffer(data, "<u8", own, i)
        self.grams, self.powers = _mix(grams), powers
        powers.reach(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.grams * powers.up[:n], out=self.sums[1:])

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each string [start, stop)."""
        return _mix((self.sums[stop - GRAM + 1] - self.sums[start]) * self.powers.down[start] + (stop - start).astype(np.uint64))

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, first, last): which place stands for each string of ``length`` bytes, by range of the strings' starts.

        It is the place with the smallest gram hash among the first ``REACH``, the first of
        equals, so equal strings have it at the same distance from their start.
        """
        order = (self.grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(self.grams), dtype=np.uint64)
        width = 1
        while width < REACH:
            order = np.minimum(order[:-width], order[width:])
            width *= 2
        n = len(self.grams) + GRAM - length
        anchor = (order[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        cuts = np.flatnonzero(anchor[1:] != anchor[:-1])
        first = np.concatenate([[0], cuts + 1])
        return anchor[first], first, np.concatenate([cuts, [n - 1]])


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """(row, first, last, core, whole) for every anchor of every text.

    ``core`` hashes what all strings that the anchor can stand for have in common, and
    ``whole`` everything that its own strings cover.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            found = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                if len(data) >= length:
                    own = Bytes(data, powers)
                    at, first, last = own.anchors(length)
                    whole = own.hashes(first, last + length) + ODD * ((at - first) * REACH + last - first).astype(np.uint64)
                    core = own.hashes(at, at + length + 1 - REACH)
                    found.append((np.full(len(at), row), first, last, core.view(np.int64), _mix(whole).view(np.int64)))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.record_batch(columns, names=["row", "first", "last", "core", "whole"])

    return docs.mapInArrow(extract, "row long, first long, last long, core long, whole long")


def _string_rows(texts: DataFrame, length: int) -> DataFrame:
    """(row, start, string): the hash of every string of ``length`` bytes that starts in one of the row's ``open`` ranges."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for row, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                own = Bytes(text.as_py().encode(), powers)
                starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges.as_py()])
                hashes = own.hashes(starts, starts + length).view(np.int64)
                yield pa.record_batch([pa.array(np.full(len(starts), row)), pa.array(starts), pa.array(hashes)], names=["row", "start", "string"])

    return texts.select("row", "text", "open").mapInArrow(extract, "row long, start long, string long")


@contextmanager
def _tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of queries built in this block as soon as their results are stored."""
    before = spark.conf.get(TIDY)
    spark.conf.set(TIDY, "true")
    try:
        yield
    finally:
        spark.conf.set(TIDY, before)


def _total(counts: DataFrame) -> int:
    return counts.agg(F.sum("n")).first()[0] or 0


def shared_anchors(rows: DataFrame, length: int) -> DataFrame:
    """(row, first, last, whole, mixed): the anchors whose core occurs at least twice; ``mixed`` if in different surroundings."""
    anchors = _anchor_rows(rows, length)
    mixed = F.min("whole") != F.max("whole")
    cores = anchors.groupBy("core").agg(F.count("*").alias("n"), mixed.alias("mixed")).where("n > 1").checkpoint()
    shared = join_totals(anchors, cores, "core", _total(cores))
    return shared.select("row", "first", "last", "whole", "mixed").checkpoint()


def repeated_ranges(rows: DataFrame, length: int) -> DataFrame:
    """(row, ranges): where the strings start that occur at least twice in ``rows`` (row, text), overlaps included.

    Anchors whose common core occurs once are done with.  If everything around an
    anchor occurs again, so do all its strings.  The few others lie where a repeated
    passage begins or ends; there every string is counted by itself, against one of
    each kind of surroundings with the same core.  All counts are summed before they are
    shuffled, and a passage that very many documents share is dealt over several tasks.
    """
    shared = shared_anchors(rows, length)
    alike = shared.where("mixed").groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
    again = alike.where("n > 1").select("whole", "n")
    sure = join_totals(shared, again, "whole", shared.count(), "left").where("not mixed or n > 1").select("row", "first", "last")
    open_ = alike.select("one.*").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("open"))
    strings = _string_rows(rows.join(open_, "row"), length)
    counts = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    found = join_totals(strings, counts, "string", _total(counts)).select("row", F.col("start").alias("first"), F.col("start").alias("last"))
    return sure.union(found).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("ranges")).checkpoint()


def cut_ranges(data: bytes, ranges: np.ndarray, length: int) -> tuple[bytes, int]:
    """What is left of ``data`` without the strings that start in ``ranges``, and the number of gaps."""
    first, stop = ranges[np.lexsort(ranges.T[::-1])].T
    stop = np.maximum.accumulate(stop + length)
    opens = np.concatenate([[True], first[1:] > stop[:-1]])
    begins, ends = first[opens], stop[np.concatenate([opens[1:], [True]])]
    edges = zip([0, *ends], [*begins, len(data)])
    return b"".join(data[a:b] for a, b in edges), len(begins)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept): every document without its repeated passages.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
    else in ``docs``, the same document included; all occurrences go.  ``kept`` is binary,
    since a cut may fall within a character; n_spans counts the runs removed.  ``docs``
    has doc_id and text; other columns are ignored.  Null counts as empty, texts under
    ``length`` bytes stay whole, and repeated rows are repeats of each other.
    """
    if length < 2 * REACH:
        raise ValueError(f"length must be at least {2 * REACH}")
    prepare(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    with _tidy_shuffles(docs.sparkSession):
        found = repeated_ranges(rows.select("row", "text"), length)

    @F.pandas_udf("kept binary, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            done = []
            for text, own in zip(texts, ranges):
                data = text.encode()
                if own is None or not len(own):
                    done.append((data, 0))
                else:
                    done.append(cut_ranges(data, np.array([(r["first"], r["last"]) for r in own], np.int64), length))
            yield pd.DataFrame(done, columns=["kept", "n_spans"])

    return (
        rows.join(found, "row", "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "ranges").alias("c"))
        .select("doc_id", "n_bytes", "c.n_spans", "c.kept")
    )
