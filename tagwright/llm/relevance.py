"""LM scoring: how much better a model of target text predicts a document than one of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, functions as F

from tagwright.llm.passages import _tidy_shuffles
from tagwright.session import prepare

COMMON = 2048
PRIOR = 100.0
FIRST_HASH = 1 << 62
#: Words whose pairs one task holds at a time, about.
GROUP = 2_000_000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch of texts, and the place of their text."""
    found = pc.utf8_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words, text = found.flatten(), pc.list_parent_indices(found)
    real = pc.not_equal(words, "")
    return words.filter(real), text.filter(real).to_numpy()


def common_words(docs: DataFrame, size: int) -> tuple[list[str], int, int]:
    """The ``size`` most frequent words of all texts, ties by name; how many words there are, and how many different ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = split_words(batch.column(0))[0].value_counts()
            yield pa.record_batch(counts.flatten(), names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Both figures are taken from the rows that are sorted, so that the words need not be stored or counted twice.
    seen = Observation()
    counts = counts.observe(seen, F.sum("n").alias("total"), F.count("*").alias("different"))
    found = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(max(size, 1)).collect()]
    return (found[:size], seen.get["total"], seen.get["different"]) if found else ([], 0, 0)


def read_words(texts: pa.Array, common: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of a batch: their numbers, those of the words before (0 where a text begins), and the place of their text.

    The common words have the numbers 1, 2, ... given, any other a hash from ``FIRST_HASH`` on.
    """
    found, text = split_words(texts)
    found = found.dictionary_encode()
    different = found.dictionary.to_pylist()
    numbers = np.array([common.get(w) or FIRST_HASH | xxhash.xxh3_64_intdigest(w) >> 2 for w in different], np.int64)
    words = numbers[found.indices.to_numpy()]
    return words, np.where(np.diff(text, prepend=-1) == 0, np.roll(words, 1), 0), text


def number_words(frequent: list[str]) -> dict[str, int]:
    return {w: i for i, w in enumerate(frequent, start=1)}


def cells(before: np.ndarray, words: np.ndarray, common: int) -> np.ndarray:
    """Places of pairs in the table of common words, whose last row and column stand for all other words."""
    return np.minimum(before, common) * (common + 1) + np.minimum(words, common)


def count_common(docs: DataFrame, frequent: list[str], common: int) -> np.ndarray:
    """Counts of ``cells`` in the target and in all of docs (text, is_target)."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = number_words(shared.value)
        for batch in batches:
            words, before, text = read_words(batch.column(0), numbers)
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)[text]
            cell, at = np.unique(cells(before, words, common), return_inverse=True)
            n = [np.bincount(x, minlength=len(cell)) for x in (at[target], at)]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in (cell, *n)], names=["cell", "in_target", "in_all"])

    found = docs.select("text", "is_target").mapInArrow(count, "cell long, in_target long, in_all long")
    sums = found.groupBy("cell").agg(F.sum("in_target").alias("in_target"), F.sum("in_all").alias("in_all")).toArrow()
    counts = np.zeros((2, (common + 1) ** 2))
    for row, name in zip(counts, ("in_target", "in_all")):
        row[sums["cell"].to_numpy()] = sums[name].to_numpy()
    return counts.reshape(2, common + 1, common + 1)


def common_losses(counts: np.ndarray, different: int) -> tuple[np.ndarray, np.ndarray]:
    """What the table of common words knows of -log p(word | word before), and each common word's share of all words.

    p is (n(before, word) + PRIOR * share(word)) / (n(before) + PRIOR).  For a pair with another
    word the table has the parts that depend on a common word before; ``add_losses`` adds the rest.
    """
    share = (counts.sum(axis=0) + 1) / max(counts.sum() + different, 1)
    losses = np.log(counts.sum(axis=1, keepdims=True) + PRIOR) - np.log(counts + PRIOR * share)
    losses[:, -1] = np.log(counts.sum(axis=1) + PRIOR)
    losses[-1] = 0
    return losses.astype(np.float32).ravel(), share


def deal_pairs(docs: DataFrame, frequent: list[str], tables: list[np.ndarray], common: int, n_groups: int) -> DataFrame:
    """Every pair with a word that is not common, packed by batch of texts and group, and what the tables know of each text.

    All pairs that end in such a word are in one group, and so are those of it and a common
    word after it.  ``place`` has the pair's text in ``docs``, whether the text ends there and whether it is target text.
    One row of each batch has all its texts and no pairs, but ``known``: their numbers of words and losses by the tables.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, tables))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, tables = shared.value
        numbers = number_words(frequent)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches, start=first):
            words, before, text = read_words(batch.column(1), numbers)
            n, cell = batch.num_rows, cells(before, words, common)
            known = np.array([np.bincount(text, minlength=n), *(np.bincount(text, x[cell], n) for x in tables)], np.float64)
            rows = [(number % n_groups, np.arange(n), b"", b"", b"", known.tobytes())]
            target = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)[text]
            flags = 2 * (np.diff(text, append=-1) != 0) + target
            other = np.flatnonzero(np.maximum(words, before) >= FIRST_HASH)
            words, before, text, flags = (x[other] for x in (words, before, text, flags))
            group = np.where(words >= FIRST_HASH, words, before) % n_groups
            # Equal words side by side take little room once compressed.
            order = np.lexsort((before, words, group))
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            for part in np.split(order, starts[1:]) if len(order) else []:
                own, at = np.unique(text[part], return_inverse=True)
                place = (4 * at + flags[part]).astype(np.int32)
                rows.append((int(group[part[0]]), own, words[part].tobytes(), before[part].tobytes(), place.tobytes(), b""))
            group, own, *packed = zip(*rows)
            ends = np.cumsum([0, *map(len, own)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), batch.column(0).take(pa.array(np.concatenate(own))))
            columns = [pa.array([number] * len(rows), pa.int64()), pa.array(group, pa.int64()), ids, *(pa.array(x, pa.binary()) for x in packed)]
            yield pa.record_batch(columns, names=["batch", "group", "docs", "words", "before", "place", "known"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "is_target").mapInArrow(
        deal, f"batch long, group long, docs array<{kind}>, words binary, before binary, place binary, known binary"
    )


def add_losses(pairs: DataFrame, shares: list[np.ndarray], scales: list[float], sizes: list[float]) -> DataFrame:
    """(doc_id, n_words, own, general): the numbers of words and the losses of all texts, a row for each batch they are in.

    The losses stay packed, as the pairs of ``deal_pairs`` are, until those of a batch are together.
    So a text has one row in the end, not one for each group that its words are in.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(shares)

    def add(table: pa.Table) -> pa.Table:
        words, before, place = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("words", np.int64), ("before", np.int64), ("place", np.int32))
        )
        n_docs = pc.list_value_length(table["docs"]).to_numpy()
        n_pairs = pc.binary_length(table["place"]).to_numpy() // 4
        doc = (place >> 2) + np.repeat(np.cumsum(n_docs) - n_docs, n_pairs)
        order = np.lexsort((before, words))
        words, before, place, doc = (x[order] for x in (words, before, place, doc))
        new = np.diff(words, prepend=-1) != 0
        word, pair = np.cumsum(new) - 1, np.cumsum(new | (np.diff(before, prepend=-1) != 0)) - 1
        other, goes_on = words >= FIRST_HASH, place & 2 == 0
        known = [np.frombuffer(x).reshape(3, -1) if x else np.zeros((3, n)) for x, n in zip(table["known"].to_pylist(), n_docs)]
        sums = np.concatenate(known, axis=1)
        for row, weight, share, scale, size in zip(sums[1:], (place & 1, np.ones(len(place))), shared.value, scales, sizes):
            n, n_before = (np.bincount(word, x)[word] * scale for x in (weight, weight * goes_on))
            own = np.where(other, (n + 1) / size, share[np.where(other, 0, words)])
            losses = np.where(other & goes_on, np.log(n_before + PRIOR), 0) - np.log(np.bincount(pair, weight)[pair] * scale + PRIOR * own)
            row += np.bincount(doc, losses, len(row))
        packed = [x.tobytes() for x in np.split(sums, np.cumsum(n_docs)[:-1], axis=1)]
        return pa.table({"batch": table["batch"], "docs": table["docs"], "sums": pa.array(packed, pa.binary())})

    def unpack(table: pa.Table) -> pa.Table:
        sums = np.concatenate([np.frombuffer(x).reshape(3, -1) for x in table["sums"].to_pylist()], axis=1)
        docs = pc.list_flatten(table["docs"])
        texts = pa.table([docs, *map(pa.array, sums)], names=["doc_id", "n_words", "own", "general"])
        found = texts.group_by("doc_id").aggregate([(x, "sum") for x in ("n_words", "own", "general")])
        columns = [found["doc_id"], found["n_words_sum"].cast(pa.int64()), found["own_sum"], found["general_sum"]]
        return pa.table(columns, names=["doc_id", "n_words", "own", "general"])

    docs = pairs.schema["docs"].dataType
    packed = pairs.groupBy("group").applyInArrow(add, f"batch long, docs {docs.simpleString()}, sums binary")
    return packed.groupBy("batch").applyInArrow(unpack, f"doc_id {docs.elementType.simpleString()}, n_words long, own double, general double")


def score_relevance(docs: DataFrame, target: DataFrame, common: int = COMMON) -> DataFrame:
    """Per doc_id (doc_id, n_words, target_loss, corpus_loss, difference); a lower difference is closer to the target.

    ``target`` names the doc_ids of target text.  Two models with one vocabulary, every
    word of ``docs``, are trained on the target texts and on all texts.  Each predicts a
    word from the one before it by the counts of all pairs, smoothed with ``PRIOR`` more words
    drawn from single-word shares.  The corpus counts are scaled to the size of the target, so
    that both models are smoothed alike.

    The pairs of the ``common - 1`` most frequent words are a table of fixed size that every task
    holds.  All other pairs grow with the corpus: they stay distributed, in groups by their
    rarer word, where they are counted and their losses added up by text.  ``common`` does not
    change the result.

    Losses are means per word.  Rows with the same doc_id, or with none, are scored
    together as one document.  A document without words has null losses; without any
    target text all differences are near 0.  Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    with _tidy_shuffles(spark):
        frequent, total, different = common_words(docs, common - 1)
    chosen = target.where("doc_id is not null").select("doc_id").distinct().withColumn("is_target", F.lit(True))
    marked = docs.select("doc_id", "text").join(chosen.hint("merge"), "doc_id", "left").withColumn("is_target", F.coalesce("is_target", F.lit(False)))

    with _tidy_shuffles(spark):
        counts = count_common(marked, frequent, common)
    scales = [1.0, float(counts[0].sum() / max(total, 1))]
    tables, shares = zip(*(common_losses(n * scale, different) for n, scale in zip(counts, scales)))
    sizes = [float(n.sum() * scale + different) for n, scale in zip(counts, scales)]
    pairs = deal_pairs(marked, frequent, list(tables), common, 1 + total // GROUP)
    losses = add_losses(pairs, list(shares), scales, sizes)
    sums = losses.groupBy("doc_id").agg(*(F.sum(x).alias(x) for x in ("n_words", "own", "general")))
    means = [F.try_divide(F.col(x), F.col("n_words")).alias(name) for x, name in (("own", "target_loss"), ("general", "corpus_loss"))]
    return sums.select("doc_id", "n_words", *means).withColumn("difference", F.col("target_loss") - F.col("corpus_loss"))
