"""Ranked lexical search: each query's best documents, by branch and bound over a tree of term vectors."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tagwright.session import new_work_dir, prepare

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Most documents in one tree.
TREE = 50_000
#: Most entries of a tree's table of documents and terms.
CELLS = 50_000_000
#: A branch with so few different term sets is scored outright.
LEAF = 64
#: Characters of queries that are searched together; more are searched in several rounds.
BLOCK = 20_000_000
#: Parts in which a query's candidates are ranked first.
SHARES = 32


def terms(text: str | None) -> Iterator[str]:
    return map(re.Match.group, TERMS.finditer((text or "").encode().lower().decode()))


def restricted_vectors(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """(doc_id, n, terms, tf): every document with a term, its number of terms, and the counts of the wanted ones by number."""
    number = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(wanted)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = number.value.get
        for batch in batches:
            n, ids, tf = [], [], []
            for text in batch.column(1):
                counts = Counter(terms(text.as_py()))
                own = [(i, k) for t, k in counts.items() if (i := find(t)) is not None]
                n.append(counts.total())
                ids.append([i for i, _ in own])
                tf.append([k for _, k in own])
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(tf, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "tf"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n long, terms array<int>, tf array<long>").where("n > 0")


@dataclass
class Postings:
    """Some documents: their ids' order, length measures m, and for each term the documents that hold it."""

    order: np.ndarray
    m: np.ndarray
    start: np.ndarray
    docs: np.ndarray
    tf: np.ndarray

    def of(self, term: int) -> slice:
        return slice(self.start[term], self.start[term + 1])


def parts(tf: np.ndarray, m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each term's part of the score: it grows with tf and falls with m, also after rounding."""
    return weights * ((1_000_000_000 * tf) // np.maximum(1000 * tf + 20 * m, 1))


class TermTree:
    """The documents that hold any of a query's terms, as a prefix tree of their sets of those terms.

    Terms are ordered from the rarest to the most frequent, and the sets are sorted, so documents
    with the same first terms lie together: a branch is a range of sets, and splits in two at the next
    term.  Each set keeps its documents' largest count for every term and their smallest m.
    """

    def __init__(self, postings: Postings, query: np.ndarray, weights: np.ndarray):
        found = [postings.of(t) for t in query]
        by_frequency = np.argsort([s.stop - s.start for s in found], kind="stable")
        found = [found[i] for i in by_frequency if found[i].stop > found[i].start]
        self.weights = weights[by_frequency[len(by_frequency) - len(found) :]]
        self.rows = np.unique(np.concatenate([postings.docs[s] for s in found])) if found else np.empty(0, np.int64)
        tf = np.zeros((len(self.rows), len(found)), np.int64)
        for j, s in enumerate(found):
            tf[np.searchsorted(self.rows, postings.docs[s]), j] = postings.tf[s]
        held = np.packbits(tf > 0, axis=1)
        keys = np.zeros((len(held), -(-held.shape[1] // 8) * 8), np.uint8)
        keys[:, : held.shape[1]] = held
        keys = keys.view(">u8").astype(np.uint64)
        # The rarest term is the first bit: sets that hold it come last.
        sort = np.lexsort(keys.T[::-1]) if len(keys) else np.empty(0, np.int64)
        keys, self.tf, self.rows = keys[sort], tf[sort], self.rows[sort]
        self.m = postings.m[self.rows]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
        self.sets = np.append(np.flatnonzero(new), len(keys))
        if len(keys):
            self.most = np.maximum.reduceat(self.tf, self.sets[:-1], axis=0)
            self.least_m = np.minimum.reduceat(self.m, self.sets[:-1])

    def search(self, order: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the ``top`` best, and perhaps more, leaving out those that cannot reach ``floor``."""
        best, best_score = np.empty(0, np.int64), np.empty(0, np.int64)
        branches = [(0, len(self.sets) - 1, 0)]
        while branches:
            low, high, depth = branches.pop()
            if low == high:
                continue
            bound = parts(self.most[low:high].max(axis=0), self.least_m[low:high].min(), self.weights).sum()
            if bound < floor:
                continue
            if high - low <= LEAF or depth == self.tf.shape[1]:
                at = slice(self.sets[low], self.sets[high])
                score = parts(self.tf[at], self.m[at, None], self.weights).sum(axis=1)
                good = (score >= floor) & (score > 0)
                best, best_score = np.append(best, self.rows[at][good]), np.append(best_score, score[good])
                if len(best) > top:
                    first = np.lexsort((order[best], -best_score))[:top]
                    best, best_score = best[first], best_score[first]
                    floor = max(floor, best_score[-1])
                continue
            middle = low + int(np.searchsorted(self.most[low:high, depth] > 0, True))
            branches += (low, middle, depth + 1), (middle, high, depth + 1)  # the branch with the rarer term goes first
        return best, best_score


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """(query, doc_id, score) of the best documents of each tree; the scores reached so far prune later trees."""
    floors = [1] * len(queries)
    most = min(TREE, CELLS // max((len(q) for q in queries), default=1) + 1)

    def grow(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, n = table["doc_id"].combine_chunks(), table["n"].to_pylist()
        m = np.array([50 + 50 * x * n_docs // n_terms for x in n], np.int64)
        lengths = table["terms"].combine_chunks().value_lengths().to_numpy()
        held = table["terms"].combine_chunks().flatten().to_numpy()
        sort = np.argsort(held, kind="stable")
        start = np.searchsorted(held[sort], np.arange(len(weights) + 1))
        docs = np.repeat(np.arange(len(lengths)), lengths)[sort]
        order = np.empty(len(ids), np.int64)
        order[pc.array_sort_indices(ids, order="ascending", null_placement="at_end").to_numpy()] = np.arange(len(ids))
        postings = Postings(order, m, start, docs, table["tf"].combine_chunks().flatten().to_numpy()[sort])
        for i, query in enumerate(queries):
            best, score = TermTree(postings, query, weights[query]).search(order, top, floors[i])
            if len(best) >= top:
                floors[i] = max(floors[i], int(score.min()))
            if len(best):
                yield pa.record_batch([pa.array(np.full(len(best), i, np.int32)), ids.take(pa.array(best)), pa.array(score)], names=["query", "doc_id", "score"])

    held, rows = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            held.append(batch.slice(at, most))
            rows += held[-1].num_rows
            if rows >= most:
                yield from grow(pa.Table.from_batches(held))
                held, rows = [], 0
    if rows:
        yield from grow(pa.Table.from_batches(held))


def _search_block(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """(query, doc_id, score, rank) for the queries ``items`` (id, text), by their place in the list."""
    spark = docs.sparkSession
    sets = [sorted(set(terms(text))) for _, text in items]
    wanted = sorted(set().union(*sets))
    path = new_work_dir(spark, "term-vectors")
    restricted_vectors(docs, wanted).write.parquet(path)
    vectors = spark.read.parquet(path)
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(wanted), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row for each wanted term
        frequency[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    number = {t: i for i, t in enumerate(wanted)}
    queries = [np.array([number[t] for t in s], np.int64) for s in sets]
    model = spark.sparkContext.broadcast((queries, weights))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = vectors.mapInArrow(
        lambda batches: _search(batches, *model.value, n_docs, n_terms, top), f"query int, doc_id {id_type}, score long"
    ).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for group in (["query", "share"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return found


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents (doc_id, text) with the highest score for each item (item_id, text).

    The score adds up, over the item's different terms, their rarity times a count that
    levels off, and the sooner the longer the document is: BM25 in whole numbers.  Only documents with a
    score above 0 are listed; equal scores go by doc_id, null last.  Terms are runs of letters,
    digits and characters beyond ASCII, with A-Z read as a-z; null texts have none.  Repeated
    documents are ranked each; equal items once, and different texts with one item_id each
    for themselves.  Other columns are ignored.

    Items are searched in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    prepare(spark)
    once = items.select("item_id", "text").distinct()
    size = once.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK
    found = []
    for i in range(blocks):
        block = once.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        rows = [tuple(r) for r in block.collect()]  # about BLOCK characters
        names = spark.createDataFrame([(j, item) for j, (item, _) in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(_search_block(docs, rows, top).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
