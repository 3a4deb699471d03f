"""Near duplicates by SimHash: fingerprints that differ in a few bits, found with pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tagwright.operators.graph import connected_components
from tagwright.operators.hot_keys import join_totals
from tagwright.session import ensure_checkpoint_dir, prepare, returning_memory

SEED = 42
BITS = 64
CHUNK = 4096
#: Reference fingerprints of the pivot distance tables.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)], dtype=np.uint64)


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text, as a signed number; 0 if it has no words.

    Words are separated by ASCII white space and A-Z count as a-z.  A bit is 1 if it
    is set in over half of the hashes of all runs of ``shingle`` words, repeats
    included; a shorter text is one run.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def simhash_column(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in returning_memory(batches):
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _forest(prints: np.ndarray, ids: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a block that are connected, at most one fewer than there are fingerprints.

    The distances to the pivots are worked out once.  By the triangle inequality two
    fingerprints within ``distance`` differ by no more in any of them, so other pairs
    are discarded before their own distance is taken.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    unseen = np.arange(len(prints))
    while len(unseen):
        reached, unseen = [unseen[0]], unseen[1:]
        while reached and len(unseen):
            at = reached.pop()
            near = unseen[np.abs(table[unseen] - table[at]).max(axis=1) <= distance]
            near = near[np.bitwise_count(prints[near] ^ prints[at]) <= distance]
            if len(near):
                yield from ((int(ids[at]), int(ids[x])) for x in near)
                reached.extend(near)
                unseen = np.setdiff1d(unseen, near, assume_unique=True)


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each block of rows (block, print, id) that lie together; a block may span batches."""

    def blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        found = []
        block, prints, ids = (table.column(i).to_numpy() for i in range(3))
        cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(block)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop - start > 1:
                found += _forest(prints[start:stop].view(np.uint64), ids[start:stop], distance)
        a, b = zip(*found) if found else ((), ())
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        block = rest.column(0).to_numpy()
        whole = int(np.searchsorted(block, block[-1]))
        if whole:
            yield from blocks(rest.slice(0, whole))
            rest = rest.slice(whole).combine_chunks()
    if rest is not None:
        yield from blocks(rest)


def _block_masks(n: int, distance: int) -> list[int]:
    """Masks of bits of which one at least is equal in any two fingerprints within ``distance``.

    The bits are cut into parts; ``distance`` differing bits leave all but that many
    parts equal.  More fingerprints get more parts, so that a mask keeps at least as
    many bits as it takes to number them, and blocks stay small.
    """
    parts = distance + 1
    while BITS * (parts - distance) / parts < log2(max(n, 2)) + 1 and parts < 2 * distance:
        parts += 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    part = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(part, parts - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (print, id; each print once) within ``distance`` bits.

    Every fingerprint goes to one block for each mask.  A block of more than ``CHUNK``
    members is cut into chunks, and each pair of chunks is a block of its own, so no
    task holds more than two chunks and no pair is lost.
    """
    n = prints.count()
    masks = _block_masks(n, distance)
    keyed = prints.select("print", "id", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("mask", "bits")).select(
        "print", "id", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("bits"))).alias("key")
    )
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    placed = (
        join_totals(keyed, crowded, "key", n * len(masks))
        .withColumn("chunk", F.pmod(F.xxhash64("print"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select(F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block"), "print", "id")
    )
    return (
        placed.repartition("block")
        .sortWithinPartitions("block", "print")
        .mapInArrow(lambda batches: _links(batches, distance), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, print, component_id): documents linked by fingerprints that differ in ``distance`` bits or fewer.

    ``docs`` has doc_id and text; other columns are ignored.  component_id is the
    smallest doc_id reachable over links, a document's own included.  Texts without
    words (null or empty) have fingerprint 0 and are linked like any others.  Repeated
    rows stay and share a component; one whose doc_id is null takes its fingerprint's
    component, which is null only if no document of it has an id.
    """
    prepare(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash_column(F.col("text"), shingle).alias("print")).checkpoint()
    once = prints.groupBy("print").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")).checkpoint()
    parts = connected_components(near_links(once.where("id is not null"), distance))
    joined = once.join(parts, once["id"] == parts["node"], "left").select(
        "print", "n", F.coalesce("component", "id").alias("component_id")
    )
    return join_totals(prints, joined, "print", prints.count()).select("doc_id", "print", "component_id")


def hex_print(print_: Column) -> Column:
    return F.lower(F.lpad(F.hex(print_), 16, "0"))
