"""Pack tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F

from tagwright.session import new_work_dir, prepare, returning_memory

TOKENIZER = "byte_bpe_50k.tiktoken"
#: The description of the same tokenizer, with the tokens added to its vocabulary.
DESCRIPTION = "byte_bpe_50k.json"
ID_BYTES = 4
#: Pieces packed together, about.
GROUP = 10_000
MEMORY = 250_000
#: How byte-level BPE splits a text, as the tokenizer's description states it.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of ASCII and Latin letters, in terms of the faster standard library.
PLAIN_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
NOT_PLAIN = r"[^\t\n\r -~À-ɏ]"


class Encoder(dict):
    """Token ids of text pieces, as little-endian 32-bit numbers; remembers recent pieces."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, DESCRIPTION), encoding="utf-8") as description:
            added = {t["content"]: t["id"] for t in json.load(description)["added_tokens"]}
        self.added = {token: id_.to_bytes(ID_BYTES, "little") for token, id_ in added.items()}
        self.cuts = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None
        with open(os.path.join(folder, TOKENIZER), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.plain, self.any, self.odd = re.compile(PLAIN_PIECES), regex.compile(PIECES), re.compile(NOT_PLAIN)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        ids = self[piece] = np.array(self.bpe.encode_ordinary(piece), dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text; the tokenizer's added tokens are cut out first and have their own."""
        parts = self.cuts.split(text) if self.cuts else [text]
        return b"".join(self.added[part] if i % 2 else self._encode_ordinary(part) for i, part in enumerate(parts))

    def _encode_ordinary(self, text: str) -> bytes:
        pieces = (self.any if self.odd.search(text) else self.plain).findall(text)
        return b"".join(map(self.__getitem__, pieces))


def token_ids(text: Column, end_id: int, tokenizer_dir: str | None = None) -> Column:
    """Binary column: the ids of each text (null: empty) and then ``end_id``, 32-bit little-endian.

    ``tokenizer_dir`` (default: TOKENIZER_DIR in the tasks' environment) holds the
    tokenizer's ranks and description.  Names of its added tokens in a text become those tokens.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        end = end_id.to_bytes(ID_BYTES, "little")
        for texts in returning_memory(batches):
            yield pd.Series([encoder.encode(t or "") + end for t in texts], dtype=object)

    return encode(text)


def cut_documents(docs: DataFrame, capacity: int, end_id: int, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's tokens, cut only if longer than ``capacity``.

    Pieces of a long document are full but for the first, which takes what is over.
    """
    n = (F.length("ids") / ID_BYTES).cast("long")
    first = F.when(n % capacity == 0, F.least(n, F.lit(capacity))).otherwise(n % capacity)
    begin = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("first") + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(F.lit(capacity)).cast("long")
    return (
        docs.select("doc_id", token_ids(F.col("text"), end_id, tokenizer_dir).alias("ids"))
        .select("doc_id", "ids", first.alias("first"), F.explode(F.sequence(F.lit(0), ((n - first) / capacity).cast("int"))).alias("piece"))
        .select("doc_id", "piece", begin.alias("start"), length.alias("length"), "ids")
        .withColumn("ids", F.expr(f"substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * length))"))
    )


class Bins:
    """Bins of one capacity, filled best-fit and then improved by exchanges."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        gaps = 0  # bit g is set if a bin has g places free
        for item in np.argsort(-lengths, kind="stable").tolist():
            length = int(lengths[item])
            fitting = gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                bin_ = by_gap[gap].pop()
                if not by_gap[gap]:
                    gaps ^= 1 << gap
                self.items[bin_].append(item)
            else:
                gap, bin_ = capacity, len(self.items)
                self.items.append([item])
            by_gap[gap - length].append(bin_)
            gaps |= 1 << (gap - length)
        self.fill = np.array([lengths[x].sum() for x in self.items], dtype=np.int64)

    def _offers(self, bin_: int) -> list[tuple[int, tuple[int, ...]]]:
        """What a bin can give back in an exchange: nothing, one item or two."""
        own = self.items[bin_]
        pairs = [(a, b) for i, a in enumerate(own) for b in own[i + 1 :]]
        return [(int(sum(self.lengths[x] for x in give)), give) for give in ((), *((x,) for x in own), *pairs)]

    def improve(self) -> None:
        """Empty bins by exchanges between underfull ones, each raising the sum of squared fills.

        From the emptiest on, each bin gives an item to a fuller one and takes back
        nothing, one item or two that are shorter together, as long as it can.  It ends
        when the free places of all bins together could not take in another bin, or when
        a round over all bins changes nothing.
        """
        offers: dict[int, list] = {int(b): self._offers(b) for b in np.flatnonzero(self.fill < self.capacity)}
        rows = [(give[0], b, i) for b, all_ in offers.items() for i, give in enumerate(all_)]
        size, owner, which = (np.array(x, dtype=np.int64) for x in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 3
        free = sum(int(self.capacity - self.fill[b]) for b in offers)
        tried: set[int] = set()
        changed = False
        while free >= self.capacity:
            open_ = [b for b in offers if self.items[b] and b not in tried and self.fill[b] < self.capacity]
            if not open_:
                if not changed:
                    break
                tried, changed = set(), False
                continue
            source = min(open_, key=lambda b: (self.fill[b], b))
            tried.add(source)
            while self.items[source]:
                best = None
                other = (owner != source) & (self.fill[owner] >= self.fill[source])
                for item in sorted(self.items[source], key=lambda x: -self.lengths[x]):
                    gain = self.lengths[item] - size
                    gain = np.where(other & (gain > 0) & (gain <= self.capacity - self.fill[owner]), gain, 0)
                    at = int(gain.argmax()) if len(gain) else 0
                    if len(gain) and gain[at] > 0 and (best is None or gain[at] > best[0]):
                        best = int(gain[at]), item, at
                if best is None:
                    break
                changed = True
                gain_, item, at = best
                target = int(owner[at])
                back = offers[target][int(which[at])][1]
                self.items[source] = [x for x in self.items[source] if x != item] + list(back)
                self.items[target] = [x for x in self.items[target] if x not in back] + [item]
                self.fill[source] -= gain_
                self.fill[target] += gain_
                keep = (owner != source) & (owner != target)
                fresh = []
                for b in (source, target):
                    offers[b] = self._offers(b)
                    fresh += [(give[0], b, i) for i, give in enumerate(offers[b])]
                size, owner, which = (
                    np.concatenate([old[keep], np.array(new, dtype=np.int64)])
                    for old, new in zip((size, owner, which), zip(*fresh))
                )
            if not self.items[source]:
                free -= self.capacity


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length; full ones have a bin to themselves."""
    bin_, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = lengths == capacity
    bin_[full] = np.arange(full.sum())
    part = np.flatnonzero(~full)
    bins = Bins(lengths[part], capacity)
    bins.improve()
    for n, items in enumerate((x for x in bins.items if x), int(full.sum())):
        own = part[items]
        bin_[own] = n
        offset[own] = np.cumsum(lengths[own]) - lengths[own]
    return bin_, offset


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (length from 1 to capacity, and any other columns).

    The pieces are stored with a key for each row.  Only keys and lengths are dealt into groups
    of about ``GROUP`` pieces, which are packed side by side; their places are then joined to
    the stored rows.  So a task's memory depends neither on the lengths of documents nor on
    their ids.  What groups lose against one packing of everything is at most their last bins.
    """
    spark = pieces.sparkSession
    prepare(spark)
    path = new_work_dir(spark, "pieces")
    pieces.withColumn("piece_key", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    n_groups = 1 + stored.count() // GROUP

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "piece_key"], ignore_index=True)
        bins, offsets = pack_lengths(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece_key": rows["piece_key"], "sequence_id": bins * n_groups + group[0], "offset": offsets})

    dealt = stored.select("piece_key", "length", F.pmod(F.xxhash64("piece_key"), F.lit(n_groups)).alias("pack_group"))
    places = dealt.groupBy("pack_group").applyInPandas(place, "piece_key long, sequence_id long, offset long")
    return stored.join(places, "piece_key").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): every document's tokens, placed in sequences.

    ``docs`` has doc_id and text; other columns are ignored.  A null or empty text is
    one piece that holds only the end token.  Repeated rows are packed like any others.
    """
    prepare(docs.sparkSession)
    return pack(cut_documents(docs, capacity, end_id, tokenizer_dir), capacity)
