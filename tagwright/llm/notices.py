"""License scans: license names and short notices in texts, found with their small mistakes."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tagwright.session import prepare

#: Words: digits, lower-case letters and everything beyond ASCII.
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Names that name a license wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Openings and set phrases of license notices, without punctuation, by the license they stand for.
NOTICES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("bsd", "bsd license"),
    ("mit", "mit licence"),
    ("bsd", "bsd licence"),
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "released under the bsd license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("cc", "licensed under a creative commons attribution"),
    ("cc0", "dedicated to the public domain under cc0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: A notice may have one error for every so many characters.
CHARACTERS_PER_ERROR = 12

SPANS = "array<struct<label string, notice string, first_word long, last_word long, errors int>>"


def pieces(text: str, errors: int) -> list[tuple[int, str]]:
    """``text`` cut into one piece more than ``errors``, with their places: any text within the errors holds one whole."""
    edges = [len(text) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, text[a:b]) for a, b in zip(edges, edges[1:])]


class NoticeSearch:
    """Finds notices in texts of lower-case words that single spaces part and surround."""

    def __init__(self, notices: list[tuple[str, str]], characters_per_error: int):
        self.notices = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (label, notice) in enumerate(notices):
            errors = len(notice) // characters_per_error
            # A copy without errors is taken where it begins; otherwise the closest one in the window.
            pattern = regex.compile(f" (?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}} ", regex.BESTMATCH)
            self.notices.append((label, notice, errors, pattern))
            for place, piece in pieces(notice, errors):
                seeds.setdefault(piece, []).append((i, place))
        self.seeds = ahocorasick.Automaton()
        for piece, places in seeds.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, int, int]]:
        """(notice, start, end, errors) in characters of ``text``; matches of one notice do not overlap."""
        found = []
        free = [0] * len(self.notices)
        tried = [-1] * len(self.notices)
        for last, (length, places) in self.seeds.iter(text):
            for i, place in places:
                _, notice, errors, pattern = self.notices[i]
                begin = last + 1 - length - place  # of the notice, if nothing is added or missing before the piece
                if begin + len(notice) <= free[i] or begin == tried[i]:
                    continue
                tried[i] = begin
                window = max(free[i], begin - errors - 1, 0), begin + len(notice) + errors + 1
                if match := pattern.search(text, *window):
                    found.append((i, match.start() + 1, match.end() - 1, sum(match.fuzzy_counts)))
                    free[i] = match.end() - 1
        return found


def closest(found: list[tuple[str, str, int, int, int]]) -> list[tuple[str, str, int, int, int]]:
    """Of matches (label, notice, start, end, errors) that overlap, the one with the smallest share of errors, then the longest."""
    kept: list[tuple[str, str, int, int, int]] = []
    for match in sorted(found, key=lambda x: (x[4] / len(x[1]), x[2] - x[3], x)):
        at = bisect(kept, match[2], key=lambda x: x[2])
        if (at == 0 or kept[at - 1][3] <= match[2]) and (at == len(kept) or match[3] <= kept[at][2]):
            kept.insert(at, match)
    return kept


def scan(text: str, search: NoticeSearch, phrases: dict[str, str]) -> tuple[int, list[tuple], list[tuple]]:
    """Number of words, places (label, phrase, first word, last word, 0) of phrases, and the same of notices with errors."""
    words = WORDS.findall(text.encode().lower().decode())
    line = f" {' '.join(words)} "

    def spans(found: list[tuple[str, str, int, int, int]]) -> list[tuple]:
        """Count words up to each place once, from left to right."""
        out, at, n = [], 0, -1
        for label, notice, start, end, errors in sorted(found, key=lambda x: (x[2], x[3], x[1])):
            n, at = n + line.count(" ", at, start), start
            out.append((label, notice, n, n + line.count(" ", start, end), errors))
        return out

    exact = [
        (label, phrase, m.start() + 1, m.start() + 1 + len(phrase), 0)
        for phrase, label in phrases.items()
        for m in re.finditer(f"(?= {re.escape(phrase)} )", line)
    ]
    near = [(*search.notices[i][:2], start, end, errors) for i, start, end, errors in search(line)]
    return len(words), spans(exact), spans(closest(near))


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    characters_per_error: int = CHARACTERS_PER_ERROR,
) -> DataFrame:
    """(doc_id, n_words, names, notices, score): where each document names a license or holds a license notice.

    ``names`` are the places of ``phrases`` (phrase to label), word for word; ``notices`` those
    of license notices with up to one changed, added or missing character in every
    ``characters_per_error``; of notices that overlap, the closest.  Both list label, notice, first and last word (from 0) and errors,
    in text order.  score is 1 with a name, else the share of the closest notice's characters
    that are right, else 0.  Case (A-Z) and punctuation do not count.  A null text has no words;
    repeated rows are scanned alike, and other columns of ``docs`` are ignored.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices, characters_per_error)
        fields = ("label", "notice", "first_word", "last_word", "errors")
        span = pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32())))))
        for batch in batches:
            found = [scan(text.as_py() or "", search, phrases) for text in batch.column(1)]
            score = [1.0 if names else max((1 - x[4] / len(x[1]) for x in near), default=0.0) for _, names, near in found]
            n, names, near = zip(*found) if found else ((), (), ())
            as_rows = lambda spans: pa.array([[dict(zip(fields, x)) for x in s] for s in spans], span)
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), as_rows(names), as_rows(near), pa.array(score, pa.float64())],
                names=["doc_id", "n_words", "names", "notices", "score"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {id_type}, n_words long, names {SPANS}, notices {SPANS}, score double"
    )
