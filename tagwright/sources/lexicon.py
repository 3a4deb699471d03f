"""The word lists of the text normaliser: stop words, verb lemmas, irregular forms.

They are fixed lists whose size does not grow with the data, so they are brought
to the driver once (behind a size check) and compiled into hash-set lookups inside
the normalising expressions; no join or shuffle is needed per token.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..session import collect_bounded
from . import table_path
from .schemas import STOP_WORDS, VERB_EXCEPTIONS, VERB_LEMMAS, read_strict

# Word lists larger than this are not word lists; refuse to compile them into the plan.
MAX_LEXICON_ROWS = 500_000


@dataclass(frozen=True)
class Lexicon:
    stop_words: tuple[str, ...] = ()
    verbs: tuple[str, ...] = ()
    exceptions: dict[str, list[str]] = field(default_factory=dict)


def load_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Read ``stop_words``, ``verb_lemmas`` and ``verb_exceptions`` tables from ``folder``."""
    stop = read_strict(spark, table_path(folder, "stop_words"), STOP_WORDS)
    verbs = read_strict(spark, table_path(folder, "verb_lemmas"), VERB_LEMMAS)
    exc = read_strict(spark, table_path(folder, "verb_exceptions"), VERB_EXCEPTIONS)
    return lexicon_from_frames(stop, verbs, exc)


def lexicon_from_frames(stop, verbs, exc) -> Lexicon:
    stop_rows = collect_bounded(stop.where(F.col("word").isNotNull()).distinct(), MAX_LEXICON_ROWS, "stop_words")
    verb_rows = collect_bounded(verbs.where(F.col("lemma").isNotNull()).distinct(), MAX_LEXICON_ROWS, "verb_lemmas")
    exc_rows = collect_bounded(
        exc.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()).distinct(),
        MAX_LEXICON_ROWS,
        "verb_exceptions",
    )
    by_form: dict[str, list[tuple[int, str]]] = {}
    for r in exc_rows:
        by_form.setdefault(r["form"], []).append((r["position"], r["lemma"]))
    exceptions = {f: [lem for _, lem in sorted(v)] for f, v in by_form.items()}
    return Lexicon(
        stop_words=tuple(sorted(r["word"] for r in stop_rows)),
        verbs=tuple(sorted(r["lemma"] for r in verb_rows)),
        exceptions=exceptions,
    )
