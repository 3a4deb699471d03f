"""Quality rules under weak supervision: rules vote or abstain, and their accuracies are learned from agreement."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from tagwright.llm.mixing import WORD
from tagwright.session import ensure_checkpoint_dir

GOOD, BAD, ABSTAIN = 1, -1, 0
SHAPE = ["n_lines", "n_capitals", "n_shouts", "n_sentences", "n_plain_words"]


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the list.

    Windows are sorted by hash with their places, so equal ones are neighbours.
    """
    n_windows = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.transform(
        F.slice(words, 1, n_windows),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def places(s: Column) -> Column:
        twice = F.filter(
            s,
            lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)),
        )
        return F.sort_array(twice["i"])

    none = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at"))
    covered = F.aggregate(
        _bound(F.sort_array(windows), places),
        none,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["at"])).alias("n"), i.alias("at")),
    )
    return covered["n"]


def text_features(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each text that the rules look at; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counts = _bound(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeat_words(w).cast("long").alias("n_repeat_words")),
    )
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        counts.alias("c"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[!?]{2}")).cast("long").alias("n_shouts"),
        F.regexp_count("text", F.lit(r"[.!?](?=\s|$)")).cast("long").alias("n_sentences"),
        F.regexp_count("text", F.lit(r"(?<!\S)\p{L}++[.,;:!?]?+(?!\S)")).cast("long").alias("n_plain_words"),
    )
    return counted.select("doc_id", "c.n_words", "word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words", *SHAPE)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of ``text_features``: 1 for good, -1 for bad, 0 to abstain."""
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    chars = F.when(F.col("word_chars") > 0, F.col("word_chars"))
    length, symbols, shouts = chars / words, F.col("n_symbols") / words, F.col("n_shouts") / words
    capitals, repeats = F.col("n_capitals") / chars, F.col("n_repeat_words") / words
    plain = F.col("n_plain_words") / words
    lines, sentence = F.col("n_dup_lines") / F.col("n_lines"), words / F.greatest("n_sentences", F.lit(1))
    return {
        "word_length": _vote(length, length.between(3, 10), ~length.between(2, 15)),
        "symbols": _vote(symbols, symbols < 0.02, symbols > 0.1),
        "capitals": _vote(capitals, capitals < 0.15, capitals > 0.4),
        "shouting": _vote(shouts, shouts < 0.02, shouts > 0.1),
        "repeated_words": _vote(repeats, repeats < 0.2, repeats > 0.4),
        "repeated_lines": _vote(lines, lines < 0.1, lines > 0.3),
        "plain_words": _vote(plain, plain > 0.9, plain < 0.8),
        "sentences": _vote(sentence, sentence.between(3, 20), sentence > 26),
    }


def learn_accuracies(votes: DataFrame, rules: list[str], tolerance: float = 1e-3) -> tuple[float, dict[str, tuple[float, float]]]:
    """(share of good rows, {rule: (how often it blames a good row, how often a bad row)}), learned without labels.

    Expectation-maximisation over the rows counted by vote pattern: at most 3 to the
    power of the number of rules, however many documents there are.  Shares are smoothed,
    and a rule blames bad rows at least as often as good ones, so that good and bad
    cannot change places.  No rows: the starting values.
    """
    patterns = votes.groupBy(*rules).count().coalesce(1).checkpoint()
    prior, blames = 0.8, dict.fromkeys(rules, (0.05, 0.5))
    while True:
        n, p = F.col("count"), posterior(prior, blames)
        sums = [F.sum(n * p), F.sum(n)]
        for r in rules:
            spoke, blamed = F.col(r) != ABSTAIN, F.col(r) == BAD
            sums += [F.sum(F.when(when, n * q).otherwise(0.0)) for q in (p, 1 - p) for when in (blamed, spoke)]
        got = patterns.agg(*sums).first()
        if not got[1]:
            return prior, blames
        share, new = min(0.99, max(0.01, got[0] / got[1])), {}
        for i, r in enumerate(rules):
            good_blamed, good, bad_blamed, bad = got[2 + 4 * i : 6 + 4 * i]
            false_alarm = (good_blamed + 0.1) / (good + 2)
            new[r] = (false_alarm, max(false_alarm, (bad_blamed + 1) / (bad + 2)))
        moved = max(abs(share - prior), *(abs(x - y) for r in rules for x, y in zip(new[r], blames[r])))
        prior, blames = share, new
        if moved < tolerance:
            return prior, blames


def posterior(prior: float, blames: dict[str, tuple[float, float]]) -> Column:
    """Probability that a row with these votes is good, the rules being independent given its quality."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, (good, bad) in blames.items():
        odds = odds + F.when(F.col(rule) == BAD, math.log(good / bad)).when(
            F.col(rule) == GOOD, math.log((1 - good) / (1 - bad))
        ).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def quality_by_rules(docs: DataFrame) -> DataFrame:
    """Per document its features, ``base_failed``, the votes, ``p_good`` and ``kept``.

    ``docs`` has doc_id and text; other columns are ignored.  A text of fewer than 50
    words, or with over half of its words in repeated 3-word windows, fails outright;
    the others are kept when they are more likely good than bad.  A null or empty text
    has no words and fails.  Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    votes = rule_votes()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = text_features(docs).withColumn("base_failed", failed).withColumns(votes).checkpoint()
    p = posterior(*learn_accuracies(judged, list(votes)))
    return judged.withColumn("p_good", p).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
