"""Text normalisation over DataFrames: the chain shared by training and scoring.

The chain is lower_trim -> tokenize -> drop punctuation tokens -> lemmatize ->
drop stop words -> join with single spaces.  It is staged as columns so that the
lemmatiser and stop-word filter, which are large expressions over fixed word
lists, are parsed once as SQL and applied to a named token column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..sources.lexicon import Lexicon

# A missing title is normalised as this word.
TITLE_FILL = "nan"


def with_tokens(df: DataFrame, text: Column, name: str, lex: Lexicon) -> DataFrame:
    """Add column ``name``: the normalised token list of ``text``."""
    tmp = f"__{name}_raw"
    df = df.withColumn(tmp, tx.drop_punct_tokens(tx.tokenize_clean(tx.lower_trim(text))))
    df = df.withColumn(tmp, tx.lemmatize_tokens(tmp, list(lex.verbs), lex.exceptions))
    return df.withColumn(name, tx.remove_stop_words(tmp, list(lex.stop_words))).drop(tmp)


def with_normalized(df: DataFrame, text: Column, name: str, lex: Lexicon) -> DataFrame:
    """Add column ``name``: the space-joined normalised tokens of ``text``."""
    tmp = f"__{name}_tokens"
    return with_tokens(df, text, tmp, lex).withColumn(name, tx.join_tokens(F.col(tmp))).drop(tmp)


def title_text(c: Column, fill: str = TITLE_FILL) -> Column:
    return F.coalesce(c.cast("string"), F.lit(fill))


def body_text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def normalize_text(df: DataFrame, lex: Lexicon, fill: str = TITLE_FILL) -> DataFrame:
    """Add ``title_norm`` and ``body_norm`` to snapshot rows."""
    df = with_normalized(df, title_text(F.col("title"), fill), "title_norm", lex)
    return with_normalized(df, body_text(F.col("body")), "body_norm", lex)


def combined_text(title_norm: Column, body_norm: Column) -> Column:
    """Title, one space, body (an empty body leaves a trailing space)."""
    return F.concat(title_norm, F.lit(" "), body_norm)


def with_combined_text(df: DataFrame, lex: Lexicon, name: str = "combined_text", fill: str = TITLE_FILL) -> DataFrame:
    """Add ``name``: normalised title, one space, normalised body."""
    df = normalize_text(df, lex, fill)
    return df.withColumn(name, combined_text(F.col("title_norm"), F.col("body_norm"))).drop("title_norm", "body_norm")


def combine_text(df: DataFrame, lex: Lexicon, fill: str = TITLE_FILL) -> DataFrame:
    """Training rows: (question_id, tags, combined_text) from labelled snapshot rows."""
    return with_combined_text(df, lex, "combined_text", fill).select("question_id", "tags", "combined_text")
