"""Text functions: markup removal, punctuation, lower-casing, tokenising,
lemmatising, stop words and term extraction.

Everything here returns a Column expression evaluated inside Spark's JVM, so a
whole chain runs in one narrow stage with no shuffle.  The only exception is
``decode_entities``: HTML5 character references (2,000+ named ones plus the
legacy semicolon-less forms) are decoded by the standard library's
``html.unescape`` in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 31 ASCII punctuation marks the pipeline removes: every ASCII mark but the hyphen.
PUNCT = "!\"#$%&'()*+,./:;<=>?@[\\]^_`{|}~"

# Markup removed before entity decoding: comments, script and style elements with
# their content, then every tag (``<`` followed by a letter, ``/``, ``!`` or ``?``
# through the next ``>``).  Case-insensitive and across lines.
MARKUP = (
    r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
    r"|<[a-z/!?][^>]*>"
)

# White space as Python's ``str.split`` sees it: Unicode separators (Z*), the C0
# controls U+0009-U+000D and U+001C-U+001F, and U+0085.
WS = r"\p{Z}\x09-\x0d\x1c-\x1f\x85"
NON_WS_RUN = f"[^{WS}]+"
# A term of the TF-IDF vocabulary: two or more non-white-space characters.
TERM = f"[^{WS}]{{2,}}"

# Characters the tokenizer pads into tokens of their own in punctuation-free text:
# dashes, curly quotes, guillemets, corner brackets, ellipsis, Arabic comma and
# semicolon, inverted marks, Arabic percent, degree, plus-minus, copyright,
# registered and the Devanagari danda marks.
SPLIT_CHARS = "–—’‘“”„‚«»‹›「『…،؛¿؟¡٪°±©®।॥"

# Verb suffix rules (suffix, replacement), tried in this order.
VERB_RULES = (
    ("s", ""),
    ("ies", "y"),
    ("es", "e"),
    ("es", ""),
    ("ed", "e"),
    ("ed", ""),
    ("ing", "e"),
    ("ing", ""),
)


def _regex_class(chars: str) -> str:
    """A Java regex character class matching exactly ``chars``."""
    return "[" + "".join("\\" + c if c in "\\[]^-&" else c for c in chars) + "]"


# ---------------------------------------------------------------- markup


def strip_markup(c: Column) -> Column:
    """Remove comments, script/style elements and tags; text pieces join with no separator."""
    return F.regexp_replace(c, MARKUP, "")


@F.pandas_udf(T.StringType())
def decode_entities(s: pd.Series) -> pd.Series:
    """Decode every HTML character reference once, by HTML5 rules (Arrow-batched)."""
    return s.map(lambda v: v if v is None or "&" not in v else html.unescape(v))


def html_to_text(c: Column) -> Column:
    """Visible text of an HTML fragment: markup removed first, then references decoded."""
    return decode_entities(strip_markup(c))


def delete_punctuation(c: Column) -> Column:
    """Delete each of the 31 ASCII marks (all but the hyphen); nothing is inserted."""
    return F.translate(c, PUNCT, "")


def clean_markup_text(c: Column) -> Column:
    """The snapshot cleaning of a body or title: markup, entities, then punctuation."""
    return delete_punctuation(html_to_text(c))


# ---------------------------------------------------------------- normalisation


def lower_trim(c: Column) -> Column:
    """Full Unicode lower-casing, then strip U+0020 only (tabs and newlines stay)."""
    return F.trim(F.lower(c))


def tokenize_clean(c: Column) -> Column:
    """Tokenize text that has lost its ASCII punctuation.

    Runs of 2+ hyphens and the characters of ``SPLIT_CHARS`` become tokens of their
    own, a token ends after any opening/closing bracket (Ps/Pe) or currency sign
    (Sc), a tab becomes the token ``&#9;``, then the text splits on white space.
    """
    t = F.regexp_replace(c, "\t", " &#9; ")
    t = F.regexp_replace(t, "(" + _regex_class(SPLIT_CHARS) + "|-{2,})", " $1 ")
    t = F.regexp_replace(t, r"([\p{Ps}\p{Pe}\p{Sc}])", "$1 ")
    return _split_ws(t)


def tokenize_raw(c: Column) -> Column:
    """Tokenize raw text with punctuation, as the scoring service does.

    The ordered substitutions of the Toktok tokenizer: no-break space to space; pad
    assorted punctuation; guard ``:`` before ``//``, ``?`` before white space;
    escape ``&``, tab and pipe; pad brackets, comma runs, commas not inside numbers,
    quotes, currency signs, dashes and dot runs; split off a final period; then
    split on white space.
    """
    t = F.regexp_replace(c, "\u00a0", " ")
    t = F.regexp_replace(t, r"([،;؛¿!\"\])}»›”؟¡%٪°±©®।॥…])", " $1 ")
    t = F.regexp_replace(t, r"([({\[“‘„‚«‹「『])", " $1 ")
    t = F.regexp_replace(t, r":(?!//)", " : ")
    t = F.regexp_replace(t, r"\?(?!\S)", " ? ")
    t = F.regexp_replace(t, r"(://)[\S+\.\S+/\S+][/]", " / ")
    t = F.regexp_replace(t, r" /", " / ")
    t = F.regexp_replace(t, r"& ", "&amp; ")
    t = F.regexp_replace(t, "\t", " &#9; ")
    t = F.regexp_replace(t, r"\|", " &#124; ")
    t = F.regexp_replace(t, r"(\p{Ps})", "$1 ")
    t = F.regexp_replace(t, r"(\p{Pe})", "$1 ")
    t = F.regexp_replace(t, r"(,{2,})", " $1 ")
    t = F.regexp_replace(t, r"(?<!,)([,،])(?![,\d])", " $1 ")
    t = F.regexp_replace(t, r"(['’`])", " $1 ")
    t = F.regexp_replace(t, r" ` ` ", " `` ")
    t = F.regexp_replace(t, r" ' ' ", " '' ")
    t = F.regexp_replace(t, r"(\p{Sc})", "$1 ")
    t = F.regexp_replace(t, r"([–—])", " $1 ")
    t = F.regexp_replace(t, r"(-{2,})", " $1 ")
    t = F.regexp_replace(t, r"(\.{2,})", " $1 ")
    t = F.regexp_replace(t, r"(?<!\.)\.$", " .")
    t = F.regexp_replace(t, r"(?<!\.)\.\s*([\"'’»›”]) *$", " . $1")
    t = F.regexp_replace(t, r" {2,}", " ")
    return _split_ws(t)


def _split_ws(t: Column) -> Column:
    return F.regexp_extract_all(t, F.lit(NON_WS_RUN), 0)


def drop_punct_tokens(tokens: Column) -> Column:
    """Drop tokens whose first character is an ASCII mark, strip the rest, drop empties."""
    marks = list(PUNCT)
    kept = F.filter(tokens, lambda t: ~F.substring(t, 1, 1).isin(marks))
    stripped = F.transform(kept, lambda t: F.regexp_replace(t, f"^[{WS}]+|[{WS}]+$", ""))
    return F.filter(stripped, lambda t: F.length(t) > 0)


def _sql_str(s: str) -> str:
    """A Spark SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class _Names:
    """Fresh lambda-variable names for nested SQL lambdas."""

    def __init__(self) -> None:
        self.n = 0

    def __call__(self, stem: str) -> str:
        self.n += 1
        return f"{stem}{self.n}"


def lemmatize_sql(column: str, verbs: list[str], exceptions: dict[str, list[str]]) -> str:
    """SQL for the verb lemmatiser over the array<string> column ``column``.

    Known verbs are ``verbs``; ``exceptions`` map an irregular form to its lemmas
    in order.  For an exception form the candidates are the word and its lemmas;
    otherwise the word and its suffix-rule results, with the rules applied again
    to the previous results until a known form appears or none are left.  The
    shortest known candidate wins, the earliest on a tie; with none the word is
    kept.  Membership tests compile to hash-set lookups (``INSET``), so the cost
    per token does not grow with the word lists.  The whole expression is one SQL
    text, parsed once, whatever the size of the lists.
    """
    fresh = _Names()
    verb_list = sorted(set(verbs))
    forms = sorted(exceptions)
    verbs_in = "(" + ", ".join(_sql_str(v) for v in verb_list) + ")"

    def known(arr: str) -> str:
        y = fresh("y")
        return f"filter({arr}, {y} -> {y} IN {verbs_in})" if verb_list else f"filter({arr}, {y} -> false)"

    def rules(x: str) -> str:
        parts = [
            f"CASE WHEN endswith({x}, {_sql_str(old)}) THEN concat(substring({x}, 1, length({x}) - {len(old)}), {_sql_str(new)}) END"
            for old, new in VERB_RULES
        ]
        y = fresh("y")
        return f"filter(array({', '.join(parts)}), {y} -> {y} IS NOT NULL)"

    def apply_rules(arr: str) -> str:
        z = fresh("z")
        return f"array_distinct(flatten(transform({arr}, {z} -> {rules(z)})))"

    def shortest(arr: str) -> str:
        b, x = fresh("b"), fresh("x")
        return (
            f"aggregate({arr}, CAST(NULL AS STRING), ({b}, {x}) -> "
            f"CASE WHEN {b} IS NULL OR length({x}) < length({b}) THEN {x} ELSE {b} END)"
        )

    w, f, acc, i = fresh("w"), fresh("f"), fresh("acc"), fresh("i")
    round1 = shortest(known(f"concat(array({w}), {f})"))
    deeper = (
        f"aggregate(sequence(1, greatest(length({w}), 1)), named_struct('f', {f}, 'r', CAST(NULL AS STRING)), "
        f"({acc}, {i}) -> CASE WHEN {acc}.r IS NOT NULL OR size({acc}.f) = 0 THEN {acc} "
        f"ELSE named_struct('f', {apply_rules(acc + '.f')}, 'r', {shortest(known(apply_rules(acc + '.f')))}) END, "
        f"{acc} -> {acc}.r)"
    )
    regular = f"CASE WHEN {round1} IS NOT NULL THEN {round1} WHEN size({f}) = 0 THEN {w} ELSE coalesce({deeper}, {w}) END"
    # Bind the rule results once: element_at(transform(array(x), f -> ...), 1).
    by_rules = f"element_at(transform(array({rules(w)}), {f} -> {regular}), 1)"
    # Only words ending in s, ed or ing have rule results; any other word that is
    # not an irregular form is returned as it is without further work.
    body = f"CASE WHEN endswith({w}, 's') OR endswith({w}, 'ed') OR endswith({w}, 'ing') THEN {by_rules} ELSE {w} END"
    if forms:
        pairs = ", ".join(
            f"{_sql_str(k)}, array({', '.join(_sql_str(v) for v in exceptions[k])})" for k in forms
        )
        forms_in = "(" + ", ".join(_sql_str(k) for k in forms) + ")"
        from_exc = f"coalesce({shortest(known(f'concat(array({w}), element_at(map({pairs}), {w}))'))}, {w})"
        body = f"CASE WHEN {w} IN {forms_in} THEN {from_exc} ELSE {body} END"
    return f"transform(`{column}`, {w} -> {body})"


def lemmatize_tokens(column: str, verbs: list[str], exceptions: dict[str, list[str]]) -> Column:
    """Replace each token of the array column named ``column`` by its verb base form."""
    return F.expr(lemmatize_sql(column, verbs, exceptions))


def remove_stop_words(column: str, words: list[str]) -> Column:
    """Drop stop words from the array column named ``column``, keeping order and repeats."""
    stop = sorted(set(words))
    if not stop:
        return F.col(column)
    return F.expr(f"filter(`{column}`, s -> NOT s IN ({', '.join(_sql_str(x) for x in stop)}))")


def join_tokens(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def extract_terms(text: Column) -> Column:
    """Lower-cased maximal runs of 2+ non-white-space characters (TF-IDF terms)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)
