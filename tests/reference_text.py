"""Plain-Python statement of the text rules, used to check the Spark expressions.

Written from the rules themselves (a character scan, not regular expressions for
tokenising) so that it does not share the Spark implementation's approach.
"""

from __future__ import annotations

import html
import re
import unicodedata

PUNCT = "!\"#$%&'()*+,./:;<=>?@[\\]^_`{|}~"
SPLIT = set("–—’‘“”„‚«»‹›「『…،؛¿؟¡٪°±©®।॥")
MARKUP = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-zA-Z/!?][^>]*>", re.S | re.I)
RULES = [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""), ("ing", "e"), ("ing", "")]


def html_text(s):
    return None if s is None else html.unescape(MARKUP.sub("", s))


def clean(s):
    return None if s is None else html_text(s).translate({ord(c): None for c in PUNCT})


def lower_trim(s):
    return s.lower().strip(" ")


def tokenize(s):
    toks, cur = [], []

    def flush():
        if cur:
            toks.append("".join(cur))
            cur.clear()

    i = 0
    while i < len(s):
        ch = s[i]
        if ch == "\t":
            flush()
            toks.append("&#9;")
        elif ch.isspace():
            flush()
        elif ch == "-" and i + 1 < len(s) and s[i + 1] == "-":
            j = i
            while j < len(s) and s[j] == "-":
                j += 1
            flush()
            toks.append(s[i:j])
            i = j
            continue
        elif ch in SPLIT:
            flush()
            toks.append(ch)
        else:
            cur.append(ch)
            if unicodedata.category(ch) in ("Ps", "Pe", "Sc"):
                flush()
        i += 1
    flush()
    return toks


def drop_punct(tokens):
    kept = [t.strip() for t in tokens if not (t and t[0] in PUNCT)]
    return [t for t in kept if t]


def lemma(w, verbs, exceptions):
    def rules(forms):
        return [f[: -len(old)] + new for f in forms for old, new in RULES if f.endswith(old)]

    def known(forms):
        out = []
        for f in forms:
            if f in verbs and f not in out:
                out.append(f)
        return out

    if w in exceptions:
        found = known([w] + exceptions[w])
    else:
        forms = rules([w])
        found = known([w] + forms)
        while not found and forms:
            forms = rules(forms)
            found = known(forms)
    return min(found, key=len) if found else w


def normalize(s, verbs, exceptions, stop):
    toks = drop_punct(tokenize(lower_trim(s)))
    toks = [lemma(t, verbs, exceptions) for t in toks]
    return " ".join(t for t in toks if t not in stop)
