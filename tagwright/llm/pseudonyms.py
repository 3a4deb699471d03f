"""Replace personal data by pseudonyms of the same format, equal values by equal pseudonyms."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagwright.session import prepare, returning_memory

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What may hold personal data, by kind; each match is validated before it is replaced.
PATTERNS = (
    r"""
    (?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?P<secret>(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])
      | (?<=(?i:password)=)[^\s"']{6,} | (?<=(?i:token)\s=\s")[^\s"]{16,}(?="))
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
  | (?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))
  | (?P<date>(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\d/-]))
  | (?P<social>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
  | (?P<card>(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d]|[.-]\d))
  | (?P<phone>(?<!\d)\+\d(?:[ ./-]?(?:\(\d+\)[ ]?)?\d){6,14}(?!\d)
      | (?<![\d(])(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d))
    """
)
CANDIDATES = re.compile(PATTERNS, re.VERBOSE)
#: The same, kind by kind.
BY_KIND = {re.match(r"\(\?P<(\w+)>", x)[1]: re.compile(x, re.VERBOSE) for x in re.split(r"\s+(?:\| )?(?=\(\?P<)", PATTERNS) if x}
MARKS = re.compile(r"[\d@]|(?i:password=|token\s=\s)")
#: Country codes of one or two digits; all others have three.
SHORT_CODES = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")
#: Fewest and most digits after a country code.
PHONE_LENGTHS = {"1": (10, 10), "7": (10, 10), "33": (9, 9), "34": (9, 9), "44": (9, 10), "49": (6, 11)}


class Permutation:
    """Keyed one-to-one maps of the numbers below any size onto themselves."""

    def __init__(self, key: bytes):
        self.key = key

    def __call__(self, value: int, size: int, kind: str) -> int:
        """A Feistel network over two unequal halves, repeated until the result is below ``size``."""
        a = isqrt(size - 1) + 1
        b = -(-size // a)
        while True:
            left, right = divmod(value, b)
            for i in range(0, ROUNDS, 2):
                left = (left + self._round(kind, size, i, right)) % a
                right = (right + self._round(kind, size, i + 1, left)) % b
            value = left * b + right
            if value < size:
                return value

    def _round(self, kind: str, size: int, i: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{kind} {size} {i} {half}".encode(), key=self.key).digest(), "big")


def permute_characters(text: str, permute: Permutation, kind: str) -> str:
    """Exchange digits for digits and letters for letters of the same case; other characters stay."""
    sets = [next((s for s in (DIGITS, LOWER, UPPER) if c in s), c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value = permute(value, size, kind) if size > 1 else value
    out = []
    for s in reversed(sets):
        value, at = divmod(value, len(s))
        out.append(s[at])
    return "".join(reversed(out))


def _refill(pattern: str, digits: str) -> str:
    """Put ``digits`` in the places of the digits of ``pattern``."""
    rest = iter(digits)
    return "".join(next(rest) if c in DIGITS else c for c in pattern)


def _only_digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def luhn(digits: str) -> int:
    """The check digit of a card number without its last digit."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(x - 9 if x > 9 else x for x in doubled) % 10


def _card(text: str, permute: Permutation) -> str | None:
    digits = _only_digits(text)
    if len(digits) < 13 or luhn(digits[:-1]) != int(digits[-1]):
        return None
    new = permute_characters(digits[:-1], permute, "card")
    return _refill(text, f"{new}{luhn(new)}")


def _phone(text: str, permute: Permutation) -> str | None:
    """The country code stays, and so does a zero in brackets that is dialled only inside the country."""
    digits = _only_digits(text)
    country = ""
    if text.startswith("+"):
        short = SHORT_CODES.match(digits)
        country = short[0] if short else digits[:3]
        fewest, most = PHONE_LENGTHS.get(country, (6, 15 - len(country)))
        country += "0" * ("(0)" in text)
        if digits[0] == "0" or not fewest <= len(digits) - len(country) <= most:
            return None
    elif len(digits) != 10:
        return None
    return _refill(text, country + permute_characters(digits[len(country) :], permute, "phone"))


def _address(text: str, permute: Permutation) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "address")
    return ".".join(map(str, new.to_bytes(4, "big")))


def _date(text: str, permute: Permutation) -> str | None:
    mark = next(c for c in text if c not in DIGITS)
    parts = text.split(mark)
    swapped = mark != "-"
    numbers = [int(x) for x in (reversed(parts) if swapped else parts)]
    month_first = mark == "/" and numbers[1] > 12
    if mark == "/" and month_first:
        numbers[1], numbers[2] = numbers[2], numbers[1]
    try:
        day = date(*numbers).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    old = date.fromordinal(day)
    while True:
        day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date")
        new = date.fromordinal(day)
        if _fields_needed(new) == _fields_needed(old):
            break
    fields = [new.year, new.month, new.day]
    if month_first:
        fields[1], fields[2] = fields[2], fields[1]
    return mark.join(f"{x:0{len(part)}}" for x, part in zip(reversed(fields) if swapped else fields, parts))


def _fields_needed(day: date) -> tuple[bool, bool, bool]:
    """Whether month and day take two digits, and whether the day cannot be a month: what any notation shows."""
    return day.month > 9, day.day > 9, day.day > 12


def _social(text: str, permute: Permutation) -> str | None:
    area, group, serial = (int(x) for x in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [x for x in range(1, 900) if x != 666]
    new = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, "social")
    rest, serial = divmod(new, 9999)
    area, group = divmod(rest, 99)
    return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def _iban(text: str, permute: Permutation) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    new = permute_characters(plain[4:], permute, "iban")
    check = 98 - number(f"{new}{plain[:2]}00") % 97
    rest = iter(f"{plain[:2]}{check:02}{new}")
    return "".join(c if c == " " else next(rest) for c in text)


def _email(text: str, permute: Permutation) -> str | None:
    name, dot, top = text.rpartition(".")
    return permute_characters(name, permute, "email") + dot + top


def _secret(text: str, permute: Permutation) -> str | None:
    start = "AKIA" if text.startswith("AKIA") else ""
    return start + permute_characters(text[len(start) :], permute, "secret")


KINDS = {
    "email": _email, "secret": _secret, "iban": _iban, "address": _address,
    "date": _date, "social": _social, "card": _card, "phone": _phone,
}


def _other_digits(text: str) -> dict[int, int]:
    """From 0-9 to the digits of the script that ``text`` has its first other digits in."""
    other = next((c for c in text if c.isdecimal() and c not in DIGITS), "0")
    return {ord(c): ord(other) - int(other) + int(c) for c in DIGITS}


def _replace(kind: str, text: str, permute: Permutation) -> str | None:
    """The pseudonym of ``text``; digits of any script are read as 0-9 and written in theirs."""
    if text.isascii():
        return KINDS[kind](text, permute)
    new = KINDS[kind]("".join(str(int(c)) if c.isdecimal() else c for c in text), permute)
    return new and new.translate(_other_digits(text))


def _replace_at(text: str, start: int, permute: Permutation) -> tuple[str, int] | None:
    """The pseudonym of what begins at ``start``, and where that ends.

    Cards and phone numbers may be followed by other numbers: if all digits together are not
    valid, the last ones are left out, group by group.
    """
    for kind, pattern in BY_KIND.items():
        if match := pattern.match(text, start):
            ends = [x.end() for x in re.finditer(r"\d+", match[0])][::-1] if kind in ("card", "phone") else [len(match[0])]
            for end in ends:
                new = _replace(kind, match[0][:end], permute)
                if new is not None:
                    return new, start + end
    return None


def pseudonymise(text: str, permute: Permutation) -> tuple[str, int]:
    """The text with its personal data replaced, and how many values were."""
    if not MARKS.search(text):
        return text, 0
    out, n, done, at = [], 0, 0, 0
    while match := CANDIDATES.search(text, at):
        found = _replace_at(text, match.start(), permute)
        at = match.start() + 1
        if found:
            out += text[done : match.start()], found[0]
            done = at = found[1]
            n += 1
    return "".join(out) + text[done:], n


def pseudonyms(text: Column, key: str) -> Column:
    """Struct column (text, n_replaced); a null text stays null with 0 replaced."""

    @F.pandas_udf("text string, n_replaced long")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        permute = Permutation(key.encode())
        for texts in returning_memory(batches):
            done = [(None, 0) if t is None else pseudonymise(t, permute) for t in texts]
            yield pd.DataFrame(done, columns=["text", "n_replaced"])

    return replace(text)


def session_key(spark: SparkSession) -> str:
    """The session's ``spark.tagwright.pseudonym.key``, or else a random key that nobody keeps.

    Set one to link values across runs.
    """
    return spark.conf.get("spark.tagwright.pseudonym.key", None) or secrets.token_hex(32)


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with its text pseudonymised under ``key`` (up to 64 bytes), and n_replaced.

    E-mail addresses, phone and valid card, account, social security and network
    numbers, valid dates and credentials are exchanged one-to-one for values of the same
    format.  The same value gets the same pseudonym in every document, however it is
    punctuated or in whichever script its digits are; numbers that fail their check are left alone.
    A date's pseudonym has as many digits, with or without leading zeros.  Keep the key secret: it can
    undo the exchange.  A column n_replaced of ``docs`` is replaced; all others are kept.
    """
    prepare(docs.sparkSession)
    others = [c for c in docs.columns if c.lower() != "n_replaced"]
    replaced = docs.select(*others, pseudonyms(F.col("text"), key).alias("pseudonyms "))
    return replaced.select(
        *[F.col("`pseudonyms `.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in others],
        F.col("`pseudonyms `.n_replaced").alias("n_replaced"),
    )
