"""Personal data in whole texts, also where it is written in disguise.

Four patterns always report: e-mail addresses, IP addresses, card numbers and
phone numbers.  Then a chain of transducers rewrites disguises to plain
characters and keeps, for every character it writes, the source characters it
came from:

1. look-alike letters and digits of other scripts become ASCII;
2. spelled digits ("four two ...") become digits in runs of seven or more digits, spelled or not;
3. "name [at] host [dot] org" becomes "name@host.org".

The same patterns run over the rewritten text, and what they find is mapped
back to the source.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.spans import Span, digest, finder, in_order

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

#: Letters of the Cyrillic and Greek scripts that look like the ASCII letter below them.
_ALIKE = ("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαοορνιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
          "aeopcyxijsdhqwABEKMHOPCTYXIJSaoopviABEZHIKMNOPTYX")
#: ... and full-width ASCII, and the digits of Arabic, Persian and Devanagari.
_PLAIN = (dict(zip(map(ord, _ALIKE[0]), _ALIKE[1], strict=True))
          | {0xFEE0 + c: chr(c) for c in range(0x21, 0x7F)}
          | {zero + d: str(d) for zero in (0x0660, 0x06F0, 0x0966) for d in range(10)})
_FOREIGN = re.compile("[" + "".join(map(re.escape, map(chr, _PLAIN))) + "]")

_DIGITS = {w: str(i) for i, w in enumerate(
    "zero one two three four five six seven eight nine".split())} | {"oh": "0"}
#: Digit words and plain digits in a row.
_MIXED = re.compile(r"\b(?:(?:{0})\b|[0-9]++\b)(?:[\x20,.()-]{{1,3}}(?:(?:{0})\b|[0-9]++\b))++".format("|".join(_DIGITS)),
                    re.ASCII | re.IGNORECASE)
_DIGIT_WORD = re.compile("|".join(_DIGITS), re.IGNORECASE)
_LEAST_DIGITS = 7

_AT = r"(?:\x20*[\[({<]\x20*(?:at|@)\x20*[\])}>]\x20*|\x20(?:at|AT)\x20)"
_DOT = r"(?:\x20*[\[({<]\x20*(?:dot|\.)\x20*[\])}>]\x20*|\x20(?:dot|DOT)\x20|\.)"
_DISGUISED = re.compile(
    rf"(?<![A-Za-z0-9_%+-])([A-Za-z0-9_%+-]{{1,64}}(?:{_DOT}[A-Za-z0-9_%+-]{{1,64}}){{0,3}}?)({_AT}|@)"
    rf"([A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,4}})", re.IGNORECASE)
_MARK = re.compile(r"[\[({<]\x20*(?:at|@|dot|\.)\x20*[\])}>]|\x20dot\x20", re.IGNORECASE)
_DOTS = re.compile(_DOT, re.IGNORECASE)


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass the kind's checks."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _HOST.match(text, at)):
            found.append(("email", start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(x := p.lstrip("0")) <= 3 and int(x or 0) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _NO_DIGIT.sub("", m[0])) <= 19 and _passes_luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


class Rewritten:
    """A text and, for each of its characters, the source span it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.starts = self.ends = None

    def replace(self, parts: list[tuple[int, int, str]]) -> None:
        """Put new characters in place of spans of the current text, given in order."""
        if not parts:
            return
        if self.starts is None:
            self.starts = np.arange(len(self.text))
            self.ends = self.starts + 1
        text, starts, ends, done = [], [], [], 0
        for start, end, new in parts:
            text += [self.text[done:start], new]
            starts += [self.starts[done:start], np.full(len(new), self.starts[start])]
            ends += [self.ends[done:start], np.full(len(new), self.ends[end - 1])]
            done = end
        self.text = "".join([*text, self.text[done:]])
        self.starts = np.concatenate([*starts, self.starts[done:]])
        self.ends = np.concatenate([*ends, self.ends[done:]])

    def source(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])


def plain_text(text: str) -> Rewritten:
    """Rewrite disguised identifiers to the characters they stand for."""
    # Every look-alike is one character for one, so that positions stay.
    out = Rewritten(text.translate(_PLAIN) if not text.isascii() and _FOREIGN.search(text) else text)
    spelled = []
    for m in _MIXED.finditer(out.text):
        digits = [(m.start() + w.start(), m.start() + w.end(), _DIGITS[w[0].lower()])
                  for w in _DIGIT_WORD.finditer(m[0])]
        if not digits or len(digits) + len(_NO_DIGIT.sub("", m[0])) < _LEAST_DIGITS:
            continue
        for i, (start, end, digit) in enumerate(digits):
            # Between two words the separator goes; next to plain digits it stays as it is.
            after = digits[i + 1][0] if i + 1 < len(digits) else end
            spelled.append((start, end if _DIGIT.search(out.text, end, after) else after, digit))
    out.replace(spelled)
    if _MARK.search(out.text):
        disguised = []
        for m in _DISGUISED.finditer(out.text):
            if _MARK.search(m[0]):
                for group in (1, 3):
                    disguised += [(m.start(group) + d.start(), m.start(group) + d.end(), ".")
                                  for d in _DOTS.finditer(m[group])]
                disguised.append((*m.span(2), "@"))
        out.replace(sorted(disguised))
    return out


def find_private(text: str) -> tuple[list[Span], list[Span]]:
    """Base spans, and those that show only once disguises are rewritten.

    An added span may contain a base span of its kind but never equals one.
    """
    base = identifiers(text)
    plain = plain_text(text)
    added: list[Span] = []
    if plain.text is not text:
        known = set(base)
        added = [s for k, a, b in identifiers(plain.text) if (s := (k, *plain.source(a, b))) not in known]
    return in_order(base, KINDS), in_order(added, KINDS)


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row per document with the base and the added spans of its whole text.

    A null or empty text has none; repeated rows are scanned each; other columns are ignored.
    """
    return docs.select("doc_id", finder(find_private)("text").alias("found"))


def redacted(text: str | None) -> str | None:
    """The text with every span of personal data replaced by its kind in angle brackets."""
    if not text:
        return text
    base, added = find_private(text)
    out, done = [], 0
    for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        elif end <= done:
            continue
        done = end
    return "".join([*out, text[done:]]) if done else text


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    return docs.withColumn("text", clean("text"))


def private_data_report(spark, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the pattern matches."""
    found = find_private_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *[c.alias(k) for k, c in digest(F.col("found"), KINDS).items()],
                        F.size("found.added").cast("bigint").alias("n_disguised"))
