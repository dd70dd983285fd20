"""Secrets in whole texts: fixed patterns, and strings that compression finds new.

Three patterns always report: assignments to a secret-like name, access keys
and long hexadecimal strings.  Beyond them, a string that stands near a
sensitive word, before or after it, is a candidate.  Its novelty is the number of
bytes that it adds to the zstandard frame of the text around it, with a dictionary
of the corpus' identifiers as history.  Names made of words that occur nearby or in
the dictionary add few bytes; random keys add nearly all of theirs.  Copies of the
candidate itself are blanked out of the text around it, so that a key written
twice is as new as one written once.

From a secret the search goes on over the adjoining lines, as long as they are as
new, and every further copy of a secret in the text is reported as well.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.spans import Span, digest, finder, in_order

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Words that make the text around them sensitive.
_SENSITIVE = re.compile(r"secret|token|passw|passphrase|credential|private|api.?key|auth|bearer|signature",
                        re.ASCII | re.IGNORECASE)
_SIGNS = "[A-Za-z0-9+/_-]"
#: What may stand between the lines of one value, also within quotes or with escaped line ends.
_BREAK = re.compile(r"""(?:\\[nr]|\x20\+(?=\s)|[\s"'`,;>#*\\])++""")
_LINE_END = re.compile(r"[\r\n\\]")
#: The last line of a value that is wrapped at one width.
_REMAINDER = re.compile(_BREAK.pattern + r"""(?<=[\s"'`>#*nr])([A-Za-z0-9+/_]++={0,2})(?=[\x20\t"'`,;]*(?:[\r\n\\]|$))""")
_IDENTIFIER = re.compile(rb"[A-Za-z_][a-z0-9_]{3,31}")


def identifier_dictionary(docs: DataFrame, size: int = 4096, keep: int = 200_000) -> bytes:
    """The ``size`` most frequent identifiers of all texts, the most frequent last.

    An identifier is a run of 4 to 32 letters, digits and underscores, cut before capitals.
    Tasks add up their own counts first, handing them on whenever ``keep`` are held.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                held.update(_IDENTIFIER.findall(text.as_py() or b""))
                if len(held) >= keep:
                    yield out()
                    held.clear()
        if held:
            yield out()

    top = (docs.select("text").mapInArrow(count, "word binary, n bigint")
           .groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(size).collect())
    return b" ".join(bytes(r["word"]) for r in reversed(top))


def _meets(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a span overlaps any of these."""
    spans = sorted(spans)
    starts, ends = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))

    def meets(start: int, end: int) -> bool:
        at = bisect_left(starts, end)
        return at > 0 and ends[at - 1] > start

    return meets


class SecretFinder:
    """Finds the spans of one text; ``dictionary`` holds known identifiers.

    ``min_length`` is the least length of a candidate, ``reach`` how far a sensitive word
    acts on each side, ``around`` the characters of text on each side that count as known, and
    ``novelty`` the least number of bytes that each character of a secret must add.
    """

    def __init__(self, dictionary: bytes = b"", min_length: int = 16, reach: int = 512,
                 around: int = 512, novelty: float = 0.65):
        self.dictionary, self.min_length, self.reach = dictionary, min_length, reach
        self.around, self.novelty = around, novelty
        self._candidate = re.compile(f"(?<!{_SIGNS}){_SIGNS}{{{max(1, min_length - 2)},}}+={{0,2}}")
        self._compressor = None

    def __getstate__(self):
        return self.__dict__ | {"_compressor": None}

    def added_bytes(self, before: str, candidate: str, after: str) -> int:
        """Bytes that the candidate adds to the compressed text around it."""
        if self._compressor is None:
            known = zstandard.ZstdCompressionDict(self.dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self._compressor = zstandard.ZstdCompressor(
                level=6, write_content_size=False, **({"dict_data": known} if self.dictionary else {}))
        known = f"{before} {after} "
        size = [len(self._compressor.compress(x.encode("utf-8", "replace"))) for x in (known, known + candidate)]
        return size[1] - size[0]

    def is_new(self, text: str, start: int, end: int) -> bool:
        """Whether a span adds enough bytes to the text around it, copies of itself left out."""
        own = text[start:end].rstrip("=")
        # A copy that is cut by the border of the known text must go as well.
        far = self.around + len(own)
        before, after = (part.replace(own, " " * len(own)) for part in (text[max(0, start - far) : start], text[end : end + far]))
        return self.added_bytes(before[-self.around :], text[start:end], after[: self.around]) >= self.novelty * (end - start)

    def _novel(self, text: str, base: list[Span]) -> set[tuple[int, int]]:
        """Spans of strings that are new, near sensitive words or next to other secrets."""
        sensitive = [m.span() for m in _SENSITIVE.finditer(text)]
        if not sensitive:
            return set()
        near, reported = _meets(sensitive), _meets(s[1:] for s in base)
        runs = [m.span() for m in self._candidate.finditer(text) if m.end() - m.start() >= self.min_length]
        secret = [reported(*r) for r in runs]
        measured = set()

        def measure(i: int) -> None:
            if not secret[i] and i not in measured:
                measured.add(i)
                secret[i] = self.is_new(text, *runs[i])

        def adjoin(i: int) -> bool:
            """Whether run i + 1 stands on the line after run i."""
            m = _BREAK.fullmatch(text, runs[i][1], runs[i + 1][0])
            return m is not None and _LINE_END.search(m[0]) is not None

        for i, (start, end) in enumerate(runs):
            if near(start - self.reach, end + self.reach):
                measure(i)
        for i in range(1, len(runs)):
            if secret[i - 1] and not secret[i] and adjoin(i - 1):
                measure(i)
        for i in range(len(runs) - 2, -1, -1):
            if secret[i + 1] and not secret[i] and adjoin(i):
                measure(i)
        found = {r for i, r in enumerate(runs) if secret[i] and i in measured}
        for i in range(1, len(runs)):
            (a, b), (start, end) = runs[i - 1 : i + 1]
            if secret[i - 1] and secret[i] and b - a == end - start and adjoin(i - 1):
                rest = _REMAINDER.match(text, end)
                if rest and len(rest[1]) < self.min_length and not reported(*rest.span(1)):
                    found.add(rest.span(1))
        return found | self._copies(text, [r for i, r in enumerate(runs) if not secret[i]],
                                    {text[s:e].rstrip("=") for s, e in found if e - s >= self.min_length})

    @staticmethod
    def _copies(text: str, runs: list[tuple[int, int]], secrets: set[str]) -> set[tuple[int, int]]:
        """Where the secrets occur within other runs."""
        found, heads = set(), defaultdict(list)
        width = min(map(len, secrets), default=0)
        for s in secrets:
            heads[s[:width]].append(s)
        for start, end in runs if secrets else ():
            for at in range(start, end - width + 1):
                for s in heads.get(text[at : at + width], ()):
                    if text.startswith(s, at, end):
                        found.add((at, at + len(s)))
        return found

    def __call__(self, text: str) -> tuple[list[Span], list[Span]]:
        base = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        base += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        base += [("hex", *m.span()) for m in _HEX.finditer(text)]
        return in_order(base, KINDS), in_order((("novel", *s) for s in self._novel(text, base)), KINDS)


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """Add nothing to the texts: one row per document with its base and added spans.

    A null or empty text has no spans; repeated rows are scanned each; other columns are ignored.
    """
    find = SecretFinder(identifier_dictionary(docs), **options)
    return docs.select("doc_id", finder(find)("text").alias("found"))


def secret_report(spark, folder: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of the pattern matches."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    columns = digest(F.col("found"), KINDS)
    del columns["n_novel"]
    return found.select("doc_id", *[c.alias(k) for k, c in columns.items()],
                        F.size("found.added").cast("bigint").alias("n_novel"))
