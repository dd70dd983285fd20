"""Words of whole texts as 64-bit hashes, computed on Arrow string columns.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D); the letters A-Z are lower-cased first and every
other character keeps its case.  Two different words share a hash with a
chance of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the numpy work takes about 40 times as much memory.
SLICE_BYTES = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: 0 white space, 1 letters, digits and all beyond ASCII, 2 other ASCII characters.
_KIND = np.full(256, 2, np.uint8)
_KIND[[i for i in range(256) if i >= 128 or chr(i).isalnum()]] = 1
_KIND[_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte, so that sums over a word depend on all its bits.
_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """The words of some rows: row ``i`` holds ``hashes[starts[i]:starts[i + 1]]``."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word, counted from the first row of this slice."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``SLICE_BYTES``.

    Yields the first row, the UTF-8 bytes and each row's end within them.  A null is an empty text.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        first = last


def words(texts: pa.Array, part_signs: bool = False) -> Iterator[Words]:
    """Hash the words of every row, slice by slice; slices cover all rows in order.

    With ``part_signs``, runs of ASCII signs are words of their own.
    """
    for first, data, ends in slices(texts):
        inside = np.empty(len(data) + 1, bool)
        inside[:-1] = ~_SPACE[data]
        inside[-1] = False
        begins = inside[:-1].copy()
        begins[1:] &= np.diff(_KIND[data]) != 0 if part_signs else ~inside[:-2]
        # A row border also parts two words.
        borders = ends[:-1][ends[:-1] < len(data)]
        begins[borders] |= inside[borders]
        at = np.flatnonzero(begins)
        if len(at) == 0:
            yield Words(first, np.zeros(0, np.uint64), np.zeros(len(ends) + 1, np.int64))
            continue
        kept = np.flatnonzero(inside[:-1])
        heads = np.searchsorted(kept, at)
        lengths = np.diff(np.append(heads, len(kept)))
        place = np.arange(len(kept)) - np.repeat(heads, lengths)
        powers = np.full(int(lengths.max()), _STEP, np.uint64)
        powers[0] = 1
        sums = np.add.reduceat(_BYTE[data[kept]] * np.multiply.accumulate(powers)[place], heads)
        starts = np.concatenate([[0], np.searchsorted(at, ends, "left")])
        yield Words(first, mix(sums + lengths.astype(np.uint64)), starts)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a row, or the whole row where it has fewer.

    Returns the hashes and their rows, in order; a row without words has none.
    """
    counts = np.diff(found.starts)
    padded = np.concatenate([found.hashes, np.zeros(size - 1, np.uint64)])
    total = len(found.hashes)
    row = found.rows
    left = found.starts[1:][row] - np.arange(total)
    runs = np.zeros(total, np.uint64)
    for k in range(size):
        step = np.where(left > k, padded[k : k + total], np.uint64(0))
        runs = mix(runs * _STEP + step + np.uint64(k))
    keep = (left >= size) | ((counts[row] < size) & (left == counts[row]))
    return runs[keep], row[keep]


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words in every row; none for a null."""
    counts = []
    for _, data, ends in slices(texts):
        inside = ~_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        borders = ends[:-1][ends[:-1] < len(data)]
        begins[borders] = inside[borders]
        seen = np.concatenate([[0], np.cumsum(begins, dtype=np.int64)])[ends]
        counts.append(np.diff(seen, prepend=0))
    return np.concatenate([np.zeros(0, np.int64), *counts])
