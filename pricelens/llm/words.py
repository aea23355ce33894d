"""Split texts into words and hash them, a whole Arrow column at a time.

A word is hashed from its UTF-8 bytes, with A-Z lowered unless case counts, so
equal words have equal 64-bit hashes in every task and no Python string is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes other than white space.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWERED = _VALUES.copy()
_LOWERED[65:91] = _LOWERED[97:123]
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(factor: int, n: int) -> np.ndarray:
    known = _powers.get(factor)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 18), factor, np.uint64)
        steps[0] = 1
        known = _powers[factor] = np.cumprod(steps, dtype=np.uint64)
    return known


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread all bits of each hash over the whole of it."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """While this lasts, Spark hands texts to Python in batches of about ``size``, so that tasks need little memory.

    It holds for what is computed and stored meanwhile, not for what is read later.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Words(NamedTuple):
    """The words of consecutive texts: text ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    row: int
    first: np.ndarray
    hashes: np.ndarray
    #: A row per stem length: hashes of the words' beginnings, 0 for words no longer than that.
    stems: np.ndarray | None = None

    def texts(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(self.first) - 1):
            yield self.row + i, self.hashes[self.first[i] : self.first[i + 1]]

    def owner(self) -> np.ndarray:
        """The text of each word, counted from ``row``."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(
    column: pa.Array, word_bytes: np.ndarray, stems: Sequence[int] = (), chunk_bytes: int = 1 << 18, chunk_texts: int = 1 << 12,
    cased: bool = False,
) -> Iterator[Words]:
    """The words of a column's texts, about ``chunk_bytes`` of text at a time; NULL has none.

    ``stems`` lists lengths in bytes of word beginnings to hash as well.  Words
    that differ only in the case of A-Z are different if ``cased``.
    """
    values = _VALUES if cased else _LOWERED
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, min(row + chunk_texts, int(np.searchsorted(ends, ends[row] + chunk_bytes, "right")) - 1))
        edges = ends[row : stop + 1] - ends[row]
        text = data[ends[row] : ends[stop]]
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = word_bytes[text]
        begins = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        border = edges[1:-1]
        border = border[(border > 0) & (border < len(text))]
        begins[border] = inside[1:-1][border]  # a word never runs on into the next text
        closes[border - 1] = inside[1:-1][border - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * _power_table(_FACTOR, len(text))[: len(text)], out=total[1:])
        undo = _power_table(_INVERSE, len(text) + 1)[start]
        begun = [
            np.where(end - start > n, mixed((total[np.minimum(start + n, end)] - total[start]) * undo + np.uint64(n)), np.uint64(0)) for n in stems
        ]
        yield Words(row, np.searchsorted(start, edges), mixed((total[end] - total[start]) * undo), np.array(begun) if stems else None)
        row = stop


def rolled(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of the ``k`` words from each place on, as far as there are so many."""
    n = max(0, len(hashes) - k + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(_FACTOR, len(hashes))[: len(hashes)], out=total[1:])
    return mixed((total[k : k + n] - total[:n]) * _power_table(_INVERSE, n)[:n])


def shingles(words: Words, k: int) -> Words:
    """Hashes of all runs of ``k`` words; a shorter text is one run of all its words."""
    counts = np.diff(words.first)
    h = words.hashes
    rolled = np.zeros(max(0, len(h) - k + 1), np.uint64)
    for j in range(k):
        rolled += h[j : j + len(rolled)] * np.uint64(2 * j * j + 6 * j + 3)
    whole = np.zeros(len(h), bool)
    whole[: len(rolled)] = True
    inner = np.minimum(counts, k - 1)
    # The last k - 1 words of a text begin no run of k words.
    tails = np.repeat(words.first[1:] - inner, inner) + np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner)
    whole[tails] = False
    out = np.zeros(len(h), np.uint64)
    out[: len(rolled)] = rolled
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = h[words.first[i] : words.first[i + 1]]
        out[words.first[i]] = (own * (2 * np.arange(len(own), dtype=np.uint64) + np.uint64(5))).sum() + np.uint64(len(own))
        whole[words.first[i]] = True
    first = np.concatenate([[0], np.cumsum(whole)])[words.first]
    return Words(words.row, first, mixed(out[whole]))


def distinct(words: Words) -> Words:
    """Each text's distinct hashes in ascending order, shortened to 48 bits."""
    keys = np.sort((words.owner().astype(np.uint64) << np.uint64(48)) | (words.hashes >> np.uint64(16)))
    keep = np.ones(len(keys), bool)
    keep[1:] = keys[1:] != keys[:-1]
    first = np.concatenate([[0], np.cumsum(keep)])[words.first]
    return Words(words.row, first, keys[keep] & np.uint64((1 << 48) - 1))
