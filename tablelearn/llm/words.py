"""Words of a text, as Spark expressions and as NumPy arrays of 64-bit hashes.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  The NumPy half works on the UTF-8 bytes of one text at a time, so a task
holds a few arrays the length of its longest text and no Python object per word.  Equal words have
equal hashes in every process and at every position; different words collide with a chance of
about 2**-54 a pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes hashed at once; longer texts are hashed in pieces that end between words.
SEGMENT = 1 << 20


_SEARCHED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def search_words(text: str | None) -> list[bytes]:
    """The words that searches compare: runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_SEARCHED).split()


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_tables = {"power": _powers(_BASE, 1 << 12), "inverse": _powers(pow(_BASE, -1, 1 << 64), 1 << 12)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["power"]) < size:
        grown = 1 << (size - 1).bit_length()
        _tables["power"] = _powers(_BASE, grown)
        _tables["inverse"] = _powers(pow(_BASE, -1, 1 << 64), grown)
    return _tables["power"], _tables["inverse"]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word of a text's bytes."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
    values = _BYTES_LOWER if lower else _BYTES
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + SEGMENT, "right")))
        piece = data[begin:ends[last - 1]]
        power, inverse = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[:len(piece)], out=sums[1:])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = (sums[b] - sums[a]) * inverse[a]
        first = last
    return mixed(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words; empty if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done = np.zeros(count, np.uint64), 0
    block, width = words, 1  # block[i] hashes the ``width`` words from i on
    while width <= size:
        if size & width:
            total = total * np.uint64(pow(_WINDOW_BASE, width, 1 << 64)) + block[done:done + count]
            done += width
        if 2 * width <= size:
            block = block[:-width] * np.uint64(pow(_WINDOW_BASE, width, 1 << 64)) + block[width:]
        width *= 2
    return mixed(total)


def covered(windows: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie in a marked window of ``size`` words."""
    out = np.zeros(n_words, bool)
    for shift in range(size if len(windows) else 0):
        out[shift:shift + len(windows)] |= windows
    return out


def text_words(text: str | None, lower: bool = False) -> np.ndarray:
    """Word hashes of one text; none if it is null or blank."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = word_bounds(data)
    return word_hashes(data, starts, ends, lower)
