"""Hash the words of many texts at once with numpy.

Texts come as Arrow string columns, and their bytes are hashed where they lie. A word's hash
is a polynomial of its bytes modulo 2^64, taken from running sums, so no step loops over
words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
#: Bytes that are hashed at a time.
WINDOW = 1 << 19
#: Bytes of text that a slice of a batch holds, unless one text is longer.
SLICE = 4 << 20

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
EXACT = np.arange(1, 257, dtype=U64)
FOLDED = EXACT.copy()
FOLDED[65:91] += U64(32)


def powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n - 1) modulo 2^64."""
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


INVERSE = pow(BASE, -1, 1 << 64)
_POWERS, _INVERSES = powers(BASE, WINDOW), powers(INVERSE, WINDOW)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values under which every input bit moves every output bit."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in slices of whole rows that hold up to ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def word_hashes(
    texts: pa.Array, fold_case: bool = False, letters: np.ndarray = IS_WORD
) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of a column, in order, and the position of each text's first word.

    Words are maximal runs of bytes that ``letters`` marks; by default all but space, tab, line
    feed, vertical tab, form feed and carriage return. ``fold_case`` takes A-Z as a-z.
    """
    data, at = text_bytes(texts)
    table = FOLDED if fold_case else EXACT
    inside = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), U64)
    done = 0
    while done < len(starts):
        low = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, low + WINDOW, "right")))
        high = ends[stop - 1]
        many = high - low > WINDOW
        up, down = (powers(BASE, high - low), powers(INVERSE, 1)) if many else (_POWERS, _INVERSES)
        sums = np.zeros(high - low + 1, U64)
        np.cumsum(table[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[done:stop] - low, ends[done:stop] - low
        hashes[done:stop] = (sums[e] - sums[s]) * down[s]
        done = stop
    return mixed(hashes), np.searchsorted(starts, at)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive entries, across text borders too."""
    if len(words) < n:
        return np.zeros(0, U64)
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return mixed((sums[n:] - sums[:-n]) * powers(INVERSE, len(words) - n + 1))


def windows_inside(at: np.ndarray, n: int) -> np.ndarray:
    """The starts of those runs of ``n`` words that lie within one text."""
    counts = np.maximum(np.diff(at) - n + 1, 0)
    shift = np.repeat(at[:-1] - (np.cumsum(counts) - counts), counts)
    return shift + np.arange(counts.sum())
