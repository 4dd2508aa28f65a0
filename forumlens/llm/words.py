"""Words, word windows and their hashes, computed on whole Arrow columns.

A word is a run of bytes other than the space and the five ASCII control
blanks.  Hashes are polynomials modulo 2**64 read off prefix sums, so a window
of any length costs the same, and they depend on nothing but the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words as a regular expression for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of a column of texts."""

    hashes: np.ndarray   # one per word
    offsets: np.ndarray  # first word of each text, and the total at the end
    starts: np.ndarray   # first byte of each word in the column's bytes
    ends: np.ndarray     # byte after each word


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on all of theirs."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """What ``np.unique`` returns, by sorting alone; on millions of mostly different values its hash table is far slower."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions below ``n``."""
    if len(_powers[0]) < n:
        size = 1 << max(1, n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1 << 17) -> np.ndarray:
    """Hashes of the stretches ``values[start:end]``, given in order; equal stretches hash alike.

    ``step`` stretches at a time share one run of prefix sums, which keeps the
    sums small enough for the processor's cache.
    """
    hashes = np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), step):
        first, last = starts[k:k + step], ends[k:k + step]
        low, high = int(first[0]), int(last.max())
        power, inverse = _powers_to(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
        hashes[k:k + step] = mix((sums[last - low] - sums[first - low]) * inverse[first - low]
                                 + (last - first).astype(np.uint64))
    return hashes


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each text begins; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of texts given as :func:`text_bytes` gives them."""
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, bool)  # where one text ends and the next begins
    cut[offsets] = True
    starts, ends = cut.copy(), cut.copy()
    starts[1:-1] |= ~word[:-1]
    ends[1:-1] |= ~word[1:]
    starts, ends = np.flatnonzero(starts[:-1] & word), np.flatnonzero(ends[1:] & word) + 1
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


def words_of(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Words of a column of texts, with A-Z in lower case first if ``lower``."""
    data, offsets = text_bytes(column)
    return split_words(lower_ascii(data) if lower else data, offsets)


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` consecutive words of one text begin."""
    total = int(offsets[-1])
    inside = np.ones(total, bool)
    for back in range(1, length):
        at = offsets[1:] - back
        inside[at[at >= offsets[:-1]]] = False
    return np.flatnonzero(inside)


def rolling(least_or_most: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least (np.minimum) or most (np.maximum) of every ``width`` neighbours, in log(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = least_or_most(values[:-step], values[step:])
        done += step
    return values


def slices(table: pa.Table | pa.RecordBatch, column: str, most: int = 2_000_000) -> Iterator[pa.Table]:
    """Consecutive row ranges with about ``most`` bytes of text each; no text is split."""
    if isinstance(table, pa.RecordBatch):
        table = pa.Table.from_batches([table])
    if not table.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(table[column]), 0).to_numpy())
    first = 0
    while first < table.num_rows:
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + most, side="right")))
        yield table.slice(first, last - first)
        first = last
