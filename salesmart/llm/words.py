"""Hashes of the words of many texts at once, in numpy over Arrow's text buffers.

A batch is cut into slices of whole texts, so memory follows the slice (or the
longest single text) and not the batch.  Words are runs of bytes between
separators; every word gets a 64-bit polynomial hash that depends only on its
bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class Alphabet(NamedTuple):
    """Which bytes separate words, and the number that stands for every other byte."""

    separator: np.ndarray
    value: np.ndarray


_BYTES = np.arange(256)
_VALUES = mix(_BYTES.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
_LETTER_OR_DIGIT = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)

#: Words are separated by ASCII white space and compared byte for byte.
EXACT = Alphabet(np.isin(_BYTES, [9, 10, 11, 12, 13, 32]), _VALUES)
#: Words also end at ASCII punctuation, and A-Z equal a-z.
FOLDED = Alphabet(~_LETTER_OR_DIGIT, _VALUES[_LOWER])


class Words(NamedTuple):
    """Word hashes of several texts, in order; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins and the last one ends."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), bounds


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield rows with their text bytes and bounds, about ``limit`` bytes at a time."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at), data, bounds[at : end + 1]
            at = end


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def hash_words(data: np.ndarray, bounds: np.ndarray, alphabet: Alphabet = EXACT) -> Words:
    """Hash every word of the texts that ``bounds`` marks in ``data``."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, stop = int(bounds[0]), int(bounds[-1])
    while at < stop:
        size = _BLOCK
        while True:  # end the block after a separator, or at the end of the texts
            end = min(at + size, stop)
            gap = alphabet.separator[data[at:end]]
            if end == stop:
                break
            last = int(np.argmax(gap[::-1]))
            if gap[len(gap) - 1 - last]:
                end -= last
                gap = gap[: end - at]
                break
            size *= 2
        edges = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end, "left")] - at
        begins = ~gap
        begins[1:] &= gap[:-1]
        begins[edges] = ~gap[edges]
        ends = ~gap
        ends[:-1] &= gap[1:]
        ends[edges - 1] = ~gap[edges - 1]
        begin, finish = np.flatnonzero(begins), np.flatnonzero(ends)
        if len(begin):
            power, inverse = _powers(max(_BLOCK, 1 << (end - at - 1).bit_length()))
            total = np.cumsum(alphabet.value[data[at:end]] * power[: end - at])
            before = np.where(begin > 0, total[begin - 1], np.uint64(0))
            hashes.append(mix((total[finish] - before) * inverse[begin]))
            starts.append(begin + at)
        at = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds))


def roll(hashes: np.ndarray, size: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of every run of ``size`` words, or of those at ``starts``."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count if starts is None else len(starts), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + (hashes[k : k + count] if starts is None else hashes[starts + k])
    return mix(total)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Marks the word positions at which a run of ``size`` words stays within its text."""
    count = max(0, len(words.hashes) - size + 1)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:count]
    return np.arange(count) + size <= ends


def owners(words: Words) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of lists cut out of ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
