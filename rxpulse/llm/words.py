"""Words, lines and word windows of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and ``\\x09-\\x0D``.  Texts of
an Arrow string column are read in place as one byte buffer; every word or line
gets a 64-bit hash, so that later steps compare numbers instead of strings.
Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACE_BYTES)] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    h ^= h >> np.uint64(29)
    h *= _MIX
    h ^= h >> np.uint64(32)
    return h


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2**64."""
    out = np.full(max(n, 1), _ODD, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each of the ascending, disjoint, non-empty spans."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.zeros(len(starts), dtype=np.int64)
    np.cumsum(lengths[:-1], out=first[1:])
    at = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(first, lengths)
    inside = at + np.repeat(starts, lengths)
    terms = _BYTE_VALUES[values[inside]] * powers(int(lengths.max()))[at]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


@dataclass
class Texts:
    """Some texts as one byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of every text (one more at the end)."""
        return self._spans(~IS_SPACE[self.data])

    def line_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for non-empty lines, split at ``\\n`` alone."""
        return self._spans(self.data != 0x0A)

    def _spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(self.data)
        cut = np.zeros(n + 1, dtype=bool)
        cut[self.offsets] = True
        before = np.zeros(n, dtype=bool)
        after = np.zeros(n, dtype=bool)
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def text_blocks(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[Texts]:
    """The texts of a string column in blocks of about ``max_bytes``; NULL counts as an empty text.

    No text is cut: one that is longer than ``max_bytes`` is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def windows(word_hashes: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words that start at each word, and whether the window fits its text."""
    n = len(word_hashes)
    out = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(powers(size + 1)[1 : n + 1]):  # a window has at most all words
        out[: n - k] += word_hashes[k:] * factor
    last = np.repeat(first_word[1:], np.diff(first_word))
    return mix(out), np.arange(n) + size <= last


def shingle_sets(texts: Texts, size: int = 5) -> Iterator[np.ndarray]:
    """Per text its ascending distinct hashes of ``size``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    starts, ends, first_word = texts.word_spans()
    hashes = span_hashes(LOWER_ASCII[texts.data], starts, ends)
    shingles, _ = windows(hashes, first_word, size)
    for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(shingles[a : b - size + 1])
        elif b > a:
            short = (hashes[a:b] * powers(b - a + 1)[1:]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
