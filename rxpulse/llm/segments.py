"""Work done once for each distinct stretch of text instead of once for each occurrence.

Tokenizers treat the words of a text independently, and most words of a corpus are repeats.
A ``SegmentMemo`` keeps what was computed for each distinct word that a worker has met.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import TypeVar

import numpy as np

from rxpulse.llm.words import IS_SPACE, Texts, span_hashes

T = TypeVar("T")


class SegmentMemo:
    """Numbers the distinct segments it meets and keeps, by number, what ``compute`` says about each.

    ``compute`` takes a list of new segments (bytes) and returns one value for each. The memo starts
    afresh once it holds ``most`` segments, so its memory is bounded; ``values`` is then a new list.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], most: int = 600_000) -> None:
        self.compute, self.most = compute, most
        self._forget()

    def _forget(self) -> None:
        # Hashes in order, each with its segment's number: a tenth of the memory of a dictionary.
        self.hashes, self.number = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self.values: list = []

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each span of ``data`` the index of its entry in ``values``."""
        at, which = self.distinct(data, starts, ends)
        return at[which]

    def distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``values`` of the distinct spans of ``data``, and for each span its place among these."""
        if len(self.values) > self.most:
            self._forget()
        if not len(starts):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        distinct, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        at = np.empty(len(distinct), dtype=np.int64)
        at[known] = self.number[place[known]]
        fresh = np.flatnonzero(~known)
        if len(fresh):
            content = data.tobytes()
            spans = zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist(), strict=True)
            new = self.compute([content[a:b] for a, b in spans])
            at[fresh] = np.arange(len(self.values), len(self.values) + len(new))
            self.hashes = np.insert(self.hashes, place[fresh], distinct[fresh])
            self.number = np.insert(self.number, place[fresh], at[fresh].astype(np.int32))
            self.values.extend(new)
        return at, which


_held: dict[object, object] = {}


def worker_memo(key: object, make: Callable[[], T]) -> T:
    """What ``make`` returned for ``key`` in this worker.  Workers outlive a job, so what another one left is dropped."""
    if key not in _held:
        drop_memos()
        _held[key] = make()
    return _held[key]


def drop_memos() -> None:
    """Free what earlier jobs keep in this worker, before work that needs the memory."""
    if not _held:
        return
    _held.clear()
    # Freed memory stays with the process unless the C library is told to hand it back.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def spaced_segments(texts: Texts, spaces: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text before each run of spaces that follows something else.

    Gives start and end of the segments, which together cover all of every text, and the
    first segment of every text (one more at the end).
    """
    n = len(texts.data)
    blank = spaces[texts.data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[1:n] = blank[1:] & ~blank[:-1]
    cut[texts.offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:], np.searchsorted(edges[:-1], texts.offsets)
