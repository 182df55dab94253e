"""Packing of tokenised documents into sequences of fixed capacity, as few as can be found.

The plan is made on the histogram of piece lengths, which has at most ``capacity`` entries however
large the corpus is.  From the longest pieces down, an index over single lengths and sums of two and
three lengths finds pieces that exactly fill the rest of a sequence; whole runs of equal combinations
are used up at once, as far as the counts allow.  What finds no exact complement goes best-fit into
the fullest sequence that still has room.  Spark then ranks the pieces of each length and reads each
piece's sequence and offset off the plan.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from rxpulse.llm.segments import SegmentMemo, worker_memo
from rxpulse.llm.words import LOWER_ASCII, text_blocks

TOKENIZER = "word_bpe_49k.json"
END_ID = 0
ROWS_PER_RANGE = 200_000
WORDS_AT_ONCE = 5_000


class _Available:
    """Counts of unplaced pieces by length, and exact complements among them."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.counts[length] = n

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two lengths with this sum, the longer one as long as possible."""
        low = np.arange(1, total // 2 + 1)
        fits = (self.counts[low] > 0) & (self.counts[total - low] > 0)
        if total % 2 == 0 and len(low):
            fits[-1] = self.counts[total // 2] > 1
        at = int(fits.argmax()) if len(low) else 0
        return (total - int(low[at]), int(low[at])) if len(low) and fits[at] else None

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that add up to ``gap``."""
        if gap <= 0:
            return None
        if self.counts[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        for longest in (np.flatnonzero(self.counts[: gap - 1]))[::-1].tolist():
            if longest * 3 < gap:
                break
            self.counts[longest] -= 1
            found = self.pair(gap - longest)
            self.counts[longest] += 1
            if found:
                return (longest, *found)
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Groups of piece lengths that share a sequence, each with the number of such sequences."""
    left = _Available(counts, capacity)
    full: list[tuple[tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        while left.counts[length]:
            if length == capacity:
                group: tuple[int, ...] | None = (length,)
            else:
                left.counts[length] -= 1
                found = left.complement(capacity - length)
                left.counts[length] += 1
                group = (length, *found) if found else None
            if group is None:
                break
            lengths, uses = np.unique(group, return_counts=True)
            times = int((left.counts[lengths] // uses).min())
            left.counts[lengths] -= times * uses
            full.append((group, times))
    # Best fit for the rest, longest first: ``rooms`` lists the room left in open sequences, ascending.
    rooms: list[int] = []
    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(group: tuple[int, ...], times: int) -> None:
        room = capacity - sum(group)
        if room not in open_groups:
            insort(rooms, room)
        open_groups.setdefault(room, []).append((group, times))

    for length in range(capacity, 0, -1):
        n = int(left.counts[length])
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if n >= each:
                    put((length,) * each, n // each)
                if n % each:
                    put((length,) * (n % each), 1)
                break
            room = rooms[at]
            group, times = open_groups[room].pop()
            if not open_groups[room]:
                del open_groups[room], rooms[at]
            fit = min(room // length, n)
            used = min(times, n // fit)
            put(group + (length,) * fit, used)
            if times > used:
                put(group, times - used)
            n -= used * fit
    return full + [x for groups in open_groups.values() for x in groups]


def _memo(path: str) -> SegmentMemo:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids(words: list[bytes]) -> list[bytes]:
        found: list[bytes] = []
        for at in range(0, len(words), WORDS_AT_ONCE):  # an encoding takes far more memory than its ids
            part = [w.decode() for w in words[at : at + WORDS_AT_ONCE]]
            found += [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return found

    return SegmentMemo(ids, most=1_500_000)


PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def _cut(column: pa.Array, path: str, capacity: int) -> pa.Array:
    """The pieces of every text: its ids and one end id, cut every ``capacity`` ids."""
    memo = worker_memo(("packing", path), lambda: _memo(path))
    sizes, rows = [0], []
    for block in text_blocks(column):
        starts, ends, first = block.word_spans()
        at, which = memo.distinct(LOWER_ASCII[block.data], starts, ends)  # the vocabulary has no capitals
        known = [memo.values[k] for k in at.tolist()]
        pool = np.frombuffer(b"".join(known), dtype=np.uint32)
        length = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        begin, count = (np.cumsum(length) - length)[which], length[which]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = pool[np.arange(before[-1]) + np.repeat(begin - before[:-1], count)]
        edges = before[first].tolist()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own = np.append(ids[a:b], np.uint32(END_ID))
            for piece, start in enumerate(range(0, len(own), capacity)):
                part = own[start : start + capacity]
                rows.append((piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes())))
            sizes.append(len(rows))
    fields = np.array(rows, dtype=np.int64).reshape(len(rows), 4).T
    arrays = [pa.array(fields[0].astype(np.int32)), *(pa.array(f) for f in fields[1:])]
    pieces = pa.StructArray.from_arrays(arrays, ["piece", "start", "length", "ids_crc32"])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pieces)


def cut_pieces(docs: DataFrame, capacity: int, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row for each piece of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents of more than ``capacity`` ids are cut. NULL counts as an empty text, which has the end id alone.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = F.arrow_udf(lambda column: _cut(column, path, capacity), PIECES).asNondeterministic()
    return docs.select("doc_id", pieces(F.col(text).cast("string")).alias("_pieces")).select("doc_id", F.inline("_pieces"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence holds more than ``capacity`` ids, and none has gaps.

    ``pieces`` is read several times, so it should be stored.  Pieces of a length are ranked in ranges of
    their hash, so a length that most pieces share is spread over many tasks. Repeated rows are packed each.
    """
    spark = pieces.sparkSession
    by_length = pieces.groupBy("length").count()
    counts = {r["length"]: r["count"] for r in by_length.collect()}  # at most ``capacity`` rows
    plan = plan_sequences(counts, capacity)
    slots, sequence = [], 0
    taken = dict.fromkeys(counts, 0)
    for group, times in plan:
        offset = 0
        for length in group:
            slots.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    slots_table = spark.createDataFrame(
        slots, "length bigint, first_rank bigint, past_rank bigint, shift bigint, offset bigint"
    )
    ranges = max(1, -(-sum(counts.values()) // ROWS_PER_RANGE))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(ranges)).cast("int")
    rows = pieces.drop("sequence_id", "offset").withColumn("_range", part)
    before = Window.partitionBy("length").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy("length", "_range")
        .count()
        .select("length", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    )
    within = Window.partitionBy("length", "_range").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (
        rows.withColumn("_nth", F.row_number().over(within) - 1)
        .join(begins, ["length", "_range"])
        .withColumn("_rank", F.col("_begin") + F.col("_nth"))
    )
    at = slots_table.withColumnRenamed("length", "_length")
    found = (ranked["length"] == at["_length"]) & (ranked["_rank"] >= at["first_rank"]) & (ranked["_rank"] < at["past_rank"])
    placed = ranked.join(F.broadcast(at), found)
    names = [F.col(f"`{c}`") for c in rows.columns if c != "_range"]
    return placed.select(*names, (F.col("shift") + F.col("_rank")).alias("sequence_id"), "offset")
