"""Byte-level BPE encoding and decoding, merged by a recursive DuckDB query in every partition.

A split pattern cuts text into pieces.  The bytes of all new distinct pieces become
(word, position, token) rows; each recursion step joins neighbouring tokens with the merge
table and contracts, from the left, each word's pairs of lowest rank, until none is left.
Ids are decoded by joining them with the vocabulary and an ordered aggregation.
"""

from __future__ import annotations

import base64
import hashlib
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.segments import SegmentMemo, spaced_segments, worker_memo
from rxpulse.llm.words import Texts, text_blocks

RANKS = "byte_bpe_multi_50k.tiktoken"

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""Pieces that are encoded separately."""

OTHER_SPACES = regex.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
"""White space beyond ASCII, in UTF-8: the pattern may join it with ASCII spaces."""

ENCODE = """
WITH RECURSIVE merging AS (
    SELECT place, token, true AS open FROM byte_tokens
    UNION ALL
    SELECT place, CASE WHEN place = best THEN merged ELSE token END, merged IS NOT NULL
    FROM (
        SELECT t.place, t.token, t.before, c.lowest >> 32 AS merged,
            (t.place >> 32 << 32) + (c.lowest & 4294967295) AS best
        FROM (SELECT *, lag(place) OVER (ORDER BY place) AS before FROM merging WHERE open) t
        LEFT JOIN (
            SELECT left_token.place >> 32 AS word,
                min((m.merged::BIGINT << 32) + (left_token.place & 4294967295)) AS lowest
            FROM (
                SELECT place, token, lead(token) OVER in_order AS follower, lead(place) OVER in_order AS next
                FROM merging WHERE open WINDOW in_order AS (ORDER BY place)
            ) left_token
            JOIN merges m ON m.pair = left_token.token::BIGINT * 1048576 + left_token.follower
            WHERE left_token.next >> 32 = left_token.place >> 32
            GROUP BY 1
        ) c ON c.word = t.place >> 32
    )
    WHERE best IS NULL OR before IS DISTINCT FROM best
)
SELECT place, token FROM merging WHERE NOT open ORDER BY place
"""
"""Each step contracts the leftmost pair of lowest rank of every word; ``place`` is word * 2**32 + position."""

ENCODE_LONG = """
WITH RECURSIVE merging AS (
    SELECT place, token, true AS open FROM byte_tokens
    UNION ALL
    SELECT place, CASE WHEN taken THEN merged ELSE token END, lowest IS NOT NULL
    FROM (
        SELECT *, lag(taken, 1, false) OVER in_word AS swallowed
        FROM (
            SELECT *, coalesce(merged = lowest, false)
                AND (nth - coalesce(max(CASE WHEN merged = lowest THEN NULL ELSE nth END) OVER in_word, 0)) % 2 = 1 AS taken
            FROM (
                SELECT p.*, m.merged, min(m.merged) OVER (PARTITION BY p.place >> 32) AS lowest
                FROM (
                    SELECT place, token, lead(token) OVER in_word AS follower, row_number() OVER in_word AS nth
                    FROM merging WHERE open WINDOW in_word AS (PARTITION BY place >> 32 ORDER BY place)
                ) p LEFT JOIN merges m ON m.pair = p.token::BIGINT * 1048576 + p.follower
            ) WINDOW in_word AS (PARTITION BY place >> 32 ORDER BY place)
        ) WINDOW in_word AS (PARTITION BY place >> 32 ORDER BY place)
    ) WHERE NOT swallowed
)
SELECT place, token FROM merging WHERE NOT open ORDER BY place
"""
"""The same for long words, in few steps: each contracts all pairs of a word's lowest rank, from the left."""

LONG_WORD = 64

BATCH_BYTES = 512 << 10
"""About this many bytes of words enter one query."""

MOST_WORDS = 900_000
"""Coded words that a worker keeps before it starts afresh."""

DECODE = """
SELECT string_agg(v.hex, '' ORDER BY i.place) AS content
FROM ids i JOIN vocabulary v USING (token) GROUP BY i.place >> 32 ORDER BY i.place >> 32
"""


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        pairs = [
            (ranks[whole[:cut]] * 1048576 + ranks[whole[cut:]], rank)
            for whole, rank in ranks.items()
            for cut in range(1, len(whole))
            if whole[:cut] in ranks and whole[cut:] in ranks
        ]
        self.byte_token = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "preserve_insertion_order": False})
        merges = pa.table({"pair": [p for p, _ in pairs], "merged": pa.array([m for _, m in pairs], pa.int32())})
        words = pa.table({"token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]})
        self.db.register("merges_in", merges).execute("CREATE TABLE merges AS FROM merges_in")
        self.db.register("vocabulary_in", words).execute("CREATE TABLE vocabulary AS FROM vocabulary_in")
        self.known: dict[bytes, tuple[str, bytes]] = {}

    def encode_words(self, words: list[bytes]) -> list[tuple[str, bytes]]:
        """The ids of each word as text, and the bytes they decode to; the words are pieces of the split pattern."""
        if len(self.known) > MOST_WORDS:
            self.known = {}
        out = self.known
        for long in (False, True):
            batch: list[bytes] = []
            size = 0
            for word in dict.fromkeys(w for w in words if w not in out and (len(w) > LONG_WORD) == long):
                batch.append(word)
                size += len(word)
                if size > BATCH_BYTES:
                    out.update(self._encode_batch(batch, long))
                    batch, size = [], 0
            if batch:
                out.update(self._encode_batch(batch, long))
        return [out[w] for w in words]

    def _encode_batch(self, words: list[bytes], long: bool) -> dict[bytes, tuple[str, bytes]]:
        length = np.array([len(w) for w in words])
        first = np.concatenate([[0], np.cumsum(length)])
        position = np.arange(first[-1]) - np.repeat(first[:-1], length)
        place = (np.repeat(np.arange(len(words), dtype=np.int64), length) << 32) + position
        token = self.byte_token[np.frombuffer(b"".join(words), dtype=np.uint8)]
        self.db.register("byte_tokens", pa.table({"place": place, "token": token}))
        ids = self.db.sql(ENCODE_LONG if long else ENCODE).to_arrow_table()
        self.db.register("ids", ids)
        decoded = self.db.sql(DECODE).to_arrow_table()["content"].to_pylist()
        self.db.unregister("ids")
        self.db.unregister("byte_tokens")
        edges = np.searchsorted(ids["place"].to_numpy() >> 32, np.arange(len(words) + 1)).tolist()
        names = list(map(str, ids["token"].to_pylist()))
        return {
            word: (",".join(names[a:b]), bytes.fromhex(text))
            for word, a, b, text in zip(words, edges[:-1], edges[1:], decoded, strict=True)
        }

    def encode_segments(self, segments: list[bytes]) -> list[tuple[str, bytes]]:
        """The same for segments of text that the split pattern cuts independently."""
        pieces = [[w.encode() for w in self.split.findall(s.decode())] for s in segments]
        coded = iter(self.encode_words([w for ws in pieces for w in ws]))
        out = []
        for words in pieces:
            parts = [next(coded) for _ in words]
            out.append((",".join([p[0] for p in parts]), b"".join([p[1] for p in parts])))
        return out


def _codec(path: str) -> tuple[ByteBpe, SegmentMemo]:
    codec = ByteBpe(path)
    return codec, SegmentMemo(codec.encode_segments, most=800_000)


def _segments(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = spaced_segments(texts)
    content = texts.data.tobytes()
    if not OTHER_SPACES.search(content):
        return starts, ends, first
    begins = np.unique([np.searchsorted(texts.offsets, m.start(), side="right") - 1 for m in OTHER_SPACES.finditer(content)])
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    keep = ~np.isin(owner, begins)
    keep[first[begins]] = True  # such a text is one segment
    ends = np.where(np.isin(owner, begins), texts.offsets[1:][owner], ends)
    return starts[keep], ends[keep], np.searchsorted(starts[keep], texts.offsets)


RESULT = "struct<n_tokens: bigint, ids: string, decoded: binary>"


def encode_and_decode(column: pa.Array, path: str, digest: bool) -> pa.Array:
    """Number of ids, ids as comma-separated text and decoded bytes of every text; with ``digest`` SHA-256 of both."""
    _, memo = worker_memo(("byte BPE", path), lambda: _codec(path))
    counts: list[int] = []
    ids: list[str] = []
    decoded: list[bytes] = []
    for block in text_blocks(column):
        starts, ends, first = _segments(block)
        numbers, edges = memo.numbers(block.data, starts, ends).tolist(), first.tolist()
        values = memo.values
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            parts = [values[k] for k in numbers[a:b]]
            text, back = ",".join([p[0] for p in parts]), b"".join([p[1] for p in parts])
            counts.append(text.count(",") + 1 if text else 0)
            ids.append(hashlib.sha256(text.encode()).hexdigest() if digest else text)
            decoded.append(hashlib.sha256(back).hexdigest().encode() if digest else back)
    arrays = [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.binary())]
    return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids", "decoded"])


def round_trip(docs: DataFrame, text: str = "text", ranks: str | None = None, digest: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids`` (decimal, joined by commas) and ``decoded`` (the bytes of the decoded ids).

    With ``digest`` the last two are ``ids_sha256`` and ``decoded_sha256`` instead, as lowercase hex.
    NULL counts as an empty text. Columns of ``docs`` with these names are replaced.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    coded = F.arrow_udf(lambda column: encode_and_decode(column, path, digest), RESULT).asNondeterministic()
    docs = docs.drop("_coded").withColumn("_coded", coded(F.col(text).cast("string")))
    found = F.col("_coded")
    names = ("ids_sha256", "decoded_sha256") if digest else ("ids", "decoded")
    back = found["decoded"].cast("string") if digest else found["decoded"]
    return docs.withColumns({"n_tokens": found["n_tokens"], names[0]: found["ids"], names[1]: back}).drop("_coded")
