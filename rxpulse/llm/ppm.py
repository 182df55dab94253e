"""Language-model scoring by prediction by partial matching over byte contexts.

A text is modelled as a space, its words, A-Z lower-cased, each closed by a space, and an end mark.  A byte
is predicted from the longest known context among the up to six bytes before it, which may reach into earlier
words, so the order of words counts.  A byte that its context has never been followed by costs an escape to
the next shorter context, in which the bytes already ruled out are excluded (escape method D: half a count for
each follower seen).

The model also adapts to the text at hand: each word's probability is mixed with its share among the
words before it, which counts the more the longer the text has gone on.

Counts come from all training texts, and every context with its next byte stays in a stored table, which is
split by the last two bytes of the context.  Texts are scored in blocks: each block asks the parts of that table
for its distinct contexts and bytes, and a part answers without any other.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from rxpulse.llm.segments import SegmentMemo
from rxpulse.llm.storage import stored
from rxpulse.llm.words import IS_SPACE, LOWER_ASCII, Texts, span_hashes, text_blocks

ORDER = 6
DISCOUNT = 0.5
SPACE, END = 0x20, 0xFF
ADAPTATION = 300
"""After this many words, a text's own words and the trained counts weigh alike."""

BLOCK_BYTES = 8 << 20
"""About this many bytes of text are scored at a time; their distinct contexts are looked up once."""

PIECE_BYTES = 1 << 20
"""A block's contexts are written out for about this many bytes of text at a time, as they take many times its size."""

PART_BYTES = 128 << 20
"""The contexts are split into a part for this much training text, within ``PARTS``."""

PARTS = 64, 1024

COPY_BYTES = 16 << 30
"""Blocks of this much text ask one copy of a part."""

MERGE_KEYS = 4 << 20
"""Counts of several blocks are added up once they have this many keys."""

MOST_COMMON = 1 << 18
"""Most words whose counts are broadcast; the others' counts are joined."""


def _contexts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For every byte to predict its key, which is its longest context and itself, and where each word begins.

    After each text's words comes one more for its end.  A key holds the length of the context in its highest
    byte, then up to six bytes of context, the latest first, and the byte to predict in its lowest.  In order,
    contexts that end alike are neighbours.
    """
    starts, ends, first = texts.word_spans()
    closed = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    opening = closed[:-1] + 2 * doc  # the space before each word
    begin = closed[first[:-1]] + 2 * np.arange(len(texts))
    last = closed[first[1:]] + 2 * np.arange(len(texts)) + 1
    stream = np.full(int(closed[-1]) + 2 * len(texts), SPACE, dtype=np.uint8)
    edge = np.zeros(len(stream), dtype=np.int8)
    edge[opening + 1] = 1
    edge[opening + 1 + ends - starts] = -1
    stream[np.cumsum(edge, dtype=np.int8).view(bool)] = LOWER_ASCII[texts.data[~IS_SPACE[texts.data]]]
    stream[last] = END

    key = np.zeros((len(stream), 8), dtype=np.uint8)
    key[:, 0], key[:, 7] = stream, ORDER
    for k in range(1, ORDER + 1):
        key[k:, 7 - k] = stream[:-k]
    for k in range(ORDER - 1, 0, -1):  # the first bytes of a text have shorter contexts
        at = begin[begin + k <= last] + k
        key[at, 1 : 7 - k], key[at, 7] = 0, k
    predicted = np.ones(len(stream), dtype=bool)
    predicted[begin] = False
    words = np.empty(len(starts) + len(texts), dtype=np.int64)
    words[np.arange(len(starts)) + doc] = opening - doc
    words[first[1:] + np.arange(len(texts))] = last - np.arange(len(texts)) - 1
    return key.view("<i8")[predicted, 0], words


def _bounded(table: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the highest counts, at most ``most`` of them and whole steps of a geometric scale."""
    step = F.floor(4 * F.log2(F.col(count)))
    steps = table.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # at most 4 * 64 rows
    lowest, total = None, 0
    for row in steps:
        total += row["count"]
        if total > most:
            break
        lowest = row["step"]
    return table.where(F.lit(False)) if lowest is None else table.where(step >= lowest)


def word_counts(texts: DataFrame) -> DataFrame:
    """``hash``, ``word`` and ``n`` of every word of a single text column; the empty word counts the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = pa.array([*memo.values, b""], pa.binary())
            hashes = np.zeros(len(memo.values) + 1, dtype=np.uint64)
            hashes[memo.number] = memo.hashes
            totals = np.append(count[: len(memo.values)], n_texts)
            arrays = [pa.array(hashes.view(np.int64)), words, pa.array(totals)]
            return pa.RecordBatch.from_arrays(arrays, ["hash", "word", "n"])

        memo, count, n_texts = SegmentMemo(lambda new: new), np.zeros(0, dtype=np.int64), 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                if len(memo.values) > 500_000:
                    yield rows()
                    memo, count, n_texts = SegmentMemo(lambda new: new), np.zeros(0, dtype=np.int64), 0
                starts, ends, _ = block.word_spans()
                at, which = memo.distinct(LOWER_ASCII[block.data], starts, ends)
                if len(memo.values) > len(count):
                    count = np.concatenate([count, np.zeros(len(memo.values), dtype=np.int64)])
                count[at] += np.bincount(which, minlength=len(at))
                n_texts += len(block)
        yield rows()

    found = texts.mapInArrow(counted, "hash bigint, word binary, n bigint")
    return found.groupBy("hash", "word").agg(F.sum("n").alias("n")).where("n > 0")


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte place by byte place, which leaves about one byte of each sorted key."""
    return ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind)[:, 0]


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that ``keys`` fall into, with their places; the last two bytes of a context decide on its part."""
    part = (((keys >> 40 & 0xFFFF) * 40503 & 0xFFFF) * parts >> 16).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(edges)).tolist():
        yield k, order[edges[k] : edges[k + 1]]


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their total counts, and for each given key its place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, n, len(distinct)).astype(np.int64), place


def _shorter(keys: np.ndarray, order: int) -> np.ndarray:
    """The keys with their contexts cut to the last ``order`` bytes."""
    return keys & ((1 << 56) - (1 << 56 - 8 * order) | 0xFF) | order << 56


def _last_pair(keys: np.ndarray) -> np.ndarray:
    """The last byte of the context and the one to predict, as a number."""
    return keys >> 40 & 0xFF00 | keys & 0xFF


def _counted(pieces: Iterable[Texts]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of some texts and their counts."""
    found = [np.unique(_contexts(piece)[0], return_counts=True) for piece in pieces]
    return _summed(*(np.concatenate(x) for x in zip(*found, strict=True)))[:2]


def fit_contexts(texts: DataFrame, parts: int) -> DataFrame:
    """``part``, ``keys`` and counts ``n`` (both packed) of every context with a byte that follows it, in a text column.

    Contexts that end alike share a part, so a part has all that is needed to escape down to two bytes.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                keys, n = _counted(text_blocks(batch.column(0).slice(begin, len(block)), PIECE_BYTES))
                begin += len(block)
                rows = [{"part": k, "keys": _packed(keys[at]), "n": _packed(n[at])} for k, at in _by_part(keys, parts)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total() -> tuple[np.ndarray, np.ndarray]:
            return _summed(np.concatenate(keys), np.concatenate(n))[:2]

        def row() -> pa.RecordBatch:
            distinct, sums = total()
            return pa.RecordBatch.from_pylist([{"part": part, "keys": _packed(distinct), "n": _packed(sums)}], schema)

        part, keys, n = None, [], []
        for found in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            if found["part"] != part:
                if keys:
                    yield row()
                part, keys, n = found["part"], [], []
            keys.append(_unpacked(found["keys"], np.int64))
            n.append(_unpacked(found["n"], np.int64))
            if sum(map(len, keys[1:])) > max(len(keys[0]), MERGE_KEYS):
                keys, n = ([x] for x in total())
        if keys:
            yield row()

    schema = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("n", pa.binary())])
    ddl = "part int, keys binary, n binary"
    blocks = texts.mapInArrow(counted, ddl).repartition("part").sortWithinPartitions("part")
    return stored(blocks.mapInArrow(merged, ddl))


def byte_pairs(contexts: DataFrame) -> np.ndarray:
    """How often each byte follows each other byte: 65,536 counts, the earlier byte first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            pair, n, _ = _summed(_last_pair(_unpacked(row["keys"], np.int64)), _unpacked(row["n"], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    found = contexts.mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(1 << 16, dtype=np.int64)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs


class _Level:
    """Contexts of one length: what followed them, and how often that follows the next shorter context."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, shorter_n: np.ndarray) -> None:
        self.keys, self.n = keys, n
        self.contexts, first = np.unique(keys >> 8, return_index=True)
        self.followers = np.diff(np.append(first, len(keys)))
        self.total, self.excluded = (np.add.reduceat(x, first) if len(first) else x for x in (n, shorter_n))


class Trie:
    """The trained counts of one part of the contexts, from ``keys`` and ``n``, and of all contexts of up to one byte."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> None:
        found, lengths = {}, keys >> 56
        longer, longer_n = keys[:0], n[:0]
        for order in range(ORDER, 1, -1):
            own = lengths == order
            both = np.concatenate([_shorter(longer, order), keys[own]])
            longer, longer_n, place = _summed(both, np.concatenate([longer_n, n[own]]))
            found[order] = longer, longer_n
            if order < ORDER:
                found[order + 1] += (longer_n[place[: len(found[order + 1][0])]],)
        single = pairs.reshape(256, 256).sum(axis=0)
        seen, alone = np.flatnonzero(pairs), np.flatnonzero(single)
        found[2] += (pairs[_last_pair(found[2][0])],)
        found[1] = (seen >> 8) << 48 | seen & 0xFF | 1 << 56, pairs[seen], single[seen & 0xFF]
        found[0] = alone, single[alone], np.zeros(len(alone), dtype=np.int64)
        self.levels = {order: _Level(*level) for order, level in found.items()}

    def scores(self, asked: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's byte after its context."""
        score, pending = np.zeros(len(asked)), np.ones(len(asked), dtype=bool)
        excluded, ruled_out = np.zeros(len(asked), dtype=np.int64), np.zeros(len(asked), dtype=np.int64)
        for order in range(ORDER, -1, -1):
            level = self.levels[order]
            at = np.flatnonzero(pending & (asked >> 56 >= order))
            keys = _shorter(asked[at], order)
            context, known = _find(level.contexts, keys >> 8)
            at, keys, context = at[known], keys[known], context[known]
            row, hit = _find(level.keys, keys)
            total = level.total[context] - excluded[at]
            followers = level.followers[context] - ruled_out[at]
            score[at[hit]] += np.log10((level.n[row[hit]] - DISCOUNT) / total[hit])
            escaped = ~hit & (followers > 0)
            score[at[escaped]] += np.log10(DISCOUNT * followers[escaped] / total[escaped])
            excluded[at], ruled_out[at] = level.excluded[context], level.followers[context]
            pending[at[hit]] = False
        return score - np.where(pending, np.log10(max(256 - len(self.levels[0].keys), 1)), 0)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in an ascending table, and whether it is there."""
    if not len(table):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


BLOCKS = "struct<number: bigint, texts: binary, size: bigint>"


def _blocks(column: pa.Array) -> pa.Array:
    """A random number for each block of consecutive texts; its first row also has all its texts, compressed."""
    rows, begin = [], 0
    for block in text_blocks(column, BLOCK_BYTES):
        number, end = random.SystemRandom().getrandbits(63), begin + len(block)
        sink = pa.BufferOutputStream()
        texts = pa.record_batch([column.slice(begin, len(block))], ["text"])
        with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(texts)
        rows.append({"number": number, "texts": sink.getvalue().to_pybytes(), "size": len(block.data)})
        rows += [{"number": number}] * (len(block) - 1)
        begin = end
    kind = pa.struct([("number", pa.int64()), ("texts", pa.binary()), ("size", pa.int64())])
    return pa.array(rows, kind)


def _asked(texts: bytes, parts: int) -> tuple[list[Texts], np.ndarray, list[tuple[int, np.ndarray]]]:
    """The texts of a block in pieces, their distinct keys, and the places of these by part."""
    column = pa.ipc.open_stream(texts).read_all()["text"].combine_chunks()
    pieces = list(text_blocks(column, PIECE_BYTES))
    keys = np.unique(np.concatenate([np.unique(_contexts(piece)[0]) for piece in pieces]))
    return pieces, keys, list(_by_part(keys, parts))


def text_scores(rows: DataFrame, contexts: DataFrame, parts: int) -> DataFrame:
    """``_row`` and ``score`` of stored rows with ``_row`` and ``_block``.

    Each block asks every part of ``contexts`` for the scores of its distinct keys.  The blocks that ask one
    part are spread over more tasks as the texts grow, each with a copy of the part.
    """
    asked_schema = pa.schema([("_block", pa.int64()), ("part", pa.int32()), ("keys", pa.binary())])
    score_schema = pa.schema([("_block", pa.int64()), ("part", pa.int32()), ("scores", pa.binary())])
    pairs = rows.sparkSession.sparkContext.broadcast(byte_pairs(contexts))
    copies = 1 + (rows.agg(F.sum("_block.size")).first()[0] or 0) // COPY_BYTES

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            _, keys, places = _asked(row["texts"], parts)
            found = [{"_block": row["number"], "part": k, "keys": _packed(keys[at])} for k, at in places]
            yield pa.RecordBatch.from_pylist(found, asked_schema)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come part by part, the trained counts of a part before the blocks that ask it."""
        place, trie, nothing = None, None, np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if place != (row["part"], row["copy"]):
                    place, trie = (row["part"], row["copy"]), None
                keys = _unpacked(row["keys"], np.int64)
                if row["_block"] is None:
                    trie = Trie(keys, _unpacked(row["n"], np.int64), pairs.value)
                    continue
                trie = trie or Trie(nothing, nothing, pairs.value)
                scores = _packed(trie.scores(keys).astype(np.float32))
                found.append({"_block": row["_block"], "part": row["part"], "scores": scores})
            yield pa.RecordBatch.from_pylist(found, score_schema)

    def summed(texts: pa.Table, scores: pa.Table) -> pa.Table:
        texts = texts.sort_by("_row")  # as they stand in the block
        pieces, keys, places = _asked(texts["texts"][0].as_py(), parts)
        answers = dict(zip(scores["part"].to_pylist(), scores["scores"].to_pylist(), strict=True))
        value, totals = np.empty(len(keys)), []
        for part, at in places:
            value[at] = _unpacked(answers[part], np.float32)
        for piece in pieces:
            key, begin = _contexts(piece)
            starts, ends, first = piece.word_spans()
            order = np.argsort(key)  # looked up in order, keys are found many times faster
            bytewise = np.empty(len(key))
            bytewise[order] = value[np.searchsorted(keys, key[order])]
            score = np.add.reduceat(bytewise, begin)
            end = first[1:] + np.arange(len(piece))
            _, which = np.unique(span_hashes(LOWER_ASCII[piece.data], starts, ends), return_inverse=True)
            words = adapted(np.delete(score, end), which, first)
            doc = np.repeat(np.arange(len(piece)), np.diff(first))
            totals.append(np.bincount(doc, words, len(piece)) + score[end])
        return pa.table({"_row": texts["_row"], "score": np.concatenate(totals)})

    blocks = rows.select("_block.number", "_block.texts").where("texts is not null")
    asked = blocks.mapInArrow(distinct, "_block bigint, part int, keys binary")
    asked = asked.withColumn("copy", F.pmod("_block", F.lit(copies)))
    trained = contexts.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))))
    meeting = asked.unionByName(trained, allowMissingColumns=True).repartition("part", "copy")
    scores = meeting.sortWithinPartitions("part", "copy", F.asc_nulls_first("_block"))
    scores = scores.mapInArrow(answered, "_block bigint, part int, scores binary")
    texts = rows.select("_row", "_block.number", "_block.texts").groupBy("number")
    return texts.cogroup(scores.groupBy("_block")).applyInArrow(summed, "_row bigint, score double")


def adapted(score: np.ndarray, which: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log10 probabilities of consecutive words, mixed with the share of the same word among those before it.

    ``which`` tells equal words, ``first`` is the first word of each text (one more at the end).
    """
    size = np.diff(first)
    doc = np.repeat(np.arange(len(size)), size)
    before = np.arange(len(which)) - np.repeat(first[:-1], size)
    same = doc * (int(which.max(initial=0)) + 1) + which
    order = np.argsort(same, kind="stable")
    new = np.flatnonzero(np.diff(same[order], prepend=-1))
    earlier = np.empty(len(which), dtype=np.int64)
    earlier[order] = np.arange(len(which)) - np.repeat(new, np.diff(np.append(new, len(which))))
    trained = score + np.log10(ADAPTATION / (ADAPTATION + before))
    own = np.log10(np.maximum(earlier, 1e-300) / (ADAPTATION + before))
    high, low = np.maximum(trained, own), np.minimum(trained, own)
    return high + np.log1p(10 ** (low - high)) / np.log(10)


@dataclass
class Common:
    """Hashes of common words, ascending, and their counts."""

    hashes: np.ndarray
    counts: np.ndarray


@lru_cache(maxsize=1)
def _memo(model: Broadcast) -> SegmentMemo:
    common = model.value

    def look_up(words: list[bytes]) -> list[tuple[float, int]]:
        """Count (-1 if it isn't a common word) and hash of each word."""
        size = np.array([len(w) for w in words])
        end = np.cumsum(size)
        hashes = span_hashes(np.frombuffer(b"".join(words), dtype=np.uint8), end - size, end)
        count = np.full(len(words), -1.0)
        if len(common.hashes):
            at = np.minimum(np.searchsorted(common.hashes, hashes), len(common.hashes) - 1)
            count = np.where(common.hashes[at] == hashes, common.counts[at], -1.0)
        return list(zip(count.tolist(), hashes.view(np.int64).tolist(), strict=True))

    return SegmentMemo(look_up, most=500_000)


SCORES = "struct<n_words: bigint, n_common: bigint, common_score: double, others: array<bigint>>"


def score_likelihood(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with token counts, a smoothed unigram ``base_score`` and the model's ``score``.

    ``training`` has the texts to learn from in its column ``text``.  Tokens are the words and one end for each
    text; ``n_known`` counts those seen in training and ``train_tokens`` all training tokens.  Scores are log10
    probabilities of whole texts.  NULL counts as an empty text, repeated rows are scored each, and columns of
    ``docs`` with the names of results are replaced.
    """
    spark = docs.sparkSession
    words = stored(word_counts(training.select(F.col(text).cast("string"))))
    known, total = words.agg(F.count("*"), F.sum("n")).first()
    total = total or 0
    scale = total + 0.5 * (known + 1)
    ends = words.where("hash = 0").agg(F.sum("n")).first()[0] or 0
    size = words.agg(F.sum(F.col("n") * (F.length("word") + 1))).first()[0] or 0
    parts = min(max(size // PART_BYTES, PARTS[0]), PARTS[1])
    contexts = fit_contexts(training.select(F.col(text).cast("string")), parts)
    often = _bounded(words.where("hash <> 0").select("hash", "n"), "n", MOST_COMMON).toArrow()
    hashes = often["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    common = Common(hashes[order], often["n"].to_numpy()[order].astype(np.float64))
    model = spark.sparkContext.broadcast(common)

    @F.arrow_udf(SCORES)
    def scored(column: pa.Array) -> pa.Array:
        memo, parts, others, sizes = _memo(model), [np.zeros((3, 0))], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for block in text_blocks(column):
            starts, stops, first = block.word_spans()
            at, which = memo.distinct(LOWER_ASCII[block.data], starts, stops)
            count = np.array([memo.values[k][0] for k in at.tolist()], dtype=np.float64)[which]
            hashes = np.array([memo.values[k][1] for k in at.tolist()], dtype=np.int64)[which]
            doc, is_common = np.repeat(np.arange(len(block)), np.diff(first)), count >= 0
            base = np.log10((np.maximum(count, 0) + 0.5) / scale) * is_common
            sums = [np.bincount(doc, x, len(block)) for x in (is_common, base)]
            parts.append(np.stack([np.diff(first), *sums]))
            others.append(hashes[~is_common])
            sizes.append(np.bincount(doc[~is_common], minlength=len(block)))
        n, n_common, base = np.concatenate(parts, axis=1)
        edges = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        arrays = [pa.array(n.astype(np.int64)), pa.array(n_common.astype(np.int64)), pa.array(base)]
        arrays.append(pa.ListArray.from_arrays(edges, pa.array(np.concatenate(others))))
        return pa.StructArray.from_arrays(arrays, ["n_words", "n_common", "common_score", "others"])

    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    content = F.col(text).cast("string")
    rows = docs.drop("_row", "_s", "_block", *results).withColumns(
        {"_s": scored.asNondeterministic()(content), "_block": F.arrow_udf(_blocks, BLOCKS).asNondeterministic()(content)}
    )
    rows = stored(rows.drop(text).withColumn("_row", F.monotonically_increasing_id()))
    scores = text_scores(rows, contexts, parts)
    rare = rows.select("_row", F.explode("_s.others").alias("hash")).join(words.select("hash", "n"), "hash", "left")
    rare = rare.groupBy("_row").agg(
        F.count("n").alias("_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(scale)))).alias("_base"),
    )
    end_base = float(np.log10((ends + 0.5) / scale))
    return (
        rows.drop("_block")
        .withColumn("_s", F.col("_s").dropFields("others"))
        .join(scores, "_row")
        .join(rare, "_row", "left")
        .withColumns(
            {
                "n_tokens": F.col("_s.n_words") + 1,
                "n_known": F.col("_s.n_common") + F.coalesce("_known", F.lit(0)) + int(ends > 0),
                "train_tokens": F.lit(total).cast("bigint"),
                "base_score": F.col("_s.common_score") + F.coalesce("_base", F.lit(0.0)) + end_base,
            }
        )
        .drop("_row", "_s", "_known", "_base")
    )
