"""Fill-in-middle transformation of texts, cut between words.

A rolling hash over the last bytes cuts every text into chunks where its content says so, hence passages that
texts share become the same chunks wherever they stand.  What a worker keeps of a chunk is a summary: how many
words end inside it, and whether it begins with white space and stops within a word.  Summaries are looked up by
the chunk's whole content, so two chunks never get mixed up.  Added up along a text they give its number of units
and the chunk that a cut falls into; only that chunk is looked at again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rxpulse.llm.segments import worker_memo
from rxpulse.llm.words import IS_SPACE, Texts, text_blocks

WINDOW = 16
CHUNK_BITS = 7
"""A chunk ends on average after 2**7 bytes."""

CACHE_BYTES = 24 << 20
"""A worker forgets its chunks once they hold this many bytes."""

SENTINELS = ("<P>", "<S>", "<M>")

_BYTE_HASH = np.random.default_rng(20_250_311).integers(0, 2**32, 256, dtype=np.uint32)
_FACTOR = 0x9E3779B1


def chunk_edges(texts: Texts) -> np.ndarray:
    """Where the chunks of all texts begin, ascending, and the end of the last one."""
    rolling = _BYTE_HASH[texts.data]
    span, factor = 1, _FACTOR
    while span < WINDOW:  # each step doubles the number of bytes that a hash covers
        longer = rolling.copy()
        longer[span:] += rolling[:-span] * np.uint32(factor)
        rolling, span, factor = longer, 2 * span, factor * factor % 2**32
    hit = (rolling >> np.uint32(32 - CHUNK_BITS)) == 0
    hit[1:] &= ~hit[:-1]  # a run of one byte isn't cut everywhere
    cut = np.zeros(len(texts.data) + 1, dtype=bool)
    cut[1:] = hit
    opening = texts.offsets[:-1, None] + np.arange(1, WINDOW)  # too few bytes of the text for a whole window
    cut[np.minimum(opening, len(cut) - 1)] = False
    cut[texts.offsets] = True
    return np.flatnonzero(cut)


def _word_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words end inside of non-empty spans, and for each span the first of these (one more at the end)."""
    size = ends - starts
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(first[-1]) + np.repeat(starts - first[:-1], size)
    blank = IS_SPACE[data[at]]
    ending = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    ending = ending[~np.isin(ending, first)]
    return at[ending], np.searchsorted(ending, first)


class ChunkCache:
    """Summaries of the chunks that a worker has met, by content."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.summary = np.zeros((3, 0), dtype=np.int64)
        self.held = 0

    def summaries(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """For each chunk the words that end inside, whether it opens with white space, whether it stops in a word."""
        if self.held > CACHE_BYTES:
            self._forget()
        content = data.tobytes()
        number, fresh, at = self.number, [], []
        for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
            chunk = content[a:b]
            known = number.get(chunk)
            if known is None:
                known = number[chunk] = len(number)
                fresh.append(i)
                self.held += b - a + 100
            at.append(known)
        if fresh:
            starts, ends = edges[:-1][fresh], edges[1:][fresh]
            _, first = _word_ends(data, starts, ends)
            new = np.stack([np.diff(first), IS_SPACE[data[starts]], ~IS_SPACE[data[ends - 1]]])
            self.summary = np.concatenate([self.summary, new], axis=1)
        return self.summary[:, at]


def unit_cuts(texts: Texts, draws: np.ndarray, cache: ChunkCache) -> np.ndarray:
    """Per text its number ``n`` of units, and the bytes before the cuts that two random ``draws`` choose.

    A unit is a word with the white space before it; white space at the end of a text is one too.  A cut lies
    after ``draw % (n + 1)`` units.
    """
    out = np.zeros((3, len(texts)), dtype=np.int64)
    filled = np.flatnonzero(np.diff(texts.offsets))
    if not len(filled):
        return out
    edges = chunk_edges(texts)
    inside, opens, stops = cache.summaries(texts.data, edges)
    first = np.searchsorted(edges, texts.offsets)
    joint = np.zeros(len(inside), dtype=np.int64)  # a word that ends just where two chunks meet
    joint[1:] = stops[:-1] & opens[1:]
    joint[first[:-1][filled]] = 0
    ended = np.concatenate([[0], np.cumsum(inside + joint)])
    # After the last white space comes one more unit: a word without a space behind it, or that white space itself.
    units = ended[first[1:]] - ended[first[:-1]] + 1
    out[0, filled] = units[filled]
    for row, draw in enumerate(draws, start=1):
        after = draw % (out[0] + 1)
        out[row] = np.where(after == out[0], np.diff(texts.offsets), 0)
        some = np.flatnonzero((after > 0) & (after < out[0]))
        if not len(some):
            continue
        wanted = ended[first[some]] + after[some]
        chunk = np.searchsorted(ended, wanted) - 1
        nth = wanted - ended[chunk] - joint[chunk] - 1  # -1: the word that ends where the chunk begins
        positions, begin = _word_ends(texts.data, edges[chunk], edges[chunk + 1])
        found = edges[chunk].copy()
        within = nth >= 0
        found[within] = positions[begin[:-1][within] + nth[within]]
        out[row, some] = found - texts.offsets[some]
    out[1:].sort(axis=0)
    return out


CUTS = StructType([StructField(name, LongType()) for name in ("n", "first", "second")])


@F.arrow_udf(CUTS)
def _cuts(column: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    draws, parts = np.stack([one.to_numpy(), two.to_numpy()]), [np.zeros((3, 0), dtype=np.int64)]
    for block in text_blocks(column):
        parts.append(unit_cuts(block, draws[:, block.first_row : block.first_row + len(block)], worker_memo("chunks", ChunkCache)))
    return pa.StructArray.from_arrays([pa.array(v) for v in np.concatenate(parts, axis=1)], CUTS.names)


def _check(sentinels: tuple[str, str, str]) -> None:
    for a in sentinels:
        for b in sentinels:
            if (a != b and a in b) or any(a[-k:] == b[:k] for k in range(1, min(len(a), len(b)) + (a != b))):
                raise ValueError(f"sentinels {a!r} and {b!r} overlap, so texts couldn't be restored")


def fill_in_middle(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """``docs`` with ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text ``output``.

    About ``percent`` of the texts are cut into prefix, middle and suffix, and the middle moves to the end: behind
    suffix and prefix (form 'spm') in ``suffix_first_percent`` of these, else behind prefix and suffix ('psm').  The
    others stay as they are ('plain'), as do empty texts and those that contain a sentinel; their lengths are NULL.
    What happens to a text depends on ``seed`` and its ``key`` alone, so rows with one key are treated alike.
    NULL counts as an empty text. Columns of ``docs`` with the names of results are replaced.
    """
    _check(sentinels)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    one, two, three, four = (F.conv(F.substring(digest, i, 8), 16, 10).cast("bigint") for i in (1, 9, 17, 25))
    before, after, middle = (F.lit(s) for s in sentinels)
    marked = F.lit(False)
    for s in (before, after, middle):
        marked |= F.contains(content, s)
    form = F.when((content == "") | marked | (three % 100 >= percent), "plain")
    form = form.when(four % 100 < suffix_first_percent, "spm").otherwise("psm")

    cuts = F.struct(form.alias("form"), _cuts.asNondeterministic()(content, one, two).alias("at"))
    rows = docs.select(F.struct("*").alias("row"), content.alias("content"), cuts.alias("cut"))
    raw = F.col("content").cast("binary")
    first, second = F.col("cut.at.first").cast("int"), F.col("cut.at.second").cast("int")
    part = {
        "p": F.substring(raw, F.lit(1), first),
        "m": F.substring(raw, first + 1, second - first),
        "s": F.substring(raw, second + 1, F.octet_length(raw)),
    }
    rows = rows.select("row", "content", "cut", *(c.cast("string").alias(name) for name, c in part.items()))
    plain = F.col("cut.form") == "plain"
    output = F.when(plain, F.col("content"))
    output = output.when(F.col("cut.form") == "psm", F.concat(before, "p", after, "s", middle, "m"))
    output = output.otherwise(F.concat(after, "s", before, "p", middle, "m"))
    results = {
        "n": F.col("cut.at.n"),
        "form": F.col("cut.form"),
        "prefix_chars": F.when(~plain, F.length("p").cast("bigint")),
        "middle_chars": F.when(~plain, F.length("m").cast("bigint")),
        "output": output,
    }
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in results]
    return rows.select(*kept, *(c.alias(name) for name, c in results.items()))


def restored(output: str | Column, form: str | Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from, read off the output and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    before, after, middle = sentinels

    def opening(mark: str, until: str) -> Column:
        return F.substring(F.substring_index(output, until, 1), F.lit(len(mark) + 1), F.length(output))

    def inner(mark: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), middle, 1)

    last = F.substring_index(output, middle, -1)
    psm = F.concat(opening(before, after), last, inner(after))
    spm = F.concat(inner(before), last, opening(after, before))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
