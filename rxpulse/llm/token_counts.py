"""Exact token counts of texts and of all their word prefixes, for a sentencepiece model.

The counts are built by dynamic programming over prefixes: no piece of the vocabulary spans the
start of a word, so a prefix that ends with word ``i`` has the tokens of the prefix before it
plus those of word ``i``.  With the table of prefix counts a text can be cut to a token budget,
or the tokens of any word prefix read off, without encoding anything again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.segments import SegmentMemo, spaced_segments, worker_memo
from rxpulse.llm.words import Texts, text_blocks

MODEL = "piece_bpe_32k.model"
_SPACE = np.arange(256) == 0x20


def model_path(model: str | None = None) -> str:
    """Path of the model; by default the 32k vocabulary in the folder that TOKENIZER_DIR names."""
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _memo(path: str) -> SegmentMemo:
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(pieces.get_piece_size()):
        if "▁" in pieces.id_to_piece(i).lstrip("▁"):
            raise ValueError(f"{path}: a piece spans the start of a word, so prefix counts don't add up")
    return SegmentMemo(lambda new: [len(x) for x in pieces.encode([s.decode() for s in new], num_threads=1)], 1_500_000)


def prefix_table(texts: Texts, model: str | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all word prefixes of all texts: their end (byte of the block), their tokens, and each text's first prefix."""
    starts, ends, first = spaced_segments(texts, _SPACE)
    path = model_path(model)
    memo = worker_memo(("token counts", path), lambda: _memo(path))
    # The library puts one space before a text by itself, so later words are looked up without theirs.
    opens_text = np.zeros(len(starts), dtype=bool)
    opens_text[first[:-1][np.diff(first) > 0]] = True
    inner = np.where(opens_text, starts, starts + 1)
    filled = ends > inner
    tokens = np.ones(len(starts), dtype=np.int64)  # a lone space at the end of a text is one token
    at = memo.numbers(texts.data, inner[filled], ends[filled])
    tokens[filled] = np.array(memo.values, dtype=np.int64)[at] if len(at) else 0
    total = np.concatenate([[0], np.cumsum(tokens)])
    before = np.repeat(total[first[:-1]], np.diff(first))
    return ends, total[1:] - before, first


RESULT = "struct<n_bytes: bigint, n_tokens: bigint, bytes_in_limit: bigint>"


def count_tokens(docs: DataFrame, limit: int, text: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens``, ``over_limit`` and ``bytes_in_limit``.

    ``bytes_in_limit`` is the length of the longest word prefix with at most ``limit`` tokens.
    NULL counts as an empty text. Columns of ``docs`` with these names are replaced.
    """
    path = model_path(model)

    @F.arrow_udf(RESULT)
    def counted(column: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), dtype=np.int64)]
        for block in text_blocks(column):
            ends, tokens, first = prefix_table(block, path)
            out = np.zeros((3, len(block)), dtype=np.int64)
            out[0] = np.diff(block.offsets)
            has = np.diff(first) > 0
            out[1, has] = tokens[first[1:][has] - 1]
            within = np.concatenate([[0], np.cumsum(tokens <= limit)])
            last = within[first[1:]] - within[first[:-1]]  # counts never fall along a text
            fits = last > 0
            out[2, fits] = (ends[first[:-1][fits] + last[fits] - 1]) - block.offsets[:-1][fits]
            parts.append(out)
        values = np.concatenate(parts, axis=1)
        return pa.StructArray.from_arrays([pa.array(v) for v in values], ["n_bytes", "n_tokens", "bytes_in_limit"])

    found = F.col("_counts")
    docs = docs.drop("_counts").withColumn("_counts", counted.asNondeterministic()(F.col(text).cast("string")))
    return docs.withColumns(
        {
            "n_bytes": found["n_bytes"],
            "n_tokens": found["n_tokens"],
            "over_limit": found["n_tokens"] > limit,
            "bytes_in_limit": found["bytes_in_limit"],
        }
    ).drop("_counts")


def prefix_counts(text: str | Column, model: str | None = None) -> Column:
    """Column with the whole prefix table of a text: an array of (``end_byte``, ``tokens``), one for each word."""
    path = model_path(model)

    @F.arrow_udf("array<struct<end_byte: bigint, tokens: bigint>>")
    def table(column: pa.Array) -> pa.Array:
        ends, tokens, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for block in text_blocks(column):
            end, count, first = prefix_table(block, path)
            ends.append(end - np.repeat(block.offsets[:-1], np.diff(first)))
            tokens.append(count)
            sizes.append(np.diff(first))
        rows = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(ends)), pa.array(np.concatenate(tokens))], ["end_byte", "tokens"]
        )
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), rows)

    return table(F.col(text) if isinstance(text, str) else text)
