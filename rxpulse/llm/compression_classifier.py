"""Quality classifier by compression: text is like what compresses it best.

Two Zstandard dictionaries are built, one from good and one from bad labelled text.
A document is cut into short chunks, all of which are compressed with both; the
difference of the two total sizes, over the text's own length, becomes a probability by
logistic calibration on labelled text that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 512
DICTIONARY_BYTES = 112 << 10
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good text, and the calibration ``slope * difference + intercept``."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    intercept: float = 0.0


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if known:
        known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)


def size_differences(texts: list[bytes], model: CompressionModel) -> np.ndarray:
    """Per text, how much smaller the good dictionary makes it than the bad one, over its length; 0 for empty texts."""
    bad, good = _compressor(model.bad).compress, _compressor(model.good).compress
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)]
        with_bad, with_good = sum(len(bad(x)) for x in chunks), sum(len(good(x)) for x in chunks)
        out[i] = (with_bad - with_good) / max(len(text), 1)
    return out


def _dictionary(texts: list[bytes]) -> bytes:
    chunks = [text[at : at + CHUNK_BYTES] for text in texts for at in range(0, len(text), CHUNK_BYTES)]
    total = sum(map(len, chunks))
    if len(chunks) < 32 or total < 8 * 1024:
        return b"".join(chunks)[-DICTIONARY_BYTES:]  # too little to select from: all of it is the dictionary
    return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(total // 8, 1024)), chunks, level=LEVEL).as_bytes()


def fit_compression_model(sample: pd.DataFrame, good_share: float) -> CompressionModel:
    """Build the model from texts with a ``quality`` label (1 good, 0 bad).

    Even rows make the dictionaries and odd rows the calibration.  ``good_share`` is the share of
    good texts among all labelled ones, which the sample needn't keep.
    """
    texts = [x.encode() for x in sample["text"]]
    label = sample["quality"].to_numpy(dtype=float)
    part = np.zeros(len(texts), dtype=bool)
    for value in (0, 1):
        part[np.flatnonzero(label == value)[::2]] = True
    model = CompressionModel(*(_dictionary([t for t, p, y in zip(texts, part, label, strict=True) if p and y == v]) for v in (0, 1)))
    rest = ~part
    y = label[rest]
    if not 0 < y.sum() < len(y):
        share = min(max(good_share, 0.01), 0.99)
        return CompressionModel(model.bad, model.good, 0.0, float(np.log(share / (1 - share))))
    x = np.column_stack([size_differences([t for t, r in zip(texts, rest, strict=True) if r], model), np.ones(len(y))])
    share = min(max(good_share, 0.01), 0.99)
    weight = np.where(y == 1, share / y.sum(), (1 - share) / (len(y) - y.sum())) * len(y)
    w = np.zeros(2)
    ridge = np.diag([1e-3, 1e-6])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ w
        move = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
        w = w + move * min(1.0, 20 / max(np.abs(move).max(), 1e-9))
        if np.abs(move).max() < 1e-6:
            break
    return CompressionModel(model.bad, model.good, float(w[0]), float(w[1]))


def score_quality(
    docs: DataFrame, model: CompressionModel, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """``docs`` with ``score`` (chance that the text is good) and ``predicted`` (1 from ``threshold`` on, else 0).

    NULL counts as an empty text, whose score is that of a text that both dictionaries compress alike.
    Columns of ``docs`` named ``score`` or ``predicted`` are replaced.
    """

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        texts = [x or b"" for x in column.cast(pa.binary()).to_pylist()]
        z = model.slope * size_differences(texts, model) + model.intercept
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    docs = docs.withColumn("score", scored.asNondeterministic()(F.col(text).cast("string")))
    return docs.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
