"""Bounded samples of labelled documents, on which the small models of this package are fitted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int = 5) -> Column:
    """Fold of a document: the remainder of the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """Whole texts (``text``, ``quality``) of at most ``per_label`` documents of each quality label.

    The documents are those with the lowest hash of their id, so a repeated run
    takes the same ones.  Documents without text or label are passed over.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("quality"))
    known = known.where("_id is not null").dropDuplicates(["_id"])
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("_id"), "_id").limit(per_label)
        chosen = part if chosen is None else chosen.unionAll(part)
    rows = docs.where("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return rows.select("_id", "text", "quality").toPandas().sort_values("_id", ignore_index=True).drop_duplicates("_id")
