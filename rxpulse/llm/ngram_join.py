"""Near-duplicate documents by an n-gram Jaccard join.

The overlaps of all documents are the product of the sparse document-by-shingle matrix with its transpose.  It is
taken in blocks, so that almost none of it is ever computed:

* Columns run from rare to frequent shingles.  The first column block holds each document's rarest ones, just
  enough that two similar documents must share some there.  Only documents that share a column are multiplied, and
  pairs below the overlap that their sizes imply for this block are discarded.
* Only for documents left with a partner are overlaps accumulated over all columns, which decides.

Blocks of rows are multiplied inside tasks of bounded size, and documents with equal shingle sets count as one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxpulse.llm.components import connected_components
from rxpulse.llm.set_links import CELL_ROWS, component_ids, in_cells, likely, overlap_links, set_hash, similar_components
from rxpulse.llm.storage import stored
from rxpulse.llm.words import mix, shingle_sets, text_blocks

SLOT_BITS = 20
"""Shingle frequencies are estimated in 2**20 slots; the estimate only orders columns and never changes results."""

BIN_ROWS = 20_000
"""About this many rows of the first column block are multiplied in one task."""

SURPLUS = 20
"""The first column block has a twentieth of a document's shingles beyond those that make similar documents meet."""


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """Per slot 0 for common loads, and more for each doubling above the mean, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                sets = [*shingle_sets(block, size), np.zeros(0, dtype=np.uint64)]
                total += np.bincount(_slots(np.concatenate(sets)), minlength=len(total))
        # Slots near the mean say nothing about the order.
        used = np.flatnonzero(total > max(1.0, 2 * total.mean()))
        slots, n = np.append(used, -1), np.append(total[used], total.sum())  # slot -1 has the sum of all
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], ["slot", "n"])

    counts = texts.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = stored(counts.where("n > 0"))
    mean = max((counts.where("slot < 0").agg(F.sum("n")).first()[0] or 0) / (1 << SLOT_BITS), 1)
    loaded = counts.where((F.col("slot") >= 0) & (F.col("n") >= 2 * mean)).toArrow()
    levels = np.zeros(1 << SLOT_BITS, dtype=np.uint8)
    levels[loaded["slot"].to_numpy()] = np.log2(loaded["n"].to_numpy() / mean)
    return levels


def _meeting(n, percent: int):
    """How many of its first columns a document of ``n`` shingles must show to share one with every similar document."""
    return n - -(-percent * n // 100) + 1


def _first_block(n, percent: int):
    """Columns of a document of ``n`` shingles in the first column block."""
    return np.minimum(n, _meeting(n, percent) + n // SURPLUS)


SIGNATURE = "struct<n: bigint, node: bigint, rare: array<bigint>>"


def _signatures(levels: np.ndarray, size: int, percent: int):
    @F.arrow_udf(SIGNATURE)
    def signature(column: pa.Array) -> pa.Array:
        sizes, nodes, rare = [], [], [np.zeros(0, dtype=np.uint64)]
        for block in text_blocks(column):
            for shingles in shingle_sets(block, size):
                n = len(shingles)
                sizes.append(n)
                nodes.append(set_hash(shingles))
                # ascending order is from rare to frequent
                ordered = (levels[_slots(shingles)].astype(np.uint64) << np.uint64(58)) | (mix(shingles) >> np.uint64(6))
                first = int(_first_block(n, percent))
                rare.append(np.sort(np.partition(ordered, first - 1)[:first]) if n else ordered)
        edges = np.cumsum([len(r) for r in rare])
        lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(rare).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists], ["n", "node", "rare"])

    return signature.asNondeterministic()


def _members(signed: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``family`` of documents that may have a similar one, by shared columns of the first block.

    Columns with the same first and last document form a family; copies share most of theirs in a few families.
    Two similar documents share more than a twentieth of the smaller one's shingles in this block.  So either may
    leave its smallest families, with its part of these shingles, and they still meet in another.  That rids
    passages that many documents quote of nearly all their members.
    """
    its_part = f"n * {percent} div {SURPLUS * (100 + percent)}"
    columns = signed.select("node", "n", F.explode("rare").alias("key")).repartition("key")
    shared = columns.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    placed = columns.join(shared, "key").select("node", "n", F.xxhash64("first", "last").alias("family"), "key")
    held = placed.groupBy("node", "n", "family").agg(F.count("*").alias("keys"))
    upward = Window.partitionBy("node").orderBy("keys", "family")
    return held.withColumn("left", F.sum("keys").over(upward)).where(f"left > {its_part}").select("node", "family")


def _possible_clusters(signed: DataFrame, owners: DataFrame, percent: int) -> DataFrame | None:
    """``node`` and ``root`` of documents whose overlap in the first column block allows similar ones."""
    members = stored(_members(signed, percent))
    sizes = members.groupBy("family").agg(F.count("*").alias("m")).where("m > 1")
    parts = f"ceil(m / {CELL_ROWS})"
    total = sizes.agg(F.sum(F.expr(f"m * {parts}"))).first()[0]
    if not total:
        return None
    members = stored(members.join(sizes, "family").join(owners.select("node", "least"), "node"))
    cells = in_cells(members, "family", parts, -(-total // BIN_ROWS)).select("node", "cell", "bin")
    rows = likely(signed, "doc_id", members.select(F.col("least").alias("doc_id")))
    rows = rows.select("node", "n", "rare").dropDuplicates(["node"])

    def possible(n: int, m: np.ndarray, both: np.ndarray) -> np.ndarray:
        # Similar documents share ``least`` columns; outside the first block they have at most the rest of one of them.
        least = -(-percent * (n + m) // (100 + percent))
        return both >= least - np.maximum(n - _first_block(n, percent), m - _first_block(m, percent))

    links = cells.join(rows, "node").groupBy("bin").applyInArrow(overlap_links("rare", possible, percent), "a bigint, b bigint")
    return stored(connected_components(links))


def near_duplicates(docs: DataFrame, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents link if their shingle sets (``size`` words, A-Z lower-cased) have a Jaccard similarity of
    at least ``percent`` percent; ``component_id`` is the smallest id that a document reaches over links.
    Texts of fewer words have their whole word sequence as one shingle; texts without words, or NULL,
    have none and stay alone.  Repeated rows are returned each; rows without an id are compared with none.
    """
    texts = docs.select("doc_id", F.col(text).cast("string").alias("text"))
    levels = _frequency_levels(texts.select("text"), size)
    signed = stored(texts.select("doc_id", _signatures(levels, size, percent)("text").alias("s")).select("doc_id", "s.*"))
    named = signed.where("n > 0 and doc_id is not null")
    owners = named.groupBy("node").agg(F.min("doc_id").alias("least"), F.min("n").alias("n"))
    clusters = _possible_clusters(named, owners, percent)
    roots = None
    if clusters is not None and not clusters.isEmpty():
        roots = similar_components(clusters, owners, owners.drop("n"), texts, size, percent)
    return component_ids(signed, owners.drop("n"), roots)


def drop_near_duplicates(docs: DataFrame, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Of repeated rows with one id a single one stays; rows without an id are left as they are.
    """
    groups = near_duplicates(docs, text, size, percent)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return named.unionAll(docs.where("doc_id is null"))
