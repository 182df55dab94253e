"""Near-duplicate documents by b-bit MinHash.

A text's set of word shingles is hashed by many permutations, and the least hash of each is kept:

* Bands of whole minima bring similar texts into a common bucket.
* Of every minimum only the lowest bits stay, packed into a short signature.  The bits in which two signatures
  agree, less those that agree by chance, estimate the similarity of two texts from a bucket.
* Texts that may be similar form clusters, and inside these the whole sets decide.

Members of a bucket or cluster are compared inside tasks of bounded size.  These skip texts that they have found
connected and hand on only links that connect two groups, hence no table of pairs is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.components import connected_components
from rxpulse.llm.set_links import CELL_ROWS, Groups, component_ids, in_cells, set_hash, similar_components
from rxpulse.llm.storage import stored
from rxpulse.llm.words import mix, powers, shingle_sets, text_blocks

PERMUTATIONS, BAND_ROWS = 256, 5
"""Two texts with similarity 0.8 miss each other in all 51 bands with a chance of 2e-9."""

LOW_BITS = 2
"""Bits kept of every minimum."""

DEVIATIONS = 6
"""Texts are compared in full unless their estimate lies this many standard deviations below the threshold."""

BIN_ROWS = 150_000
"""About this many members are compared in one task."""

_FACTORS = np.random.default_rng(20_250_907).integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

SIGNATURE = "struct<n: bigint, node: bigint, bands: array<bigint>, bits: array<bigint>>"


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least hash of each non-empty set by each permutation."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((PERMUTATIONS, len(sets)), dtype=np.uint32)
    hashed = np.empty_like(values)
    for row, factor in zip(out, _FACTORS, strict=True):
        np.multiply(values, factor, out=hashed)
        np.minimum.reduceat(hashed, starts, out=row)
    return np.ascontiguousarray(out.T)


def bands(least: np.ndarray) -> np.ndarray:
    """One bucket number for each band of each set."""
    count = PERMUTATIONS // BAND_ROWS
    rows = least[:, : count * BAND_ROWS].reshape(len(least), count, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    return mix((rows * powers(BAND_ROWS + 1)[1:]).sum(axis=2, dtype=np.uint64) + mix(np.arange(count, dtype=np.uint64))).view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima of each set: first all lowest ones, then the next ones."""
    low = mix(least.astype(np.uint64))
    planes = [np.packbits(((low >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), axis=1) for b in range(LOW_BITS)]
    return np.concatenate(planes, axis=1).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the sets behind two arrays of signatures, corrected for bits equal by chance."""
    differ = np.bitwise_or.reduce((a ^ b).reshape(len(a), LOW_BITS, PERMUTATIONS // 64), axis=1)
    agree = 1 - np.bitwise_count(differ.view(np.uint64)).sum(axis=1, dtype=np.int64) / PERMUTATIONS
    return (agree - 2.0**-LOW_BITS) / (1 - 2.0**-LOW_BITS)


def least_estimate(percent: int) -> float:
    """The lowest estimate that two sets of this similarity may well have."""
    agree = percent / 100 + (1 - percent / 100) * 2.0**-LOW_BITS
    return (agree - DEVIATIONS * (agree * (1 - agree) / PERMUTATIONS) ** 0.5 - 2.0**-LOW_BITS) / (1 - 2.0**-LOW_BITS)


def _signatures(size: int):
    @F.arrow_udf(SIGNATURE)
    def signature(column: pa.Array) -> pa.Array:
        sizes, nodes = [], []
        keys, bits = [np.zeros((0, PERMUTATIONS // BAND_ROWS), np.int64)], [np.zeros((0, LOW_BITS * PERMUTATIONS // 64), np.int64)]
        for block in text_blocks(column):
            sets = list(shingle_sets(block, size))
            sizes += map(len, sets)
            nodes += map(set_hash, sets)
            if filled := [s for s in sets if len(s)]:
                least = minima(filled)
                keys.append(bands(least))
                bits.append(packed_bits(least))
        n = np.array(sizes, dtype=np.int64)
        edges = np.concatenate([[0], np.cumsum(n > 0)])
        lists = []
        for parts in (keys, bits):
            values = np.concatenate(parts)
            lists.append(pa.ListArray.from_arrays(pa.array((edges * values.shape[1]).astype(np.int32)), pa.array(values.ravel())))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(nodes, pa.int64()), *lists], ["n", "node", "bands", "bits"])

    return signature.asNondeterministic()


def _likely_links(least: float):
    """Links between members of common cells whose signatures may belong to similar sets."""

    def compared(table: pa.Table) -> pa.Table:
        cell = table["cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        nodes, member = np.unique(table["node"].to_numpy()[order], return_inverse=True)
        bits = table["bits"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)[order]
        groups, step = Groups(len(nodes)), 1
        # Each member meets the next one of its cell, then the one after, until all of the cell are connected.
        while len(cell) > step:
            a = np.flatnonzero(cell[step:] == cell[:-step])
            a = a[groups.root[member[a]] != groups.root[member[a + step]]]
            a = a[similarity(bits[a], bits[a + step]) >= least]
            if len(a):
                groups.join(member[a], member[a + step])
            step += 1
            if step & (step - 1) == 0:
                first = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
                root, size = groups.root[member], np.diff(np.append(first, len(cell)))
                open_cell = (np.minimum.reduceat(root, first) != np.maximum.reduceat(root, first)) & (size > step)
                kept = np.repeat(open_cell, size)
                cell, member, bits = cell[kept], member[kept], bits[kept]
        return groups.named(nodes)

    return compared


def likely_clusters(rows: DataFrame, percent: int) -> DataFrame | None:
    """``node`` and ``root`` of every text that may be similar to others; ``rows`` has each node once."""
    placed = rows.select("node", F.explode("bands").alias("key"))
    buckets = stored(placed.groupBy("key").agg(F.count("*").alias("m")).where("m > 1"))
    parts = f"ceil(m / {CELL_ROWS})"
    total = buckets.agg(F.sum(F.expr(f"m * {parts}"))).first()[0]
    if not total:
        return None
    cells = in_cells(placed.join(buckets, "key"), "key", parts, -(-total // BIN_ROWS)).select("node", "cell", "bin")
    cells = cells.join(rows.select("node", "bits"), "node")
    links = cells.groupBy("bin").applyInArrow(_likely_links(least_estimate(percent)), "a bigint, b bigint")
    return stored(connected_components(links))


def minhash_duplicates(docs: DataFrame, text: str = "text", size: int = 4, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents link if their sets of ``size``-word shingles (A-Z lower-cased) have a Jaccard similarity of at
    least ``percent`` percent; ``component_id`` is the smallest id that a document reaches over links, and only the
    document with that id is ``kept``.  Texts of fewer words have their whole word sequence as one shingle; texts
    without words, or NULL, have none and stay alone.  Repeated rows are returned each.  Rows without an id are
    compared with none: their ``component_id`` is NULL, and they are kept.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col(text).cast("string").alias("text"))
    signed = stored(texts.select("doc_id", _signatures(size)("text").alias("s")).select("doc_id", "s.*"))
    named = signed.where("n > 0 and doc_id is not null")
    rows = stored(named.dropDuplicates(["node"]).select("node", "n", "bands", "bits"))
    owners = named.groupBy("node").agg(F.min("doc_id").alias("least"))
    clusters = likely_clusters(rows, percent)
    roots = None
    if clusters is not None and not clusters.isEmpty():
        roots = similar_components(clusters, rows, owners, texts, size, percent)
    found = component_ids(signed, owners, roots)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
