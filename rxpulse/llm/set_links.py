"""Comparison of many sets inside tasks of bounded size.

Sets that may be similar share a key.  A key's members are dealt out to cells, each of them small enough for one
task; a key with many members has a cell for every two parts of them.  A task compares the rows of its cells,
passes over those that it has found connected, and hands on only links that connect two groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.components import connected_components
from rxpulse.llm.storage import stored
from rxpulse.llm.words import mix, shingle_sets, text_blocks

CELL_ROWS = 4_000
"""Members of a key that one comparison takes; more are dealt out in parts."""

SHINGLES_PER_ROW = 400
"""Where whole sets are compared, a text counts as one row and one more for every 400 shingles."""


def set_hash(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


class Groups:
    """Groups of the numbers below ``n``, joined link by link."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect the pairs ``a``-``b`` and remember those that joined two groups."""
        parent = self.root.tolist()

        def top(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for one, two in zip(a.tolist(), b.tolist(), strict=True):
            x, y = top(one), top(two)
            if x != y:
                parent[max(x, y)] = min(x, y)
                self.links.append((one, two))
        self.root = np.array(parent, dtype=np.int64)
        while (higher := self.root[self.root]).tobytes() != self.root.tobytes():
            self.root = higher

    def named(self, nodes: np.ndarray) -> pa.Table:
        at = np.array(self.links, dtype=np.int64).reshape(len(self.links), 2)
        return pa.table({"a": nodes[at[:, 0]], "b": nodes[at[:, 1]]})


def in_cells(members: DataFrame, key: str, parts: str, bins: int) -> DataFrame:
    """``members`` with a ``cell`` where they meet the others with their ``key``, and its ``bin``.

    A key with several ``parts`` has a cell for each two of them, so each member is sent to as many cells.
    """
    own = f"cast(pmod(xxhash64(node), {parts}) as int)"
    spread = members.withColumn("other", F.explode(F.expr(f"sequence(0, cast({parts} as int) - 1)")))
    cell = F.xxhash64(key, F.least(F.expr(own), "other"), F.greatest(F.expr(own), "other"))
    return spread.withColumn("cell", cell).withColumn("bin", F.pmod("cell", F.lit(bins)))


def likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` whose key may be in ``wanted``: all that are, and few others.

    A bit set of at most 2**24 bits is broadcast, so that most rows needn't be shuffled for the exact join.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(1 << 24))
    bits = wanted.select(slot.alias("_s")).groupBy(F.shiftright("_s", 5).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_s & 31 as int))")).alias("_bits")
    )
    marked = rows.withColumn("_slot", slot).withColumn("_word", F.shiftright("_slot", 5))
    hit = F.expr("(_bits & shiftleft(1L, cast(_slot & 31 as int))) <> 0")
    return marked.join(F.broadcast(bits), "_word").where(hit).drop("_word", "_slot", "_bits")



Enough = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
"""Tells from the size of one set, the sizes of others and their overlaps which of them are linked."""


def overlap_links(column: str, enough: Enough, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between members of common cells, by a product of each row with the block of rows after it.

    ``column`` has the members' numbers to compare, ``n`` the size of their whole sets.  Pairs whose sizes alone
    rule out ``percent`` percent similarity aren't multiplied.
    """

    def compared(table: pa.Table) -> pa.Table:
        cell, nodes, n = (table[name].to_numpy() for name in ("cell", "node", "n"))
        lists = table[column].combine_chunks()
        edges = lists.offsets.to_numpy().astype(np.int64)
        values, size = lists.values.to_numpy(), np.diff(edges)
        order = np.argsort(cell, kind="stable")
        distinct, member = np.unique(nodes, return_inverse=True)
        groups = Groups(len(distinct))
        for own in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            keys, code = np.unique(np.concatenate([values[edges[i] : edges[i + 1]] for i in own]), return_inverse=True)
            begin = np.concatenate([[0], np.cumsum(size[own])])
            in_row = np.zeros(len(keys), dtype=bool)
            for i in range(len(own) - 1):
                others = np.arange(i + 1, len(own))
                others = others[groups.root[member[own[others]]] != groups.root[member[own[i]]]]
                one, many = n[own[i]], n[own[others]]
                others = others[100 * np.minimum(one, many) >= percent * np.maximum(one, many)]
                if not len(others):
                    continue
                row = code[begin[i] : begin[i + 1]]
                in_row[row] = True
                length = size[own[others]]
                first = np.cumsum(length) - length
                at = np.arange(int(length.sum())) + np.repeat(begin[others] - first, length)
                both = np.add.reduceat(in_row[code[at]], first, dtype=np.int64)
                in_row[row] = False
                linked = own[others[enough(int(one), n[own[others]], both)]]
                if len(linked):
                    groups.join(np.full(len(linked), member[own[i]]), member[linked])
        return groups.named(distinct)

    return compared


def _shingles(size: int):
    @F.arrow_udf("struct<node: bigint, shingles: array<bigint>>")
    def shingles(column: pa.Array) -> pa.Array:
        sets = [s for block in text_blocks(column) for s in shingle_sets(block, size)]
        edges = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        nodes = pa.array([set_hash(s) for s in sets], pa.int64())
        return pa.StructArray.from_arrays([nodes, pa.ListArray.from_arrays(edges, pa.array(values))], ["node", "shingles"])

    return shingles.asNondeterministic()


def similar_components(clusters: DataFrame, rows: DataFrame, owners: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of texts with similar ones, by the whole sets of all texts in a cluster.

    ``clusters`` has the ``node`` and ``root`` of texts that may be similar, ``rows`` the size ``n`` of every node,
    ``owners`` one ``doc_id`` of each as ``least``, and ``texts`` all documents.
    """
    sized = clusters.join(rows.select("node", "n"), "node")
    totals = sized.groupBy("root").agg(F.sum(F.expr(f"1 + n div {SHINGLES_PER_ROW}")).alias("size"))
    totals = stored(totals)
    parts = f"ceil(size / {CELL_ROWS})"
    bins = -(-totals.agg(F.sum(F.expr(f"size * {parts}"))).first()[0] // CELL_ROWS)
    members = stored(sized.join(totals, "root").join(owners, "node"))
    sets = likely(texts, "doc_id", members.select(F.col("least").alias("doc_id")))
    sets = sets.select(_shingles(size)("text").alias("s")).select("s.*").dropDuplicates(["node"])
    placed = in_cells(members, "root", parts, bins).select("node", "n", "cell", "bin").join(sets, "node")

    def similar(n: int, m: np.ndarray, both: np.ndarray) -> np.ndarray:
        return 100 * both >= percent * (n + m - both)

    links = placed.groupBy("bin").applyInArrow(overlap_links("shingles", similar, percent), "a bigint, b bigint")
    return stored(connected_components(links))


def component_ids(signed: DataFrame, owners: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the group, for every row of ``signed``."""
    if roots is not None:
        least = roots.join(owners, "node").groupBy("root").agg(F.min("least").alias("joint"))
        owners = owners.join(roots.join(least, "root").select("node", "joint"), "node", "left")
        owners = owners.select("node", F.coalesce("joint", "least").alias("least"))
    groups = signed.select("doc_id", F.col("n").alias("n_shingles"), "node").join(owners, "node", "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("least")).otherwise(F.col("doc_id"))
    return groups.select("doc_id", "n_shingles", own.alias("component_id"))
