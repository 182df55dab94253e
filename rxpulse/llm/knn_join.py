"""Exact top-k search by inner product: a kNN join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot.  Cells are summarised in rings of distance to
the pivot.  From these summaries alone each query gets a score that its k-th best neighbour reaches at
least, and by the Cauchy-Schwarz inequality the highest score that a ring can hold; it is sent only to
cells with a ring that can matter.  Cells are solved in blocks of bounded size, each for a bounded part
of the queries at a time, so a crowded cell is shared by many tasks, and the blocks' candidates are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxpulse.llm.storage import stored

PIVOTS = 64
PIVOT_SAMPLE = 4_096
"""Vectors from which the pivots are made; they decide the speed of the search, not its result."""

RING = 8
"""Rings per unit of the mean distance to the pivot; at most ``MOST_RINGS`` of them."""

MOST_RINGS = 32
BLOCK_ROWS = 16_384
QUERY_ROWS = 16_384
"""About this many queries meet a block at a time."""


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, of all usable vectors.

    Vectors that are NULL or empty, or hold a NULL or a non-finite component, are left out, as are rows without id.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False)))
    return usable.select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(size) and (size == width).all():
        return values.reshape(len(size), width)
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)] = values
    return out


def _pivots(vectors: DataFrame, width: int) -> np.ndarray:
    """Centres of a few k-means steps over a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("v").toArrow()
    x = _matrix(sample["v"], width)
    centres = x[:PIVOTS]
    for _ in range(5):
        near = (x @ centres.T * 2 - (centres**2).sum(axis=1)).argmax(axis=1)
        n = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def _inner(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    if float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1] < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other rows for each query.

    ``vectors`` comes from ``quantised``.  Queries are the rows whose id is divisible by ``every``; ties go to
    the smaller id.  A repeated id is a row like any other, except that no row with the query's id is its neighbour.
    """
    rows = stored(vectors)
    width, total = rows.agg(F.max(F.size("v")), F.count("*")).first()
    found = "query_id bigint, rank int, vec_id bigint, score bigint"
    if not total:
        return rows.sparkSession.createDataFrame([], found)
    pivots = _pivots(rows, width)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), width)
            cell = (x @ pivots.T * 2 - (pivots**2).sum(axis=1)).argmax(axis=1)
            distance = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))
            columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "cell", "distance"])

    cells = stored(rows.mapInArrow(assigned, "vec_id bigint, v array<bigint>, cell int, distance double"))
    unit = max(cells.agg(F.avg("distance")).first()[0] / RING, 1e-9)
    ring = F.least(F.floor(F.col("distance") / unit), F.lit(MOST_RINGS - 1))
    summary = (
        cells.groupBy("cell", ring.alias("ring"))
        .agg(F.count("*").alias("n"), F.max("distance").alias("far"))
        .toPandas()  # at most PIVOTS * MOST_RINGS rows
    )
    ring_cell, ring_n, far = (summary[c].to_numpy() for c in ("cell", "n", "far"))
    far = far * (1 + 1e-9) + 1e-6
    blocks = np.zeros(len(pivots), dtype=np.int64)
    np.add.at(blocks, ring_cell, ring_n)
    blocks = np.maximum(-(-blocks // BLOCK_ROWS), 1)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1_000):
                part = batch.slice(begin, 1_000)
                q = _matrix(part.column("v"), width)
                norm = np.sqrt((q**2).sum(axis=1))[:, None]
                middle = (q @ pivots.T)[:, ring_cell]
                lowest, highest = middle - norm * far, middle + norm * far
                order = np.argsort(-lowest, axis=1)
                enough = np.cumsum(ring_n[order], axis=1) >= k + 1  # one may be the query itself
                last = np.where(enough.any(axis=1), enough.argmax(axis=1), len(ring_cell) - 1)
                floor = np.take_along_axis(lowest, np.take_along_axis(order, last[:, None], axis=1), axis=1)
                floor = np.where(enough.any(axis=1)[:, None], floor - 1, -np.inf)
                who, which = np.nonzero(highest >= floor)
                wanted = np.unique(np.stack([who, ring_cell[which]]), axis=1)
                copies = blocks[wanted[1]]
                row, cell = np.repeat(wanted[0], copies), np.repeat(wanted[1], copies)
                block = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                chosen = part.take(pa.array(row))
                columns = [*chosen.columns, pa.array(cell.astype(np.int32)), pa.array(block), pa.array(floor[row, 0])]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "part", "cell", "block", "floor"])

    asking = cells.where(F.col("vec_id") % every == 0).select("vec_id", "v")
    parts = max(-(-asking.count() // QUERY_ROWS), 1)
    asking = asking.withColumn("part", F.monotonically_increasing_id() % parts)
    queries = asking.mapInArrow(
        routed, "vec_id bigint, v array<bigint>, part bigint, cell int, block bigint, floor double"
    )
    sizes = F.array(*(F.lit(int(b)) for b in blocks))
    data = cells.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(sizes, F.col("cell")).cast("bigint")))
    data = data.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))

    def solved(asked: pa.Table, held: pa.Table) -> pa.Table:
        parts = []
        ids = held["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], _matrix(held["v"], width)[order]
        for begin in range(0, len(asked) if len(ids) else 0, 256):
            part = asked.slice(begin, 256)
            own, floor = part["vec_id"].to_numpy(), part["floor"].to_numpy()
            score = _inner(_matrix(part["v"], width), x)
            allowed = (score >= floor[:, None]) & (ids != own[:, None])
            if len(ids) > k:
                bound = np.where(allowed, score, np.iinfo(np.int64).min)
                allowed &= score >= np.partition(bound, len(ids) - k, axis=1)[:, len(ids) - k, None]
            who, which = np.nonzero(allowed)
            # ids ascend, so a stable sort by score leaves ties in their order
            ranked = np.lexsort((-score[who, which], who))
            who, which = who[ranked], which[ranked]
            place = np.arange(len(who)) - np.searchsorted(who, who)
            who, which = who[place < k], which[place < k]
            parts.append(pa.table({"query_id": own[who], "vec_id": ids[which], "score": score[who, which]}))
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        return pa.concat_tables([*parts, empty])

    candidates = (
        queries.groupBy("cell", "block", "part")
        .cogroup(data.select("vec_id", "v", "cell", "block", "part").groupBy("cell", "block", "part"))
        .applyInArrow(solved, "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
