"""Even and stable placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table, and the
shards take turns claiming their next free slot.  A row's key hashes to a slot, whose owner
is its shard.  Shards differ by at most one slot, and when a shard is added or removed nearly
all slots keep their owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 16_381
"""Slots of the lookup table: a prime well above the number of shards."""


def claim_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Owner (index into ``shards``) of each slot; ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and differ")
    if size < len(shards) or size < 3 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime of at least the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    slot = [int.from_bytes(d[:8]) % size for d in digests]
    step = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[slot[shard]] >= 0:
            slot[shard] = (slot[shard] + step[shard]) % size
        owner[slot[shard]] = shard
    return owner


def place_on_shards(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with their ``slot`` and ``shard``, by one join with the broadcast lookup table (``size`` rows).

    Equal keys, also of repeated rows, share a shard, and so do all rows with a NULL key.
    Columns of ``rows`` named ``slot`` or ``shard`` are replaced.
    """
    owners = ",".join(map(str, claim_slots(shards, size)))
    names = F.array(*(F.lit(name) for name in shards))
    slots = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "_owner"))
    slots = slots.select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard"))
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(slots), "slot").select(*(F.col(f"`{c}`") for c in placed.columns), "shard")
