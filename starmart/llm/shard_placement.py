"""Constant-time placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns; in its turn a shard claims the first slot of its
order that is still free, until none is left.  Shares therefore differ by one
slot at most, and adding or removing a shard moves few slots beyond those that
must move.  A row's key hashes to a slot, and the slot names the shard.

The table has a fixed size, so it can always be broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_owners(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that owns it."""
    if not _is_prime(table_size):
        raise ValueError(f"table size {table_size} is not a prime number")
    if not 0 < len(shards) <= table_size or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, at least one and no more than the table has slots")
    preferences = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        start = int.from_bytes(digest[:8], "big") % table_size
        step = int.from_bytes(digest[8:16], "big") % (table_size - 1) + 1
        preferences.append([start, step])
    owners = [-1] * table_size
    free = table_size
    while free:
        for shard, preference in enumerate(preferences):
            slot, step = preference
            while owners[slot] >= 0:
                slot = (slot + step) % table_size
            owners[slot] = shard
            preference[0] = (slot + step) % table_size
            free -= 1
            if not free:
                break
    return owners


def place_on_shards(
    rows: DataFrame, key: str | Sequence[str], shards: Sequence[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """``rows`` with the columns ``slot`` (int) and ``shard`` (name of the owning shard).

    Rows equal in ``key`` share a shard, NULL keys included (they all hash
    alike); name further key columns to spread a key that many rows share.
    Columns of ``rows`` called ``slot`` or ``shard`` are replaced.  An empty
    table gives an empty result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    spark = rows.sparkSession
    names = list(shards)
    table = spark.createDataFrame(
        [(slot, names[owner]) for slot, owner in enumerate(slot_owners(names, table_size))], "_slot int, shard string"
    )
    placed = rows.withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(table_size)).cast("int")).drop("shard")
    return placed.join(F.broadcast(table), F.col("slot") == F.col("_slot")).drop("_slot")
