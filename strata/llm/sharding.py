"""Placement of rows on shards by a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own.
Shards take turns, each claiming the first slot in its order that is still
free, until the table is full.  Slots are thus shared out evenly, and when a
shard joins or leaves, few other slots change hands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import free_name

#: Slots in the table: a prime, and at least a hundred for each shard keeps shares within 1 %.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot.  ``size`` must be a prime of at least the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table's size must be a prime, not {size}")
    orders = []
    for shard in sorted(shards):
        digest = hashlib.sha256(shard.encode()).digest()
        first, step = int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        orders.append([shard, first, step])
    table: list[str | None] = [None] * size
    left = size
    while left:
        for order in orders[:left]:
            shard, slot, step = order
            while table[slot] is not None:
                slot = (slot + step) % size
            table[slot], order[1] = shard, (slot + step) % size
            left -= 1
    return table


def place(df: DataFrame, key: Column, shards: list[str], shard_col: str = "shard", size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with the shard of each row, chosen by a hash of ``key``.

    Rows of equal keys share a shard; a null key has one too.  An existing
    column of the name ``shard_col`` is replaced.  The table has ``size`` rows
    whatever the data, so it is broadcast and no row of ``df`` moves.
    """
    slot = free_name(df, "slot" if shard_col != "slot" else "slot_")
    table = df.sparkSession.createDataFrame(list(enumerate(fill_table(shards, size))), f"{slot} int, `{shard_col}` string")
    keyed = df.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(size)).cast("int")).drop(shard_col)
    return keyed.join(F.broadcast(table), slot).drop(slot)


def write_shards(df: DataFrame, path: str, key: Column, shards: list[str], shard_col: str = "shard", size: int = TABLE_SIZE) -> None:
    """Write ``df`` as Parquet in one folder ``shard=...`` for each shard that has rows.

    Each task writes what it read of every shard, so a shard that holds most of
    the rows is written by many tasks.  ``path`` must not exist.
    """
    place(df, key, shards, shard_col, size).write.partitionBy(shard_col).parquet(path)
