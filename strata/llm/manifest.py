"""A Merkle manifest: one hash that stands for a whole dataset, and a short proof for each row.

The rows of each group are the leaves of a tree, and the groups' roots those of
one more.  Three neighbouring nodes at a time are hashed into one.  Trees are
stored in aligned blocks of a few levels; the roots of blocks are the nodes
of the next storey, until one block holds all of a tree.  Inside a block nodes lie in
van Emde Boas order, so that a walk from leaf to root touches few stretches of memory
whatever the size of a cache line.
"""

from __future__ import annotations

from binascii import hexlify, unhexlify
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.ordering import placed
from strata.llm.storage import written

#: Nodes hashed into one, and the levels of hashing inside a block.
ARITY, BLOCK_LEVELS = 3, 5
#: Nodes that a block starts from, at most.
BLOCK_WIDTH = ARITY**BLOCK_LEVELS

_BYTES, _HEX = 32, 64


def row_digest(*columns: Column) -> Column:
    """Lower-case hex SHA-256 of some values, each written as its UTF-8 length, a colon and itself, or as a dash if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of a full tree of some levels are stored, by depth and from left to right.

    The tree is cut at half its height.  The upper part comes first, then the lower ones from left to right, and
    each part is laid out in the same way.
    """
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    starts = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(ARITY ** len(upper))
    return upper + tuple((starts[:, None] + places).ravel() for places in lower)


def widths(size: int) -> list[int]:
    """Nodes at each depth of a block, root first, for a tree that has ``size`` nodes where the block starts."""
    inside, levels = min(size, BLOCK_WIDTH), 0
    while ARITY**levels < inside:
        levels += 1
    return [ARITY**depth for depth in range(levels + 1)]


def _present(members: int, levels: int) -> list[int]:
    """How many nodes of each depth exist, root first."""
    counts = [members]
    for _ in range(levels):
        counts.append(-(-counts[-1] // ARITY))
    return counts[::-1]


def grow(digests: list[str], size: int) -> bytes:
    """The nodes of a block in storage order; places without a node are zero."""
    at = addresses(len(widths(size)))
    nodes = np.zeros((sum(map(len, at)), _BYTES), np.uint8)
    row, run = "".join(digests).encode(), ARITY * _HEX
    for places in at[::-1]:
        found = np.frombuffer(unhexlify(row), np.uint8).reshape(-1, _BYTES)
        nodes[places[: len(found)]] = found
        row = "".join(sha256(row[i : i + run]).hexdigest() for i in range(0, len(row), run)).encode()
    return nodes.tobytes()


def climb(nodes: bytes, members: int, size: int, siblings: str, turns: str) -> tuple[list[str], list[str]]:
    """The siblings and turns from each member of a block to the top, given those of the block's root.

    A turn is a digit: three times the siblings on the left plus those on the right.
    """
    at = addresses(len(widths(size)))
    table = np.frombuffer(nodes, np.uint8).reshape(-1, _BYTES)
    paths, ways = [siblings], [turns]
    for places, count in zip(at[1:], _present(members, len(at) - 1)[1:], strict=True):
        text = hexlify(table[places[:count]].tobytes()).decode()
        upper, paths = paths, []
        for i in range(count):
            first, last = i - i % ARITY, min(i - i % ARITY + ARITY, count)
            paths.append(text[first * _HEX : i * _HEX] + text[(i + 1) * _HEX : last * _HEX] + upper[i // ARITY])
        ways = [str(i % ARITY * 3 + min(i - i % ARITY + ARITY, count) - i - 1) + ways[i // ARITY] for i in range(count)]
    return paths, ways


def fold(digest: Column, siblings: Column, turns: Column) -> Column:
    """The root that follows from a row's digest and its proof; null if either is."""

    def root(node: str, siblings: str, turns: str) -> str:
        at = 0
        for turn in turns:
            left, right = divmod(int(turn), 3)
            middle, end = at + left * _HEX, at + (left + right) * _HEX
            node, at = sha256((siblings[at:middle] + node + siblings[middle:end]).encode()).hexdigest(), end
        return node

    @F.pandas_udf("string")
    def folded(nodes: pd.Series, siblings: pd.Series, turns: pd.Series) -> pd.Series:
        rows = zip(nodes, siblings, turns, strict=True)
        return pd.Series([None if None in row else root(*row) for row in rows], dtype=object)

    return folded(digest, siblings, turns)


def _storeys(nodes: DataFrame) -> list[DataFrame]:
    """The blocks over ``nodes`` (tree, size, place, digest, row), then those over their roots, and so on."""

    @F.pandas_udf("binary")
    def grown(digests: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([grow(d, n) for d, n in zip(digests, sizes, strict=True)], dtype=object)

    storeys, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        members = F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members")
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK_WIDTH).alias("block")).agg(members)
        blocks = written(blocks.withColumn("nodes", grown("members.digest", "size")), "manifest-blocks")
        storeys.append(blocks.withColumn("root", F.lower(F.hex(F.substring("nodes", 1, _BYTES)))))
        if largest <= BLOCK_WIDTH:
            return storeys
        largest = -(-largest // BLOCK_WIDTH)
        size = F.ceil(F.col("size") / BLOCK_WIDTH).alias("size")
        nodes = storeys[-1].where(F.col("size") > BLOCK_WIDTH).select(
            "tree", size, F.col("block").alias("place"), F.col("root").alias("digest"), F.struct("tree").alias("row")
        )


def _roots(storeys: list[DataFrame]) -> DataFrame:
    """``tree`` and its ``root``, from the blocks that hold the top of a tree."""
    tops = [blocks.where(F.col("size") <= BLOCK_WIDTH).select("tree", "root") for blocks in storeys]
    out = tops[0]
    for more in tops[1:]:
        out = out.unionByName(more)
    return out


def _descend(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """The proof of each lowest node, given the proof of each tree's root (tree, subroot, siblings, turns)."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                members = block.column("members")[0].values
                given = [block.column(c)[0].as_py() for c in ("nodes", "size", "siblings", "turns")]
                paths, ways = climb(given[0], len(members), *given[1:])
                again = pa.array(np.zeros(len(members), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [block.column("tree").take(again), block.column("subroot").take(again), members, pa.array(paths), pa.array(ways)],
                    ["tree", "subroot", "member", "siblings", "turns"],
                )

    below = None
    for blocks in reversed(storeys):
        waiting = blocks.where(F.col("size") <= BLOCK_WIDTH).join(above, "tree")
        if below is not None:
            inner = below.select("tree", F.col("member.place").alias("block"), "subroot", "siblings", "turns")
            waiting = waiting.unionByName(blocks.where(F.col("size") > BLOCK_WIDTH).join(inner, ["tree", "block"]))
        kinds = {f.name: f.dataType.simpleString() for f in waiting.schema.fields}
        member = kinds["members"].removeprefix("array<").removesuffix(">")
        below = waiting.select("tree", "subroot", "members", "nodes", "size", "siblings", "turns").mapInArrow(
            walk, f"tree {kinds['tree']}, subroot string, member {member}, siblings string, turns string"
        )
    return below


@dataclass
class Manifest:
    """A dataset's root (null for an empty one) and the stored blocks of its trees."""

    root: str | None
    groups: list[DataFrame]
    top: list[DataFrame]

    def proofs(self) -> DataFrame:
        """The rows as given, their group's root ``subroot``, and ``siblings`` and ``turns`` up to the root of all.

        ``siblings`` holds the hex digests next to the path, level by level and from left to right.  ``fold`` leads a
        digest along them to the root.
        """
        start = self.top[-1].select("tree", F.lit("").alias("subroot"), F.lit("").alias("siblings"), F.lit("").alias("turns"))
        roots = _descend(self.top, start).select("member.row.*", "siblings", "turns")
        return _descend(self.groups, roots).select("member.row.*", "subroot", "siblings", "turns")


def build(rows: DataFrame, digest_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id") -> Manifest:
    """Build and store the manifest of some rows, each given by its digest.

    Args:
        rows: a lower-case hex SHA-256 for each row (see ``row_digest``), its group and a column that orders the rows of a
            group.  Other columns are kept beside them; leave out large ones.

    Rows with equal places in the order follow by their digest.  A null group or order comes first, and groups follow
    in the order of their UTF-8 bytes.  Repeated rows are leaves of their own.  A row without a digest raises an error.
    """
    digest = F.when(F.col(digest_col).isNull(), F.raise_error(F.lit("a row has no digest"))).otherwise(F.col(digest_col))
    leaves = rows.select(F.struct(F.col(group_col).alias("group")).alias("tree"), digest.alias("digest"),
                         F.col(order_col).alias("order"), F.struct(*rows.columns).alias("row"))
    leaves = placed(leaves, "tree", [F.col("order"), F.col("digest")]).withColumnRenamed("group_rows", "size")
    groups = _storeys(leaves)

    roots = _roots(groups).select(F.lit(0).alias("all"), F.col("root").alias("digest"), F.struct("tree", F.col("root").alias("subroot")).alias("row"))
    roots = placed(roots, "all", [F.col("row.tree")]).withColumnRenamed("group_rows", "size")
    top = _storeys(roots.withColumnRenamed("all", "tree"))
    found = _roots(top).first()
    return Manifest(found and found["root"], groups, top)
