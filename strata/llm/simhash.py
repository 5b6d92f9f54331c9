"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes, bit by bit, the majority of the hashes of its
word shingles, so similar texts differ in few bits.  All pairs of fingerprints
within a bit distance are found by walking a binary trie against itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.spans import runs, word_ranges, words_split_at_blanks
from strata.llm.storage import bound_batches, written

SHINGLE_WORDS = 4
MAX_BITS = 4

#: Fingerprints that agree in some bits and are compared at once.
GROUP_SIZE = 2048
#: Fingerprint rows that one task compares.
TASK_ROWS = 100_000
#: Pairs of trie nodes held at once.
WALK_PAIRS = 1 << 20

_SEED = 42
_PIECE = 1 << 16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text as a signed integer; 0 if it has no words."""
    words = words_split_at_blanks((text or "").encode())
    starts, ends = runs(*word_ranges(words), shingle_words)
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, len(starts), _PIECE):
        pairs = zip(starts[at : at + _PIECE].tolist(), ends[at : at + _PIECE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(words[s:e], _SEED) for s, e in pairs], dtype="<u8")
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[k] += np.bincount(column, minlength=256) @ _BITS_OF_BYTE
    majority = (counts.ravel() * 2 > len(starts)).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long."""

    bound_batches()

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask`` with one of ``max_bits + 1`` runs of its unset bits added to each.

    Two values that agree in ``mask`` and differ in at most ``max_bits`` bits
    agree in at least one of the results.
    """
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in run) for run in np.array_split(free, max_bits + 1) if len(run)]


def _walk(group: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions, within one group each, whose fingerprints differ in at most ``max_bits`` bits.

    ``group`` and then ``prints`` must ascend, so a trie node is a range of
    positions and its children are the part before and after the first set
    bit.  Node pairs descend together, carry the bits in which they differ
    and are dropped when those exceed the limit.  Waiting pairs lie on a
    stack in bounded pieces, deepest on top.
    """
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    zeros = np.zeros((64, len(prints) + 1), np.int32)
    for bit in range(64):
        np.cumsum((prints >> np.uint64(bit) & np.uint64(1)) == 0, out=zeros[bit, 1:])
    roots = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)]).astype(np.int32)
    waiting = [(63, roots)]
    while waiting:
        bit, nodes = waiting.pop()
        if nodes.shape[1] > WALK_PAIRS:
            waiting += [(bit, nodes[:, at : at + WALK_PAIRS]) for at in range(0, nodes.shape[1], WALK_PAIRS)]
            continue
        a0, a1, b0, b1, apart = nodes
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        left, right = a0[single], b0[single]
        near = (left != right) & (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits)
        yield left[near], right[near]
        if bit < 0 or single.all():
            continue
        a0, a1, b0, b1, apart = nodes[:, ~single]
        am, bm = a0 + zeros[bit, a1] - zeros[bit, a0], b0 + zeros[bit, b1] - zeros[bit, b0]
        same = a0 == b0
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, apart]),
                np.stack([am, a1, bm, b1, apart]),
                np.stack([a0, am, bm, b1, apart + 1]),
                np.stack([am, a1, b0, bm, apart + 1])[:, ~same],
            ],
            axis=1,
        )
        waiting.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]))


def spanning_links(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` positions the smallest one that the links connect it with."""
    root = np.arange(size)
    for left, right in links:
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def _compare(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    group = ["mask", "key", "left", "right"]
    rows = rows.assign(bits=rows["print"].to_numpy().view(np.uint64)).sort_values([*group, "bits"])
    group = rows.groupby(group, sort=False).ngroup().to_numpy()
    ids = rows["id"].to_numpy()
    root = spanning_links(len(rows), _walk(group, rows["bits"].to_numpy(), max_bits))
    moved = root != np.arange(len(rows))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def near_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other.

    Args:
        prints: distinct longs ``print``, each with its own long ``id``.

    Returns:
        ``a`` and ``b``, ids.  Only as many links as are needed to connect each
        group of close fingerprints, never all its pairs.

    Values within ``max_bits`` agree in one of ``max_bits + 1`` runs of bits, so
    only fingerprints that do are compared.  The more there are, the more bits
    the runs take from the rest in the same way.  Where many agree all the same,
    they are compared block by block, each pair of blocks by itself.
    """
    masks, count = [0], prints.count()
    while count > GROUP_SIZE << min(m.bit_count() for m in masks):
        masks = [finer for mask in masks for finer in _finer_masks(mask, max_bits)]
    rows = prints.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)) for m in sorted(set(masks))])))
    rows = written(rows.withColumn("key", F.col("print").bitwiseAND(F.col("mask"))), "simhash-groups")
    crowded = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_SIZE)
    blocks = F.coalesce(F.ceil(F.col("n") / GROUP_SIZE), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int").alias("own")
    dealt = rows.join(crowded, ["mask", "key"], "left").select("*", own, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pair = [F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")]
    tasks = max(1, -(-count * len(masks) // TASK_ROWS))
    part = F.pmod(F.xxhash64("mask", "key", "left", "right"), F.lit(tasks)).alias("part")
    dealt = dealt.select("mask", "key", *pair, "print", "id").select(part, "*")
    return dealt.groupBy("part").applyInPandas(lambda rows: _compare(rows, max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Args:
        docs: documents with a long id and a text; other columns are ignored.

    Returns:
        One row per input row: the id, ``fingerprint`` (long) and
        ``component_id``, the smallest id of the group, which is the document's
        own if nothing is near.  Texts that are null, empty or blank have
        fingerprint 0 and are linked like any other.  A row without an id takes
        part in no group: its component is null.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("print")), "simhash")
    distinct = written(prints.where("id is not null").groupBy("print").agg(F.min("id").alias("id")), "simhash-distinct")
    groups = connected_components(near_prints(distinct, max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        F.col("print").alias("named"), F.coalesce("component", "id").alias("component_id")
    )
    found = prints.join(named, F.col("print") == F.col("named"), "left")
    return found.select(
        F.col("id").alias(id_col),
        F.col("print").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    Rows that repeat an id count as one document and stay or go together; rows
    without an id stay.  All columns are kept.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
