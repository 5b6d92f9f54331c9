"""Nearest neighbours by cosine over sharded, robust-pruned graphs.

Rows are dealt to shards of bounded size.  Each shard becomes a directed graph
in which every vector points to a few diverse neighbours; a beam search walks
it from a central vector towards the query.  Each query visits every shard and
the best of all are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import written

#: Distinct vectors in a shard, at most about this many.
SHARD_ROWS = 16_384
#: Queries that one task searches for.
QUERY_ROWS = 50_000

#: Edges from each vector.
DEGREE = 32
#: An edge is dropped if a kept neighbour is this many times nearer to its end than the vector itself.
RELAXATION = 1.2
#: Beam widths while building and while searching.
BUILD_BEAM, SEARCH_BEAM = 64, 96

_BATCH = 512
_EXPAND = 4


class Graph:
    """Unit vectors and, for each, the positions of its neighbours (-1: none)."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray) -> None:
        self.vectors, self.edges = vectors, edges
        centre = vectors.mean(axis=0)
        self.entry = int(np.argmax(vectors @ centre)) if len(vectors) else 0

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        """Start from random edges, then let greedy searches propose better ones for every vector."""
        rng = np.random.default_rng(seed)
        n = len(vectors)
        edges = np.full((n, DEGREE), -1, np.int32)
        width = min(DEGREE // 2, n - 1)
        if width > 0:
            edges[:, :width] = (np.arange(n)[:, None] + rng.integers(1, n, (n, width))) % n
        graph = cls(vectors, edges)
        for turn in np.array_split(rng.permutation(n), max(1, -(-n // _BATCH))):
            found, _ = graph.search(vectors[turn], BUILD_BEAM)
            graph.edges[turn] = graph.prune(turn, np.concatenate([found, graph.edges[turn]], axis=1))
            graph.link_back(turn)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest vectors met, nearest first (-1: none), for a batch of queries."""
        rows = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), beam), -1, np.int32)
        near = np.full((len(queries), beam), -np.inf)
        ids[:, 0], near[:, 0] = self.entry, queries @ self.vectors[self.entry]
        done = np.zeros(ids.shape, bool)
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, [self.entry, -1]] = True
        while True:
            waiting = np.where(done | (ids < 0), np.inf, np.arange(beam))
            chosen = np.argsort(waiting, axis=1)[:, :_EXPAND]
            live = np.isfinite(waiting[rows, chosen])
            if not live.any():
                return ids, near
            done[rows, chosen] = True
            new = np.where(live[:, :, None], self.edges[ids[rows, chosen]], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            cosines = np.einsum("qd,qnd->qn", queries, self.vectors[new])
            cosines[new < 0] = -np.inf
            ids, near, done = np.hstack([ids, new]), np.hstack([near, cosines]), np.hstack([done, np.zeros(new.shape, bool)])
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            ids, near, done = ids[rows, best], near[rows, best], done[rows, best]

    def prune(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Choose neighbours for some points: the nearest candidate left, again and again, without those it makes redundant."""
        rows = np.arange(len(points))
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates[candidates == points[:, None]] = -1
        vectors = self.vectors[candidates]
        away = np.where(candidates < 0, np.inf, 2 - 2 * np.einsum("qd,qnd->qn", self.vectors[points], vectors))
        kept = np.full((len(points), DEGREE), -1, np.int32)
        for place in range(DEGREE):
            nearest = np.argmin(away, axis=1)
            live = np.isfinite(away[rows, nearest])
            if not live.any():
                break
            kept[live, place] = candidates[rows, nearest][live]
            apart = 2 - 2 * np.einsum("qd,qnd->qn", vectors[rows, nearest], vectors)
            away[(RELAXATION**2 * apart <= away) & live[:, None]] = np.inf
            away[rows, nearest] = np.inf
        return kept

    def link_back(self, points: np.ndarray) -> None:
        """Add the reverse of the points' edges; full vectors choose their neighbours anew."""
        ends, starts = self.edges[points].ravel(), np.repeat(points, DEGREE)
        order = np.lexsort((starts, ends))
        ends, starts = ends[order], starts[order]
        ends, starts = ends[ends >= 0], starts[ends >= 0]
        if not len(ends):
            return
        first = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1])))
        place = np.arange(len(ends)) - np.repeat(first, np.diff([*first, len(ends)]))
        for low in range(0, int(place.max()) + 1, DEGREE):
            part = (place >= low) & (place < low + DEGREE)
            owners, at = np.unique(ends[part], return_inverse=True)
            added = np.full((len(owners), DEGREE), -1, np.int32)
            added[at, place[part] - low] = starts[part]
            for rows in np.array_split(np.arange(len(owners)), -(-len(owners) // _BATCH)):
                mine = owners[rows]
                self.edges[mine] = self.prune(mine, np.concatenate([self.edges[mine], added[rows]], axis=1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision: in a tight cluster, single precision can't tell distances apart."""
    wide = vectors.astype(np.float64)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("first_id", ignore_index=True)
    graph = Graph.build(_unit(np.stack(rows["vector"].to_list())))
    return rows.assign(place=np.arange(len(rows)), edges=list(graph.edges))


def _search_shard(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    columns = ["query_id", "vec_id", "score"]
    if not len(index) or not len(queries):
        return pd.DataFrame({c: [] for c in columns}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    index = index.sort_values("place")
    vectors = np.stack(index["vector"].to_list()).astype(np.float64)
    lengths = np.linalg.norm(vectors, axis=1)
    graph, members = Graph(_unit(vectors), np.stack(index["edges"].to_list())), index["ids"].to_list()
    out = []
    for at in range(0, len(queries), _BATCH):
        part = queries.iloc[at : at + _BATCH]
        wanted = np.stack(part["vector"].to_list()).astype(np.float64)
        found, _ = graph.search(_unit(wanted), max(SEARCH_BEAM, 4 * k))
        for query, vector, places in zip(part["id"], wanted, found, strict=True):
            places = places[places >= 0]
            scores = vectors[places] @ vector / (lengths[places] * np.linalg.norm(vector))
            rows = [(-s, i) for s, p in zip(scores.tolist(), places.tolist(), strict=True) for i in members[p] if i != query]
            out += [(query, i, -s) for s, i in sorted(rows)[:k]]
    return pd.DataFrame(out, columns=columns)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` by cosine for each row of ``queries``, itself (the same id) excepted.

    Args:
        vectors, queries: long ids and arrays of floats; other columns are ignored.

    Returns:
        ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in
        double precision.  Equal scores go by the smaller id.

    The search is approximate, the scores are exact.  Vectors that are null,
    empty or zero, or hold nulls or values that are not finite, take no part.
    Vectors are compared with others of their length only.  Repeated vectors
    are indexed once, with the ``k + 1`` smallest of their ids: no more can
    be among the nearest.
    """

    def valid(df: DataFrame) -> DataFrame:
        values = F.transform(vector_col, lambda x: x.cast("float"))
        df = df.select(F.col(id_col).cast("long").alias("id"), values.alias("vector")).where("id is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = valid(vectors).distinct().withColumn("turn", turn).where(F.col("turn") <= k + 1)
    distinct = rows.groupBy("size", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = written(distinct.withColumn("first_id", F.col("ids")[0]), "vectors")
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int"))
    shape = "size int, vector array<float>, ids array<long>, first_id long, shard int, place int, edges array<int>"
    index = written(dealt.groupBy("size", "shard").applyInPandas(_build_shard, shape), "vector-graphs")

    wanted = valid(queries)
    blocks = max(1, -(-wanted.count() // QUERY_ROWS))
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    wanted = wanted.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]
    found = index.groupBy(keys).cogroup(wanted.groupBy(keys)).applyInPandas(
        lambda index, queries: _search_shard(index, queries, k), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
