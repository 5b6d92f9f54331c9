"""Token ids, vector graphs, WARC archives and shards."""

from __future__ import annotations

import base64
import collections
import hashlib
import os

import numpy as np
import pytest
import tiktoken
from texts import no_documents, odd_documents
from pyspark.sql import functions as F

from strata.llm import byte_bpe, jobs, sharding, vector_search, warc


@pytest.mark.parametrize(("block_bytes", "shared"), [(1000, 0), (1000, 50), (byte_bpe.BLOCK_BYTES, byte_bpe.SHARED_WORDS)])
def test_token_ids_match_the_library_and_decode_to_the_text(spark, block_bytes, shared):
    ranks = jobs.token_ranks()
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = odd_documents(spark)
    ids = byte_bpe.encode(docs, ranks, block_bytes=block_bytes, shared=shared, decoded=True)
    assert ids.where(F.col("decoded") != byte_bpe.decode(F.col("ids"), ranks)).isEmpty()
    rows = ids.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("bytes"), byte_bpe.ids_digest(F.col("ids")).alias("sha")).collect()
    texts = collections.Counter((d["doc_id"], (d["text"] or "").encode()) for d in docs.collect())
    assert collections.Counter((r["doc_id"], bytes(r["bytes"])) for r in rows) == texts
    for row in rows:
        assert row["ids"] == library.encode_ordinary(bytes(row["bytes"]).decode())
        assert row["sha"] == hashlib.sha256(np.array(row["ids"], "<u4").tobytes()).hexdigest()
    assert byte_bpe.encode(no_documents(spark), ranks).count() == 0


def test_packed_ids(spark):
    ranks = jobs.token_ranks()
    docs = odd_documents(spark)
    listed = byte_bpe.encode(docs, ranks, block_bytes=1000, shared=50).collect()
    packed = byte_bpe.encode(docs, ranks, block_bytes=1000, shared=50, packed=True).collect()
    assert sorted((str(r["doc_id"]), np.array(r["ids"], "<u4").tobytes()) for r in listed) == sorted((str(r["doc_id"]), bytes(r["ids"])) for r in packed)


def test_neighbours_in_a_tight_cluster():
    """400 vectors that differ by about 0.0001 in each component, among others."""
    rng = np.random.default_rng(2)
    vectors = vector_search._unit(np.concatenate([rng.normal(size=32) + 1e-4 * rng.normal(size=(400, 32)), rng.normal(size=(400, 32))]))
    found, _ = vector_search.Graph.build(vectors).search(vectors[:400:20], vector_search.SEARCH_BEAM)
    away = ((vectors[:400:20, None] - vectors) ** 2).sum(axis=2)
    hits = sum(len(set(np.argsort(row)[:5]) & set(ids[:5])) for row, ids in zip(away, found, strict=True))
    assert hits >= 90


def test_vector_search_finds_the_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[300:340] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    broken = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v) for i, v in enumerate(broken)] + [(2000, [1.0, 2.0]), (2010, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in vector_search.nearest(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    wide = vectors.astype(np.float64)
    cosines = wide @ wide.T / np.outer(*[np.linalg.norm(wide, axis=1)] * 2)
    np.fill_diagonal(cosines, -9)
    hits = 0
    for q in range(0, 600, 10):
        best = np.lexsort((np.arange(600), -np.round(cosines[q], 12)))[:5]
        hits += len(set(best.tolist()) & {i for i, _ in found[q]})
        assert all(abs(cosines[q, i] - s) < 1e-12 for i, s in found[q]) and len(found[q]) == 5
    assert hits >= 0.95 * 300
    assert [i for i, _ in found[0]] == [300, 301, 302, 303, 304]
    assert [i for i, _ in found[2000]] == [2010] and [i for i, _ in found[2010]] == [2000]
    assert not any(q in found for q in range(1000, 1006))
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


PAGES = [
    (1, "http://a/ b", None), (2, None, ""), (3, "u", "x\r\n\r\n"), (4, "u", "\r\n"), (5, "u", "\r\n\r\n\r\r\n\r\nWARC/1.1\r\n"),
    (6, "u", "é日本" * 9000), (7, "u", "é日本" * 9000), (8, "v", "a\r\n" * 900), (9, "w\r\nWARC-Type: x", "é" * 10), (10, "w", "\n\r\n\r"),
]


@pytest.mark.parametrize(("chunk_bytes", "min_bytes"), [(500, 0), (warc.CHUNK_BYTES, 5)])
def test_archives_give_back_every_page(spark, scratch, chunk_bytes, min_bytes):
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h in PAGES], "page_id long, url string, html string, digest string")
    path = os.path.join(scratch, f"warc-{chunk_bytes}")
    warc.write_archives(pages, path, min_bytes=min_bytes, chunk_bytes=chunk_bytes)
    chunks = collections.defaultdict(list)
    for r in warc.read_chunks(spark, path).orderBy("record_id", "chunk_number").collect():
        chunks[int(r["record_id"].split(":")[-1].rstrip(">"))].append(r)
    firsts = {}
    for i, _, html in PAGES:
        data, rows = (html or "").encode(), chunks[i]
        first = firsts.setdefault(data, i) if len(data) >= min_bytes else i
        assert rows[-1]["record_type"] == ("response" if first == i else "revisit")
        assert rows[-1]["refers_to"] == (None if first == i else f"<urn:page:{first}>")
        assert b"".join(bytes(r["payload"]) for r in rows) == (data if first == i else b"")
        assert all(len(r["payload"]) <= chunk_bytes for r in rows) and [r["is_last"] for r in rows].index(True) == len(rows) - 1
        assert rows[-1]["payload_bytes"] == len(data)
        assert rows[-1]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert warc.read_records(spark, path).count() == len(PAGES)


def test_archives_of_no_pages(spark, scratch):
    path = os.path.join(scratch, "warc-none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_records(spark, path).count() == 0


def test_shards_are_even_and_stable():
    shards = [f"s{i}" for i in range(50)]
    table = sharding.fill_table(shards, 5003)
    sizes = collections.Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.fill_table(shards[1:], 5003)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != "s0")
    assert moved < 0.1 * 5003
    assert sharding.fill_table(shards[::-1], 5003) == table
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError, match="shards"):
            sharding.fill_table(bad)
    with pytest.raises(ValueError, match="prime"):
        sharding.fill_table(["a"], 100)


def test_rows_are_placed_by_key(spark, scratch):
    docs = odd_documents(spark).withColumn("shard", F.lit("old"))
    placed = sharding.place(docs, F.col("doc_id"), ["a", "b", "c"])
    rows = placed.collect()
    assert len(rows) == 16 and {r["shard"] for r in rows} <= {"a", "b", "c"}
    assert len({r["shard"] for r in rows if r["doc_id"] == 13}) == len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    path = os.path.join(scratch, "shards")
    sharding.write_shards(odd_documents(spark), path, F.col("doc_id"), ["a", "b", "c"])
    assert spark.read.parquet(path).count() == 16
    assert sharding.place(no_documents(spark), F.col("doc_id"), ["a"]).count() == 0
