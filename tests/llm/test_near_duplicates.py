"""Connected components, SimHash groups and repeated paragraphs against brute force."""

from __future__ import annotations

import collections

import numpy as np
import pytest
import xxhash
from texts import WORDS, lower, no_documents, odd_documents, prose

from strata.llm import paragraph_dedup, simhash
from strata.llm.components import connected_components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if x[0] is not None and x[0] != x[1]]
    assert got == {n: c for n, c in smallest_reachable({n for x in real for n in x}, real).items() if n != c}


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = [w for w in "".join(c if c not in "\t\n\x0b\x0c\r " else " " for c in lower(text)).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rows = simhash.near_duplicates(odd_documents(spark)).collect()
    docs = odd_documents(spark).collect()
    prints = {(d["doc_id"], plain_fingerprint(d["text"])) for d in docs}
    assert {(r["doc_id"], r["fingerprint"] % (1 << 64)) for r in rows} == prints and len(rows) == len(docs)
    known = [(i, p) for i, p in prints if i is not None]
    near = [(i, j) for i, p in known for j, q in known if (p ^ q).bit_count() <= 4]
    want = smallest_reachable({i for i, _ in known}, near)
    assert {r["doc_id"]: r["component_id"] for r in rows} == want | {None: None}


@pytest.mark.parametrize("group_size", [8, 2048])
def test_crowded_groups_of_fingerprints_are_divided_without_losing_a_link(spark, monkeypatch, group_size):
    monkeypatch.setattr(simhash, "GROUP_SIZE", group_size)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(240)]
    prints = sorted({int(base[i % 12]) ^ f for i, f in enumerate(flips)})
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.near_prints(spark.createDataFrame(rows, "id long, print long")).collect()
    near = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4]
    assert smallest_reachable(range(len(prints)), [(r["a"], r["b"]) for r in links]) == smallest_reachable(range(len(prints)), near)
    assert all((prints[r["a"]] ^ prints[r["b"]]) or r["a"] == r["b"] for r in links)


def test_one_document_of_each_group_stays(spark):
    kept = simhash.keep_one_of_each(odd_documents(spark))
    ids = sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None)
    assert kept.columns == odd_documents(spark).columns
    assert {1, 3, 4} <= set(ids) and not {2, 5, 6} & set(ids)
    assert simhash.keep_one_of_each(no_documents(spark)).count() == 0


def plain_clusters(docs, min_words, similarity=0.8):
    found = []
    for doc in docs:
        for i, line in enumerate((doc["text"] or "").split("\n")):
            words = WORDS.findall(lower(line))
            if len(words) >= min_words:
                found.append(((doc["doc_id"], i), {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}))
    near = [(a, b) for a, (_, s) in enumerate(found) for b, (_, t) in enumerate(found) if len(s & t) >= similarity * len(s | t)]
    root = smallest_reachable(range(len(found)), near)
    clusters = collections.defaultdict(list)
    for n, r in root.items():
        clusters[r].append(found[n][0])
    return {(place, min(c)) for c in clusters.values() if len(c) > 1 for place in c}


@pytest.mark.parametrize("bucket_rows", [2, 1000])
def test_repeated_paragraphs_match_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(paragraph_dedup, "BUCKET_ROWS", bucket_rows)
    base = prose(5, 80).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (0, 3, 40, 79)]
    texts = [" ".join(base), *near, "intro\n" + near[0], prose(6, 80), prose(6, 40), None, "", prose(7, 20), prose(7, 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = paragraph_dedup.repeated_paragraphs(docs).collect()
    got = {((r["doc_id"], r["paragraph"]), (r["first_id"], r["first_paragraph"])) for r in rows}
    assert got == plain_clusters(docs.collect(), paragraph_dedup.MIN_WORDS) and len(got) == 6
    assert [r["doc_id"] for r in rows if not r["repeated"]] == [0]
    left = {r["doc_id"]: r["text"] for r in paragraph_dedup.remove_repeats(docs).collect()}
    assert left[0] == texts[0] and left[5] == "intro" and left[1] == "" and left[8] is None and left[6] == texts[6]


def test_repeated_paragraphs_of_odd_and_no_documents(spark):
    rows = paragraph_dedup.repeated_paragraphs(odd_documents(spark)).collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 3, 9, 10, 13}
    assert paragraph_dedup.repeated_paragraphs(no_documents(spark)).count() == 0


def test_passages_inside_other_lines_are_found_and_cut_out(spark):
    passage, own = prose(20, 50).split(), [prose(i, 70) for i in range(30, 36)]
    texts = [
        f"{own[0]} {' '.join(passage)} {own[1]}",
        f"{own[2]}\n{own[3]}, {' '.join(passage[:20])}\n{' '.join(passage[20:])}. {own[4]}",
        own[5],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r.asDict() for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    same = {"n_words": 50, "first_id": 0, "first_paragraph": 0}
    assert rows == {
        0: same | {"doc_id": 0, "paragraph": 0, "word": 70, "repeated": False},
        1: same | {"doc_id": 1, "paragraph": 1, "word": 140, "repeated": True},
    }
    left = {r["doc_id"]: r["text"] for r in paragraph_dedup.remove_repeats(docs).collect()}
    assert left == {0: texts[0], 1: f"{own[2]}\n{own[3]}, \n. {own[4]}", 2: texts[2]}


def test_neighbouring_short_lines_are_one_paragraph(spark):
    words = prose(40, 100).split()
    changed = [*words[:45], "changed", *words[46:]]
    long = prose(41, 40)
    texts = ["\n".join(" ".join(w[i : i + 10]) for i in range(0, 100, 10)) for w in (words, changed)]
    docs = spark.createDataFrame([(0, texts[0]), (1, f"{long}\n{texts[1]}")], "doc_id long, text string")
    rows = {tuple(r) for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    assert rows == {(0, 0, 0, 100, 0, 0, False), (1, 1, 40, 100, 0, 0, True)}
    left = {r["doc_id"]: r["text"] for r in paragraph_dedup.remove_repeats(docs).collect()}
    assert left == {0: texts[0], 1: long}


def test_bands_are_tuned_for_recall():
    rows = paragraph_dedup.rows_per_band(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** (paragraph_dedup.HASHES // rows) >= 0.995
    assert paragraph_dedup.rows_per_band(0.5, 0.995) < rows
