"""Language identification, decontamination, boilerplate lines and resampling."""

from __future__ import annotations

import collections

import pytest
from compare import data_dir
from texts import WORDS, lower, no_documents, odd_documents, prose
from pyspark.sql import functions as F

from strata.llm import decontamination, language_id, line_dedup, resampling


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_id.predict_language(F.col("text"), language_id.train(docs.where(~held_out)))
    right = docs.where(held_out).select((found["lang_pred"] == F.col("lang")).cast("int").alias("right"), found["accepted"].alias("ok"))
    shares = right.agg(F.avg("right"), F.avg(F.col("ok").cast("int"))).first()
    assert shares[0] > 0.95 and shares[1] > 0.97


def test_language_of_odd_texts(spark):
    docs = odd_documents(spark).select("text").unionByName(spark.createDataFrame([("½ ² Ⅷ",)], "text string"))
    samples = {"en": b"the cat sat on the mat and the dog " * 9, "de": "die katze saß auf der matte und der hund ".encode() * 9}
    found = docs.select("text", language_id.predict_language(F.col("text"), samples).alias("p")).select("text", "p.*").collect()
    for row in found:
        letters = any(c.isalpha() for c in row["text"] or "")  # not so for signs like ½ and Ⅷ
        assert (row["lang_pred"] == "und") == (not letters) and 0 <= row["score"] <= 1
        assert letters or not row["accepted"]
    assert language_id.train(no_documents(spark)) == {}
    assert {r[0] for r in docs.select(language_id.predict_language(F.col("text"), {})["lang_pred"]).collect()} == {"und"}


def plain_hits(text, items):
    words, windows = WORDS.findall(lower(text)), collections.defaultdict(set)
    for item, benchmark in items:
        w = WORDS.findall(lower(benchmark))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    hit, found = set(), set()
    for window, names in windows.items():
        for i in range(len(words) - len(window) + 1):
            if tuple(words[i : i + len(window)]) == window:
                hit |= set(range(i, i + len(window)))
                found |= names
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("max_windows", [7, 200_000])
def test_benchmark_passages_match_brute_force(spark, max_windows):
    items = [(1, prose(1, 25)), (2, prose(3, 10).upper()), (2, "One!"), (3, None), (4, "?!"), (None, "no ID at"), (11, prose(1, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_documents(spark)
    found = decontamination.find_passages(docs, benchmark, max_windows=max_windows)
    assert sorted(found.columns) == sorted(docs.columns)
    got = found.select("text", "hits.n_words", decontamination.hit_words(F.col("hits")).alias("n"), "hits.items").collect()
    assert len(got) == 16
    for row in got:
        assert (row["n_words"], row["n"], row["items"]) == plain_hits(row["text"], items)
    clean = decontamination.decontaminate(docs, benchmark, max_windows=max_windows)
    assert clean.count() == sum(not plain_hits(r["text"], items)[1] for r in got) and clean.columns == docs.columns


def test_passages_are_cut_out_of_the_text(spark):
    passage = prose(1, 12)
    docs = spark.createDataFrame([(1, f"Before it, é. {passage.upper()}! After."), (2, None), (3, "Clean.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(docs, benchmark, "spans").collect()}
    assert left == {1: "Before it, é. ! After.", 2: None, 3: "Clean."}
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == 3
    assert decontamination.decontaminate(docs.limit(0), benchmark).count() == 0
    with pytest.raises(ValueError, match="remove"):
        decontamination.decontaminate(docs, benchmark, "words")


def test_only_lines_on_many_sites_go(spark):
    def text(i):
        own = [prose(i + 50, 30)]
        return "\n".join(["Accept cookies", *own, "", " ACCEPT cookies "] + ["site three only"] * (i % 12 == 3) + ["on nine sites"] * (i % 12 < 9))

    rows = [(i, text(i), f"s{i % 12}") for i in range(48)] + [(100, "Accept cookies", "s1"), (101, None, "s1"), (102, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(docs, removed_col="removed", min_sites=10).collect()}
    assert len(out) == len(rows)
    for i, before, _ in rows[:48]:
        lines = [line for line in before.split("\n") if line.strip().lower() != "accept cookies"]
        assert out[i]["text"] == "\n".join(lines) and out[i]["removed"] == 2
    assert out[100]["text"] == "" and out[100]["removed"] == 1 and out[101]["text"] is None and out[102]["text"] == ""
    nine = line_dedup.remove_boilerplate(docs, min_sites=9)
    assert nine.where(F.col("text").contains("on nine sites")).count() == 0 and nine.columns == docs.columns


def test_short_pages_lose_boilerplate_and_copied_texts_stay(spark):
    notice = "Accept all cookies\nRead our terms of use\nSign up for news"
    article = f"{prose(1, 60)}\n{prose(2, 40)}"
    pages = [(i, f"{prose(i + 50, 12 + i)}\n{notice}", f"s{i}") for i in range(12)]
    copies = [(i + 20, article, f"s{i}") for i in range(12)] + [(i + 40, f"By writer {i}\n{article}", f"s{i}") for i in range(12)]
    short = [(60, f"Hello\n{notice}", "s1")]
    docs = spark.createDataFrame(pages + copies + short, "doc_id long, text string, source string")
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(docs).collect()}
    assert out == {i: text.removesuffix(f"\n{notice}") for i, text, _ in pages + copies + short}


def test_a_notice_longer_than_its_pages_goes(spark):
    """It is the longest line of every page on 60 sites.  Where a second one always stands beside it, both stay."""
    notice, other = prose(9, 80), prose(8, 70)
    pages = [(i, f"{notice}\n{prose(i + 50, 12)}", f"s{i}") for i in range(60)]
    pairs = [(i + 100, f"{notice[::-1]}\n{prose(i + 150, 12)}\n{other}", f"s{i}") for i in range(60)]
    docs = spark.createDataFrame(pages + pairs, "doc_id long, text string, source string")
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(docs).collect()}
    assert out == {i: text.removeprefix(f"{notice}\n") for i, text, _ in pages + pairs}


def test_boilerplate_in_odd_and_no_documents(spark):
    out = line_dedup.remove_boilerplate(odd_documents(spark), removed_col="count", min_sites=2)
    assert out.count() == 16 and out.columns == odd_documents(spark).columns
    assert line_dedup.remove_boilerplate(no_documents(spark)).count() == 0


def test_resampling_prefers_the_target(spark):
    rows = [(i, "good words of fine prose " * 5 if i % 2 else "spam offers click here now " * 5) for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    chosen = resampling.resample(docs, docs.where("doc_id % 2 = 1"), 0.5)
    ids = [r["doc_id"] for r in chosen.collect()]
    assert len(ids) == 101 and sum(i is not None and i % 2 == 1 for i in ids) == 100
    everything = {r["doc_id"] for r in resampling.resample(docs, docs.where("doc_id % 2 = 1"), 1.0).collect()}
    assert everything == set(range(200))  # never texts without words
    again = resampling.resample(docs, docs.where("doc_id % 2 = 1"), 0.5)
    assert sorted(ids, key=str) == sorted((r["doc_id"] for r in again.collect()), key=str)
    assert resampling.resample(odd_documents(spark), no_documents(spark), 1.0).count() == 12
    assert resampling.resample(no_documents(spark), no_documents(spark), 0.5).count() == 0


def test_gumbel_top_k_samples_in_proportion(spark):
    weights = spark.range(40_000).select(resampling.gumbel(F.col("id")).alias("noise"), (F.col("id") % 2).alias("heavy"))
    keyed = weights.withColumn("priority", F.col("noise") + F.log(1 + 2.0 * F.col("heavy")))
    last = resampling.kth_largest(keyed, "priority", 400)
    top = keyed.where(F.col("priority") >= last)
    assert top.count() == 400
    assert 0.68 < top.agg(F.avg("heavy")).first()[0] < 0.82  # three quarters expected


def test_kth_largest_with_ties(spark):
    values = spark.createDataFrame([(float(x),) for x in [1, 5, 5, 5, 9, -3]], "x double")
    assert [resampling.kth_largest(values, "x", k) for k in (1, 2, 4, 5, 6, 7, 0)] == [9, 5, 5, 1, -3, None, None]
