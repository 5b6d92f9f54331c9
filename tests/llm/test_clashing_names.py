"""Operators leave columns alone that are named like their inner ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, line_dedup, paragraph_dedup, sharding, simhash
from texts import odd_documents

NAMES = ["of", "gone", "kept", "hits", "slot", "ranges", "_id", "_gone", "_kept", "_hits", "_slot", "_boilerplate", "site", "line", "language", "words"]


def benchmark(docs):
    return docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 13")


@pytest.mark.parametrize(
    "operator",
    [
        line_dedup.remove_boilerplate,
        lambda docs: paragraph_dedup.remove_repeats(docs.where("doc_id <> 13")),
        lambda docs: decontamination.decontaminate(docs, benchmark(docs)),
        lambda docs: decontamination.decontaminate(docs, benchmark(docs), "spans"),
        simhash.keep_one_of_each,
        lambda docs: sharding.place(docs, F.col("doc_id"), ["a", "b"]).drop("shard"),
    ],
)
def test_clashing_columns_stay(spark, operator):
    docs = odd_documents(spark).select("doc_id", "text", "source", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in NAMES])
    out = operator(docs)
    assert out.columns == docs.columns
    rows = out.where("doc_id is not null").collect()
    assert rows and all(row[name] == f"{name}{row['doc_id']}" for row in rows for name in NAMES)
