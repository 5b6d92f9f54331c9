"""The operators applied to a folder of Parquet tables.

Every job takes the session and the folder and returns its whole result.  The
tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_dedup,
    paragraph_dedup,
    resampling,
    sharding,
    simhash,
    vector_search,
    warc,
    whitening,
)
from strata.llm.storage import new_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
SHARDS = [f"shard-{i:03}" for i in range(256)]

#: Good documents that stand for the target text, spread by a hash of their id.
TARGET_DOCUMENTS = 20_000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks from the tokenizers' folder, by default the one in TOKENIZER_DIR."""
    return byte_bpe.read_ranks(Path(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    dictionaries = language_id.train(docs.where(~held_out))
    found = language_id.predict_language(F.col("text"), dictionaries)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As many documents as the labels call good, sampled by their likeness to good ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("int"))).first()[0] or 0.0
    picked = labels.where(good).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    target = docs.join(F.broadcast(picked), "doc_id", "left_semi")
    return resampling.resample(docs, target, share)


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = token_ranks()
    encoded = byte_bpe.encode(table(spark, sf_dir, "documents"), ranks, decoded=True, packed=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_repeated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that stand in several documents, and which copy stays."""
    return paragraph_dedup.repeated_paragraphs(table(spark, sf_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontamination.find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    n_hit = decontamination.hit_words(F.col("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and list the records read back."""
    path = new_folder(spark, "warc")
    warc.write_archives(table(spark, sf_dir, "pages"), path)
    return warc.read_records(spark, path).select(
        warc.page_of(F.col("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of(F.col("refers_to")).cast("long").alias("refers_to"),
    )


def remove_boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many sources carry."""
    cleaned = line_dedup.remove_boilerplate(table(spark, sf_dir, "documents"), removed_col="lines_removed")
    return cleaned.select("doc_id", "lines_removed", "text")


def place_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(table(spark, sf_dir, "documents").select("doc_id"), F.col("doc_id"), SHARDS)


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whiten_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four leading whitened components of every vector."""
    whitened = whitening.whiten(table(spark, sf_dir, "embeddings"), k=4)
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
