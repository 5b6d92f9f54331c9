"""Made-up documents with odd rows, and plain restatements of the word rules."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

SHAPE = "doc_id long, text string, lang string, source string, count int, hits string, bucket string, name string, key int"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def prose(seed: int, words: int) -> str:
    """Deterministic text of invented words."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 9973}" for i in range(words))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank, short, long, repeated and non-ASCII texts; null ids; columns named like inner ones."""
    long = prose(1, 30_000)
    texts = [
        (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 60) + "\n" + prose(3, 40)), (4, None), (5, ""), (6, " \t\n "),
        (7, "one"), (8, "ÄÖ ß 日本語 😀 ' \x00 \r\n\r\n end"), (9, long), (10, long + " more"), (11, "x" * 5000), (12, "!!! ???"),
        (13, prose(3, 40)), (13, prose(3, 40)), (None, "no id at all here"), (None, None),
    ]
    rows = [(i, t, None if t is None else "en", None if i == 7 else f"s{(i or 0) % 3}", 1, "h", "b", "n", 0) for i, t in texts]
    return spark.createDataFrame(rows, SHAPE)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SHAPE)
