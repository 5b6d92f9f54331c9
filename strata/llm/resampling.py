"""Importance resampling: choose the documents that read most like a target set.

Hashed word unigrams and bigrams give one generative model of the target text
and one of all text.  A document's importance is the ratio of its likelihoods;
adding Gumbel noise to its logarithm and taking the largest values samples
without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.spans import hash_ranges, runs, word_ranges, words_split_at_blanks
from strata.llm.storage import bound_batches, written

#: N-grams are counted in this many bins.
BINS = 1 << 16
#: Added to each bin's count in both models, so that unseen n-grams have a finite ratio.
SMOOTHING = 1.0
_STEPS = 4096


def bins_of(text: str | None) -> np.ndarray:
    """The bin of every word and pair of neighbouring words."""
    words = words_split_at_blanks((text or "").encode())
    starts, ends = word_ranges(words)
    hashes = [hash_ranges(words, starts, ends)]
    if len(starts) > 1:
        hashes.append(hash_ranges(words, *runs(starts, ends, 2)))
    return (np.concatenate(hashes) % np.uint64(BINS)).astype(np.int64)


def count_bins(text: Column, docs: DataFrame) -> np.ndarray:
    """How often each bin occurs in a text column; tasks count for themselves before their sums are added."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for t in batch["text"]:
                total += np.bincount(bins_of(t), minlength=BINS)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bin": seen, "n": total[seen]})

    counts = docs.select(text.alias("text")).mapInPandas(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    out = np.zeros(BINS)
    for row in counts.toLocalIterator():
        out[row["bin"]] = row["n"]
    return out


def fit(target: DataFrame, raw: DataFrame, text_col: str = "text") -> np.ndarray:
    """The log ratio of each bin's probability in the target text and in all text."""
    bound_batches()
    models = [count_bins(F.col(text_col), docs) + SMOOTHING for docs in (target, raw)]
    one, other = (np.log(m / m.sum()) for m in models)
    return one - other


def log_importance(text: Column, ratios: np.ndarray) -> Column:
    """The log of a text's importance; null for texts without words, null ones included: nothing tells what they are like."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        found = [bins_of(t) for t in texts]
        return pd.Series([float(ratios[bins].sum()) if len(bins) else None for bins in found], dtype=object)

    return weigh(text)


def gumbel(key: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone, so that a repeated run draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, col: str, k: int) -> float | None:
    """The ``k``-th largest value of a column of finite doubles; null if there are fewer.

    The range that holds it is cut into steps, counted, and narrowed to one of
    them until only one value is left: a few passes that send the driver a
    bounded number of rows each.
    """
    low, high = values.agg(F.min(col), F.max(col)).first()
    if low is None or k < 1:
        return None
    while True:
        within = values.where(F.col(col).between(low, high))
        step = F.least(F.floor((F.col(col) - low) / ((high - low) or 1.0) * _STEPS), F.lit(_STEPS - 1))
        found = within.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(col).alias("low"), F.max(col).alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r["step"]):
            if k <= row["n"]:
                break
            k -= row["n"]
        else:
            return None
        if row["low"] == row["high"]:
            return row["low"]
        low, high = row["low"], row["high"]


def resample(
    docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 0
) -> DataFrame:
    """A sample of ``share`` of the documents, drawn in proportion to how much they read like ``target``.

    Args:
        docs: the documents to choose from; only the id and the text are read.
        target: documents of the wanted kind, with the same text column.
        share: the part of all rows to keep, from 0 to 1.

    Returns:
        The id, ``log_importance`` and ``priority`` (with noise) of the rows
        sampled.  Rows that tie with the last one are all kept.  Documents with
        equal ids share their noise.  Texts without words are never sampled; if there are
        fewer others than wanted, all of those are.
    """
    ratios = fit(target, docs, text_col)
    scored = docs.select(F.col(id_col).alias("id"), log_importance(F.col(text_col), ratios).alias("log_importance"))
    scored = written(scored.withColumn("priority", F.col("log_importance") + gumbel(F.col("id"), seed)), "importance")
    wanted, weighed = round(share * scored.count()), scored.where("priority is not null")
    last = kth_largest(weighed, "priority", wanted)
    chosen = weighed if last is None and wanted else weighed.where(F.col("priority") >= F.lit(last))
    return chosen.withColumnRenamed("id", id_col)
