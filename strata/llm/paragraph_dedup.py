"""Passages that repeat across documents: exact and near copies of paragraphs.

Paragraphs are banded by MinHash, those that meet in a band are compared
exactly by Jaccard similarity, and links are joined to clusters.  Of each
cluster one paragraph stays.

In what then stays, passages are found that documents share word for word,
wherever they begin and end.  Runs of words are hashed; of neighbouring runs the one
with the lowest hash stands for all, so that a shared passage has the same
such runs whatever surrounds it.  Documents that meet in one are compared run by run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.spans import LETTERS_AND_DIGITS, hash_ranges, mix, runs, word_ranges
from strata.llm.storage import bound_batches, free_name, written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Shorter paragraphs are headings, licence lines and the like, not passages; neighbouring short lines are one paragraph.
MIN_WORDS = 30
#: One of so many neighbouring runs stands for them: passages this much longer than the minimum, less one, are always met.
NEIGHBOURS = 21

#: MinHash values of a paragraph, and the share of similar pairs that must meet in a band.
HASHES = 48
MIN_RECALL = 0.995

#: Paragraphs of one band value that are compared in one task; more are compared block by block.
BUCKET_ROWS = 1000
#: Rows of all band values that a task holds.
TASK_ROWS = 20_000

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def rows_per_band(similarity: float = MIN_SIMILARITY, recall: float = MIN_RECALL) -> int:
    """The most values a band can have for pairs of that similarity to meet with that probability."""
    fits = [r for r in range(1, HASHES + 1) if 1 - (1 - similarity**r) ** (HASHES // r) >= recall]
    return max(fits, default=1)


class _Words:
    """The words of a text, the line and the bytes where each stands, and its paragraphs as ranges of words."""

    def __init__(self, text: str | None, min_words: int) -> None:
        raw = (text or "").encode()
        plain = raw.translate(LETTERS_AND_DIGITS)
        self.joined = b" ".join(plain.split())
        self.starts, self.ends = word_ranges(self.joined)
        inside = np.concatenate(([False], np.frombuffer(plain, np.uint8) != 32, [False]))
        self.places = np.flatnonzero(inside[1:] != inside[:-1])[::2]
        self.lines = np.searchsorted(np.flatnonzero(np.frombuffer(raw, np.uint8) == 10), self.places)
        borders = np.flatnonzero(np.diff(self.lines, prepend=-1, append=-1)) if len(self.lines) else np.zeros(1, int)
        short = np.diff(borders) < min_words
        borders = np.delete(borders, np.flatnonzero(short[1:] & short[:-1]) + 1)
        long = np.diff(borders) >= max(1, min_words)
        self.first, self.last = borders[:-1][long], borders[1:][long]

    def names(self) -> np.ndarray:
        """Each paragraph's words as a 64-bit hash: one false match is expected in some six billion distinct ones."""
        return hash_ranges(self.joined, self.starts[self.first], self.ends[self.last - 1]).view(np.int64)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all paragraphs' shingles, and where each paragraph's begin; a shorter paragraph is one shingle."""
        counts = np.maximum(self.last - self.first - SHINGLE_WORDS + 1, 1)
        begin = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) - np.repeat(begin - self.first, counts)
        stop = np.minimum(at + SHINGLE_WORDS, np.repeat(self.last, counts))
        return hash_ranges(self.joined, self.starts[at], self.ends[stop - 1]), begin

    def runs(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` words."""
        return hash_ranges(self.joined, *runs(self.starts, self.ends, length))

    def paragraphs(self, at: np.ndarray) -> np.ndarray:
        """The first word of the paragraph that each of these words stands in, or -1."""
        if not len(self.first):
            return np.full(len(at), -1)
        number = np.searchsorted(self.first, at, side="right") - 1
        return np.where((number >= 0) & (at < self.last[number]), self.first[number], -1)


def _band_values(shingles: np.ndarray, begin: np.ndarray, rows: int) -> np.ndarray:
    """One row of band values for each paragraph."""
    lowest = np.empty((HASHES, len(begin)), np.uint64)
    for seed, out in zip(_SEEDS, lowest, strict=True):
        mixed = shingles * seed
        mixed ^= mixed >> np.uint64(32)
        np.minimum.reduceat(mixed, begin, out=out)
    bands = lowest[: HASHES // rows * rows].reshape(-1, rows, len(begin))
    values = np.repeat(np.arange(len(bands), dtype=np.uint64)[:, None], len(begin), axis=1)
    for k in range(rows):
        values = mix(values * np.uint64(31) + bands[:, k])
    return np.ascontiguousarray(values.T).view(np.int64)


def _signatures(docs: DataFrame, min_words: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for place, text in enumerate(batch["text"]):
                words = _Words(text, min_words)
                if len(words.first):
                    numbers, sizes = words.lines[words.first], words.last - words.first
                    out += zip(repeat(place), numbers, words.first, sizes, words.names(), _band_values(*words.shingles(), rows), strict=False)
            found = pd.DataFrame(out, columns=["place", "paragraph", "word", "n_words", "name", "bands"])
            yield found.assign(id=batch["id"].to_numpy()[found.pop("place").to_numpy(dtype=int)])[["id", *found.columns]]

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(sign, f"id {kind}, paragraph int, word int, n_words int, name long, bands array<long>")


def _shingles(docs: DataFrame, min_words: int) -> DataFrame:
    """Distinct shingle hashes of the paragraphs named in ``names`` of each row."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {}
            for text, names in zip(batch["text"], batch["names"], strict=True):
                words = _Words(text, min_words)
                shingles, begin = words.shingles()
                parts = zip(words.names().tolist(), np.split(shingles, begin[1:]), strict=True)
                wanted = set(names.tolist())
                out |= {name: np.unique(part).tobytes() for name, part in parts if name in wanted}
            yield pd.DataFrame({"name": list(out), "shingles": list(out.values())})

    return docs.mapInPandas(cut, "name long, shingles binary").dropDuplicates(["name"])


def _compare(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that connect the similar paragraphs of each group; a group that is known to hang together is met once."""
    sets = {n: frozenset(np.frombuffer(s, np.int64).tolist()) for n, s in zip(rows["name"], rows["shingles"], strict=True)}

    def similar(a: int, b: int) -> bool:
        one, other = sets[a], sets[b]
        both = len(one & other)
        return both >= similarity * (len(one) + len(other) - both)

    links = []
    for _, names in rows.groupby(["bucket", "left", "right"], sort=False)["name"]:
        groups: list[list[int]] = []
        for name in sorted(set(names)):
            apart, joined = [], [name]
            for group in groups:
                near = next((other for other in group if similar(name, other)), None)
                if near is None:
                    apart.append(group)
                else:
                    links.append((name, near))
                    joined += group
            groups = [*apart, joined]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _of_each_window(pick: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """The minimum or maximum of every ``window`` values in a row."""
    size = 1
    while size < window:
        step = min(size, window - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def _lowest(hashes: np.ndarray, neighbours: int) -> np.ndarray:
    """Places of the hashes that are the lowest of any ``neighbours`` in a row."""
    window = min(neighbours, len(hashes))
    lowest = _of_each_window(np.minimum, hashes, window)
    return np.flatnonzero(_of_each_window(np.maximum, np.pad(lowest, window - 1), window) == hashes)


def _standing_runs(docs: DataFrame, length: int) -> DataFrame:
    """For each document the runs that stand for their neighbours, with the paragraphs of their first and last words."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                words = _Words(text, length)
                if len(words.starts) >= length:
                    names = words.runs(length)
                    at = _lowest(names, NEIGHBOURS)
                    out.append((key, names[at].view(np.int64), words.paragraphs(at), words.paragraphs(at + length - 1)))
            found = pd.DataFrame(out, columns=["id", "names", "heads", "tails"])
            yield found.astype({"id": batch["id"].dtype})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInPandas(pick, f"id {kind}, names array<long>, heads array<int>, tails array<int>")


def _outside(standing: DataFrame) -> DataFrame:
    """For each document the distinct names of its standing runs that don't touch the paragraphs in ``gone``."""

    def leave(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = []
            for own, heads, tails, gone in zip(batch["names"], batch["heads"], batch["tails"], batch["gone"], strict=True):
                names.append(np.unique(own if gone is None else own[~(np.isin(heads, gone) | np.isin(tails, gone))]))
            yield pd.DataFrame({"id": batch["id"], "names": names})

    kind = standing.schema["id"].dataType.simpleString()
    return standing.select("id", "names", "heads", "tails", "gone").mapInPandas(leave, f"id {kind}, names array<long>")


def _runs_nearby(docs: DataFrame, length: int) -> DataFrame:
    """The runs in ``names`` and their neighbours, outside the paragraphs in ``gone``.

    ``new`` is true where a run first stands in its document.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, shared, gone in zip(batch["id"], batch["text"], batch["names"], batch["gone"], strict=True):
                words = _Words(text, length)
                names = words.runs(length).view(np.int64)
                at = np.arange(len(names))
                free = np.ones(len(names), bool)
                if gone is not None:
                    free = ~(np.isin(words.paragraphs(at), gone) | np.isin(words.paragraphs(at + length - 1), gone))
                near = np.pad(np.isin(names, shared) & free, NEIGHBOURS - 1)
                at = np.flatnonzero(_of_each_window(np.maximum, near, 2 * NEIGHBOURS - 1) & free)
                new = np.zeros(len(at), bool)
                new[np.unique(names[at], return_index=True)[1]] = True
                keys = pd.Series([key] * len(at), dtype=batch["id"].dtype)
                yield pd.DataFrame({"id": keys, "name": names[at], "word": at, "line": words.lines[at], "new": new})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "names", "gone").mapInPandas(cut, f"id {kind}, name long, word int, line int, new boolean")


def _with_found(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` joined with what was ``found`` in some, by ``_id``.

    Texts without a find go first.  The ids are a small table of their own, which Spark sends to all tasks while it is below its
    limit for that; then only texts that are needed are exchanged.  Beyond the limit, both joins share one exchange.
    """
    same = F.col("id").eqNullSafe(F.col("_id"))
    return texts.join(written(found.select("_id"), "found-ids"), same, "left_semi").join(found, same)


def _in_several(runs: DataFrame, new: Column) -> DataFrame:
    """Names of the runs that stand in two documents or more."""
    return runs.groupBy("name").agg(F.count_if(new).alias("documents")).where("documents > 1").select("name")


def _shared_passages(texts: DataFrame, lines: DataFrame, length: int) -> DataFrame:
    """Passages of at least ``length`` words that documents share outside the repeated ``lines``, in the form of those."""
    gone = lines.where("repeated").groupBy(F.col("id").alias("_id")).agg(F.collect_set("word").alias("gone"))
    gone = written(gone, "repeated-places")
    same = F.col("id").eqNullSafe(F.col("_id"))
    standing = written(_outside(_standing_runs(texts, length).join(gone, same, "left")), "standing-runs")
    standing = standing.select("id", F.explode("names").alias("name"))
    met = standing.join(_in_several(standing, F.lit(True)), "name", "left_semi")
    met = met.groupBy("id").agg(F.collect_set("name").alias("names")).join(gone, same, "left")
    met = written(met.select(F.col("id").alias("_id"), "names", "gone"), "sharing-documents")
    every = written(_runs_nearby(_with_found(texts, met), length), "runs")
    shared = written(every.join(_in_several(every, F.col("new")), "name", "left_semi").drop("new"), "shared-runs")

    # Runs in a row that stand in the same first document are one passage.
    first = shared.groupBy("name").agg(F.min(F.struct("id", "word", "line")).alias("first"))
    placed = shared.join(first, "name").withColumn("first_id", F.col("first.id"))
    order = F.dense_rank().over(Window.partitionBy("id", "first_id").orderBy("word"))
    return placed.withColumn("row", F.col("word") - order).groupBy("id", "first_id", "row").agg(
        F.min("line").alias("paragraph"), F.min("word").alias("word"), (F.max("word") - F.min("word") + length).alias("n_words"),
        F.min("first.line").alias("first_paragraph"),
    ).withColumn("repeated", ~F.col("id").eqNullSafe(F.col("first_id"))).select(lines.columns)


def repeated_paragraphs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = MIN_SIMILARITY,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """The paragraphs and passages that occur more than once, word for word or nearly.

    Paragraphs are lines of at least ``min_words`` words (letters and digits,
    A-Z in either case), and neighbouring shorter lines that together have as many.  Two are linked if they share at least ``similarity`` of
    their five-word shingles.  Passages are ``min_words`` words or more that
    documents share word for word within or across other lines.  From
    ``min_words + NEIGHBOURS - 1`` words on they are always found, shorter ones mostly.

    Returns:
        The id, ``paragraph`` (the number from 0 of the line where it begins),
        ``word`` (the number from 0 of its first word in the text), ``n_words``,
        ``first_id`` and ``first_paragraph`` (the smallest place, the one
        to keep) and ``repeated`` (false for that one) for each paragraph in
        a cluster of two or more and each shared passage.  Null and empty texts have none.
    """
    bound_batches()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = written(_signatures(texts, min_words, rows_per_band(similarity)), "paragraphs")
    place = F.struct("id", "paragraph")
    distinct = found.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
    distinct = written(distinct, "distinct-paragraphs")

    # Band values that bring the same paragraphs together are compared once.
    buckets = distinct.select(F.explode("bands").alias("bucket"), "name")
    members = F.sum(F.xxhash64("name").cast("decimal(38,0)")).alias("members")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), members).where("n > 1")
    shared = shared.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    met = written(buckets.join(shared, "bucket"), "colliding-paragraphs")

    wanted = met.select("name").distinct().join(distinct.select("name", "first.id"), "name")
    wanted = written(wanted.groupBy(F.col("id").alias("_id")).agg(F.collect_set("name").alias("names")), "wanted-paragraphs")
    cut = _shingles(_with_found(texts, wanted).select("text", "names"), min_words)

    blocks = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("name"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = met.select("bucket", "name", own.alias("own"), other.alias("other"))
    dealt = dealt.select("bucket", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "name")
    parts = max(1, -(-met.count() // TASK_ROWS))
    part = F.pmod(F.xxhash64("bucket", "left", "right"), F.lit(parts)).alias("part")
    rows = dealt.join(cut, "name").select(part, "bucket", "left", "right", "name", "shingles")
    links = rows.groupBy("part").applyInPandas(lambda rows: _compare(rows, similarity), "a long, b long")

    grouped = distinct.join(connected_components(links), F.col("name") == F.col("node"), "left")
    grouped = grouped.select("name", "first", "copies", F.coalesce("component", "name").alias("cluster"))
    clusters = grouped.groupBy("cluster").agg(F.min("first").alias("first"), F.sum("copies").alias("copies")).where("copies > 1")
    named = grouped.select("name", "cluster").join(clusters, "cluster").select("name", "first")
    out = found.drop("bands").join(named, "name").withColumn("repeated", place != F.col("first"))
    lines = written(out.select(
        "id", "paragraph", "word", "n_words", F.col("first.id").alias("first_id"),
        F.col("first.paragraph").alias("first_paragraph"), "repeated",
    ), "repeated-lines")
    return lines.unionByName(_shared_passages(texts, lines, max(1, min_words))).withColumnRenamed("id", id_col)


def _without(text: str, ranges: list) -> str:
    """``text`` without those ranges of words; lines that lose all their words go as a whole."""
    words = _Words(text, 1)
    gone = np.zeros(len(words.starts), bool)
    for r in ranges:
        gone[r["word"] : r["word"] + r["n_words"]] = True
    raw, kept, at = text.encode(), [], 0
    first = dict(zip(words.lines[words.first].tolist(), zip(words.first, words.last, strict=True), strict=True))
    for number, line in enumerate(raw.split(b"\n")):
        a, b = first.get(number, (0, 0))
        if a == b or not gone[a:b].all():
            edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).reshape(-1, 2) + a
            left, done = [], 0
            for i, j in edges:
                left.append(line[done : words.places[i] - at])
                done = words.places[j - 1] - at + words.ends[j - 1] - words.starts[j - 1]
            kept.append(b"".join([*left, line[done:]]))
        at += len(line) + 1
    return b"\n".join(kept).decode()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the repeated paragraphs and passages but the first of each; all rows and columns stay.

    Rows must have distinct ids.  Takes the options of ``repeated_paragraphs``.
    """
    gone = repeated_paragraphs(docs, id_col, text_col, **options).where("repeated")
    of, ranges = free_name(docs, "of"), free_name(docs, "ranges")
    gone = gone.groupBy(F.col(id_col).alias(of)).agg(F.collect_set(F.struct("word", "n_words")).alias(ranges))

    cut = F.udf(lambda text, ranges: _without(text, ranges) if text and ranges else text, "string")
    joined = docs.join(gone, docs[id_col] == gone[of], "left")
    return joined.withColumn(text_col, cut(F.col(text_col), F.col(ranges))).select(*docs.columns)
