"""Byte-level BPE: text to token ids by ranked merges, and back.

Texts are split into words, and each block of documents is reduced to its
distinct words and, for each document, the numbers of the words it uses.
Spark folds the merges over the distinct words; ids are then dealt back to the
documents of the block.  The most frequent words of a sample are folded once
before, and shared by all blocks.  No text is exchanged between tasks.
"""

from __future__ import annotations

import base64
import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import bound_batches

#: Contractions, then letters, digits or other signs with a blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text whose distinct words are folded together.
BLOCK_BYTES = 24 << 20
#: Words that are folded once for all blocks, and the documents, about, in which frequent ones are sought.
SHARED_WORDS, SAMPLE_DOCUMENTS = 400_000, 20_000
#: The fold's cost grows with the square of a word's length; longer words are merged by a library with a heap.
LONG_WORD_BYTES = 128

#: Characters of a plan that Spark keeps as text.  The ranks are part of the plan, and would fill the memory of Spark's driver.
PLAN_CHARACTERS = 100_000

_BUCKETS = 1 << 15
_END_BITS = 16


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Token bytes and their ranks from a local file with a base64 token and its rank in each line."""
    lines = (line.split() for line in Path(path).read_text().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class RankMap:
    """The ranks as a literal inside a plan.

    Tokens are strings with one character for each byte.  They lie in many
    small maps by their hash, for Spark looks through a map from its start.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        buckets: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
        for token, rank in ranks.items():
            text = token.decode("latin-1")
            buckets[xxhash.xxh64_intdigest(text.encode(), 42) % _BUCKETS][text] = rank
        self.literal = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")

    def __getitem__(self, token: Column) -> Column:
        return F.get(self.literal, F.xxhash64(token).bitwiseAND(F.lit(_BUCKETS - 1)).cast("int"))[token]


def merged_ids(word: Column, ranks: RankMap) -> Column:
    """The ids of one word, given as a string with one character for each byte.

    The state is the ascending list of places where tokens begin, and the place
    behind the last.  Each turn removes the place inside the pair of lowest
    rank, the leftmost of equals, until no pair is a token.
    """

    def between(places: Column, i: Column, tokens: int) -> Column:
        first = F.get(places, i - 1)
        return ranks[word.substr(first, F.get(places, i - 1 + tokens) - first)]

    def merge(places: Column, _: Column) -> Column:
        pairs = F.transform(
            F.sequence(F.lit(1), F.size(places) - 2),
            lambda i: F.shiftleft(between(places, i, 2).cast("long"), _END_BITS) + F.get(places, i),
        )
        inside = F.array_min(pairs).bitwiseAND(F.lit((1 << _END_BITS) - 1)).cast("int")
        return F.when(F.size(places) < 3, places).otherwise(F.coalesce(F.array_remove(places, inside), places))

    def ids(places: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(places) - 1), lambda i: between(places, i, 1))

    turns, places = F.sequence(F.lit(1), F.length(word)), F.sequence(F.lit(1), F.length(word) + 1)
    return F.aggregate(turns, places, merge, ids)


@dataclass(frozen=True)
class SharedWords:
    """Words folded beforehand, with one character for each byte, and the ids of all of them in a row."""

    words: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def shared_words(texts: DataFrame, ranks: RankMap, limit: int = SHARED_WORDS, documents: int = SAMPLE_DOCUMENTS) -> SharedWords:
    """Fold the ``limit`` most frequent words in a sample of about so many texts.

    They save work and change no result, so the sample needn't be the same when a lost task is repeated.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, found = regex.compile(SPLIT_PATTERN), Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(set(split.findall(text.as_py() or "")))
        # Words come as strings with one character for each byte.
        words = [w.encode().decode("latin-1") for w in found]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    share = min(1.0, documents / max(1, texts.count()))
    counts = texts.sample(share, seed=0).select("text").mapInArrow(count, "word string, n long")
    counts = counts.where(F.length("word") <= LONG_WORD_BYTES).groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    frequent = counts.orderBy(F.desc("n"), "word").limit(limit).select("word").repartition(4 * texts.sparkSession.sparkContext.defaultParallelism)
    folded = frequent.select("word", merged_ids(F.col("word"), ranks).alias("ids")).toArrow()
    ids = folded["ids"].combine_chunks()
    return SharedWords(folded["word"].combine_chunks(), ids.flatten().to_numpy().astype(np.int32), ids.value_lengths().to_numpy().astype(np.int64))


class _Numbers(dict):
    """Numbers words: shared ones as they are, and ``new`` ones after them as they are first met."""

    def __init__(self, shared: dict[str, int]) -> None:
        self.shared, self.new = shared, []

    def __missing__(self, word: str) -> int:
        number = self.shared.get(word)
        if number is None:
            number = len(self.shared) + len(self.new)
            self.new.append(word)
        self[word] = number
        return number


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int, known: pa.Array) -> Iterator[pa.RecordBatch]:
    """One row for each block: its distinct words, ids of its rows, and the word numbers of each row."""
    split = regex.compile(SPLIT_PATTERN)
    shared = {w.as_py().encode("latin-1").decode(): i for i, w in enumerate(known)}
    numbers, keys, uses, size = _Numbers(shared), [], [], 0

    def block() -> pa.RecordBatch:
        words = [w.encode().decode("latin-1") for w in numbers.new]
        short = [w if len(w) <= LONG_WORD_BYTES else "" for w in words]
        long = [(i, w.encode("latin-1")) for i, w in enumerate(words) if len(w) > LONG_WORD_BYTES]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([short], pa.list_(pa.string())),
                pa.array([[{"number": i, "word": w} for i, w in long]], pa.list_(pa.struct({"number": pa.int32(), "word": pa.binary()}))),
                pa.array([pa.concat_arrays(keys).to_pylist()], pa.list_(keys[0].type)),
                pa.array([uses], pa.list_(pa.binary())),
            ],
            ["words", "long_words", "keys", "uses"],
        )

    for batch in batches:
        for i, text in enumerate(batch.column(1)):
            keys.append(batch.column(0).slice(i, 1))
            uses.append(np.fromiter(map(numbers.__getitem__, split.findall(text.as_py() or "")), np.int32).tobytes())
            size += text.as_buffer().size if text.is_valid else 0
            if size >= block_bytes:
                full = block()
                # What the block was made from goes before Spark takes it over.
                numbers, keys, uses, size = _Numbers(shared), [], [], 0
                yield full
                del full
    if keys:
        yield block()


def _pieces(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return pieces


def _deal(
    batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], shared_ids: np.ndarray, shared_lengths: np.ndarray, decoded: bool, packed: bool
) -> Iterator[pa.RecordBatch]:
    """The ids of each row of a block, from those of the block's words; if wanted, the bytes that they stand for."""
    library, pieces = None, _pieces(ranks) if decoded else []
    for batch in batches:
        for row in range(batch.num_rows):
            ids_of = batch.column("ids")[row].values
            flat = ids_of.flatten().to_numpy(zero_copy_only=False)
            lengths = np.diff(ids_of.offsets.to_numpy())
            extra = batch.column("long_words")[row].as_py()
            if extra:
                library = library or tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
                more = [library.encode_ordinary(x["word"].decode()) for x in extra]
                lengths[[x["number"] for x in extra]] = [len(x) for x in more]
                starts = np.cumsum(lengths) - lengths
                given, flat = flat, np.empty(int(lengths.sum()), np.int32)
                own = np.ones(len(flat), bool)
                for x, ids in zip(extra, more, strict=True):
                    at = starts[x["number"]]
                    flat[at : at + len(ids)], own[at : at + len(ids)] = ids, False
                flat[own] = given
            flat, lengths = np.concatenate([shared_ids, flat]), np.concatenate([shared_lengths, lengths])
            starts = np.cumsum(lengths) - lengths
            keys = batch.column("keys")[row].values
            uses = batch.column("uses")[row].values
            for at in range(0, len(keys), 256):
                out = []
                for use in uses[at : at + 256]:
                    words = np.frombuffer(use.as_buffer(), np.int32)
                    n = lengths[words]
                    ends = np.cumsum(n)
                    out.append(flat[np.repeat(starts[words] - ends + n, n) + np.arange(ends[-1] if len(n) else 0)])
                sizes = np.cumsum([0, *map(len, out)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(out).astype(np.int32)))
                columns = {"key": keys[at : at + 256], "ids": pa.array([x.astype("<u4").tobytes() for x in out], pa.binary()) if packed else ids}
                if decoded:
                    columns["decoded"] = pa.array([b"".join(map(pieces.__getitem__, ids.tolist())) for ids in out], pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shared: int = SHARED_WORDS,
    decoded: bool = False,
    packed: bool = False,
) -> DataFrame:
    """The token ids of each whole text.

    Args:
        docs: documents; only the id and the text are read.
        ranks: token bytes and their ranks, which are the ids.  Every single byte must be a token.
        shared: how many frequent words are folded once for all blocks.
        decoded: whether to add what ``decode`` gives for the ids, which costs less here.
        packed: whether ``ids`` is binary, four bytes for each id with the lowest first, as token files hold them.

    Returns:
        One row per input row: the id as given, ``ids``, an array of ints, and ``decoded``, binary, if wanted.
        Null and empty texts have an empty array.  No special tokens are used.

    Sets ``spark.sql.maxPlanStringLength`` for the session.
    """
    bound_batches()
    docs.sparkSession.conf.set("spark.sql.maxPlanStringLength", PLAN_CHARACTERS)
    kind = docs.schema[id_col].dataType.simpleString()
    texts, literal = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")), RankMap(ranks)
    known = shared_words(texts, literal, shared)
    words, known_ids, known_lengths = known.words, known.ids, known.lengths
    shape = f"words array<string>, long_words array<struct<number: int, word: binary>>, keys array<{kind}>, uses array<binary>"
    blocks = texts.mapInArrow(lambda batches: _blocks(batches, block_bytes, words), shape)
    ids = F.transform("words", lambda w: F.when(w == "", F.array().cast("array<int>")).otherwise(merged_ids(w, literal)))
    blocks = blocks.select(ids.alias("ids"), "long_words", "keys", "uses")
    shape = f"key {kind}, ids {'binary' if packed else 'array<int>'}" + (", decoded binary" if decoded else "")
    dealt = blocks.mapInArrow(lambda batches: _deal(batches, ranks, known_ids, known_lengths, decoded, packed), shape)
    return dealt.withColumnRenamed("key", id_col)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of id arrays stands for; null for a null array.

    The result is binary, since ids may end within a character.
    """

    @F.pandas_udf("binary")
    def join(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _pieces(ranks)
        for rows in batches:
            yield pd.Series([None if r is None else b"".join(map(pieces.__getitem__, r.tolist())) for r in rows], dtype=object)

    return join(ids)


def ids_digest(ids: Column) -> Column:
    """Lower-case hex SHA-256 of the ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def packed(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else r.astype("<u4").tobytes() for r in rows], dtype=object)

    return F.sha2(packed(ids), 256)
