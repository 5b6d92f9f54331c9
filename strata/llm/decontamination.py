"""Removal of benchmark passages from training text.

The benchmark's word windows are few and go to every task as one hash set;
documents are scanned once where they lie and are never exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.spans import LETTERS_AND_DIGITS, hash_ranges, runs, word_ranges, words_of_letters_and_digits
from strata.llm.storage import bound_batches, free_name, written

WINDOW_WORDS = 10

#: Windows sent to the tasks at once.  A larger benchmark is scanned in several passes.
MAX_WINDOWS = 200_000

#: What a scan returns for a text: its number of words, the hit runs of words
#: (first, last + 1) in order and apart, and the ids of the items found.
HITS = "n_words long, spans array<struct<first: long, last: long>>, items array<string>"

_FILTER_BITS = 22


class Windows:
    """Benchmark windows, looked up by hash first and then by their words."""

    def __init__(self, items_of: dict[bytes, list[str]]) -> None:
        self.items_of = items_of
        self.lengths = sorted({w.count(b" ") + 1 for w in items_of})
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        for window in items_of:
            self.seen[self._slots(window, np.array([0]), np.array([len(window)]))] = True

    @staticmethod
    def _slots(words: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_ranges(words, starts, ends) >> np.uint64(64 - _FILTER_BITS)

    def scan(self, text: str | None) -> dict:
        words = words_of_letters_and_digits((text or "").encode())
        starts, ends = word_ranges(words)
        hits, items = [], set()
        for length in self.lengths:
            if length > len(starts):
                break
            s, e = runs(starts, ends, length)
            for at in np.flatnonzero(self.seen[self._slots(words, s, e)]).tolist():
                found = self.items_of.get(words[s[at] : e[at]])
                if found is not None:
                    hits.append((at, at + length))
                    items.update(found)
        return {"n_words": len(starts), "spans": merged(hits), "items": sorted(items)}


def merged(hits: list[tuple[int, int]]) -> list[dict]:
    """Runs that overlap or touch, joined, in order."""
    spans: list[dict] = []
    for first, last in sorted(hits):
        if spans and first <= spans[-1]["last"]:
            spans[-1]["last"] = max(spans[-1]["last"], last)
        else:
            spans.append({"first": first, "last": last})
    return spans


def benchmark_windows(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``window`` (normalised words) and ``item`` (id as text), each pair once.

    An item of fewer words is one window; one without words has none.  An
    item without an id has windows, with a null item.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = words_of_letters_and_digits((text or "").encode())
                s, e = runs(*word_ranges(words), window_words)
                rows += [(words[a:b], item) for a, b in zip(s.tolist(), e.tolist(), strict=True)]
            yield pd.DataFrame(rows, columns=["window", "item"])

    texts = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, "window binary, item string").distinct()


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str = "hits",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text, as a struct ``into`` (see ``HITS``).

    A word is hit if it lies in any occurrence of a window of ``window_words``
    consecutive words of an item (of all its words, if it has fewer).  Letters
    A-Z match in either case, and everything but letters and digits separates
    words.  Null and empty texts have no words.  An existing column of the name
    ``into`` is replaced; all others stay.

    Windows are dealt by hash into sets of about ``max_windows``, so what is
    sent to tasks at once is bounded.  With more than one set, documents are
    written between the passes.
    """
    windows = written(benchmark_windows(benchmark, item_id_col, item_text_col, window_words), "benchmark-windows")
    passes = max(1, -(-windows.count() // max_windows))
    found = docs.drop(into)
    for k in range(passes):
        mine = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        items_of: dict[bytes, list[str]] = {}
        for row in mine.toLocalIterator():
            items = items_of.setdefault(bytes(row["window"]), [])
            if row["item"] is not None:
                items.append(row["item"])
        hits = _scanner(items_of)(F.col(text_col))
        if k == 0:
            found = found.withColumn(into, hits)
        else:
            found = written(found, "benchmark-pass").withColumn(into, _both(F.col(into), hits))
    return found


def _scanner(items_of: dict[bytes, list[str]]):
    bound_batches()

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = Windows(items_of)
        for texts in batches:
            yield pd.DataFrame([windows.scan(t) for t in texts], columns=["n_words", "spans", "items"])

    return scan


def _both(one: Column, other: Column) -> Column:
    @F.pandas_udf(HITS)
    def join(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        pairs = list(zip(one["spans"], other["spans"], strict=True))
        spans = [merged([(s["first"], s["last"]) for s in [*a, *b]]) for a, b in pairs]
        items = [sorted({*a, *b}) for a, b in zip(one["items"], other["items"], strict=True)]
        return pd.DataFrame({"n_words": one["n_words"], "spans": spans, "items": items})

    return join(one, other)


def hit_words(hits: Column) -> Column:
    """The number of words hit, from a struct of ``find_passages``."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def _without(text: Column, spans: Column) -> Column:
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, s) if len(s) else t for t, s in zip(texts, spans, strict=True)], dtype=object)

    return cut(text, spans)


def cut_words(text: str, spans: list[dict]) -> str:
    """``text`` without the given runs of words; what stands between words of a run goes too."""
    data = text.encode()
    inside = np.frombuffer(data.translate(LETTERS_AND_DIGITS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends, kept, at = edges[::2], edges[1::2], [], 0
    for span in spans:
        kept.append(data[at : starts[span["first"]]])
        at = int(ends[span["last"] - 1])
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages; takes the options of ``find_passages``.

    ``remove`` is ``"documents"`` to drop every document that holds a passage,
    or ``"spans"`` to cut the passages out of the text and keep the rest.
    Documents without a passage, null and empty ones included, stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    hits = free_name(docs, "hits")
    found = find_passages(docs, benchmark, hits, text_col, **options)
    if remove == "documents":
        return found.where(F.size(f"{hits}.spans") == 0).drop(hits)
    return found.withColumn(text_col, _without(F.col(text_col), F.col(f"{hits}.spans"))).select(*docs.columns)
