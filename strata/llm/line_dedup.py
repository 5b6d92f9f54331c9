"""Removal of boilerplate lines: those that many different sites carry.

What counts is on how many distinct sites a line stands, not how often, so a
site that repeats its own lines is left alone.  A text that many sites copy isn't
boilerplate either: its lines always stand together.  So a line must also have
many different companions, the longest other line of each text that holds it.  Both are
counted by sketches, which merge before rows are exchanged; lines near the limit
are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import free_name, written

#: A line on at least this many sites, with as many companions, is boilerplate.
MIN_SITES = 10

#: Sketches of 2^12 registers err by 1.6 % (one standard deviation); within 10 % of the limit values are counted.
_SKETCH_BITS = 12
_NEAR = 0.1


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """Lines count as equal if only case and outer blanks differ; blank lines have no key."""
    plain = F.lower(F.trim(line))
    return F.when(plain != "", F.xxhash64(plain))


def _keyed_lines(docs: DataFrame, text: Column, site: Column) -> DataFrame:
    """Every line that isn't blank: ``doc``, a hash of its text, ``site``, ``line`` and ``companion``, 0 if it stands alone."""
    lines = F.transform(_lines(text), lambda line: F.struct(F.length(F.trim(line)).alias("size"), _line_key(line).alias("line")))
    docs = docs.select(F.md5(text).alias("doc"), site.cast("string").alias("site"), F.filter(lines, lambda x: x["line"].isNotNull()).alias("lines"))
    docs = docs.withColumn("longest", F.array_max("lines")["line"])
    docs = docs.withColumn("next", F.array_max(F.filter("lines", lambda x: x["line"] != F.col("longest")))["line"])
    companion = F.when(F.col("line") == F.col("longest"), F.coalesce("next", F.lit(0))).otherwise(F.col("longest"))
    lines = docs.select("doc", "site", "longest", "next", F.explode("lines.line").alias("line"))
    return lines.select("doc", "site", "line", companion.alias("companion"))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` keys that occur with at least ``min_sites`` distinct values of ``site`` and as many of ``companion``.

    ``lines`` has one row per occurrence; those with a null site don't count.
    """
    lines = lines.where("site is not null")
    estimates = [F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(_SKETCH_BITS))) for c in ("site", "companion")]
    spread = lines.groupBy("line").agg(F.least(*estimates).alias("spread"))
    spread = written(spread.where(F.col("spread") >= min_sites * (1 - _NEAR)), "line-spread")
    sure = spread.where(F.col("spread") > min_sites * (1 + _NEAR)).select("line")
    near = lines.join(spread.where(F.col("spread") <= min_sites * (1 + _NEAR)), "line", "left_semi")
    for c in ("site", "companion"):
        exact = near.select("line", c).distinct().groupBy("line").count().where(F.col("count") >= min_sites)
        near = near.join(exact, "line", "left_semi")
    return sure.unionByName(near.select("line").distinct())


def remove_boilerplate(
    docs: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    removed_col: str | None = None,
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """``docs`` with boilerplate lines cut out of the text; every row stays.

    Lines that only copies of one text share stay.  So do two notices that always stand together, if each text's other
    lines are shorter.  Null and empty texts stay as they are, and so do blank lines.  Repeated rows are treated alike.
    ``removed_col``, if given, gets the number of lines removed, in place of a column of that name; all other columns stay.
    """
    text = F.col(text_col)
    lines = written(_keyed_lines(docs, text, F.col(site_col)), "lines")
    boilerplate = written(spread_lines(lines, min_sites), "boilerplate")
    of, gone, kept = (free_name(docs, name) for name in ("of", "gone", "kept"))
    found = lines.join(boilerplate, "line").groupBy(F.col("doc").alias(of)).agg(F.collect_set("line").alias(gone))
    joined = docs.join(found, F.md5(text) == F.col(of), "left")

    left = F.filter(_lines(text), lambda line: ~F.coalesce(F.array_contains(gone, _line_key(line)), F.lit(False)))
    joined = joined.withColumn(kept, F.when(F.col(gone).isNotNull(), left))
    applies = F.col(kept).isNotNull()
    removed = F.when(applies, F.size(_lines(text)) - F.size(kept)).otherwise(0)
    out = {text_col: F.when(applies, F.array_join(kept, "\n")).otherwise(text)} | ({removed_col: removed} if removed_col else {})
    return joined.withColumns(out).select(*docs.columns, *[c for c in out if c not in docs.columns])
