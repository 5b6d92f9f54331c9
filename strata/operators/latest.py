"""Latest-state deduplication: keep the newest row of every key.

Written as an aggregation rather than a window: ``max`` over a struct that
starts with the ordering fields combines partially on the map side, so a
key holding a third of all rows is reduced inside every task before the
shuffle instead of being sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first_rank(date_col: str, null_is_newest: bool = True) -> list[Column]:
    """Struct fields whose maximum is the newest date (NULL newest if asked)."""
    date = F.col(date_col)
    flag = date.isNull() if null_is_newest else date.isNotNull()
    return [flag.alias("_rank_flag"), date.alias("_rank_date")]


def keep_latest(df: DataFrame, key: str, date_col: str, null_is_newest: bool = True) -> DataFrame:
    """One row per non-NULL ``key``: the row with the newest ``date_col``.

    A NULL date counts as newer than any date when ``null_is_newest``.
    Rows tied on the date are resolved by comparing the remaining column
    values, so the result is repeatable.  Output columns are those of
    ``df`` in their original order.
    """
    others = [c for c in df.columns if c != key]
    winner = F.max(
        F.struct(*newest_first_rank(date_col, null_is_newest), F.struct(*others).alias("_row"))
    ).alias("_winner")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner)
        .select(key, *[F.col(f"_winner._row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )



def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Every row whose ``key`` equals ``value``; NULL keys never match."""
    return df.where(F.col(key) == F.lit(value))
