"""Rebuild validity intervals of versioned rows (type-2 history).

Each version ends the day before the next version of the same key
starts; the last version (and any version without a start) stays open.

The ``lead`` is taken over the distinct start dates of a key, not over
its rows: a key never has more distinct start dates than there are
calendar days, so the window partition of even the hottest key has a
fixed upper size, while the rows themselves are joined back by a
distributed equi-join.  Among versions sharing a start date, one
designated version (the largest row id) carries the interval to the next
start and the others end the day before their own start, which is what
a row-by-row ``lead`` yields for any order of the ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def close_intervals(df: DataFrame, key: str, start: str, row_id: str, end: str) -> DataFrame:
    """Replace/add column ``end`` with the rebuilt end date.

    ``row_id`` must identify rows uniquely; NULL keys form one group.
    """
    starts = (
        df.where(F.col(start).isNotNull())
        .groupBy(key, start)
        .agg(F.max(row_id).alias("_last_id"))
    )
    by_start = Window.partitionBy(key).orderBy(start)
    starts = starts.select(
        F.col(key).alias("_iv_key"),
        F.col(start).alias("_iv_start"),
        "_last_id",
        F.lead(start).over(by_start).alias("_next_start"),
    )
    joined = df.join(
        starts,
        F.col(key).eqNullSafe(F.col("_iv_key")) & (F.col(start) == F.col("_iv_start")),
        "left",
    )
    rebuilt = (
        F.when(F.col(start).isNull(), F.lit(None).cast("date"))
        .when(F.col(row_id) == F.col("_last_id"), F.date_sub(F.col("_next_start"), 1))
        .otherwise(F.date_sub(F.col(start), 1))
    )
    out_cols = [c for c in df.columns if c != end]
    return joined.select(*out_cols, rebuilt.alias(end))
