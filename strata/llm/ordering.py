"""Positions inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import written


def placed(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``df`` with each row's position in its group.

    Args:
        group: the column whose equal values form a group; nulls are one too.
        order: how a group's rows are sorted.  Rows that tie get places in any order.

    Returns:
        The columns of ``df``, ``place`` (from 0) and ``group_rows``.

    Rows are dealt to tasks by ranges of group and order, so a large group is
    spread over many.  Each task counts its share, and only these counts, one for each
    group in a task, are added up along a group.
    """
    kept = [F.col(f"row.{c}").alias(c) for c in df.columns]
    keys = [c.alias(f"key{i}") for i, c in enumerate(order)]
    rows = df.select(F.struct(group).alias("group"), F.struct(*keys).alias("key"), F.struct(*df.columns).alias("row"))
    # The last key deals copies of one row to several tasks.
    rows = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange("group", "key", "copy")
    rows = written(rows.withColumn("part", F.spark_partition_id()), "ordered")

    parts = rows.groupBy("group", "part").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("group").alias("of"), F.col("part").alias("in_part"), F.sum("rows").over(whole).alias("group_rows"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before_rows"),
    )
    # Structs with null fields are equal to each other, unlike nulls.
    rows = rows.join(parts, (F.col("group") == F.col("of")) & (F.col("part") == F.col("in_part")))
    within = Window.partitionBy("group", "part").orderBy("key", "copy")
    return rows.select(
        *kept,
        (F.col("before_rows") + F.row_number().over(within) - 1).alias("place"),
        "group_rows",
    )
