"""Grouping operators used by the quality checks.

All are hash aggregations with a partial (map-side) step, so hot keys
and repeated rows are combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Keys that occur more than once, plus the NULL key whenever present."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where((F.col(count_name) > 1) | F.col(key).isNull())
    )


def distinct_values(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                    value_col: str = "value") -> DataFrame:
    """Distinct values of several columns in one scan, NULL included once each.

    The columns are unpivoted to (column name, value) pairs and then
    deduplicated; values are compared as text.
    """
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=list(cols), variableColumnName=name_col, valueColumnName=value_col
    )
    return stacked.distinct()
