"""A profile of tables: one row for each column, with its missing, distinct, blank and padded values and its range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import read_bronze_tables


def _summary(field: T.StructField, position: int) -> Column:
    """Everything about a column that one plain aggregation can tell, as a struct."""
    value = F.col(f"`{field.name}`")
    blank = padded = F.lit(None).cast("long")
    if isinstance(field.dataType, T.StringType):
        trimmed = F.trim(value)
        blank = F.count(F.when(trimmed == "", 1))
        padded = F.count(F.when((trimmed != "") & (trimmed != value), 1))
    return F.struct(
        F.lit(position).alias("position"), F.lit(field.name).alias("column_name"), F.count("*").alias("rows"),
        (F.count("*") - F.count(value)).alias("nulls"), blank.alias("blank"), padded.alias("padded"),
        F.min(value).cast("string").alias("min_value"), F.max(value).cast("string").alias("max_value"),
    )


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``; a table without rows has them too.

    Text is compared exactly, and only the space character counts as a space.  Distinct values are counted apart from
    the rest, since their aggregation must hash its groups and a text's range would make it sort them.
    """
    fields = df.schema.fields
    summaries = df.agg(F.array(*[_summary(f, i + 1) for i, f in enumerate(fields)]).alias("columns")).select(F.inline("columns"))
    counts = df.agg(*[F.count_distinct(F.col(f"`{f.name}`")).alias(f"_{i + 1}") for i, f in enumerate(fields)])
    distinct = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(f"_{i + 1}").alias("distinct_values")) for i in range(len(fields))])
    return summaries.join(counts.select(F.inline(distinct)), "position").select(
        F.lit(name).alias("table_name"), "position", "column_name", "rows", "nulls", "distinct_values", "blank", "padded", "min_value", "max_value"
    )


def profile_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of the six bronze tables, before any cleaning."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in read_bronze_tables(spark, source_dir).items()])
