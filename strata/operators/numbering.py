"""Dense row numbering without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY ...)`` without ``PARTITION BY`` makes Spark
move every row into one task, and ``PARTITION BY key`` does the same for a
key that holds a third of the table.  ``dense_number`` gives the same
numbers with work spread over the cluster:

1. Identical rows are merged into one row with a multiplicity ``_n`` (a
   hash aggregation with a map-side step), so a group of copies costs
   one row.  The result is checkpointed to the shared checkpoint folder:
   it cuts lineage and keeps later steps deterministic if executors die.
2. Every distinct row gets a sort tuple ``_t`` (group columns, the
   requested order, then all remaining columns as tie-breakers), which
   is unique per distinct row.  Bucket boundaries are taken from a
   sample of ``_t`` once and fixed as literals, so each bucket holds a
   bounded number of distinct rows and numbering is repeatable.
3. Per (bucket, group) counts are summed into offsets -- a table with at
   most one row per bucket and group -- and joined back.
4. Within a bucket, a running sum of multiplicities gives each distinct
   row its first number; rows with multiplicity ``_n`` are expanded to
   ``_n`` consecutive numbers (huge multiplicities in chunks spread over
   the cluster).

Rows tied on the requested order are numbered in the order of their
remaining column values (ascending, NULLs last, in column order), so the
numbering is fully determined by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import checkpoint_root


@dataclass(frozen=True)
class SortKey:
    """One ORDER BY item."""

    column: str
    descending: bool = False
    nulls_first: bool = False


def asc(column: str) -> SortKey:
    """Ascending, NULLs last."""
    return SortKey(column)


def desc_nulls_first(column: str) -> SortKey:
    return SortKey(column, descending=True, nulls_first=True)


def _descending_value(column: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return -F.unix_date(column).cast("long")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(column.cast("timestamp")).cast("decimal(20,0)")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -column.cast("long")
    if isinstance(dtype, T.LongType):
        return -column.cast("decimal(20,0)")
    if isinstance(dtype, (T.DecimalType, T.FloatType, T.DoubleType)):
        return -column
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def _sort_fields(df: DataFrame, key: SortKey, idx: int) -> list[Column]:
    column = F.col(key.column)
    flag = column.isNotNull() if key.nulls_first else column.isNull()
    value = _descending_value(column, df.schema[key.column].dataType) if key.descending else column
    return [flag.alias(f"f{idx}"), value.alias(f"v{idx}")]


def _all_keys(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[SortKey]) -> list[SortKey]:
    keys = [asc(c) for c in partition_by] + list(order_by)
    used = {k.column for k in keys}
    return keys + [asc(c) for c in df.columns if c not in used]


def sort_order(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[SortKey]) -> list[Column]:
    """The total order used for numbering, as ORDER BY items."""

    def item(key: SortKey) -> Column:
        column = F.col(key.column)
        if key.descending:
            return column.desc_nulls_first() if key.nulls_first else column.desc_nulls_last()
        return column.asc_nulls_first() if key.nulls_first else column.asc_nulls_last()

    return [item(key) for key in _all_keys(df, partition_by, order_by)]


def sort_tuple(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[SortKey]) -> Column:
    """The total order used for numbering, as one comparable struct."""
    fields: list[Column] = []
    for i, key in enumerate(_all_keys(df, partition_by, order_by)):
        fields += _sort_fields(df, key, i)
    return F.struct(*fields)


def _literal_struct(value: T.Row, dtype: T.StructType) -> Column:
    return F.struct(*[
        F.lit(value[i]).cast(field.dataType).alias(field.name) for i, field in enumerate(dtype.fields)
    ])


def _bucket_expr(t: Column, bounds: list[Column]) -> Column:
    """Number of boundaries <= t, by binary search over sorted boundaries."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(t < bounds[mid], build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def dense_number(df: DataFrame, name: str, order_by: Sequence[SortKey],
                 partition_by: Sequence[str] = (), rows_per_bucket: int = 1_000_000,
                 max_buckets: int = 1024, chunk_rows: int = 100_000, oversample: int = 16,
                 seed: int = 7) -> DataFrame:
    """Add ``name``: 1..n within each group of ``partition_by`` in ``order_by`` order.

    With no ``partition_by`` the numbers run 1..N over the whole table.
    NULL group values form one group.  Output columns are those of ``df``
    followed by ``name`` (a bigint).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = list(df.columns)
    groups = list(partition_by)

    merged = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    merged = merged.checkpoint(eager=True)

    distinct_rows, most_copies = merged.agg(F.count(F.lit(1)), F.max("_n")).first()
    merged = merged.withColumn("_t", sort_tuple(df, groups, order_by))
    buckets = min(max_buckets, max(1, math.ceil(distinct_rows / rows_per_bucket)))
    if buckets > 1:
        fraction = min(1.0, buckets * oversample / distinct_rows)
        sample = (
            merged.sample(withReplacement=False, fraction=fraction, seed=seed)
            .select("_t").orderBy("_t").collect()
        )
        t_type = merged.schema["_t"].dataType
        picks = []
        for i in range(1, buckets):
            row = sample[min(len(sample) - 1, (i * len(sample)) // buckets)]["_t"] if sample else None
            if row is not None and (not picks or row != picks[-1]):
                picks.append(row)
        bounds = [_literal_struct(r, t_type) for r in picks]
        bucket = _bucket_expr(F.col("_t"), bounds) if bounds else F.lit(0)
    else:
        bucket = F.lit(0)
    # The tuple repeats every column, so it goes before rows are exchanged; the window sorts by the columns themselves.
    merged = merged.withColumn("_b", bucket.cast("int")).drop("_t")

    group_alias = [f"_g{i}" for i in range(len(groups))]
    counts = merged.groupBy("_b", *groups).agg(F.sum("_n").alias("_bn"))
    earlier = Window.partitionBy(*groups).orderBy("_b") if groups else Window.orderBy("_b")
    offsets = counts.select(
        F.col("_b").alias("_ob"),
        *[F.col(g).alias(a) for g, a in zip(groups, group_alias)],
        (F.sum("_bn").over(earlier) - F.col("_bn")).alias("_before"),
    )
    cond = F.col("_b") == F.col("_ob")
    for g, a in zip(groups, group_alias):
        cond = cond & F.col(g).eqNullSafe(F.col(a))
    # Without groups the offsets table has one row per bucket (bounded).
    offsets = F.broadcast(offsets) if not groups else offsets
    located = merged.join(offsets, cond, "inner")

    within = (
        Window.partitionBy("_b", *groups).orderBy(*sort_order(df, groups, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    located = located.select(
        *cols, "_n",
        (F.col("_before") + F.sum("_n").over(within) - F.col("_n")).alias("_start"),
    )

    single = located.where(F.col("_n") <= chunk_rows).select(
        *cols, F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + F.col("_n"))).alias(name)
    )
    if (most_copies or 0) <= chunk_rows:
        return single.withColumn(name, F.col(name).cast("long"))
    chunk_index = F.call_function("div", F.col("_n") - 1, F.lit(chunk_rows))
    chunked = (
        located.where(F.col("_n") > chunk_rows)
        .select(*cols, "_start", "_n", F.explode(F.sequence(F.lit(0), chunk_index)).alias("_chunk"))
        .repartition(*cols, "_chunk")
        .select(
            *cols,
            F.explode(
                F.sequence(
                    F.col("_start") + F.col("_chunk") * chunk_rows + 1,
                    F.least(F.col("_start") + (F.col("_chunk") + 1) * chunk_rows, F.col("_start") + F.col("_n")),
                )
            ).alias(name),
        )
    )
    return single.unionByName(chunked).withColumn(name, F.col(name).cast("long"))


def surrogate_key(df: DataFrame, name: str, order_by: Sequence[SortKey], **kwargs) -> DataFrame:
    """Dense key 1..N over the whole table in ``order_by`` order, as the first column."""
    numbered = dense_number(df, name, order_by, (), **kwargs)
    return numbered.select(name, *df.columns)


def rank_versions(df: DataFrame, key: str, date_col: str, name: str = "flag_last", **kwargs) -> DataFrame:
    """Place of each row within its ``key``, newest ``date_col`` first, NULL dates first."""
    return dense_number(df, name, [desc_nulls_first(date_col)], [key], **kwargs)
