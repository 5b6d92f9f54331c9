"""Joins: SQL ``NOT IN`` and skew-safe lookups.

* ``not_in`` keeps SQL's null-aware ``NOT IN`` semantics without Spark's
  null-aware anti join, which must broadcast its whole right side.  The
  right side is reduced to its distinct non-NULL keys and joined with a
  plain ``left_anti`` join, whose strategy (broadcast or shuffle) Spark's
  adaptive execution picks from measured sizes.
* ``lookup_join`` is a left equi-join of a large fact-like table to a
  lookup table, safe against hot keys: keys that hold a large share of
  the left rows (found from a sample, at most ``max_hot_keys`` of them)
  are salted over ``salt_buckets`` shuffle keys while their few lookup
  rows are replicated once per salt; NULL keys are spread the same way
  since they never match.  Every row still takes part in the join, so
  the result is exact whatever the sample finds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_in(left: DataFrame, left_value: ColumnOrName, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` where ``left_value NOT IN (SELECT right_col FROM right)``.

    SQL semantics: a NULL on the right removes every row; a NULL on the
    left is kept only when the right side is empty.  The emptiness and
    NULL test is a scalar subquery, so no job runs before the result is read.
    """
    keys = right.select(F.col(right_col).alias("_ni_key"))
    kind = F.when(F.count(F.lit(1)) == 0, "empty").when(F.count("_ni_key") < F.count(F.lit(1)), "null").otherwise("values")
    state = keys.agg(kind.alias("_ni_state")).scalar()
    value = _col(left_value)
    unmatched = left.join(keys.distinct(), value == F.col("_ni_key"), "left_anti")
    return unmatched.where((state == "empty") | ((state == "values") & value.isNotNull()))


def anti_join(left: DataFrame, left_value: ColumnOrName, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose value equals no right value (NULL never matches)."""
    keys = right.select(F.col(right_col).alias("_aj_key")).where(F.col("_aj_key").isNotNull()).distinct()
    return left.join(keys, _col(left_value) == F.col("_aj_key"), "left_anti")


def hot_keys(df: DataFrame, key: str, sample_fraction: float = 0.01, hot_rows: int = 200_000,
             max_hot_keys: int = 10_000, sample_cols: Sequence[str] | None = None) -> DataFrame:
    """Keys estimated to hold more than ``hot_rows`` rows and one in ``max_hot_keys`` of all rows.

    Estimated from a sample of rows, so it costs a fraction of a scan, and
    fewer than ``max_hot_keys`` keys can hold such a share, so the result can
    be broadcast.  The sample is chosen by a hash of each row's ``sample_cols``
    (default: all columns), so every evaluation returns the same keys --
    both sides of a salted join must agree on them.
    """
    threshold = max(2, int(hot_rows * sample_fraction))
    buckets = 1_000_000
    picked = F.pmod(F.xxhash64(*[F.col(c) for c in (sample_cols or df.columns)]), F.lit(buckets))
    sample = df.where(picked < int(sample_fraction * buckets)).select(F.col(key).alias("_hk"))
    counts = sample.where(F.col("_hk").isNotNull()).groupBy("_hk").count().where(F.col("count") >= threshold)
    share = sample.agg((F.count(F.lit(1)) / max_hot_keys).alias("_share")).scalar()
    return counts.where(F.col("count") > share).select("_hk", F.lit(True).alias("_is_hot"))


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                right_cols: Sequence[str] | None = None, salt_cols: Sequence[str] | None = None,
                salt_buckets: int = 32,
                sample_fraction: float = 0.01, hot_rows: int = 200_000,
                max_hot_keys: int = 10_000, hot: DataFrame | None = None) -> DataFrame:
    """Left join ``left`` to ``right`` on ``left_key = right_key``.

    Returns every left column plus ``right_cols`` (default: all right
    columns but the key).  Misses give NULLs; repeated right keys
    multiply rows.  Hot and NULL left keys are salted (see module doc) by
    a hash of ``salt_cols`` (default: all left columns); naming a few
    plain columns keeps computed ones unevaluated when a reader does not
    need them.  ``hot`` may pass the hot keys (as returned by ``hot_keys``)
    computed once from a base table, which saves sampling the output of an
    earlier join when lookups are chained.
    """
    if right_cols is None:
        right_cols = [c for c in right.columns if c != right_key]
    if hot is None:
        hot = hot_keys(left, left_key, sample_fraction, hot_rows, max_hot_keys, salt_cols)
    hot = F.broadcast(hot)

    row_hash = F.xxhash64(*[F.col(c) for c in (salt_cols or left.columns)])
    salted_left = (
        left.join(hot, F.col(left_key) == F.col("_hk"), "left")
        .withColumn(
            "_salt",
            F.when(F.col("_is_hot") | F.col(left_key).isNull(), F.pmod(row_hash, F.lit(salt_buckets)))
            .otherwise(F.lit(0)),
        )
        .drop("_hk", "_is_hot")
    )
    salted_right = (
        right.select(F.col(right_key).alias("_rk"), *right_cols)
        .where(F.col("_rk").isNotNull())
        .join(hot, F.col("_rk") == F.col("_hk"), "left")
        .withColumn(
            "_rsalt",
            F.explode(
                F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                .otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_hk", "_is_hot")
    )
    joined = salted_left.join(
        salted_right,
        (F.col(left_key) == F.col("_rk")) & (F.col("_salt") == F.col("_rsalt")),
        "left",
    )
    return joined.select(*left.columns, *right_cols)
