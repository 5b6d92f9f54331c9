"""Helpers that find the test tables and compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
import re

import duckdb
from pyspark.sql import SparkSession

from strata.plans.silver import SOURCE_KEY, clean_products, clean_sales
from strata.sources.schemas import BRONZE_SCHEMAS
from strata.sources.tables import read_bronze

CLEANED = ("silver_sales", "silver_products", "product_history")
INPUT_TABLES = list(BRONZE_SCHEMAS) + ["extract_lines"]


def data_dir(name: str) -> str:
    """The folder of a set of test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    return value


def normalize(rows, drop=()):
    out = []
    for row in rows:
        out.append(tuple(_norm(v) for i, v in enumerate(row) if i not in drop))
    return collections.Counter(out)


def cleaned_table(spark, folder: str, name: str):
    """A cleaned table that reference SQL may start from; impossible dates are missing."""
    products, sales = read_bronze(spark, folder, "crm_prd_info"), read_bronze(spark, folder, "crm_sales_details")
    if name == "silver_sales":
        return clean_sales(sales, strict_dates=False).toArrow()
    history = clean_products(products, sales, keep_source_key=True)
    return (history.withColumnRenamed(SOURCE_KEY, "source_key") if name == "product_history" else history.drop(SOURCE_KEY)).toArrow()


def duckdb_rows(sql: str, folder: str, tables=INPUT_TABLES):
    con = duckdb.connect()
    for name in CLEANED:
        if re.search(rf"\b{name}\b", sql):
            con.register(name, cleaned_table(SparkSession.active(), folder, name))
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_matches(df, sql: str, folder: str, ignore=("dwh_create_date", "seconds")):
    """The Spark DataFrame and the SQL return the same multiset of rows.

    ``df`` may be a callable building the DataFrame.  When the reference
    query fails (for example on an impossible date), the Spark build must
    fail as well; -1 is returned then.
    """
    try:
        duck_names, duck = duckdb_rows(sql, folder)
    except duckdb.Error:
        try:
            built = df() if callable(df) else df
            built.collect()
        except Exception:
            return -1
        raise AssertionError("the reference query fails but the Spark build succeeded")
    df = df() if callable(df) else df
    spark_names = df.columns
    assert [n.lower() for n in duck_names] == [n.lower() for n in spark_names], (duck_names, spark_names)
    drop = {i for i, n in enumerate(spark_names) if n in ignore}
    got = normalize([tuple(r) for r in df.collect()], drop)
    want = normalize(duck, drop)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
    return sum(got.values())
