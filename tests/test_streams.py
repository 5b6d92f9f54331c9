"""Streams resume after a stop and end with the batch results."""

from __future__ import annotations

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from strata.plans.silver import clean_customers, clean_sales
from strata.sources.catalog import full_refresh
from strata.sources.tables import read_bronze
from strata.streaming import customers


def _rows(df, drop=("dwh_create_date",)):
    cols = [c for c in df.columns if c not in drop]
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` separate files into ``folder`` (one write per part)."""
    chunks = df.randomSplit([1.0] * parts, seed=5)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("append").parquet(folder)
    return chunks


def test_latest_customers_stream_upserts(spark, scratch):
    src = os.path.join(scratch, "landing-customers")
    cust = read_bronze(spark, data_dir("sf0.001"), "crm_cust_info")
    _land(cust, src, 3)
    table = "silver.customers_stream_test"
    q = customers.start_latest_customers_stream(spark, src, table, "customers-test", 1)
    q.awaitTermination()
    got = spark.table(table)
    want = clean_customers(cust)
    assert got.count() == want.count()
    key = ["cst_id", "cst_create_date"]
    assert _rows(got.select(*key)) == _rows(want.select(*key))

    # One customer's record rewrites one part of the table.
    def parts():
        return dict(spark.table("silver_parts.customers_stream_test_current").first()["parts"])

    before, one = parts(), want.limit(1).withColumns({"cst_create_date": F.lit(None).cast("date"), "cst_firstname": F.lit("New")})
    customers.merge_rows(spark, table, one)
    changed = [part for part, version in parts().items() if before[part] != version]
    assert len(changed) == 1 and spark.table(table).count() == want.count()
    assert spark.table(table).where("cst_firstname = 'New'").count() == 1


def test_latest_customers_stream_keeps_a_loaded_table(spark, scratch):
    table, rows = "silver.customers_loaded_test", clean_customers(read_bronze(spark, data_dir("sf0.001"), "crm_cust_info"))
    full_refresh(rows, table)
    customers.start_latest_customers_stream(spark, os.path.join(scratch, "none-*"), table, "customers-restart").awaitTermination()
    assert _rows(spark.table(table)) == _rows(rows)
    full_refresh(rows.limit(3), table)
    assert spark.table(table).count() == 3
