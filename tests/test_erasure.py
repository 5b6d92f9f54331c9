"""Erasing a customer: made-up people, and every stored table searched for them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import data_dir
from strata.plans import loads, silver
from strata.plans.gold import lasting_keys
from strata.plans.loads import erasure
from strata.sources.catalog import create_empty_table, partitioned_store, stored_tables
from strata.sources.schemas import BRONZE_SCHEMAS, struct_type
from strata.sources.tables import read_bronze_tables

DAY = dt.date(2024, 5, 6)


@pytest.fixture
def people(spark):
    """Customer 7 has the numbers AW-7 and nothing; 8 shares a number with 7."""
    ids = [(7, "AW-7"), (7, " nasaw7"), (7, None), (7, "-"), (None, "aw7"), (None, None), (None, "NAS"), (8, "AW7"), (9, "AW9"), (9, "AW9")]
    rows = {
        "crm_cust_info": [(i, key, "Ada", "Ash", "S", "F", DAY) for i, key in ids],
        "crm_prd_info": [(1, "AA-BB-P1", "Saddle", 1, "R", DAY, None)],
        "crm_sales_details": [("S1", "P1", i, 20601326, 20240102, 20240103, 10, 1, 10) for i in (7, 7, 8, None)],
        "erp_cust_az12": [(cid, DAY, "F") for cid in ("NASAW7", "aw-7 ", "NASNASAW7", "AW9", None, "", "NAS")],
        "erp_loc_a101": [("AW-7", "DE"), ("AW-9", "DE"), ("-", "DE")],
        "erp_px_cat_g1v2": [("AA_BB", "Parts", "Saddles", "No")],
    }
    rows["crm_sales_details"] = [(*r[:3], *map(Decimal, r[3:6]), *r[6:]) for r in rows["crm_sales_details"]]
    return {table: spark.createDataFrame(rows[table], ddl) for table, ddl in BRONZE_SCHEMAS.items()}


def test_only_the_person_goes(spark, people):
    report = {tuple(r) for r in erasure.erase_from_warehouse(spark, people, 7).collect()}
    assert report == {("crm_cust_info", 5, 0, 5), ("crm_sales_details", 0, 2, 4), ("erp_cust_az12", 2, 0, 5), ("erp_loc_a101", 1, 0, 2)}
    left = [(r.cst_id, r.cst_key) for r in spark.table("bronze.crm_cust_info").collect()]
    assert sorted(left, key=str) == sorted([(None, None), (None, "NAS"), (8, "AW7"), (9, "AW9"), (9, "AW9")], key=str)
    sales = spark.table("gold.fact_sales")
    assert sales.count() == 4 and sales.where("customer_key IS NOT NULL").count() == 1
    assert sales.where("order_date IS NULL AND shipping_date = '2024-01-02'").count() == 4


def test_unknown_customer_changes_nothing(spark, people):
    report = erasure.erase_from_warehouse(spark, people, 12345).collect()
    assert [(r.erased, r.detached) for r in report] == [(0, 0)] * 4
    for table, rows in people.items():
        stored = spark.table(f"bronze.{table}")
        assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()


def test_tables_are_read_once(spark, people):
    """The person's rows are counted in the pass that writes all others."""
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    tables = ("crm_sales_details", "erp_cust_az12", "erp_loc_a101")
    watched = {table: spark.createDataFrame(people[table].rdd.map(counted), people[table].schema) for table in tables}
    report = {r.table_name: r.erased + r.detached for r in erasure.erase_from_warehouse(spark, people | watched, 7).collect()}
    assert [report[table] for table in tables] == [2, 2, 1]
    assert read.value == sum(people[table].count() for table in tables)


def test_no_stored_table_keeps_the_person(spark, monkeypatch):
    """All rebuilds fail, but the tables that were there before have lost the person."""
    source = data_dir("sf0.001")
    loads.load_silver(spark, source)
    loads.materialize_gold_tables(spark, source)
    silver.customer_history(spark, source)
    lasting_keys.lasting_surrogate_keys(spark, source)
    people = spark.table("silver.crm_cust_info")
    partitioned_store(spark, "kept.people", struct_type("cst_id bigint, cst_key string"), "load")
    people.selectExpr("cst_id", "cst_key", "cast(cst_id % 3 AS string)").write.mode("append").insertInto("kept.people")
    create_empty_table(spark, "kept.unrelated", "id int")
    before = {t: spark.table(t).count() for t in stored_tables(spark)}

    bronze = read_bronze_tables(spark, source)
    person = erasure.Person.find(bronze["crm_cust_info"], people.where("cst_key IS NOT NULL").first()["cst_id"])
    holding = {t for t in before if (m := person.mark(spark.table(t))) is not None and not m.where("_theirs").isEmpty()}
    assert {"silver.crm_cust_info", "silver.customer_history", "gold_store.dim_customers", "gold_keys.surrogate_keys", "kept.people"} <= holding

    for rebuild in ("run_silver_load", "run_publish_gold", "store_gold_tables"):
        monkeypatch.setattr(erasure, rebuild, lambda *args, **kwargs: None)
    erasure.erase_from_warehouse(spark, bronze, person.cst_id)
    for table in stored_tables(spark):
        marked = person.mark(spark.table(table))
        assert marked is None or marked.where("_theirs").isEmpty(), table
    assert spark.table("kept.people").count() == before["kept.people"] - 1
    assert [c.name for c in spark.catalog.listColumns("kept.people") if c.isPartition] == ["load"]
    assert spark.table("gold_keys.surrogate_keys").count() == before["gold_keys.surrogate_keys"]
