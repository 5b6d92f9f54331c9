"""Table writes, layer loads and gold views."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from strata.plans import loads, silver
from strata.plans.loads import extracts
from strata.sources import catalog
from strata.sources.catalog import LOAD_ERRORS, append_rows, full_refresh, load_isolated
from strata.sources.schemas import BRONZE_SCHEMAS
from strata.sources.tables import read_bronze


def to_decimal(value):
    return None if value is None else Decimal(value)


def test_failed_refresh_keeps_previous_rows(spark):
    table = "scratch_ns.kept"
    full_refresh(spark.range(3).withColumnRenamed("id", "n"), table)
    broken = spark.range(5).select(
        F.when(F.col("id") == 4, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("id")).alias("n")
    )
    with pytest.raises(LOAD_ERRORS):
        full_refresh(broken, table)
    assert spark.table(table).count() == 3
    result = load_isolated(spark, "scratch_ns", "kept", lambda: broken)
    assert (result.status, result.rows) == ("failed", 3)
    full_refresh(spark.range(7).withColumnRenamed("id", "n"), table)
    assert spark.table(table).count() == 7


def test_only_tables_that_were_added_to_are_counted(spark, monkeypatch):
    """A replaced table holds what was written; an empty one too."""
    counted = []
    monkeypatch.setattr(catalog, "table_rows", lambda spark, table: counted.append(table) or spark.table(table).count())
    assert [load_isolated(spark, "scratch_ns", "loaded", lambda n=n: spark.range(n)).rows for n in (0, 3)] == [0, 3]
    assert not counted
    assert load_isolated(spark, "scratch_ns", "loaded", lambda: spark.range(2), write=append_rows).rows == 5
    assert counted == ["scratch_ns.loaded"]


def test_silver_load_is_repeatable_and_append_doubles(spark):
    folder = data_dir("sf0.001")
    first = {r.table_name: (r.status, r.rows) for r in loads.load_silver(spark, folder).collect()}
    again = {r.table_name: (r.status, r.rows) for r in loads.load_silver(spark, folder).collect()}
    assert first == again
    assert all(status == "loaded" for status, _ in first.values())
    appended = {r.table_name: r.rows for r in loads.append_silver_load(spark, folder, n=2).collect()}
    assert appended == {t: 2 * rows for t, (_, rows) in first.items()}
    stamps = spark.table("silver.erp_px_cat_g1v2").select("dwh_create_date").distinct().count()
    assert stamps == 2


def test_silver_load_isolates_a_failing_table(spark):
    folder = data_dir("odd")
    report = {r.table_name: r.status for r in loads.load_silver(spark, folder).collect()}
    assert report["crm_sales_details"] == "failed"
    assert report["crm_cust_info"] == "loaded"


def test_stored_gold_keeps_the_old_fact_when_a_dimension_fails(spark, monkeypatch):
    folder = data_dir("sf0.001")
    before = {r.table_name: r.rows for r in loads.materialize_gold_tables(spark, folder, "star_store").collect()}
    location = spark.table("star_store.fact_sales").inputFiles()
    monkeypatch.setattr(loads, "build_dim_customers", lambda *a, **k: spark.table("star_store.no_such_table"))
    after = {r.table_name: r.rows for r in loads.materialize_gold_tables(spark, folder, "star_store").collect()}
    assert after == before
    assert spark.table("star_store.fact_sales").inputFiles() == location


def test_rejected_lines_are_stored_in_quarantine(spark):
    rejects = extracts.extract_rejects(spark, data_dir("sf0.001"))
    assert rejects.count() == spark.table(extracts.QUARANTINE).count() > 0


def test_create_layer_tables_resets_to_empty(spark):
    report = loads.create_layer_tables(spark, data_dir("sf0.001")).collect()
    assert {r.rows for r in report} == {0}
    silver_cols = [(r.position, r.column_name) for r in report if r.layer == "silver" and r.table_name == "crm_prd_info"]
    assert silver_cols[:2] == [(1, "prd_id"), (2, "cat_id")]
    assert {(r.table_name, r.data_type) for r in report if r.column_name == "dwh_create_date"} == {
        (t, "timestamp_ntz") for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                                      "erp_loc_a101", "erp_px_cat_g1v2")}


def test_an_unreadable_input_stops_only_the_tables_that_need_it(spark, tmp_path):
    """Without sales, neither sales nor products, which are checked against sales, can load."""
    for table in BRONZE_SCHEMAS:
        if table != "crm_sales_details":
            (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir('sf0.001')}/{table}.parquet")
    report = {r.table_name: r.status for r in loads.load_silver(spark, str(tmp_path)).collect()}
    assert {table for table, status in report.items() if status == "failed"} == {"crm_sales_details", "crm_prd_info"}


def test_silver_log_keeps_every_run(spark):
    """The odd tables hold an impossible sales date, so one table fails in each run."""
    log = loads.silver_load_log(spark, data_dir("odd")).collect()
    assert sorted({(r.run, r.status, r.error is None) for r in log if r.table_name in ("total", "crm_sales_details")}) == [
        (run, "failed", missing) for run in (1, 2) for missing in (False, True)]
    assert len(log) == 14
    totals = {r.run: (r.rows, r.seconds) for r in log if r.table_name == "total"}
    for run, (rows, seconds) in totals.items():
        tables = [r for r in log if r.run == run and r.table_name != "total"]
        assert rows == sum(r.rows for r in tables) and seconds >= max(r.seconds for r in tables)


def test_impossible_dates_go_to_quarantine(spark):
    folder = data_dir("odd")
    bad = silver.silver_sales_quarantine(spark, folder)
    sales = read_bronze(spark, folder, "crm_sales_details")
    assert bad.count() == spark.table(silver.SALES_QUARANTINE).count() > 0
    assert bad.count() + spark.table("silver.crm_sales_details").count() == sales.count()

    lines = [(20240230, 0, None), (20240229, 20241301, 99999999), (-20240230, 2024, 20240101)]
    shape = "sls_order_dt decimal(8,0), sls_ship_dt decimal(8,0), sls_due_dt decimal(8,0)"
    found = silver.impossible_dates(spark.createDataFrame([tuple(map(to_decimal, row)) for row in lines], shape))
    assert [r.reason for r in found.collect()] == ["sls_order_dt", "sls_ship_dt,sls_due_dt", ""]


def test_sql_users_can_convert_dates(spark):
    silver.publish_date_function(spark)
    row = spark.sql("SELECT silver.int_to_date(20240229), silver.int_to_date(0), silver.int_to_date(NULL), silver.int_to_date(2024)").first()
    assert tuple(row) == (dt.date(2024, 2, 29), None, None, None)
    with pytest.raises(LOAD_ERRORS):
        spark.sql("SELECT silver.int_to_date(20601318)").collect()
