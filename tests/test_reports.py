"""Reports agree with their reference SQL on every table set, and with worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_matches, data_dir
from strata.plans import reference_sql, reports, silver

JOBS = {
    "product_margin": reports.product_margin,
    "products_bought_together": reports.products_bought_together,
    "customer_cohorts": reports.customer_cohorts,
    "repeated_sales_lines": reports.repeated_sales_lines,
    "sales_date_mapping": silver.sales_date_mapping,
}
DAY = dt.date(2024, 5, 6)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", list(JOBS))
def test_report_matches_reference(spark, name, folder):
    assert assert_matches(lambda: JOBS[name](spark, data_dir(folder)), reference_sql(name), data_dir(folder)) != 0


def test_margin_takes_the_cost_of_the_order_date(spark):
    """Two versions start on one day, one has no cost, one no start; the last lines come before any version or have no date."""
    versions = [(1, "AA-BB-P", 5, dt.date(2024, 1, 1)), (3, "AA-BB-P", 7, dt.date(2024, 2, 1)), (2, "AA-BB-P", 6, dt.date(2024, 2, 1)),
                (4, "AA-BB-P", None, dt.date(2024, 3, 1)), (5, "AA-BB-P", 99, None)]
    lines = [("P", dt.date(2024, 1, 31), 20, 2), ("P", dt.date(2024, 2, 1), 20, 2), ("P", dt.date(2024, 3, 1), 20, 2), ("P", dt.date(2024, 3, 1), 20, None),
             ("P", dt.date(2023, 1, 1), 20, 2), ("P", None, 20, 2), ("Q", DAY, None, 1), (None, DAY, 3, 1)]
    found = reports.report_product_margin(
        spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"),
        spark.createDataFrame(versions, "prd_id long, prd_key string, prd_cost int, prd_start_dt date"),
    )
    assert {tuple(r) for r in found.collect()} == {("P", 6, 120, 3, 24, 36), ("Q", 1, 0, 0, 0, 0), (None, 1, 3, 0, 0, 0)}


@pytest.mark.parametrize("report", [reports.report_customer_cohorts, reports.report_customer_value_scores])
def test_sales_are_summed_before_customers_are_looked_up(spark, monkeypatch, report):
    """Otherwise all lines of a large customer meet in one task."""
    stored = []
    monkeypatch.setattr(reports, "staged", lambda df, name: stored.append(df) or df)
    sales = spark.createDataFrame([("S1", 1, DAY, 5)], "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales int")
    found = report(sales, spark.range(3).withColumnRenamed("id", "cst_id"))
    plan = (stored or [found])[0]._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 1
    # Customers are reduced to their distinct ids, which is one aggregate; the sums must be others.
    assert plan[plan.index("Join") :].count("Aggregate") > 1


def test_copies_in_many_tasks(spark):
    lines = [("a", 1)] * 50 + [(f"b{i}", None) for i in range(50)] + [("b7", None), ("a", None), (None, None), (None, None)]
    found = reports.report_repeated_sales_lines(spark.createDataFrame(lines, "sls_ord_num string, sls_sales int"), task_lines=9)
    assert {tuple(r) for r in found.collect()} == {("a", 1, 50), ("b7", None, 2), (None, None, 2)}


@pytest.mark.parametrize("block", [1000, 20, 3])
def test_pairs_of_a_large_order(spark, block):
    lines = [("big", f"p{i:02}") for i in range(20)] * 2 + [("small", "p01"), ("small", "p00"), ("single", "p00"), (None, "p05"), ("small", None)]
    found = reports.report_products_bought_together(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string"), block).collect()
    assert len(found) == len({r[:2] for r in found}) == 190
    assert {tuple(r) for r in found if r["orders"] > 1} == {("p00", "p01", 2, 3, 2)}


def test_small_orders_are_exchanged_once(spark):
    """Products meet by order and are paired there; a large order is still spread over many tasks."""
    sales = spark.createDataFrame([("S1", "a"), ("S1", "b")], "sls_ord_num string, sls_prd_key string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.report_products_bought_together(sales)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = [part.split("Exchange")[0] for part in plan.split("SortMergeJoin [basket")[1:]]
    assert ["Window" in part for part in joined] == [True, False]
    assert "REPARTITION_BY_NUM" in plan


def test_months_and_shipping(spark):
    """Made-up facts: an order in two rows, one shipped late, one before its order date, one never; one without a country."""
    facts = [("S1", DAY, 1, 3, 10, 1, "Parts", "DE"), ("S1", DAY, 2, 3, 5, None, "Parts", "DE"), ("S2", DAY, 9, 3, 7, 1, "Parts", "DE"),
             ("S3", DAY, -1, 3, 7, 1, "Parts", "DE"), (None, DAY, None, None, None, 1, None, None), ("S4", None, None, None, 1, 1, None, None)]
    rows = [(n, d, None if s is None else d + dt.timedelta(s), None if u is None else d + dt.timedelta(u), *rest) for n, d, s, u, *rest in facts]
    fact = spark.createDataFrame(
        rows, "order_number string, order_date date, shipping_date date, due_date date, sales_amount int, quantity int, category string, country string"
    )
    may = dt.date(2024, 5, 1)
    assert {tuple(r) for r in reports.report_sales_by_month(fact).collect()} == {
        (may, "Parts", "DE", 29, 3, 3), (may, None, None, 0, 1, 0), (None, None, None, 1, 1, 1)}
    assert {tuple(r) for r in reports.report_shipping_times(fact).collect()} == {(may, "DE", 4, 3, 1, 2, 9), (may, None, 1, 0, 0, None, None)}


def test_amounts_are_summed_apart_from_order_numbers(spark):
    """Amounts shrink to a row for each group before they are exchanged; an order counts once, a missing number not at all."""
    fact = spark.createDataFrame(
        [("S1", DAY, 5, 1, "Parts", "DE"), ("S1", DAY, 5, 1, "Parts", "DE"), (None, DAY, 2, None, "Parts", "DE")],
        "order_number string, order_date date, sales_amount int, quantity int, category string, country string",
    )
    found = reports.report_sales_by_month(fact)
    assert "Expand" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(dt.date(2024, 5, 1), "Parts", "DE", 12, 2, 1)]


def test_star_reports_count_every_fact(spark):
    folder = data_dir("sf0.01")
    fact = reports.sales_with_attributes(spark, folder)
    total = fact.selectExpr("sum(sales_amount)", "sum(quantity)", "count(order_date)").first()
    assert reports.sales_by_month(spark, folder).selectExpr("sum(sales_amount)", "sum(quantity)").first() == total[:2]
    assert reports.shipping_times(spark, folder).selectExpr("sum(lines)").first()[0] == total[2]
