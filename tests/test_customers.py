"""Customer history, value scores, sales summaries, lasting keys and the profile of raw tables."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_matches, data_dir
from strata.operators.numbering import asc
from strata.plans import reference_sql, reports, silver
from strata.plans.gold import lasting_keys
from strata.plans.quality.profile import profile_bronze, profile_table
from strata.sources.catalog import create_empty_table
from strata.sources.tables import read_bronze_tables

JOBS = {
    "customer_history": silver.customer_history,
    "customer_value_scores": reports.customer_value_scores,
    "lasting_surrogate_keys": lasting_keys.lasting_surrogate_keys,
}
DAY = dt.date(2024, 5, 6)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", list(JOBS))
def test_job_matches_reference(spark, name, folder):
    assert assert_matches(lambda: JOBS[name](spark, data_dir(folder)), reference_sql(name), data_dir(folder)) != 0


def test_newest_customers_are_current(spark):
    current = silver.customer_history(spark, data_dir("odd")).where("is_current").drop("valid_to", "is_current")
    newest = silver.silver_customers(spark, data_dir("odd")).drop("dwh_create_date")
    assert newest.exceptAll(current).isEmpty()


@pytest.mark.parametrize("buyers", [0, 1, 2, 7])
def test_scores_of_few_customers(spark, buyers):
    """A score is 1 plus the whole part of 5 times the share of customers with less."""
    sales = [(i, f"S{i}", DAY, i // 2) for i in range(buyers)] + [(99, "S", DAY, 5), (0, "S", None, 5)]
    found = reports.report_customer_value_scores(
        spark.createDataFrame(sales, "sls_cust_id long, sls_ord_num string, sls_order_dt date, sls_sales int"),
        spark.createDataFrame([(i,) for i in range(9)], "cst_id long"),
    )
    expected = {(i, DAY, 1, i // 2, 1, 1, 1 + 5 * (i // 2 * 2) // buyers) for i in range(buyers)}
    assert {tuple(r) for r in found.collect()} == expected


def test_customer_sales(spark):
    """Two dimension rows of customer 10; 20 bought nothing; one order number stands on facts with and without a customer."""
    later = DAY + dt.timedelta(1)
    facts = [(k, "S1", DAY, 10, 1) for k in (1, 2, 1, 2)] + [(1, None, later, None, 1), (2, None, later, None, 1), (None, "S1", None, 3, None), (None, "S1", None, 4, 1)]
    found = reports.report_customer_sales(
        spark.createDataFrame(facts, "customer_key long, order_number string, order_date date, sales_amount int, quantity int"),
        spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "customer_key long, customer_id long"),
    )
    assert {tuple(r) for r in found.collect()} == {
        (1, 10, 1, 3, 20, DAY, later), (2, 10, 1, 3, 20, DAY, later), (3, 20, 0, 0, 0, None, None), (None, None, 1, 1, 7, None, None)}


def test_customer_sales_add_up_to_the_fact(spark):
    sums = "sum(sales_amount)", "sum(quantity)"
    fact = reports.sales_with_attributes(spark, data_dir("sf0.01"))
    assert reports.customer_sales_summary(spark, data_dir("sf0.01")).selectExpr(*sums).first() == fact.selectExpr(*sums).first()


def test_a_repeated_load_adds_no_keys(spark):
    table = "gold_keys.repeated"
    create_empty_table(spark, table, lasting_keys.KEY_SCHEMA)

    def load(names, number):
        members = spark.createDataFrame([(n,) for n in names], "natural_key string")
        return lasting_keys.add_new_keys(members, "product", [asc("natural_key")], number, table)

    assert [load("ca", 1), load("ca", 2), load("cbad", 3), load("", 4)] == [2, 0, 2, 0]
    assert {tuple(r)[1:] for r in spark.table(table).collect()} == {("a", 1, 1), ("c", 2, 1), ("b", 3, 3), ("d", 4, 3)}


def profile_by_hand(name, df):
    rows = df.collect()
    for i, column in enumerate(df.columns):
        values = [r[i] for r in rows if r[i] is not None]
        blank = padded = None
        if df.schema[i].dataType.simpleString() == "string":
            blank = sum(not v.strip(" ") for v in values)
            padded = sum(v.strip(" ") not in ("", v) for v in values)
        ends = (str(min(values)), str(max(values))) if values else (None, None)
        yield name, i + 1, column, len(rows), len(rows) - len(values), len(set(values)), blank, padded, *ends


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_of_bronze(spark, folder):
    expected = {row for name, df in read_bronze_tables(spark, data_dir(folder)).items() for row in profile_by_hand(name, df)}
    assert {tuple(r) for r in profile_bronze(spark, data_dir(folder)).collect()} == expected


def test_profile_of_odd_tables(spark):
    df = spark.createDataFrame([("", -5), ("  ", None), (" a", 10), ("é", 9), ("\U0001f600", 9), ("￮", 9), ("\ta", 9)], "`a.b` string, n long")
    for table in (df, df.limit(0)):
        assert {tuple(r) for r in profile_table(table, "t").collect()} == set(profile_by_hand("t", table))
