"""Silver and gold builds agree with their reference SQL on every table set."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_matches, data_dir
from strata.plans import gold, reference_sql, silver
from strata.sources.catalog import LOAD_ERRORS
from strata.sources.schemas import BRONZE_SCHEMAS

BUILDS = {
    "silver_customers": silver.silver_customers,
    "silver_demographics": silver.silver_demographics,
    "silver_locations": silver.silver_locations,
    "silver_categories": silver.silver_categories,
    "sales_by_category": gold.sales_by_category,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", list(BUILDS))
def test_build_matches_reference(spark, name, folder):
    rows = assert_matches(lambda: BUILDS[name](spark, data_dir(folder)), reference_sql(name), data_dir(folder))
    if folder.startswith("sf"):
        assert rows != 0


def test_product_versions(spark):
    """Made-up versions of two products.  The first has two of one start date and one without; its codes are odd."""
    day = dt.date
    products = [
        (1, "AA-BB-P-1", "Saddle", None, " m ", day(2020, 1, 1), day(2019, 1, 1)),
        (2, "AA-BB-P-1", None, 5, "R", day(2021, 1, 1), None),
        (3, "AA-BB-P-1", "Saddle", 6, "x", day(2021, 1, 1), None),
        (4, "AA-BB-P-1", "Saddle", 7, None, day(2022, 3, 1), None),
        (5, "AA-BB-P-1", "Saddle", 8, "T", None, day(2030, 1, 1)),
        (6, "CC-DD-Q", "Bell", -1, "s", day(2020, 1, 1), None),
        (7, "EE-FF-R", "Sold as a category", 1, "S", day(2020, 1, 1), None),
    ]
    shape = "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"
    sales = spark.createDataFrame([("P-1",), ("EE_FF",)], "sls_prd_key string")
    found = silver.clean_products(spark.createDataFrame(products, shape), sales).drop("dwh_create_date")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "AA_BB", "P-1", "Saddle", 0, "Mountain", day(2020, 1, 1), day(2020, 12, 31)),
        (2, "AA_BB", "P-1", None, 5, "Road", day(2021, 1, 1), day(2020, 12, 31)),
        (3, "AA_BB", "P-1", "Saddle", 6, "N/A", day(2021, 1, 1), day(2022, 2, 28)),
        (4, "AA_BB", "P-1", "Saddle", 7, "N/A", day(2022, 3, 1), None),
        (5, "AA_BB", "P-1", "Saddle", 8, "Touring", None, None),
        (6, "CC_DD", "Q", "Bell", -1, "Other Sales", day(2020, 1, 1), None),
    ]
    unknown = spark.createDataFrame([("P-1",), (None,)], "sls_prd_key string")
    assert silver.clean_products(spark.createDataFrame(products, shape), unknown).isEmpty()


def test_sales_lines(spark):
    """Amount, units and price before and after; then dates, of which the last is impossible."""
    repaired = {
        (6, 2, 3): (6, 3), (7, 2, 3): (6, 3), (None, 2, 3): (6, 3), (0, 2, 3): (6, 3), (-6, 2, 3): (6, 3), (6, 2, -3): (6, 3),
        (7, 2, None): (7, 3), (7, None, 3): (7, 3), (-7, 2, 0): (0, -3), (5, 0, None): (5, None), (None, 2, None): (None, None),
    }
    dates = [(20240229, dt.date(2024, 2, 29)), (None, None), (0, None), (-20240101, None), (2024010, None), (20240230, None)]
    lines = [("S", "P", 1, None, None, None, *line) for line in repaired] + [("D", "P", 1, None if d is None else Decimal(d), None, None, 1, 1, 1) for d, _ in dates]
    sales = spark.createDataFrame(lines, BRONZE_SCHEMAS["crm_sales_details"])
    found = silver.clean_sales(sales, strict_dates=False).collect()
    assert [(r.sls_sales, r.sls_price) for r in found[: len(repaired)]] == list(repaired.values())
    assert [r.sls_order_dt for r in found[len(repaired) :]] == [d for _, d in dates]
    with pytest.raises(LOAD_ERRORS):
        silver.clean_sales(sales).collect()
