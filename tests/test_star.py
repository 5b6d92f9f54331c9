"""The gold star over a few made-up silver rows, as DataFrames and as published views."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators.numbering import asc
from strata.plans import gold, silver
from strata.plans.quality import check_sales_repair_preview

DAY = dt.date(2024, 5, 6)

SILVER = {
    "crm_cust_info": (
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string,"
        " cst_gndr string, cst_create_date date",
        [
            (30, "C30", "Ada", "Ash", "Single", "Female", DAY),
            (10, "C10", "Bo", "Birch", "Married", "N/A", DAY),
            (20, None, None, None, "N/A", "N/A", None),
        ],
    ),
    "erp_cust_az12": ("cid string, bdate date, gen string", [("C30", DAY, "Male"), ("C10", None, "Male"), (None, DAY, "Male")]),
    "erp_loc_a101": ("cid string, cntry string", [("C10", "Germany"), ("C10", "France")]),
    "crm_prd_info": (
        "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date,"
        " prd_end_dt date",
        [
            (1, "AA_BB", "P1", "Old saddle", 5, "Road", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
            (2, "AA_BB", "P1", "Saddle", 6, "Road", dt.date(2021, 1, 1), None),
            (3, "XX_YY", "P0", "Bell", 0, "N/A", dt.date(2020, 6, 1), None),
        ],
    ),
    "erp_px_cat_g1v2": ("id string, cat string, subcat string, maintenance string", [("AA_BB", "Parts", "Saddles", "No")]),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date,"
        " sls_sales int, sls_quantity int, sls_price int",
        [("S1", "P1", 30, DAY, DAY, DAY, 12, 2, 6), ("S2", "P9", None, None, DAY, DAY, 1, 1, 1), ("S3", "P0", 10, DAY, DAY, DAY, 3, 1, 3)],
    ),
}

#: Customer 10 has two locations, hence two rows; their order is by country.
CUSTOMERS = [
    (1, 10, "C10", "Bo", "Birch", "Married", "Male", None, DAY, "France"),
    (2, 10, "C10", "Bo", "Birch", "Married", "Male", None, DAY, "Germany"),
    (3, 20, None, None, None, "N/A", "N/A", None, None, None),
    (4, 30, "C30", "Ada", "Ash", "Single", "Female", DAY, DAY, None),
]
PRODUCTS = [
    (1, 3, "P0", "Bell", "XX_YY", None, None, None, 0, "N/A", dt.date(2020, 6, 1)),
    (2, 2, "P1", "Saddle", "AA_BB", "Parts", "Saddles", "No", 6, "Road", dt.date(2021, 1, 1)),
]
FACT = [
    ("S1", 2, 4, DAY, DAY, DAY, 12, 2, 6),
    ("S2", None, None, None, DAY, DAY, 1, 1, 1),
    ("S3", 1, 1, DAY, DAY, DAY, 3, 1, 3),
    ("S3", 1, 2, DAY, DAY, DAY, 3, 1, 3),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repair_preview(spark):
    """Wrong, missing, zero and negative amounts; the line that is right is left out."""
    lines = [(6, 2, 3), (7, 2, 3), (None, 2, 3), (-6, 2, 3), (8, 2, None), (5, 1, 0), (6, 2, -3), (7, 2, 3)]
    found = check_sales_repair_preview(spark.createDataFrame(lines, "sls_sales int, sls_quantity int, sls_price int"))
    assert rows(found) == sorted(
        [(7, 2, 3, 3, 6), (None, 2, 3, 3, 6), (-6, 2, 3, 3, 6), (8, 2, None, 4, 8), (5, 1, 0, None, 0), (6, 2, -3, 3, 6)], key=repr
    )
