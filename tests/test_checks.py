"""Quality checks agree with their reference SQL on every table set."""

from __future__ import annotations

import pytest

from compare import assert_matches, data_dir
from strata.plans import quality, reference_sql

CHECKS = [
    "customer_key_violations", "customer_rows_by_id", "customer_version_ranks", "customer_latest_rows",
    "customer_name_whitespace", "customer_gender_values", "preview_gender_decode", "preview_marital_decode",
    "orphan_demographics", "orphan_locations", "birthdate_out_of_range", "gender_mapping_audit",
    "country_mapping_audit", "category_whitespace", "category_values", "erp_duplicate_ids",
    "customer_gender_conflicts", "orphan_product_categories", "product_open_version_violations",
    "product_version_history", "sales_measure_anomalies", "order_number_whitespace",
    "orphan_sales_products", "orphan_sales_customers", "nonpositive_order_dates", "bad_length_order_dates",
    "ship_date_bounds", "sales_date_order", "ship_after_due", "sales_quality_flags", "dim_natural_key_violations",
    "surrogate_key_check", "fact_reconciliation", "fact_orphan_keys", "run_quality_checks",
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference(spark, name, folder):
    job = getattr(quality, name)
    assert_matches(lambda: job(spark, data_dir(folder)), reference_sql(name), data_dir(folder))


def test_describe_columns_lists_bronze_schema(spark):
    rows = quality.describe_columns(spark, data_dir("sf0.001")).collect()
    assert [tuple(r) for r in rows] == [
        (1, "cst_id", "bigint"),
        (2, "cst_key", "string"),
        (3, "cst_firstname", "string"),
        (4, "cst_lastname", "string"),
        (5, "cst_marital_status", "string"),
        (6, "cst_gndr", "string"),
        (7, "cst_create_date", "date"),
    ]
    sales = quality.describe_columns(spark, data_dir("sf0.001"), "crm_sales_details").collect()
    assert [r.data_type for r in sales][3:6] == ["decimal(8,0)"] * 3
