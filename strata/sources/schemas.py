"""Declared schemas of the warehouse tables.

Bronze tables keep the extracts' columns in file order; silver tables add
the load timestamp (and the product category id, and real dates for the
sales lines); gold holds the dimension and fact shapes.  Schemas are
Spark DDL strings so they read the same in code, in ``CREATE TABLE`` and
in reports.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Typed text columns are VARCHAR(50) in the source system.
MAX_TEXT_LENGTH = 50

BRONZE_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt decimal(8,0), "
        "sls_ship_dt decimal(8,0), sls_due_dt decimal(8,0), sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

SILVER_SCHEMAS: dict[str, str] = {
    "crm_cust_info": BRONZE_SCHEMAS["crm_cust_info"] + ", dwh_create_date timestamp_ntz",
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": BRONZE_SCHEMAS["erp_cust_az12"] + ", dwh_create_date timestamp_ntz",
    "erp_loc_a101": BRONZE_SCHEMAS["erp_loc_a101"] + ", dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": BRONZE_SCHEMAS["erp_px_cat_g1v2"] + ", dwh_create_date timestamp_ntz",
}

# Which delivered file feeds which bronze table.
FILE_TABLES: dict[str, str] = {
    "source_crm/cust_info.csv": "crm_cust_info",
    "source_crm/prd_info.csv": "crm_prd_info",
    "source_crm/sales_details.csv": "crm_sales_details",
    "source_erp/CUST_AZ12.csv": "erp_cust_az12",
    "source_erp/LOC_A101.csv": "erp_loc_a101",
    "source_erp/PX_CAT_G1V2.csv": "erp_px_cat_g1v2",
}

# Which file of an export of the gold star feeds which table.
EXPORT_TABLES: dict[str, str] = {
    "gold.dim_customers.csv": "dim_customers",
    "gold.dim_products.csv": "dim_products",
    "gold.fact_sales.csv": "fact_sales",
}

# Stored gold snapshot tables: country follows last_name, keys are int and
# quantity is smallint.
GOLD_TABLE_SCHEMAS: dict[str, str] = {
    "dim_customers": (
        "customer_key int, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, birthdate date, "
        "create_date date"
    ),
    "dim_products": (
        "product_key int, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, cost int, "
        "product_line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, product_key int, customer_key int, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity smallint, price int"
    ),
}


def struct_type(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def column_specs(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a DDL column list, without a Spark session."""
    specs, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            name, dtype = ddl[start:i].strip().split(None, 1)
            specs.append((name, dtype.strip()))
            start = i + 1
    return specs


def column_names(ddl: str) -> list[str]:
    return [name for name, _ in column_specs(ddl)]
