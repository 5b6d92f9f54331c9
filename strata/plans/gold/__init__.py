"""Gold layer: the customer and product dimensions and the sales fact.

The builds take silver DataFrames.  Lookups are left joins through
``lookup_join`` (hot and NULL keys salted, strategy chosen by adaptive
execution from measured sizes); surrogate keys come from the distributed
``surrogate_key`` numbering rather than a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import asc, surrogate_key
from strata.plans import silver as silver_jobs
from strata.plans.gold.star import CUSTOMERS, PRODUCTS, SALES
from strata.plans.silver import build_silver
from strata.sources.tables import read_bronze_tables

CUSTOMER_ORDER = [asc("customer_id")]
PRODUCT_ORDER = [asc("start_date"), asc("product_number")]


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                        **numbering) -> DataFrame:
    """Customers enriched with ERP birth date, country and fallback gender.

    Every matching ERP row joins (repeated ids multiply rows); without a
    location row the country is NULL.  ``customer_key`` numbers the rows
    1..N by customer id.
    """
    tables = {"crm_cust_info": customers, "erp_cust_az12": demographics, "erp_loc_a101": locations}
    return surrogate_key(CUSTOMERS.build(tables), "customer_key", CUSTOMER_ORDER, **numbering)


def build_dim_products(products: DataFrame, categories: DataFrame, **numbering) -> DataFrame:
    """Current product versions with category attributes, keyed by start date and number."""
    tables = {"crm_prd_info": products, "erp_px_cat_g1v2": categories}
    return surrogate_key(PRODUCTS.build(tables), "product_key", PRODUCT_ORDER, **numbering)


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales lines with both surrogate keys in place of the natural keys.

    A sale meets the current version of its product whatever its order
    date; misses give NULL keys, repeated dimension keys multiply rows.
    """
    tables = {"crm_sales_details": sales, "dim_products": dim_products, "dim_customers": dim_customers}
    return SALES.build(tables, salt_cols=["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_quantity"])


def build_sales_by_category(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales lines, units and amount per product category and customer country.

    The fact is summed by its keys first, so no key is hot when the sums meet
    the dimensions.  Facts without a key fall into the NULL group.
    """
    sums = fact.groupBy("product_key", "customer_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount")
    )
    joined = sums.join(dim_products.select("product_key", "category"), "product_key", "left")
    joined = joined.join(dim_customers.select("customer_key", "country"), "customer_key", "left")
    return joined.groupBy("category", "country").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("sales_amount"),
    )


def build_gold(silver: dict[str, DataFrame], **numbering) -> dict[str, DataFrame]:
    """The two dimensions and the fact from one set of silver tables."""
    customers = build_dim_customers(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], **numbering
    )
    products = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], **numbering)
    fact = build_fact_sales(silver["crm_sales_details"], products, customers)
    return {"dim_customers": customers, "dim_products": products, "fact_sales": fact}


def silver_from_bronze(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    return build_silver(read_bronze_tables(spark, source_dir), as_of)


# Jobs over a folder of bronze Parquet tables ------------------------------


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = build_gold(silver_from_bronze(spark, source_dir))
    return build_sales_by_category(gold["fact_sales"], gold["dim_products"], gold["dim_customers"])
