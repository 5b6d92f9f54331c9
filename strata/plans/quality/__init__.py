"""Data-quality checks over the bronze tables (and silver/gold where noted).

Each ``*_check`` style builder takes DataFrames and returns the rows a
data steward inspects; each job of the same name reads the tables from a
folder of Parquet tables.  ``run_quality_checks`` runs the whole bronze
check script and counts what every inspection returns, as one Spark job
graph (a union of per-check counts).

Some checks use the check script's own decoding rules ('Unknown' instead
of 'N/A', a wider list of US spellings, untrimmed pass-through); those
differ from the silver load on purpose and live in
``strata.functions.cleanse`` as ``audit_*`` and ``preview_label``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.aggregates import distinct_values, key_violations
from strata.operators.joins import anti_join, hot_keys, lookup_join, not_in
from strata.operators.latest import keep_latest, lookup_by_key
from strata.operators.numbering import rank_versions
from strata.plans.gold import build_gold
from strata.plans.silver import (
    SOURCE_KEY,
    build_silver,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    copy_categories,
)
from strata.sources.schemas import column_names, BRONZE_SCHEMAS
from strata.sources.tables import describe_columns as describe_df
from strata.sources.tables import read_bronze, read_bronze_tables, read_table

CUSTOMER_COLUMNS = column_names(BRONZE_SCHEMAS["crm_cust_info"])
SALES_COLUMNS = column_names(BRONZE_SCHEMAS["crm_sales_details"])

# Plausible birth dates according to the check script (both bounds valid).
BIRTHDATE_BOUNDS = (dt.date(1924, 2, 1), dt.date(2025, 3, 2))
# Plausible ship dates as yyyymmdd numbers (both bounds valid).
SHIP_DATE_BOUNDS = (19000101, 20500101)
# Examples used by the lookup checks when no value is given.
DEFAULT_CUSTOMER_ID = 100007
DEFAULT_PRODUCT_KEY = "CL-HN-HN-P00000001-44"


# ---------------------------------------------------------------------------
# Predicates shared by the row checks and the one-pass flags
# ---------------------------------------------------------------------------

def measure_issue(s: str = "sls_sales", q: str = "sls_quantity", p: str = "sls_price") -> Column:
    """Sales != quantity * price (signs kept), or a NULL, zero or negative value."""
    s, q, p = F.col(s), F.col(q), F.col(p)
    return (
        (s.cast("long") != q.cast("long") * p.cast("long"))
        | s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0)
    )


def nonpositive_date(c: str) -> Column:
    return F.col(c) <= 0


def bad_length_date(c: str) -> Column:
    return C.number_text_length(c) != 8


def ship_date_out_of_bounds(c: str = "sls_ship_dt") -> Column:
    lo, hi = SHIP_DATE_BOUNDS
    return bad_length_date(c) | (F.col(c) < lo) | (F.col(c) > hi)


def ordered_after(first: str, *later: str) -> Column:
    cond = None
    for c in later:
        term = F.col(first) > F.col(c)
        cond = term if cond is None else cond | term
    return cond


def _true(cond: Column) -> Column:
    """A predicate as a definite boolean: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


# ---------------------------------------------------------------------------
# CRM customers
# ---------------------------------------------------------------------------

def check_customer_key_violations(cust: DataFrame) -> DataFrame:
    return key_violations(cust, "cst_id", "row_count")


def check_customer_rows_by_id(cust: DataFrame, cst_id=DEFAULT_CUSTOMER_ID) -> DataFrame:
    return lookup_by_key(cust, "cst_id", cst_id)


def check_customer_version_ranks(cust: DataFrame, **numbering) -> DataFrame:
    return rank_versions(cust.select(*CUSTOMER_COLUMNS), "cst_id", "cst_create_date", "flag_last", **numbering)


def check_customer_latest_rows(cust: DataFrame) -> DataFrame:
    latest = keep_latest(cust.select(*CUSTOMER_COLUMNS), "cst_id", "cst_create_date", null_is_newest=True)
    return latest.withColumn("flag_last", F.lit(1).cast("long"))


def check_customer_name_whitespace(cust: DataFrame) -> DataFrame:
    return cust.where(C.differs_from_trim("cst_firstname"))


def check_customer_gender_values(cust: DataFrame) -> DataFrame:
    return cust.select("cst_gndr").distinct()


def check_preview_gender_decode(cust: DataFrame) -> DataFrame:
    return cust.select(
        "cst_gndr",
        C.preview_label("cst_gndr", C.GENDER_LABELS, "exact").alias("exact_label"),
        C.preview_label("cst_gndr", C.GENDER_LABELS, "upper").alias("upper_label"),
        C.preview_label("cst_gndr", C.GENDER_LABELS, "trimmed").alias("trimmed_label"),
    )


def check_preview_marital_decode(cust: DataFrame) -> DataFrame:
    return cust.select(
        "cst_marital_status",
        C.preview_label("cst_marital_status", C.MARITAL_STATUS_LABELS, "trimmed").alias(
            "standardized_marital_status"
        ),
    )


# ---------------------------------------------------------------------------
# ERP customers
# ---------------------------------------------------------------------------

def check_orphan_demographics(erp: DataFrame, silver_customers: DataFrame) -> DataFrame:
    shaped = erp.select("cid", C.strip_prefix("cid", "NAS").alias("transformed_cid"), "bdate", "gen")
    return not_in(shaped, "transformed_cid", silver_customers, "cst_key")


def check_orphan_locations(erp: DataFrame, silver_customers: DataFrame) -> DataFrame:
    shaped = erp.select("cid", C.remove_separator("cid", "-").alias("cleaned_cid"), "cntry")
    return not_in(shaped, "cleaned_cid", silver_customers, "cst_key")


def check_birthdate_out_of_range(erp: DataFrame) -> DataFrame:
    lo, hi = BIRTHDATE_BOUNDS
    return erp.where((F.col("bdate") < F.lit(lo)) | (F.col("bdate") > F.lit(hi))).select("bdate", "gen")


def check_gender_mapping_audit(erp: DataFrame) -> DataFrame:
    return erp.select("gen").distinct().select("gen", C.audit_gender_label("gen").alias("standardized_gen"))


def check_country_mapping_audit(erp: DataFrame) -> DataFrame:
    return erp.select("cntry").distinct().select(
        "cntry", C.audit_country_label("cntry").alias("standardized_cntry")
    )


def check_erp_duplicate_ids(silver_demographics: DataFrame, silver_locations: DataFrame) -> DataFrame:
    demo = key_violations(silver_demographics, "cid", "row_count").select(
        F.lit("erp_cust_az12").alias("table_name"), "cid", "row_count"
    )
    loc = key_violations(silver_locations, "cid", "row_count").select(
        F.lit("erp_loc_a101").alias("table_name"), "cid", "row_count"
    )
    return demo.unionByName(loc)


def check_customer_gender_conflicts(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    ci = silver_customers.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"))
    ca = silver_demographics.select(F.col("cid").alias("_ca_cid"), F.col("gen").alias("erp_gender"))
    joined = ci.join(ca, F.col("cst_key") == F.col("_ca_cid"), "inner")
    return joined.where(
        (F.col("crm_gender") != C.NOT_AVAILABLE)
        & (F.col("erp_gender") != C.NOT_AVAILABLE)
        & (F.col("crm_gender") != F.col("erp_gender"))
    ).select("cst_id", "cst_key", "crm_gender", "erp_gender")


# ---------------------------------------------------------------------------
# Product categories and products
# ---------------------------------------------------------------------------

def check_category_whitespace(cat: DataFrame) -> DataFrame:
    cond = (
        _true(C.differs_from_trim("cat"))
        | _true(C.differs_from_trim("subcat"))
        | _true(C.differs_from_trim("maintenance"))
    )
    return cat.where(cond).select("cat", "subcat", "maintenance").distinct()


def check_category_values(cat: DataFrame) -> DataFrame:
    return distinct_values(cat, ["cat", "subcat", "maintenance"], "column_name", "value")


def check_orphan_product_categories(silver_products: DataFrame, silver_categories: DataFrame) -> DataFrame:
    return anti_join(silver_products, "cat_id", silver_categories, "id").select("prd_id", "cat_id", "prd_key")


def check_product_open_version_violations(products_with_source_key: DataFrame) -> DataFrame:
    grouped = products_with_source_key.groupBy(F.col(SOURCE_KEY).alias("prd_key")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("prd_end_dt").isNull(), F.lit(1))).alias("open_versions"),
    )
    return grouped.where(F.col("open_versions") != 1)


def check_product_version_history(products_with_source_key: DataFrame, key: str = DEFAULT_PRODUCT_KEY) -> DataFrame:
    return (
        products_with_source_key.where(F.col(SOURCE_KEY) == F.lit(key))
        .select("prd_id", "prd_start_dt", "prd_end_dt", "prd_cost", "prd_line")
        .orderBy(F.asc_nulls_last("prd_start_dt"), F.asc("prd_id"))
    )


# ---------------------------------------------------------------------------
# Sales lines
# ---------------------------------------------------------------------------

def check_sales_measure_anomalies(sales: DataFrame) -> DataFrame:
    return (
        sales.where(measure_issue())
        .select("sls_sales", "sls_quantity", "sls_price")
        .distinct()
        .orderBy(*[F.asc_nulls_last(c) for c in ("sls_sales", "sls_quantity", "sls_price")])
    )


def check_sales_repair_preview(sales: DataFrame) -> DataFrame:
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    flagged = measure_issue() | (F.col(p) > F.col(s)) | (F.col(q) > F.col(s))
    return (
        sales.where(flagged)
        .select(
            F.col(s).alias("old_sales"),
            F.col(q).alias("sls_quantity"),
            F.col(p).alias("old_price"),
            C.repair_price_abs(s, q, p).alias("sls_price"),
            C.repair_sales_abs(s, q, p).alias("sls_sales"),
        )
        .distinct()
        .orderBy(*[F.asc_nulls_last(c) for c in ("sls_sales", "sls_quantity", "sls_price")])
    )


def check_order_number_whitespace(sales: DataFrame) -> DataFrame:
    return sales.where(C.differs_from_trim("sls_ord_num"))


def check_orphan_sales_products(sales: DataFrame, prd: DataFrame) -> DataFrame:
    numbers = prd.select(C.product_number("prd_key").alias("_product_number"))
    return not_in(sales, "sls_prd_key", numbers, "_product_number")


def check_orphan_sales_customers(sales: DataFrame, silver_customers: DataFrame) -> DataFrame:
    return anti_join(sales, "sls_cust_id", silver_customers, "cst_id")


def check_nonpositive_order_dates(sales: DataFrame) -> DataFrame:
    return sales.where(nonpositive_date("sls_order_dt")).select(C.zero_as_null("sls_order_dt").alias("sls_order_dt"))


def check_bad_length_order_dates(sales: DataFrame) -> DataFrame:
    return sales.where(bad_length_date("sls_order_dt")).select(C.zero_as_null("sls_order_dt").alias("sls_order_dt"))


def check_ship_date_bounds(sales: DataFrame) -> DataFrame:
    return sales.where(ship_date_out_of_bounds()).select(C.zero_as_null("sls_ship_dt").alias("sls_ship_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    return sales.where(ordered_after("sls_order_dt", "sls_ship_dt", "sls_due_dt"))


def check_ship_after_due(sales: DataFrame) -> DataFrame:
    return sales.where(ordered_after("sls_ship_dt", "sls_due_dt"))


def check_sales_quality_flags(sales: DataFrame) -> DataFrame:
    """Every sales line with one definite flag per line-level check."""
    return sales.select(
        *SALES_COLUMNS,
        _true(measure_issue()).alias("measure_issue"),
        (_true(nonpositive_date("sls_order_dt")) | _true(bad_length_date("sls_order_dt"))).alias("order_date_issue"),
        _true(ship_date_out_of_bounds()).alias("ship_date_issue"),
        _true(ordered_after("sls_order_dt", "sls_ship_dt", "sls_due_dt")).alias("date_order_issue"),
        _true(ordered_after("sls_ship_dt", "sls_due_dt")).alias("ship_after_due"),
        _true(C.differs_from_trim("sls_ord_num")).alias("untrimmed_order_number"),
    )


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------

def check_dim_natural_key_violations(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    def repeated(df: DataFrame, key: str, name: str) -> DataFrame:
        return (
            df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("natural_key"), "rows")
        )

    return repeated(dim_customers, "customer_id", "customers").unionByName(
        repeated(dim_products, "product_number", "products")
    )


def check_surrogate_keys(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    def summary(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("dimension"),
            F.count(F.lit(1)).alias("rows"),
            F.min(key).cast("long").alias("min_key"),
            F.max(key).cast("long").alias("max_key"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
        )

    return summary(dim_customers, "customer_key", "customers").unionByName(
        summary(dim_products, "product_key", "products")
    )


def check_fact_reconciliation(silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Line and fact counts in one aggregation over the union of both tables."""
    lines = silver_sales.select(
        F.lit(1).alias("_sale"), F.lit(0).alias("_fact"), F.lit(0).alias("_np"), F.lit(0).alias("_nc")
    )
    facts = fact.select(
        F.lit(0).alias("_sale"),
        F.lit(1).alias("_fact"),
        F.col("product_key").isNull().cast("int").alias("_np"),
        F.col("customer_key").isNull().cast("int").alias("_nc"),
    )
    totals = lines.unionByName(facts).agg(
        F.coalesce(F.sum("_sale"), F.lit(0)).cast("long").alias("sales_rows"),
        F.coalesce(F.sum("_fact"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.sum("_np"), F.lit(0)).cast("long").alias("no_product"),
        F.coalesce(F.sum("_nc"), F.lit(0)).cast("long").alias("no_customer"),
    )
    return totals.withColumn("extra_rows", F.col("fact_rows") - F.col("sales_rows"))


def check_fact_orphan_keys(silver_sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    products = dim_products.select(F.col("product_number").alias("_pn")).distinct().withColumn("_has_p", F.lit(True))
    customers = dim_customers.select(F.col("customer_id").alias("_ci")).distinct().withColumn("_has_c", F.lit(True))
    salt = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_quantity"]
    looked = lookup_join(silver_sales, products, "sls_prd_key", "_pn", salt_cols=salt,
                         hot=hot_keys(silver_sales, "sls_prd_key", sample_cols=salt))
    looked = lookup_join(looked, customers, "sls_cust_id", "_ci", salt_cols=salt,
                         hot=hot_keys(silver_sales, "sls_cust_id", sample_cols=salt))
    return looked.select(
        F.col("sls_ord_num").alias("order_number"),
        "sls_prd_key",
        "sls_cust_id",
        F.col("sls_order_dt").alias("order_date"),
        F.col("_has_p").isNull().alias("missing_product"),
        F.col("_has_c").isNull().alias("missing_customer"),
    ).where(F.col("missing_product") | F.col("missing_customer"))


# ---------------------------------------------------------------------------
# Jobs over a folder of bronze Parquet tables
# ---------------------------------------------------------------------------

def _bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_bronze(spark, source_dir, name)


def _silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_customers(_bronze(spark, source_dir, "crm_cust_info"))


def _products_with_source_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_products(
        _bronze(spark, source_dir, "crm_prd_info"),
        _bronze(spark, source_dir, "crm_sales_details"),
        keep_source_key=True,
    )


def customer_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_customer_key_violations(_bronze(spark, source_dir, "crm_cust_info"))


def customer_rows_by_id(spark: SparkSession, source_dir: str, cst_id=DEFAULT_CUSTOMER_ID) -> DataFrame:
    return check_customer_rows_by_id(_bronze(spark, source_dir, "crm_cust_info"), cst_id)


def customer_version_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_customer_version_ranks(_bronze(spark, source_dir, "crm_cust_info"))


def customer_latest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_customer_latest_rows(_bronze(spark, source_dir, "crm_cust_info"))


def customer_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_customer_name_whitespace(_bronze(spark, source_dir, "crm_cust_info"))


def customer_gender_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_customer_gender_values(_bronze(spark, source_dir, "crm_cust_info"))


def preview_gender_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_preview_gender_decode(_bronze(spark, source_dir, "crm_cust_info"))


def preview_marital_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_preview_marital_decode(_bronze(spark, source_dir, "crm_cust_info"))


def orphan_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_orphan_demographics(_bronze(spark, source_dir, "erp_cust_az12"), _silver_customers(spark, source_dir))


def orphan_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_orphan_locations(_bronze(spark, source_dir, "erp_loc_a101"), _silver_customers(spark, source_dir))


def birthdate_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_birthdate_out_of_range(_bronze(spark, source_dir, "erp_cust_az12"))


def gender_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_gender_mapping_audit(_bronze(spark, source_dir, "erp_cust_az12"))


def country_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_country_mapping_audit(_bronze(spark, source_dir, "erp_loc_a101"))


def erp_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_erp_duplicate_ids(
        clean_demographics(_bronze(spark, source_dir, "erp_cust_az12")),
        clean_locations(_bronze(spark, source_dir, "erp_loc_a101")),
    )


def customer_gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_customer_gender_conflicts(
        _silver_customers(spark, source_dir), clean_demographics(_bronze(spark, source_dir, "erp_cust_az12"))
    )


def category_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_category_whitespace(_bronze(spark, source_dir, "erp_px_cat_g1v2"))


def category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_category_values(_bronze(spark, source_dir, "erp_px_cat_g1v2"))


def orphan_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    products = clean_products(_bronze(spark, source_dir, "crm_prd_info"), _bronze(spark, source_dir, "crm_sales_details"))
    return check_orphan_product_categories(products, copy_categories(_bronze(spark, source_dir, "erp_px_cat_g1v2")))


def product_open_version_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_product_open_version_violations(_products_with_source_key(spark, source_dir))


def product_version_history(spark: SparkSession, source_dir: str, key: str = DEFAULT_PRODUCT_KEY) -> DataFrame:
    return check_product_version_history(_products_with_source_key(spark, source_dir), key)


def sales_measure_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_sales_measure_anomalies(_bronze(spark, source_dir, "crm_sales_details"))


def sales_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_sales_repair_preview(_bronze(spark, source_dir, "crm_sales_details"))


def order_number_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_order_number_whitespace(_bronze(spark, source_dir, "crm_sales_details"))


def orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_orphan_sales_products(
        _bronze(spark, source_dir, "crm_sales_details"), _bronze(spark, source_dir, "crm_prd_info")
    )


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_orphan_sales_customers(
        _bronze(spark, source_dir, "crm_sales_details"), _silver_customers(spark, source_dir)
    )


def nonpositive_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_nonpositive_order_dates(_bronze(spark, source_dir, "crm_sales_details"))


def bad_length_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_bad_length_order_dates(_bronze(spark, source_dir, "crm_sales_details"))


def ship_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_ship_date_bounds(_bronze(spark, source_dir, "crm_sales_details"))


def sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_sales_date_order(_bronze(spark, source_dir, "crm_sales_details"))


def ship_after_due(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_ship_after_due(_bronze(spark, source_dir, "crm_sales_details"))


def sales_quality_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_sales_quality_flags(_bronze(spark, source_dir, "crm_sales_details"))


def describe_columns(spark: SparkSession, source_dir: str, table: str = "crm_cust_info") -> DataFrame:
    return describe_df(read_table(spark, source_dir, table))


def _gold(spark: SparkSession, source_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    silver = build_silver(read_bronze_tables(spark, source_dir))
    return silver, build_gold(silver)


def dim_natural_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    _, gold = _gold(spark, source_dir)
    return check_dim_natural_key_violations(gold["dim_customers"], gold["dim_products"])


def surrogate_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    _, gold = _gold(spark, source_dir)
    return check_surrogate_keys(gold["dim_customers"], gold["dim_products"])


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    silver, gold = _gold(spark, source_dir)
    return check_fact_reconciliation(silver["crm_sales_details"], gold["fact_sales"])


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    silver, gold = _gold(spark, source_dir)
    return check_fact_orphan_keys(silver["crm_sales_details"], gold["dim_products"], gold["dim_customers"])


# ---------------------------------------------------------------------------
# The whole bronze check script
# ---------------------------------------------------------------------------

BRONZE_CHECKS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "customer_key_violations": customer_key_violations,
    "customer_name_whitespace": customer_name_whitespace,
    "customer_gender_values": customer_gender_values,
    "preview_gender_decode": preview_gender_decode,
    "preview_marital_decode": preview_marital_decode,
    "sales_measure_anomalies": sales_measure_anomalies,
    "sales_repair_preview": sales_repair_preview,
    "order_number_whitespace": order_number_whitespace,
    "orphan_sales_products": orphan_sales_products,
    "nonpositive_order_dates": nonpositive_order_dates,
    "bad_length_order_dates": bad_length_order_dates,
    "ship_date_bounds": ship_date_bounds,
    "sales_date_order": sales_date_order,
    "orphan_demographics": orphan_demographics,
    "birthdate_out_of_range": birthdate_out_of_range,
    "gender_mapping_audit": gender_mapping_audit,
    "orphan_locations": orphan_locations,
    "country_mapping_audit": country_mapping_audit,
    "category_whitespace": category_whitespace,
    "category_values": category_values,
}


def count_check_rows(results: dict[str, DataFrame]) -> DataFrame:
    """``check_name, rows`` for each check result, as one union of counts."""
    counted = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check_name"), "rows")
        for name, df in results.items()
    ]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every inspection of the bronze check script."""
    return count_check_rows({name: job(spark, source_dir) for name, job in BRONZE_CHECKS.items()})
