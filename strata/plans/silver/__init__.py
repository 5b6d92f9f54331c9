"""Silver layer: cleaned CRM and ERP tables.

Each ``clean_*`` function is a pure DataFrame-to-DataFrame build; each
``silver_*`` job reads the bronze tables from a folder of Parquet tables,
replaces its silver table and returns the stored rows.  Every silver row carries ``dwh_create_date``, one
timestamp shared by the whole run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.intervals import close_intervals
from strata.operators.joins import not_in
from strata.operators.latest import keep_latest
from strata.sources.catalog import ensure_namespaces, full_refresh
from strata.sources.tables import read_bronze

SOURCE_KEY = "source_prd_key"
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

#: Sales lines with impossible dates, set aside by ``silver_sales_quarantine``.
SALES_QUARANTINE = "quarantine.crm_sales_details"


def load_timestamp(load_ts: dt.datetime | None = None) -> Column:
    """The run's load time as a ``timestamp_ntz`` literal (now when not given)."""
    if load_ts is None:
        return F.localtimestamp()
    return F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _customer_columns() -> list[Column]:
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        C.trim_text("cst_firstname").alias("cst_firstname"),
        C.trim_text("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", C.MARITAL_STATUS_LABELS).alias("cst_marital_status"),
        C.decode("cst_gndr", C.GENDER_LABELS).alias("cst_gndr"),
    ]


def clean_customers(cust: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Newest record per customer id, names trimmed, codes decoded.

    Rows without an id are dropped; a NULL create date counts as newest.
    """
    latest = keep_latest(cust, "cst_id", "cst_create_date", null_is_newest=True)
    return latest.select(*_customer_columns(), "cst_create_date", load_timestamp(load_ts).alias("dwh_create_date"))


def customer_versions(cust: DataFrame) -> DataFrame:
    """Every distinct cleaned record of every customer, with the days it was valid.

    A record ends the day before the customer's next later date.  Those of the newest date are current; a missing
    date is newer than any.  Records of one date share their interval, so the next date is sought among a
    customer's dates, of which there are no more than days in the calendar.
    """
    versions = cust.where("cst_id IS NOT NULL").select(*_customer_columns(), F.col("cst_create_date").alias("valid_from")).distinct()
    dates = cust.where("cst_id IS NOT NULL").select(F.col("cst_id").alias("_id"), F.col("cst_create_date").alias("_from")).distinct()
    later = Window.partitionBy("_id").orderBy(F.col("_from").asc_nulls_last())
    dates = dates.select(
        "_id", "_from", F.date_sub(F.lead("_from").over(later), 1).alias("valid_to"), F.lead(F.lit(False), 1, True).over(later).alias("is_current")
    )
    joined = versions.join(dates, (F.col("cst_id") == F.col("_id")) & F.col("valid_from").eqNullSafe(F.col("_from")))
    return joined.select(*versions.columns, "valid_to", "is_current")


def clean_products(prd: DataFrame, sales: DataFrame | None = None, load_ts: dt.datetime | None = None,
                   keep_source_key: bool = False) -> DataFrame:
    """Product versions with split keys, filled cost, decoded line and rebuilt intervals.

    When ``sales`` is given, a version is kept only if its category id is
    NOT IN the sales product keys (SQL semantics, so one NULL sales key
    removes every version).  Validity intervals are rebuilt per original
    full product key.  ``keep_source_key`` adds that key as
    ``source_prd_key`` for history inspection.
    """
    kept = prd if sales is None else not_in(prd, C.category_id("prd_key"), sales, "sls_prd_key")
    shaped = kept.select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.fill_default("prd_cost", 0).cast("int").alias("prd_cost"),
        C.decode("prd_line", C.PRODUCT_LINE_LABELS).alias("prd_line"),
        "prd_start_dt",
        F.col("prd_key").alias(SOURCE_KEY),
    )
    rebuilt = close_intervals(shaped, key=SOURCE_KEY, start="prd_start_dt", row_id="prd_id", end="prd_end_dt")
    cols = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
    extra = [SOURCE_KEY] if keep_source_key else []
    return rebuilt.select(*cols, load_timestamp(load_ts).alias("dwh_create_date"), *extra)


def clean_sales(sales: DataFrame, load_ts: dt.datetime | None = None, strict_dates: bool = True) -> DataFrame:
    """Sales lines with real dates and repaired amounts; one output row per input row.

    A single projection (no shuffle): every repair reads the raw values.
    An eight-digit date that is no calendar date fails the build, or is read as NULL without ``strict_dates``.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        *[C.int_to_date(c, strict_dates).alias(c) for c in SALES_DATES],
        C.repair_sales(s, q, p).alias("sls_sales"),
        F.col(q).cast("int").alias("sls_quantity"),
        C.repair_price(s, q, p).alias("sls_price"),
        load_timestamp(load_ts).alias("dwh_create_date"),
    )


def clean_demographics(erp: DataFrame, as_of: dt.date | None = None,
                       load_ts: dt.datetime | None = None) -> DataFrame:
    """ERP demographics: id prefix stripped, future birth dates nulled, gender standardised."""
    return erp.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_future_dates("bdate", as_of).alias("bdate"),
        C.decode_synonyms("gen", C.GENDER_SYNONYMS).alias("gen"),
        load_timestamp(load_ts).alias("dwh_create_date"),
    )


def clean_locations(erp: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """ERP locations: separators removed from the id, country standardised."""
    return erp.select(
        C.remove_separator("cid", "-").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
        load_timestamp(load_ts).alias("dwh_create_date"),
    )


def copy_categories(cat: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """The category lookup unchanged, with the load timestamp."""
    return cat.select("id", "cat", "subcat", "maintenance", load_timestamp(load_ts).alias("dwh_create_date"))


def silver_builds(read: Callable[[str], DataFrame], as_of: dt.date | None = None, load_ts: dt.datetime | None = None,
                  strict_dates: bool = True) -> dict[str, Callable[[], DataFrame]]:
    """A build for each silver table; each reads only the bronze tables it needs, when it is called."""
    return {
        "crm_cust_info": lambda: clean_customers(read("crm_cust_info"), load_ts),
        "crm_prd_info": lambda: clean_products(read("crm_prd_info"), read("crm_sales_details"), load_ts),
        "crm_sales_details": lambda: clean_sales(read("crm_sales_details"), load_ts, strict_dates),
        "erp_cust_az12": lambda: clean_demographics(read("erp_cust_az12"), as_of, load_ts),
        "erp_loc_a101": lambda: clean_locations(read("erp_loc_a101"), load_ts),
        "erp_px_cat_g1v2": lambda: copy_categories(read("erp_px_cat_g1v2"), load_ts),
    }


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date | None = None, load_ts: dt.datetime | None = None,
                 strict_dates: bool = True) -> dict[str, DataFrame]:
    """All six silver builds from the six bronze tables, keyed by table name."""
    return {table: build() for table, build in silver_builds(bronze.__getitem__, as_of, load_ts, strict_dates).items()}


def impossible_dates(sales: DataFrame) -> DataFrame:
    """``sales`` with ``reason``: the names of the date columns whose eight digits spell no date, or '' if there are none."""
    return sales.withColumn("reason", F.concat_ws(",", *[F.when(C.is_impossible_date(c), F.lit(c)) for c in SALES_DATES]))


def map_sales_dates(sales: DataFrame) -> DataFrame:
    """What the date conversion makes of every distinct raw date in the three date columns, and how often each occurs."""
    dates = sales.select(F.explode(F.array(*SALES_DATES)).alias("raw_date")).groupBy("raw_date").agg(F.count("*").alias("uses"))
    impossible = C.is_impossible_date("raw_date").alias("impossible")
    return dates.select("raw_date", C.int_to_date("raw_date", strict=False).alias("valid_date"), impossible, "uses")


def publish_date_function(spark: SparkSession) -> None:
    """Offer the conversion of ``yyyymmdd`` numbers to SQL users as ``silver.int_to_date``."""
    ensure_namespaces(spark, "silver")
    spark.sql(f"CREATE OR REPLACE FUNCTION silver.int_to_date(value BIGINT) RETURNS DATE RETURN {C.int_to_date_sql('value')}")


# Jobs over a folder of bronze Parquet tables ------------------------------

def _replaced(df: DataFrame, table: str) -> DataFrame:
    """``df`` as the new rows of the silver table."""
    full_refresh(df, f"silver.{table}")
    return df.sparkSession.table(f"silver.{table}")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(clean_customers(read_bronze(spark, source_dir, "crm_cust_info")), "crm_cust_info")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver.customer_history with every version of every customer."""
    return _replaced(customer_versions(read_bronze(spark, source_dir, "crm_cust_info")), "customer_history")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    products, sales = (read_bronze(spark, source_dir, table) for table in ("crm_prd_info", "crm_sales_details"))
    return _replaced(clean_products(products, sales), "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(clean_sales(read_bronze(spark, source_dir, "crm_sales_details")), "crm_sales_details")


def silver_sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver sales with all lines but those with impossible dates; these go to the quarantine, which is returned."""
    sales = impossible_dates(read_bronze(spark, source_dir, "crm_sales_details"))
    full_refresh(sales.where("reason <> ''"), SALES_QUARANTINE)
    _replaced(clean_sales(sales.where("reason = ''")), "crm_sales_details")
    return spark.table(SALES_QUARANTINE)


def sales_date_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the date conversion as a SQL function and show its result for every raw sales date."""
    publish_date_function(spark)
    return map_sales_dates(read_bronze(spark, source_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return _replaced(clean_demographics(read_bronze(spark, source_dir, "erp_cust_az12"), as_of), "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(clean_locations(read_bronze(spark, source_dir, "erp_loc_a101")), "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(copy_categories(read_bronze(spark, source_dir, "erp_px_cat_g1v2")), "erp_px_cat_g1v2")
