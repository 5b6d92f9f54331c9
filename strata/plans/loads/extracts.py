"""Jobs that type the delivered CSV extracts held in ``extract_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources import extracts as X
from strata.sources.catalog import full_refresh
from strata.sources.tables import read_table

QUARANTINE = "quarantine.extract_lines"


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "extract_lines")


def read_customer_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.read_extract(_lines(spark, source_dir), "crm_cust_info")


def read_product_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.read_extract(_lines(spark, source_dir), "crm_prd_info")


def read_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.read_extract(_lines(spark, source_dir), "crm_sales_details")


def read_demographics_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.read_extract(_lines(spark, source_dir), "erp_cust_az12")


def read_location_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.read_extract(_lines(spark, source_dir), "erp_loc_a101")


def read_category_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.read_extract(_lines(spark, source_dir), "erp_px_cat_g1v2")


def extract_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the quarantine table with every line that can't be typed; returns its rows."""
    full_refresh(X.extract_rejects(_lines(spark, source_dir)), QUARANTINE)
    return spark.table(QUARANTINE)
