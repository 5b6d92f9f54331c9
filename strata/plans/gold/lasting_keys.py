"""Surrogate keys that customers and products keep for good.

The keys of the gold views are numbered anew on every read, so a new customer moves those of others.
Here every key that was ever given stays in a table, and a load only adds keys for members that have none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.numbering import SortKey, asc, dense_number
from strata.sources.catalog import append_rows, create_empty_table
from strata.sources.tables import read_bronze

KEY_TABLE = "gold_keys.surrogate_keys"
KEY_SCHEMA = "dimension string, natural_key string, surrogate_key bigint, load int"

#: The job's first load sees what was known at the end of this day.
FIRST_CUTOFF = dt.date(2021, 12, 31)


def customer_members(customers: DataFrame) -> DataFrame:
    """Every customer id once."""
    ids = customers.where("cst_id IS NOT NULL").select("cst_id").distinct()
    return ids.select(F.col("cst_id").cast("string").alias("natural_key"), "cst_id")


def product_members(products: DataFrame) -> DataFrame:
    """Every product number once, with its latest start date; a missing date is the latest of all."""
    starts = products.where("prd_key IS NOT NULL").groupBy(C.product_number("prd_key").alias("natural_key"))
    return starts.agg(F.when(F.count("*") == F.count("prd_start_dt"), F.max("prd_start_dt")).alias("latest_start"))


def add_new_keys(members: DataFrame, dimension: str, order_by: list[SortKey], load: int, table: str = KEY_TABLE) -> int:
    """Give each member without a stored key the next free one, in the given order; returns how many are new.

    Keys that are stored stay as they are, so a load that is repeated adds nothing.  Only one load may run at a time.
    """
    stored = members.sparkSession.table(table).where(F.col("dimension") == dimension)
    highest = stored.agg(F.max("surrogate_key")).first()[0] or 0
    new = dense_number(members.join(stored.select("natural_key"), "natural_key", "left_anti"), "place", order_by)
    keys = new.select(F.lit(dimension).alias("dimension"), "natural_key", (F.col("place") + highest).alias("surrogate_key"), F.lit(load).alias("load"))
    return append_rows(keys, table)


def load_keys(customers: DataFrame, products: DataFrame, load: int, table: str = KEY_TABLE) -> None:
    """Add keys for all customers and products that are new in these raw tables."""
    add_new_keys(customer_members(customers), "customer", [asc("cst_id")], load, table)
    add_new_keys(product_members(products), "product", [asc("latest_start"), asc("natural_key")], load, table)


def lasting_surrogate_keys(spark: SparkSession, source_dir: str, cutoff: dt.date = FIRST_CUTOFF) -> DataFrame:
    """Start without keys, load what was known at ``cutoff``, then load everything; returns the stored keys."""
    customers, products = read_bronze(spark, source_dir, "crm_cust_info"), read_bronze(spark, source_dir, "crm_prd_info")
    create_empty_table(spark, KEY_TABLE, KEY_SCHEMA)
    load_keys(customers.where(F.col("cst_create_date") <= cutoff), products.where(F.col("prd_start_dt") <= cutoff), load=1)
    load_keys(customers, products, load=2)
    return spark.table(KEY_TABLE)
