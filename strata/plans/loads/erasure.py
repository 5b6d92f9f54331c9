"""Erasing one person's data from every table of the warehouse.

The person's records go; their sales stay in all figures, without a customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.plans.loads import STORED_GOLD_NAMESPACE, run_publish_gold, run_silver_load, store_gold_tables
from strata.sources.catalog import full_refresh, rewrite_table, staged, stored_tables
from strata.sources.schemas import BRONZE_SCHEMAS
from strata.sources.tables import read_bronze_tables

#: Columns that hold a customer's id or number, whatever the table.
ID_COLUMNS, NUMBER_COLUMNS = ("cst_id", "customer_id"), ("cst_key", "customer_number", "cid")
#: The id on a sales line.
SALES_ID = "sls_cust_id"


def plain_number(number: str) -> Column:
    """A customer number as all systems would write it: upper case, without '-', outer spaces and a leading NAS; NULL if nothing is left."""
    return F.nullif(C.strip_prefix(F.upper(F.trim(C.remove_separator(number, "-"))), "NAS"), F.lit(""))


@dataclass(frozen=True)
class Person:
    """A customer id and the plain numbers that the CRM knows it by; a few rows, stored once."""

    cst_id: int
    numbers: DataFrame

    @classmethod
    def find(cls, customers: DataFrame, cst_id: int) -> Person:
        numbers = customers.where(F.col("cst_id") == cst_id).select(plain_number("cst_key").alias("_number"))
        return cls(cst_id, staged(numbers.where("_number IS NOT NULL").distinct(), "erased-numbers"))

    def mark(self, rows: DataFrame) -> DataFrame | None:
        """``rows`` with ``_theirs``: whether a row is about the person.  None for a table without customers.

        The id decides.  Rows without one, and tables without ids, go by the number.
        """
        own_id = next((F.col(c) for c in ID_COLUMNS if c in rows.columns), None)
        number = next((c for c in NUMBER_COLUMNS if c in rows.columns), None)
        if number:
            rows = rows.join(self.numbers, plain_number(number) == F.col("_number"), "left")
            theirs = F.col("_number").isNotNull()
            if own_id is not None:
                theirs = F.coalesce(own_id == self.cst_id, theirs)
        elif own_id is not None or SALES_ID in rows.columns:
            theirs = F.coalesce((F.col(SALES_ID) if own_id is None else own_id) == self.cst_id, F.lit(False))
        elif {"dimension", "natural_key"} <= set(rows.columns):
            theirs = F.coalesce((F.col("dimension") == "customer") & (F.col("natural_key") == str(self.cst_id)), F.lit(False))
        else:
            return None
        return rows.withColumn("_theirs", theirs).drop("_number")


def without_person(marked: DataFrame) -> DataFrame:
    """Marked rows without the person.  Sales lines and given surrogate keys stay, but no longer say whose they are."""
    kept = next((c for c in (SALES_ID, "natural_key") if c in marked.columns), None)
    if kept:
        return marked.withColumn(kept, F.when(~F.col("_theirs"), F.col(kept))).drop("_theirs")
    return marked.where(~F.col("_theirs")).drop("_theirs")


def erase_from_warehouse(spark: SparkSession, bronze: dict[str, DataFrame], cst_id: int) -> DataFrame:
    """Replace the bronze tables by ``bronze`` without the person, and rebuild silver and gold from them.

    All other stored tables, old silver ones included, lose the person first, so a rebuild that fails and leaves a table as
    it was brings nobody back.  Streams must not run meanwhile.  What stays is outside the catalog's reach: the delivered
    files, lines that could not be typed, and the folders of earlier loads, which are the operator's to expire.
    """
    person = Person.find(bronze["crm_cust_info"], cst_id)
    for table in stored_tables(spark):
        marked = person.mark(spark.table(table))
        if marked is not None and not marked.where("_theirs").isEmpty():
            rewrite_table(without_person(marked), table)

    report = []
    for table, rows in bronze.items():
        marked = person.mark(rows)
        if marked is None:
            full_refresh(rows, f"bronze.{table}")
            continue
        # The person's rows are counted while the others are written, in one pass over the table.
        found = Observation()
        left = full_refresh(without_person(marked.observe(found, F.count_if("_theirs").alias("theirs"))), f"bronze.{table}")
        theirs = found.get["theirs"]
        report.append((table, 0, theirs, left) if SALES_ID in rows.columns else (table, theirs, 0, left))

    run_silver_load(spark, lambda table: spark.table(f"bronze.{table}"), strict_dates=False)
    run_publish_gold(spark)
    if spark.catalog.tableExists(f"{STORED_GOLD_NAMESPACE}.dim_customers"):
        store_gold_tables(spark, {table: spark.table(f"silver.{table}") for table in BRONZE_SCHEMAS})
    return spark.createDataFrame(report, "table_name string, erased bigint, detached bigint, rows bigint")


def erase_customer(spark: SparkSession, source_dir: str, cst_id: int = 100007) -> DataFrame:
    """Load the warehouse from ``source_dir`` without one customer; returns what was erased from each table."""
    return erase_from_warehouse(spark, read_bronze_tables(spark, source_dir), cst_id)
