"""Streaming upsert of the silver customer table.

The table is stored in parts, by a hash of the customer id.  Each micro-batch is cleaned,
reduced to the newest record per customer and merged into the parts that its customers
belong to; all others stay untouched.  New parts are written beside the old ones, and one
row names the parts that readers see, so a failed batch changes nothing.

A batch that Spark hands over again (after a stop between the write and the stream's own
commit) merges the same rows again; keeping the newest row makes that harmless.  Earlier
parts are never removed by the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.latest import keep_latest
from strata.plans.silver import clean_customers
from strata.session import new_run_id
from strata.sources.catalog import append_rows, create_empty_table, full_refresh, partitioned_store, publish_view
from strata.sources.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS, column_names, struct_type
from strata.streaming.common import checkpoint_location, read_stream, run_until_drained, table_files

CUSTOMER_DDL = BRONZE_SCHEMAS["crm_cust_info"]
#: Parts of the table; a batch rewrites those that it touches.
PARTS = 256


def merge_newest(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Per customer id, the newer of the stored and the arriving rows."""
    return keep_latest(current.unionByName(arriving), "cst_id", "cst_create_date", null_is_newest=True)


def _store(table: str) -> tuple[str, str]:
    """Names of the table of all parts ever written and of that of the current ones."""
    namespace, name = table.split(".")
    return f"{namespace}_parts.{name}", f"{namespace}_parts.{name}_current"


def merge_rows(spark: SparkSession, table: str, arriving: DataFrame) -> None:
    """Merge cleaned customers, which may repeat an id, into the parts they belong to."""
    store, current = _store(table)
    run, part = new_run_id(), F.pmod(F.xxhash64("cst_id"), F.lit(PARTS)).cast("int")
    touched = {row[0] for row in arriving.select(part).distinct().collect()}
    if not touched:
        return
    versions = dict(spark.table(current).first()["parts"])
    before = spark.table(store).where(F.col("version").isin([versions[p] for p in touched if p in versions])).drop("version")
    merged = merge_newest(before, arriving).withColumn("version", F.concat(part.cast("string"), F.lit(f"-{run}")))
    append_rows(merged.repartition("version"), store)
    versions |= {p: f"{p}-{run}" for p in touched}
    full_refresh(spark.createDataFrame([(versions,)], "parts map<int,string>"), current)


def prepare_table(spark: SparkSession, table: str) -> None:
    """Store ``table`` in parts, with the rows that it holds already; it is made when missing."""
    store, current = _store(table)
    exists = spark.catalog.tableExists(table)
    if exists and spark.catalog.getTable(table).tableType == "VIEW":
        return
    partitioned_store(spark, store, struct_type(SILVER_SCHEMAS["crm_cust_info"]), "version")
    create_empty_table(spark, current, "parts map<int,string>")
    full_refresh(spark.createDataFrame([({},)], "parts map<int,string>"), current)
    if exists:
        merge_rows(spark, table, spark.table(table))
    shown = ", ".join(column_names(SILVER_SCHEMAS["crm_cust_info"]))
    publish_view(spark, table, f"SELECT {shown} FROM {store} WHERE array_contains((SELECT map_values(max_by(parts, size(parts))) FROM {current}), version)")


def start_latest_customers_stream(spark: SparkSession, source_path: str, table: str = "silver.crm_cust_info",
                                  name: str = "stream_latest_customers", max_files_per_trigger: int | None = None):
    """Start the upsert stream into ``table``: created empty when missing, else merged into as it is."""
    prepare_table(spark, table)
    records = read_stream(spark, source_path, CUSTOMER_DDL, max_files_per_trigger).where(F.col("cst_id").isNotNull())
    return (
        records.writeStream.foreachBatch(lambda batch, _: merge_rows(spark, table, clean_customers(batch)))
        .option("checkpointLocation", checkpoint_location(spark, name, source_path))
        .trigger(availableNow=True)
        .start()
    )


def stream_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``source_dir``'s CRM customer records into silver; returns the table."""
    table = "silver.crm_cust_info"
    run_until_drained(start_latest_customers_stream(spark, table_files(source_dir, "crm_cust_info"), table))
    return spark.table(table)
