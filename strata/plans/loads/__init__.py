"""Layer loads: extracts to bronze, bronze to silver, silver to gold.

Every table write is isolated: a table whose build or write fails keeps
its previous rows and is reported as failed while the other tables still
load (see ``strata.sources.catalog``).  Reports are small driver-side
lists (one row per table or file) turned into DataFrames.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import build_dim_customers, build_dim_products, build_fact_sales
from strata.plans.silver import build_silver, silver_builds
from strata.sources.catalog import (
    LOAD_ERRORS,
    LoadResult,
    publish_view,
    append_rows,
    create_empty_table,
    ensure_namespaces,
    full_refresh,
    load_isolated,
    table_rows,
)
from strata.sources.schemas import BRONZE_SCHEMAS, GOLD_TABLE_SCHEMAS, SILVER_SCHEMAS
from strata.sources.tables import enforce_schema, read_bronze, read_bronze_tables, read_table

GOLD_VIEWS = ()
STORED_GOLD_NAMESPACE = "gold_store"

REPORT_SCHEMA = "layer string, table_name string, status string, rows bigint, seconds double"


log = logging.getLogger(__name__)


LOG_SCHEMA = "run int, table_name string, status string, rows bigint, seconds double, error string"


def log_load(spark: SparkSession, name: str, results: list[LoadResult], seconds: float) -> None:
    """Add a run to the table ``load_log.{name}``, and to Python's log.

    There is one row per table and one named 'total', with the run's status, its rows over all tables and its seconds.
    Earlier runs stay as they are.
    """
    table = f"load_log.{name}"
    if not spark.catalog.tableExists(table):
        create_empty_table(spark, table, LOG_SCHEMA)
    run = (spark.table(table).agg(F.max("run")).first()[0] or 0) + 1
    failed = [r for r in results if r.status != "loaded"]
    rows = [(run, r.table_name, r.status, int(r.rows), float(r.seconds), (r.error or "unknown error") if r in failed else None) for r in results]
    rows.append((run, "total", "failed" if failed else "loaded", sum(r[3] for r in rows), float(seconds), None))
    append_rows(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1), table)
    for r in results:
        level = logging.INFO if r.status == "loaded" else logging.ERROR
        log.log(level, "%s load, %s %s: %d rows, %.1f s %s", name, r.table_name, r.status, r.rows, r.seconds, r.error or "")
    log.info("%d tables in %.1f s", len(results), seconds)


@dataclass
class BronzeLoad:
    """Outcome of a bronze load: per-table results and the per-file report."""

    tables: list[LoadResult]
    files: DataFrame
    seconds: float = 0.0


@dataclass
class LayerLoad:
    tables: list[LoadResult] = field(default_factory=list)
    seconds: float = 0.0


def report_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """A load report (layer, table_name, status, rows, seconds) as a DataFrame."""
    rows = [(r.layer, r.table_name, r.status, int(r.rows), float(r.seconds)) for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def ensure_tables(spark: SparkSession, namespace: str, schemas: dict[str, str]) -> None:
    """Create missing tables empty, so a failed first load still leaves a readable table."""
    for table, ddl in schemas.items():
        if not spark.catalog.tableExists(f"{namespace}.{table}"):
            create_empty_table(spark, f"{namespace}.{table}", ddl)


# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------

def run_silver_load(spark: SparkSession, read: Callable[[str], DataFrame], as_of: dt.date | None = None,
                    load_ts: dt.datetime | None = None, namespace: str = "silver", write=full_refresh,
                    strict_dates: bool = True) -> LayerLoad:
    """Build the six silver tables from the bronze tables that ``read`` gives by name, and write each one.

    A bronze table that can't be read fails only the silver tables that need it.
    ``load_ts`` (default: now) stamps every row of the run; ``as_of``
    (default: today) bounds birth dates.  ``write`` replaces each table
    (default) or appends to it.  Without ``strict_dates`` an impossible sales date is
    stored as NULL instead of failing its table.
    """
    ensure_namespaces(spark, namespace)
    ensure_tables(spark, namespace, SILVER_SCHEMAS)
    load_ts = load_ts or dt.datetime.now()
    as_of = as_of or dt.date.today()
    started = time.perf_counter()
    builds = silver_builds(read, as_of, load_ts, strict_dates)
    results = [load_isolated(spark, namespace, table, build, write=write) for table, build in builds.items()]
    load = LayerLoad(results, time.perf_counter() - started)
    log_load(spark, namespace, load.tables, load.seconds)
    return load


def silver_report(spark: SparkSession, load: LayerLoad) -> DataFrame:
    rows = [(r.table_name, r.status, int(r.rows), float(r.seconds)) for r in load.tables]
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint, seconds double")


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the six silver tables from the bronze tables in ``source_dir``."""
    return silver_report(spark, run_silver_load(spark, partial(read_bronze, spark, source_dir)))


def silver_load_log(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Start from empty silver tables and an empty log, load silver ``runs`` times and return the log."""
    for table, ddl in SILVER_SCHEMAS.items():
        create_empty_table(spark, f"silver.{table}", ddl)
    create_empty_table(spark, "load_log.silver", LOG_SCHEMA)
    for _ in range(runs):
        load_silver(spark, source_dir)
    return spark.table("load_log.silver")


def append_silver_load(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    """Start from empty silver tables and append the silver builds ``n`` times.

    Nothing is cleared between runs, so every table ends with ``n``
    copies of its build, each stamped with its own run's load time.
    """
    for table, ddl in SILVER_SCHEMAS.items():
        create_empty_table(spark, f"silver.{table}", ddl)
    for _ in range(n):
        run_silver_load(spark, partial(read_bronze, spark, source_dir), write=append_rows)
    rows = [(table, table_rows(spark, f"silver.{table}")) for table in SILVER_SCHEMAS]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------


def _readable(spark: SparkSession, name: str) -> bool:
    try:
        spark.table(name).count()
        return True
    except LOAD_ERRORS:
        return False


def snapshot_shape(df: DataFrame, name: str) -> DataFrame:
    """Columns in the snapshot-table order and types (narrowing casts raise)."""
    return enforce_schema(df, GOLD_TABLE_SCHEMAS[name])


def materialize_gold_tables(spark: SparkSession, source_dir: str, namespace: str = STORED_GOLD_NAMESPACE,
                            **numbering) -> DataFrame:
    """Store the gold dimensions and fact, built from ``source_dir``'s bronze tables, with the snapshot schemas."""
    silver = build_silver(read_bronze_tables(spark, source_dir), dt.date.today(), dt.datetime.now())
    rows = [(r.table_name, int(r.rows)) for r in store_gold_tables(spark, silver, namespace, **numbering)]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def store_gold_tables(spark: SparkSession, silver: dict[str, DataFrame], namespace: str = STORED_GOLD_NAMESPACE,
                      **numbering) -> list[LoadResult]:
    """Store the star of one set of silver tables.

    The dimensions are written first and the fact is built from the stored
    dimensions, so all three carry the same keys.  If a dimension fails, the
    fact keeps its previous rows too.
    """
    ensure_namespaces(spark, namespace)
    results = []
    results.append(load_isolated(spark, namespace, "dim_customers", lambda: snapshot_shape(build_dim_customers(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], **numbering), "dim_customers")))
    results.append(load_isolated(spark, namespace, "dim_products", lambda: snapshot_shape(build_dim_products(
        silver["crm_prd_info"], silver["erp_px_cat_g1v2"], **numbering), "dim_products")))
    if all(r.status == "loaded" for r in results):
        results.append(load_isolated(spark, namespace, "fact_sales", lambda: snapshot_shape(build_fact_sales(
            silver["crm_sales_details"],
            spark.table(f"{namespace}.dim_products"),
            spark.table(f"{namespace}.dim_customers"),
        ), "fact_sales")))
    else:
        kept = table_rows(spark, f"{namespace}.fact_sales")
        results.append(LoadResult(namespace, "fact_sales", "failed", kept, 0.0, "a dimension failed"))
    return results


# ---------------------------------------------------------------------------
# Namespaces and the whole refresh
# ---------------------------------------------------------------------------

def create_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the namespaces and reset the bronze and silver tables to empty.

    Bronze tables take the schemas of the given tables in ``source_dir``;
    silver adds the load timestamp (and the product category id, and real
    sales dates).  One report row per column of every table.
    """
    ensure_namespaces(spark, "bronze", "silver", "gold")
    rows = []
    for layer, schemas in (("bronze", BRONZE_SCHEMAS), ("silver", SILVER_SCHEMAS)):
        for table, ddl in schemas.items():
            schema = read_table(spark, source_dir, table).schema if layer == "bronze" else ddl
            create_empty_table(spark, f"{layer}.{table}", schema)
            stored = spark.table(f"{layer}.{table}")
            count = stored.count()
            for i, f in enumerate(stored.schema.fields):
                rows.append((layer, table, i + 1, f.name, f.dataType.simpleString(), count))
    return spark.createDataFrame(
        rows, "layer string, table_name string, position int, column_name string, data_type string, rows bigint"
    )


__all__ = [
    "append_silver_load",
    "create_layer_tables",
    "load_silver",
    "materialize_gold_tables",
    "run_silver_load",
]
