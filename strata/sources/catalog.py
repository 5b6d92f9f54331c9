"""Warehouse tables in the Spark catalog.

Every table is an external Parquet table whose data lives in its own
folder below ``{warehouse}/_data/{namespace}/{table}/``.  A full refresh
writes the new rows to a fresh folder and only then points the table at
it, so a build or write that fails half way leaves the previous rows in
place (Spark's ``INSERT OVERWRITE`` would have emptied the table first).
Readers of the table, including views over it, follow the switch.  Old
folders are left for the operator to expire.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import checkpoint_root, new_run_id, warehouse_root
from strata.sources.schemas import struct_type

try:
    from py4j.protocol import Py4JJavaError
except ImportError:
    Py4JJavaError = PySparkException

# Errors a failed Spark build or write can surface as.
LOAD_ERRORS = (PySparkException, Py4JJavaError)

LAYERS = ("bronze", "silver", "gold")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespaces(spark: SparkSession, *names: str) -> None:
    """Create the namespaces (default: bronze, silver, gold) when missing."""
    for name in names or LAYERS:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}")


def new_location(spark: SparkSession, table: str, run_id: str | None = None) -> str:
    namespace, name = table.split(".")
    return f"{warehouse_root(spark)}/_data/{namespace}/{name}/{run_id or new_run_id()}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder of the shared checkpoint folder, and read from there."""
    path = f"{checkpoint_root(df.sparkSession)}/staged/{name}-{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _make_way(spark: SparkSession, name: str, kind: str) -> None:
    """Drop ``name`` from the catalog if it is a view where a table is wanted, or the reverse; files stay."""
    if spark.catalog.tableExists(name):
        found = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        if found != kind:
            spark.sql(f"DROP {found} {name}")


def point_table(spark: SparkSession, table: str, location: str, schema: StructType) -> None:
    _make_way(spark, table, "TABLE")
    if spark.catalog.tableExists(table):
        current = spark.table(table).schema
        same = [(f.name, f.dataType.simpleString()) for f in current.fields] == [
            (f.name, f.dataType.simpleString()) for f in schema.fields
        ]
        if same:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote(location)}")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION {_quote(location)}")


def full_refresh(df: DataFrame, table: str, run_id: str | None = None) -> int:
    """Replace the rows of ``table`` with ``df``; returns the rows written.

    The rows are written to a new folder first; the table is switched to
    it only after the write succeeded.  Any error propagates and leaves the
    table as it was.
    """
    spark = df.sparkSession
    ensure_namespaces(spark, table.split(".")[0])
    location = new_location(spark, table, run_id)
    df.write.mode("errorifexists").parquet(location)
    point_table(spark, table, location, df.schema)
    return spark.read.parquet(location).count()


def append_rows(df: DataFrame, table: str) -> int:
    """Append ``df`` to ``table`` (created empty when missing); returns rows appended.

    Nothing is truncated, so running it twice stores every row twice.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        create_empty_table(spark, table, df.schema)
    observed = Observation("appended")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append").insertInto(table)
    return int(observed.get["rows"])


def create_empty_table(spark: SparkSession, table: str, schema: str | StructType,
                       run_id: str | None = None) -> None:
    """Drop ``table`` if it exists and create it empty with ``schema``."""
    ensure_namespaces(spark, table.split(".")[0])
    schema = struct_type(schema) if isinstance(schema, str) else schema
    location = new_location(spark, table, run_id)
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(location)
    _make_way(spark, table, "TABLE")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    point_table(spark, table, location, schema)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent SQL view ``name``."""
    if "." in name:
        ensure_namespaces(spark, name.split(".")[0])
        _make_way(spark, name, "VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def partitioned_store(spark: SparkSession, table: str, schema: StructType, partition: str, location: str | None = None) -> None:
    """Make ``table``, when it is missing, with the columns of ``schema`` and a text column that its rows are stored by."""
    ensure_namespaces(spark, table.split(".")[0])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = _quote(location or new_location(spark, table))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {partition} string) USING parquet PARTITIONED BY ({partition}) LOCATION {location}")


def stored_tables(spark: SparkSession) -> list[str]:
    """Names of all tables in the catalog whose rows lie where this module puts them; views are left out."""
    found = []
    for namespace in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(namespace.name):
            if table.isTemporary or table.tableType == "VIEW":
                continue
            name = f"{namespace.name}.{table.name}"
            details = {row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
            if f"/_data/{namespace.name}/{table.name}/" in details.get("Location", ""):
                found.append(name)
    return found


def rewrite_table(df: DataFrame, table: str) -> None:
    """Replace the rows of an existing table by ``df``, which may read them; a table stored by a column stays so."""
    spark = df.sparkSession
    partition = next((c.name for c in spark.catalog.listColumns(table) if c.isPartition), None)
    if partition is None:
        full_refresh(df, table)
        return
    location = new_location(spark, table)
    df.write.partitionBy(partition).parquet(location)
    schema = df.drop(partition).schema
    spark.sql(f"DROP TABLE {table}")
    partitioned_store(spark, table, schema, partition, location)
    spark.sql(f"MSCK REPAIR TABLE {table}")


def refresh_together(tables: dict[str, DataFrame], namespace: str) -> dict[str, int]:
    """Replace the rows of several tables of ``namespace`` at once; returns the rows of each.

    Every load is stored beside the earlier ones, as a partition of tables in
    ``{namespace}_loads``.  Readers use views on these, which all look up the load to show in one
    table of one row.  Changing that row is a single step of the catalog, so whenever a run
    stops, readers see the old rows of all tables or the new rows of all.
    """
    spark, store, load = next(iter(tables.values())).sparkSession, f"{namespace}_loads", new_run_id()
    ensure_namespaces(spark, namespace, store)
    if not spark.catalog.tableExists(f"{store}.current"):
        create_empty_table(spark, f"{store}.current", "load_id string")
    for name, df in tables.items():
        partitioned_store(spark, f"{store}.{name}", df.schema, "load_id")
        shown = ", ".join(f"`{c}`" for c in df.columns)
        publish_view(spark, f"{namespace}.{name}", f"SELECT {shown} FROM {store}.{name} WHERE load_id = (SELECT max(load_id) FROM {store}.current)")
    rows = {name: append_rows(df.withColumn("load_id", F.lit(load)), f"{store}.{name}") for name, df in tables.items()}
    full_refresh(spark.createDataFrame([(load,)], "load_id string"), f"{store}.current")
    return rows


@dataclass
class LoadResult:
    """Outcome of building and writing one table."""

    layer: str
    table_name: str
    status: str
    rows: int
    seconds: float
    error: str | None = None


def table_rows(spark: SparkSession, table: str) -> int:
    return spark.table(table).count() if spark.catalog.tableExists(table) else 0


def load_isolated(spark: SparkSession, layer: str, name: str, build, write=full_refresh) -> LoadResult:
    """Build and write one table; an error is recorded, not raised.

    ``build`` returns the DataFrame to store.  A failed table keeps its
    previous rows, and the returned row count is what it holds afterwards.
    """
    table, rows = f"{layer}.{name}", None
    started = time.perf_counter()
    try:
        written = write(build(), table)
        # A replaced table holds what was written; one that was added to must be counted.
        rows = written if write is full_refresh else None
        status, error = "loaded", None
    except LOAD_ERRORS as exc:
        status, error = "failed", str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    seconds = time.perf_counter() - started
    return LoadResult(layer, name, status, table_rows(spark, table) if rows is None else rows, seconds, error)
