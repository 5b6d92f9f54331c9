"""Reading the warehouse's input tables and describing table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.schemas import BRONZE_SCHEMAS, MAX_TEXT_LENGTH, struct_type


def enforce_schema(df: DataFrame, ddl: str | StructType, max_text: int | None = None) -> DataFrame:
    """Coerce ``df`` to the declared columns and types, by name and in order.

    Casts are ANSI casts: a value that does not fit its type raises.  With
    ``max_text`` set, a text longer than that raises as well, as a
    ``VARCHAR(n)`` column would on insert.
    """
    schema = struct_type(ddl) if isinstance(ddl, str) else ddl
    cols = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if max_text is not None and field.dataType.simpleString() == "string":
            value = F.when(
                F.length(value) > max_text,
                F.raise_error(F.lit(f"value too long for {field.name} (over {max_text} characters)")).cast("string"),
            ).otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table stored as ``{source_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A bronze table from a folder of Parquet tables, in its declared schema."""
    return enforce_schema(read_table(spark, source_dir, name), BRONZE_SCHEMAS[name])


def read_bronze_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_bronze(spark, source_dir, name) for name in BRONZE_SCHEMAS}


def describe_columns(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` for each column of ``df``.

    Built from the schema held by the driver; it has one row per column.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")



__all__ = [
    "MAX_TEXT_LENGTH",
    "describe_columns",
    "enforce_schema",
    "read_bronze",
    "read_bronze_tables",
    "read_table",
]
