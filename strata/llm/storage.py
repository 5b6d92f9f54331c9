"""Shared storage for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import checkpoint_root, new_run_id


#: Rows that Spark hands to Python at once.
BATCH_ROWS = 500


def bound_batches() -> None:
    """Let Spark hand texts to Python a few hundred at a time, for the session.

    Its own default of 10,000 rows suits numbers; that many long texts would fill a worker's memory.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps neither repeat its work nor depend on executors that have since been lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder of its own, not yet made, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{new_run_id()}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, as a Parquet table: each row is computed once and columns can be read alone.

    The table stays in the shared checkpoint folder until that folder is cleared.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
