"""Streaming ingest of CSV deliveries held as lines of text.

Each arriving line is typed once, by the rules of the batch load, and appended to a
store of typed lines.  The bronze tables are views on the store: they show
the records of all files without a bad line.  So it doesn't matter when a line comes.  A late
good line adds its record, and a late bad line takes the records of its file
back, without rewriting anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.loads.extracts import QUARANTINE
from strata.sources import extracts as X
from strata.sources.catalog import create_empty_table, publish_view
from strata.sources.schemas import BRONZE_SCHEMAS, column_names
from strata.streaming.common import (
    Notes,
    append_once,
    checkpoint_location,
    read_stream,
    run_until_drained,
    stream_id,
    table_files,
)

LINES_DDL = "delivery_id bigint, received_at timestamp_ntz, file_name string, line_no int, line string"
_FILE_DDL = "delivery_id bigint, file_name string, line_no int"


@dataclass(frozen=True)
class ExtractIngest:
    """The store of one ingest stream: a table of typed lines for each bronze table, and one of header lines."""

    spark: SparkSession
    namespace: str
    notes: Notes

    def prepare(self, bronze: str = "bronze", quarantine: str = QUARANTINE) -> None:
        """Make missing tables, and let the bronze and quarantine tables show what they hold."""
        schemas = {t: f"{_FILE_DDL}, line string, line_ok boolean, {ddl}, batch bigint" for t, ddl in BRONZE_SCHEMAS.items()}
        for name, ddl in (schemas | {"headers": f"{_FILE_DDL}, batch bigint"}).items():
            if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
                create_empty_table(self.spark, f"{self.namespace}.{name}", ddl)
        rejects = []
        for table, ddl in BRONZE_SCHEMAS.items():
            stored = f"{self.namespace}.{table}"
            failed = f"(SELECT delivery_id, file_name FROM {stored} WHERE NOT line_ok)"
            rows = f"SELECT {', '.join(column_names(ddl))} FROM {stored} LEFT ANTI JOIN {failed} USING (delivery_id, file_name)"
            publish_view(self.spark, f"{bronze}.{table}", rows)
            rejects.append(f"SELECT delivery_id, file_name, line_no, line FROM {stored} WHERE NOT line_ok")
        publish_view(self.spark, quarantine, " UNION ALL ".join(rejects))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Type the lines of one micro-batch and store them once."""
        again = self.notes.get(f"batch-{batch_id}") is not None
        if not again:
            self.notes.put(f"batch-{batch_id}", "begun")
        mark = F.lit(batch_id).cast("long").alias("batch")
        batch.persist()
        headers = batch.where("line_no = 1").select(*X.FILE_KEYS, "line_no", mark)
        append_once(self.spark, headers, f"{self.namespace}.headers", "batch", batch_id, again)
        for table in BRONZE_SCHEMAS:
            # Only a bad line is kept as text, for the quarantine.
            typed = X.parse_records(batch, table).withColumn("line", F.when(~F.col("line_ok"), F.col("line")))
            append_once(self.spark, typed.select("*", mark), f"{self.namespace}.{table}", "batch", batch_id, again)
        batch.unpersist()

    def files(self) -> X.TypedFiles:
        """All lines so far, to be judged like a batch load's."""
        records = {table: self.spark.table(f"{self.namespace}.{table}") for table in BRONZE_SCHEMAS}
        return X.TypedFiles(X.EXTRACTS, records, X.count_lines(self.spark.table(f"{self.namespace}.headers"), records))


def start_extract_ingest(spark: SparkSession, source_path: str, name: str = "stream_extract_ingest",
                         max_files_per_trigger: int | None = None, bronze: str = "bronze", quarantine: str = QUARANTINE):
    """Start the ingest stream; returns the query and its store."""
    store = ExtractIngest(spark, stream_id(name, source_path).replace("-", "_"), Notes.of(spark, name, source_path))
    store.prepare(bronze, quarantine)
    query = (
        read_stream(spark, source_path, LINES_DDL, max_files_per_trigger)
        .writeStream.foreachBatch(store.process_batch)
        .option("checkpointLocation", checkpoint_location(spark, name, source_path))
        .trigger(availableNow=True)
        .start()
    )
    return query, store


def stream_extract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest ``source_dir``'s ``extract_lines`` as a stream; returns the per-file report."""
    query, store = start_extract_ingest(spark, table_files(source_dir, "extract_lines"))
    run_until_drained(query)
    return store.files().report()
