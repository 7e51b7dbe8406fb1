"""Continuous ingest and loading.

``start_ingest`` reads fetch attempts as they arrive and, per micro-batch,
archives them, quarantines rejects and lands accepted observations.  Every
output of a batch is partitioned by the batch id and written with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it; attempts already archived by an earlier
batch are not archived again.

``start_landing_loader`` loads landing CSV files into a typed table
partitioned by UTC date through Spark's file sink, whose commit log makes
every file load exactly once across restarts.
"""

from __future__ import annotations

from typing import TextIO

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherlens.functions.timecols import utc_date
from weatherlens.plans import tables
from weatherlens.plans.ingest import IngestFolders, classify, write_outputs
from weatherlens.schemas import RAW_RESPONSE_SCHEMA
from weatherlens.sources import archive, landing


def stream_responses(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch-attempt files (Parquet) of ``folder`` as a stream with the envelope schema."""
    reader = spark.readStream.schema(RAW_RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _new_attempts(spark: SparkSession, records: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Archive records whose fetch id no earlier batch archived; the archive is read between their fetch dates only."""
    if not tables.exists(spark, folder):
        return records
    first, last = records.agg(F.min("fetch_date"), F.max("fetch_date")).first()
    seen = (spark.read.parquet(folder).where(F.col("fetch_date").between(first, last) & (F.col("run_id") != batch_id))
            .select("fetch_id"))
    return records.join(seen, "fetch_id", "left_anti")


def start_ingest(responses: DataFrame, folders: IngestFolders, checkpoint: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Archive, quarantine and land each micro-batch of fetch attempts."""
    spark = responses.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        records = _new_attempts(spark, archive.archive_records(batch), folders.archive, batch_id)
        archive.write_archive(records, folders.archive, run_id=batch_id)
        classified = classify(batch).persist()
        try:
            write_outputs(classified, folders, run_id=batch_id, keep_landed=True)
        finally:
            classified.unpersist()

    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_landing_loader(spark: SparkSession, landing_folder: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = False,
                         interval: str | None = None) -> StreamingQuery:
    """Stream landing files into a Parquet table partitioned by the UTC date of ``datetime``."""
    rows = landing.stream_landing(spark, landing_folder, max_files_per_trigger=max_files_per_trigger)
    rows = rows.withColumn("date", utc_date(F.col("datetime")))
    writer = (rows.writeStream.format("parquet").partitionBy("date")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start(table)


def start_landing_report(spark: SparkSession, landing_folder: str, table: str, checkpoint: str,
                         period: int | str = 60, max_files_per_trigger: int | None = None,
                         available_now: bool = False, interval: str | None = None, compat: bool = False,
                         console: TextIO | None = None) -> StreamingQuery:
    """The live report over landing files as they arrive (complete mode, late files revise windows).

    With ``compat``, files are read in the compatible layout, whose decimals are
    whole numbers, and reported by the compatible rules.  ``console`` gets the
    whole report after each batch.
    """
    from weatherlens.streaming.report import start_report

    rows = landing.stream_landing(spark, landing_folder, compat, max_files_per_trigger)
    return start_report(rows, table, checkpoint, period, compat=compat, available_now=available_now, interval=interval,
                        console=console)


def start_landing_watermark_report(spark: SparkSession, landing_folder: str, table: str, checkpoint: str,
                                   period: int | str = 60, lateness: str = "10 minutes",
                                   max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                                   available_now: bool = False) -> StreamingQuery:
    """Bounded-state report over landing files: windows finalized after ``lateness``."""
    from weatherlens.streaming.report import start_watermark_report

    rows = landing.stream_landing(spark, landing_folder, max_files_per_trigger=max_files_per_trigger,
                                  max_bytes_per_trigger=max_bytes_per_trigger)
    return start_watermark_report(rows, table, checkpoint, period, lateness, available_now=available_now)
