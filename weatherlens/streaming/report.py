"""Continuous reports over an observation stream.

The plans are the batch operators applied to a streaming DataFrame; only the
output mode and the sink differ:

* ``start_report`` — complete mode: every window is kept in state and revised
  when a late row arrives (no lateness limit); each batch stores the whole
  current report as a new version of the result table, and can print it.
* ``start_enriched_report`` — complete mode into ``foreachBatch``, where the
  cross-window columns (which analytic windows cannot compute on a stream)
  are added to the whole current report as a batch DataFrame.
* ``start_report_upsert`` — update mode: only windows touched by the batch
  are merged into a keyed table partitioned by UTC date.
* ``start_watermark_report`` — append mode with a watermark: bounded state;
  each window is emitted once after the lateness limit passes, later rows are
  dropped.
* ``start_latest_observation`` — per city id the most recent observation,
  kept as aggregation state and merged into a current-conditions table.

Every query takes a checkpoint folder, so a restart resumes from the last
committed batch without loss or double counting.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherlens.functions.timecols import period_seconds, utc_date
from weatherlens.operators import enrich, report as report_ops
from weatherlens.operators.observations import latest_observation
from weatherlens.plans import tables
from weatherlens.schemas import OBSERVATION_NAMES, observation_schema

LATEST_BUCKETS = 16  # part of the stored layout of current-conditions tables: another number would store an id twice


def stream_observations(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation files (Parquet) of ``folder`` as a stream, with the fixed observation schema."""
    reader = spark.readStream.schema(observation_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def packed_lines(report: DataFrame) -> DataFrame:
    """The printed lines of a report in order of time and location, as compressed blocks."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"lines": [zlib.compress("".join(batch["line"].to_pylist()).encode())]})

    fields = [F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in report.columns]
    line = F.concat(F.lit("\t"), F.concat_ws("\t", *fields), F.lit("\n"))
    return report.sort("datetime", "location").select(line.alias("line")).mapInArrow(packed, "lines binary")


def print_report(report: DataFrame, title: str, console: TextIO) -> None:
    """Write all rows to ``console``, in order of time and location; only one partition at a time is in memory."""
    print(title, *report.columns, sep="\t", file=console)
    for row in packed_lines(report).toLocalIterator():
        console.write(zlib.decompress(row["lines"]).decode())


def start_report(obs: DataFrame, table: str, checkpoint: str, period: int | str = 60, compat: bool = False,
                 available_now: bool = False, interval: str | None = None,
                 query_name: str | None = None, console: TextIO | None = None) -> StreamingQuery:
    """Window report in complete mode; :func:`read_report` gives the whole report as of the last batch.

    With ``console``, such as ``sys.stdout``, the whole report is also printed after each batch.
    """
    rep = report_ops.window_report(obs, period, compat=compat)
    store = tables.version_writer(obs.sparkSession, table)

    def emit(batch: DataFrame, batch_id: int) -> None:
        stored = store(batch)
        if console is not None:
            print_report(stored, f"Batch {batch_id}", console)

    writer = rep.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(emit)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start()


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The report that :func:`start_report` or :func:`start_enriched_report` stored last."""
    return tables.read_current(spark, table)


def start_enriched_report(obs: DataFrame, table: str, checkpoint: str, period: int | str = 60,
                          lag: int = enrich.DEFAULT_LAG, by: str = "rows", available_now: bool = False,
                          interval: str | None = None) -> StreamingQuery:
    """Enriched report: complete mode, analytic columns computed per batch over the whole report.

    ``by`` chooses the change against ``lag`` earlier report rows (``"rows"``)
    or against the window ``lag`` periods earlier (``"time"``).
    """
    rep = report_ops.window_report(obs, period)
    store = tables.version_writer(obs.sparkSession, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(enrich.enriched_report(batch, lag, by, period))

    writer = rep.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def start_report_upsert(obs: DataFrame, table: str, checkpoint: str, period: int | str = 60,
                        available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Update mode: merge each batch's changed windows into a table keyed by (location, datetime)."""
    rep = report_ops.window_report(obs, period)
    spark = obs.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.merge_into(spark, table, batch, ["location", "datetime"], utc_date(F.col("datetime")))

    writer = rep.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def read_upsert_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*report_ops.REPORT_COLUMNS)


def start_watermark_report(obs: DataFrame, table: str, checkpoint: str, period: int | str = 60,
                           lateness: str = "10 minutes", available_now: bool = False,
                           interval: str | None = None) -> StreamingQuery:
    """Append mode with a watermark on the poll time: each window is written once, when final."""
    seconds = period_seconds(period)
    rep = (obs.where(F.col("datetime").isNotNull())
           .withWatermark("datetime", lateness)
           .groupBy(F.window("datetime", f"{seconds} seconds").alias("w"), F.col("name").alias("location"))
           .agg(*report_ops.default_aggregates())
           .select("location", F.col("w.start").alias("datetime"), "avg_temperature", "temperature_diff", "desc"))
    writer = rep.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table)


def start_latest_observation(obs: DataFrame, table: str, checkpoint: str,
                             available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Current conditions: per city id the latest observation, merged into a bucketed table."""
    latest = latest_observation(obs)
    spark = obs.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.merge_into(spark, table, batch, ["id"], F.pmod(F.xxhash64("id"), F.lit(LATEST_BUCKETS)),
                          newest_by="datetime")

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def read_latest_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*OBSERVATION_NAMES)
