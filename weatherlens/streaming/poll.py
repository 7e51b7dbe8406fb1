"""The live poller: fetch every enabled location on a fixed interval.

A ``rate-micro-batch`` source supplies one tick per trigger; each micro-batch
fetches all enabled locations through ``fetch_payloads`` and appends the
response envelopes to a Parquet folder partitioned by batch id, which
``weatherlens.streaming.ingest.start_ingest`` can read as a stream.  The
location table is read again on every tick, so added or disabled places take
effect at the next poll.  A replayed batch fetches again (a fetch is a new
observation) and replaces its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherlens.sources.fetch import Fetch, enabled_requests, fetch_payloads

# A fetch id holds the poll, the task and the row within the task.
POLL_BITS, TASK_BITS, ROW_BITS = 25, 14, 24


def fetch_ids(poll: int) -> Column:
    """Ids for the rows of one poll, unique across tasks and polls; fails when a part outgrows its bits."""
    if poll >= 1 << POLL_BITS:
        raise ValueError(f"poll {poll} has no room in a fetch id")
    place = F.monotonically_increasing_id()  # the task from bit 33 on, then the row
    task, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
    fits = (task < 1 << TASK_BITS) & (row < 1 << ROW_BITS)
    packed = F.lit(poll << TASK_BITS + ROW_BITS) + F.shiftleft(task, ROW_BITS) + row
    return F.when(fits, packed).otherwise(F.raise_error(F.lit("a poll has too many tasks or rows for its fetch ids")).cast("bigint"))


def start_poller(spark: SparkSession, locations_path: str, fetch: Fetch, responses: str, checkpoint: str,
                 interval: str = "15 seconds", partitions: int | None = None) -> StreamingQuery:
    """Poll every ``interval``; envelopes get ``fetch_id`` unique across batches."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def poll(batch: DataFrame, batch_id: int) -> None:
        locations = spark.read.parquet(locations_path)
        envelopes = fetch_payloads(enabled_requests(locations), fetch, partitions=partitions)
        (envelopes.select(fetch_ids(batch_id).alias("fetch_id"), "query", "fetched_at", "payload", "error",
                          F.lit(batch_id).cast("bigint").alias("poll_batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("poll_batch").parquet(responses))

    return (ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(poll)
            .trigger(processingTime=interval).start())
