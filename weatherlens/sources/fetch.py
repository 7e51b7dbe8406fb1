"""Fetching current weather for a table of locations.

The HTTP call itself is the caller's: ``fetch(query) -> (payload, error)``
holds the client and the service key, which never become columns.  Spark
spreads the requests over tasks with ``mapInArrow`` — the partition count
sets how many fetches run at once — and stamps each response with the
client clock when it arrived.

A fetch has side effects, and task retries or repeated actions repeat it.
Write the result to the archive once (``weatherlens.sources.archive``) and
derive everything else from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from weatherlens.operators.config import location_requests
from weatherlens.schemas import struct

Fetch = Callable[[str], tuple]

ENVELOPE_SCHEMA = struct([("query", "string"), ("fetched_at", "timestamp"), ("payload", "string"), ("error", "string")])


def enabled_requests(locations: DataFrame) -> DataFrame:
    """Form-encoded request text of every enabled location with a non-blank request."""
    request = F.trim(F.col("request"))
    return (locations.where(F.col("enabled") & (request != ""))
            .select("location_id", request.alias("request"), F.url_encode(request).alias("query")))


def fetch_payloads(requests: DataFrame, fetch: Fetch, polls: int = 1,
                   partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Call ``fetch`` once per request and poll round; one response envelope per call.

    ``requests`` has ``query``, the encoded text that the service is asked
    with, and ``request``, the plain text, which the envelope has as its
    ``query``.  Columns in ``keep`` stay in front of the envelope.  ``polls``
    rounds are expanded with ``sequence`` so every (request, round) is one call.
    The calls are dealt to ``partitions`` tasks, by default as many as can run
    at once.
    """
    calls = (requests.select(*keep, F.col("request").alias("_request"), F.col("query").alias("_query"),
                             F.explode(F.sequence(F.lit(1), F.lit(polls))).alias("_poll"))
             .repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism))
    kept = StructType([calls.schema[c] for c in keep])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = []
            for query in batch["_query"].to_pylist():
                try:
                    payload, error = fetch(query)
                except Exception as exc:
                    payload, error = None, f"{type(exc).__name__}: {exc}"
                answers.append((dt.datetime.now(dt.timezone.utc), payload, error))
            times, payloads, errors = zip(*answers, strict=True) if answers else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in keep], batch["_request"], pa.array(times, pa.timestamp("us", "UTC")),
                 pa.array(payloads, pa.string()), pa.array(errors, pa.string())],
                [*keep, "query", "fetched_at", "payload", "error"])

    return calls.mapInArrow(run, StructType([*kept, *ENVELOPE_SCHEMA]))


def poll_configurations(configs: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """One poll round for every configuration: each entry of its location list is requested once.

    Per entry: config_id, ordinal, request, fetched_at, payload and error.  A
    failed request keeps its row, with the error.
    """
    answers = fetch_payloads(location_requests(configs), fetch, partitions=partitions, keep=["config_id", "ordinal"])
    return answers.withColumnRenamed("query", "request")
