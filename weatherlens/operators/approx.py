"""Sketch-based summaries of observations.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HyperLogLog++ in ``approx_count_distinct``), which
aggregate partially on the map side and keep bounded state per group no
matter how many rows a hot location has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from weatherlens.functions.timecols import utc_date, utc_hour


def approx_temperature_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per location and UTC day: exact row count, approximate median and 90th percentile."""
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    out = (obs.where(F.col("datetime").isNotNull() & F.col("temp").isNotNull())
           .groupBy(F.col("name").alias("location"), utc_date(F.col("datetime")).alias("date"))
           .agg(F.count(F.lit(1)).alias("rows"), q.alias("q")))
    return out.select("location", "date", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_locations(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact rows and the approximate number of distinct location names."""
    out = (obs.where(F.col("datetime").isNotNull() & F.col("name").isNotNull())
           .groupBy(utc_hour(F.col("datetime")).alias("hour"))
           .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("name", rsd).alias("n")))
    return out.select("hour", "rows", F.greatest(F.col("n"), F.lit(1)).cast("bigint").alias("locations"))


def top_descriptions(obs: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Descriptions making up at least ``min_share`` of the non-null descriptions.

    Counts are exact: the per-description count is a partial aggregate, so each
    input partition ships one row per distinct description, and the total is
    a scalar subquery over those counts rather than a join.
    """
    counts = (obs.where(F.col("description").isNotNull())
              .groupBy("description").agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.sum("rows"))
    return counts.where(F.col("rows") >= F.lit(min_share) * total.scalar())
