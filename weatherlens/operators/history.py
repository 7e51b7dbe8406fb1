"""One clean history of station readings from several feeds that overlap and disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

MEASURES = ["name", "country", "lon", "lat", "weather_id", "weather_main", "description", "temp", "pressure", "humidity",
            "temp_min", "temp_max", "visibility", "wind_speed", "wind_deg", "clouds_all"]


def measurement_history(*feeds: DataFrame) -> DataFrame:
    """Every reading (id, dt) that any of the feeds holds, once.

    Polls return a station's last reading again until there is a new one, and
    each feed keeps its own copy.  ``feeds`` counts the feeds with the reading,
    ``polls`` its distinct poll times.  Every other column takes the value seen
    most often among the reading's rows, null aside; ties go to the lowest.
    Rows with a null id, dt or datetime are left out.

    There is one shuffle, after each task has merged its own rows of a
    reading, so a reading returned by very many polls costs its distinct times.
    """
    columns = ["id", "dt", "datetime", *MEASURES]
    pooled = reduce(DataFrame.unionByName, [feed.select(*columns, F.lit(1 << n).alias("_feed")) for n, feed in enumerate(feeds)])
    known = pooled.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & F.col("datetime").isNotNull())
    return known.groupBy("id", "dt").agg(
        F.bit_count(F.bit_or("_feed")).alias("feeds"), F.size(F.collect_set("datetime")).cast("bigint").alias("polls"),
        F.min("datetime").alias("first_poll"), F.max("datetime").alias("last_poll"),
        *[F.mode(c, deterministic=True).alias(c) for c in MEASURES])
