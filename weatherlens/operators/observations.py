"""Analyses of the observation table: current conditions, deduplication,
station health and daily summaries.

Every operator is a declarative aggregation or join, so Catalyst prunes the
scan to the columns it needs and pushes the not-null filters into it.  Hot
city ids (one id may hold a large share of the rows) are handled with
map-side partial aggregation, or — where consecutive rows of one id must be
compared — by splitting each id's timeline into daily slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from weatherlens.functions.timecols import utc_date
from weatherlens.operators.report import exact_avg
from weatherlens.schemas import OBSERVATION_NAMES

DEFAULT_POLL_SECONDS = 15


def latest_observation(obs: DataFrame) -> DataFrame:
    """Per city id, one row with the greatest poll time, all 26 columns as stored.

    ``max_by`` aggregates partially on the map side, so a hot id reaches the
    shuffle as one row per input partition.
    """
    rest = [c for c in OBSERVATION_NAMES if c != "id"]
    latest = (obs.where(F.col("id").isNotNull() & F.col("datetime").isNotNull())
              .groupBy("id")
              .agg(F.max_by(F.struct(*rest), F.col("datetime")).alias("r")))
    return latest.select(*[F.col("id") if c == "id" else F.col(f"r.{c}") for c in OBSERVATION_NAMES])


def distinct_observations(obs: DataFrame) -> DataFrame:
    """Every distinct row once (all 26 columns, null equal to null).

    ``distinct`` is a hash aggregate with a partial step, so repeated copies
    collapse before the shuffle.
    """
    return obs.select(*OBSERVATION_NAMES).distinct()


def namesake_locations(obs: DataFrame) -> DataFrame:
    """Names seen with two or more city ids, with those ids, countries and row count."""
    out = (obs.where(F.col("name").isNotNull() & F.col("id").isNotNull())
           .groupBy("name")
           .agg(F.array_sort(F.collect_set("id")).alias("ids"),
                F.array_sort(F.collect_set("country")).alias("countries"),
                F.count(F.lit(1)).alias("rows")))
    return out.where(F.size("ids") >= 2)


def repeated_measurements(obs: DataFrame) -> DataFrame:
    """Per city id: distinct polls, distinct readings, and the share of stale polls."""
    out = (obs.where(F.col("id").isNotNull() & F.col("datetime").isNotNull() & F.col("dt").isNotNull())
           .groupBy("id")
           .agg(F.count_distinct("datetime").alias("polls"), F.count_distinct("dt").alias("readings")))
    return (out.withColumn("stale_polls", F.col("polls") - F.col("readings"))
            .withColumn("stale_share", F.col("stale_polls") / F.col("polls")))


def consecutive_pairs(times: DataFrame, key: str, ts: str) -> DataFrame:
    """Each pair of consecutive distinct times per key: (key, prev, next).

    Rather than sorting a whole key's timeline in one task, the timeline is cut
    into hours: one window partitioned by (key, hour) gives the pairs inside
    an hour (equal neighbours are repeats and skipped) and each hour's first and
    last time.  Pairs that straddle hours link the last time of one non-empty
    hour to the first time of the next, from the much smaller per-hour rows.
    """
    t = (times.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
         .select(key, ts, F.floor(F.unix_seconds(ts) / 3600).alias("_hour"))
         .repartition(key, "_hour"))
    in_hour = Window.partitionBy(key, "_hour").orderBy(ts)
    whole_hour = Window.partitionBy(key, "_hour")
    ranked = (t.withColumn("_prev", F.lag(ts).over(in_hour))
              .withColumn("_rn", F.row_number().over(in_hour))
              .withColumn("_first", F.min(ts).over(whole_hour))
              .withColumn("_last", F.max(ts).over(whole_hour)))
    inner = (ranked.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(ts)))
             .select(key, F.col("_prev").alias("prev"), F.col(ts).alias("next")))
    hours = ranked.where(F.col("_rn") == 1).select(key, "_hour", "_first", "_last")
    across = (hours.withColumn("prev", F.lag("_last").over(Window.partitionBy(key).orderBy("_hour")))
              .where(F.col("prev").isNotNull())
              .select(key, "prev", F.col("_first").alias("next")))
    return inner.unionByName(across)


def location_gaps(obs: DataFrame, min_gap_seconds: int = 1800) -> DataFrame:
    """Per city id, consecutive polls more than ``min_gap_seconds`` apart."""
    pairs = consecutive_pairs(obs, "id", "datetime")
    gap = (F.unix_micros("next") - F.unix_micros("prev")) / F.lit(1_000_000.0)
    return (pairs.withColumn("gap_seconds", gap)
            .where(F.col("gap_seconds") > min_gap_seconds)
            .select("id", F.col("prev").alias("gap_start"), F.col("next").alias("gap_end"), "gap_seconds"))


def poll_interval_drift(locations: DataFrame, obs: DataFrame,
                        default_poll_seconds: int = DEFAULT_POLL_SECONDS) -> DataFrame:
    """Configured poll interval against the mean interval the observations show.

    Per-id statistics are aggregated first (partial aggregation, then one row
    per id) and only then joined to the location table.
    """
    stats = (obs.where(F.col("id").isNotNull() & F.col("datetime").isNotNull())
             .groupBy("id")
             .agg(F.count_distinct("datetime").alias("polls"),
                  F.min("datetime").alias("_first"), F.max("datetime").alias("_last")))
    joined = locations.select("location_id", "poll_every_sec").join(
        stats, F.col("location_id") == F.col("id"), "left")
    span = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000.0)
    polls = F.coalesce(F.col("polls"), F.lit(0)).cast("bigint")
    mean = F.when(polls >= 2, span / (polls - 1))
    configured = F.coalesce(F.col("poll_every_sec"), F.lit(default_poll_seconds)).cast("int")
    return joined.select(
        "location_id",
        configured.alias("configured_sec"),
        polls.alias("polls"),
        mean.alias("mean_interval_sec"),
        (mean / configured).alias("drift_ratio"),
    )


def measurement_age_stats(obs: DataFrame) -> DataFrame:
    """Per city id: rows and min, max and mean age of the reading at poll time (seconds)."""
    age = F.unix_seconds("datetime") - F.col("dt")
    return (obs.where(F.col("id").isNotNull() & F.col("datetime").isNotNull() & F.col("dt").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(age).alias("min_age"),
                 F.max(age).alias("max_age"), F.avg(age).alias("avg_age")))


def silent_locations(locations: DataFrame, obs: DataFrame) -> DataFrame:
    """Enabled locations without a single observation.

    The observed ids are reduced to a distinct set before the anti join, so
    the large side shrinks to one row per id.
    """
    seen = obs.where(F.col("id").isNotNull()).select("id").distinct()
    return (locations.where(F.col("enabled"))
            .join(seen, F.col("location_id") == F.col("id"), "left_anti")
            .select("location_id", "request", "country"))


def coordinate_conflicts(obs: DataFrame) -> DataFrame:
    """City ids seen at several coordinate pairs or with several country codes."""
    pair = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct("lon", "lat"))
    out = (obs.where(F.col("id").isNotNull())
           .groupBy("id")
           .agg(F.count_distinct(pair).alias("coordinates"),
                F.count_distinct("country").alias("countries"),
                F.count(F.lit(1)).alias("rows")))
    return out.where((F.col("coordinates") > 1) | (F.col("countries") > 1))


def description_counts(obs: DataFrame) -> DataFrame:
    """Rows per (location, UTC day, exact description)."""
    return (obs.where(F.col("datetime").isNotNull() & F.col("description").isNotNull())
            .groupBy(F.col("name").alias("location"), utc_date(F.col("datetime")).alias("date"), "description")
            .agg(F.count(F.lit(1)).alias("rows")))


def daily_location_summary(obs: DataFrame) -> DataFrame:
    """Per location and UTC day: polls, temperature statistics, usual description, first and last poll."""
    return (obs.where(F.col("datetime").isNotNull())
            .groupBy(F.col("name").alias("location"), utc_date(F.col("datetime")).alias("date"))
            .agg(F.count(F.lit(1)).alias("polls"),
                 exact_avg(F.col("temp")).alias("avg_temperature"),
                 F.min("temp").alias("min_temperature"),
                 F.max("temp").alias("max_temperature"),
                 F.mode(F.col("description"), True).alias("desc"),
                 F.min("datetime").alias("first_poll"),
                 F.max("datetime").alias("last_poll")))


def hottest_locations_daily(obs: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` locations by average temperature (ties by name).

    The per-day ranking runs over the per-(day, location) averages, and the
    rank filter becomes a group limit so each day keeps only its top rows.
    """
    daily = (obs.where(F.col("datetime").isNotNull() & F.col("name").isNotNull() & F.col("temp").isNotNull())
             .groupBy(utc_date(F.col("datetime")).alias("date"), F.col("name").alias("location"))
             .agg(exact_avg(F.col("temp")).alias("avg_temperature")))
    w = Window.partitionBy("date").orderBy(F.col("avg_temperature").desc(), F.col("location").asc())
    return (daily.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("date", "rank", "location", "avg_temperature"))


def hourly_station_health(obs: DataFrame) -> DataFrame:
    """Per city id and UTC hour: rows, distinct polls and readings, stale polls and mean reading age.

    Stale polls are polls with a reading minus distinct readings: polls that
    returned a measurement another poll of the hour had already returned.

    One table for watching the poller: an hour with few polls points at an
    outage, many stale polls at a station that stopped updating, a growing
    age at a slow upstream.
    """
    from weatherlens.functions.timecols import utc_hour

    age = F.unix_seconds("datetime") - F.col("dt")
    out = (obs.where(F.col("id").isNotNull() & F.col("datetime").isNotNull())
           .groupBy("id", utc_hour(F.col("datetime")).alias("hour"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("datetime").alias("polls"),
                F.count_distinct(F.when(F.col("dt").isNotNull(), F.col("datetime"))).alias("_with_reading"),
                F.count_distinct("dt").alias("readings"),
                F.avg(age).alias("avg_age")))
    return out.select("id", "hour", "rows", "polls", "readings",
                      (F.col("_with_reading") - F.col("readings")).alias("stale_polls"), "avg_age")


def location_request_fixes(locations: DataFrame, responses_by_request: DataFrame) -> DataFrame:
    """Configured requests whose text differs from the name the service returns for them.

    ``responses_by_request`` is ``(query, id, name, responses, last_seen)`` as
    produced by ``request_name_map``.  For each location whose trimmed
    request was answered, the most frequent returned (id, name) is proposed
    (ties to the latest seen, then the lowest id); rows where it already
    equals the request are left out.
    """
    best = (responses_by_request.groupBy("query")
            .agg(F.max_by(F.struct("id", "name"),
                          F.struct("responses", "last_seen", -F.col("id"))).alias("b"),
                 F.sum("responses").alias("responses")))
    req = F.trim(F.col("request"))
    joined = locations.select("location_id", "request", req.alias("_q")).join(
        best, F.col("_q") == F.col("query"))
    return (joined.where(F.col("b.name") != F.col("request"))
            .select("location_id", "request", F.col("b.id").alias("returned_id"),
                    F.col("b.name").alias("returned_name"), "responses"))
