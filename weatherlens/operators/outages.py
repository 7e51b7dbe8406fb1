"""Substitutes for places in outage: the nearest other place that kept reporting.

Positions are points on the unit sphere, and space is cut into cubes.  All
points within one cube edge of a place lie in its own cube or the 26 around it,
at the poles and the date line too.  The search starts with small cubes and
repeats with larger ones for the outages that found nobody.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window, functions as F

from weatherlens.operators.observations import consecutive_pairs

EARTH_RADIUS_KM = 6371.0
# Cube edges in earth radii, about 100, 400 and 1600 km; nothing is further apart than 2.
CUBE_EDGES = (1 / 64, 1 / 16, 1 / 4, 2.0)
DAY_SECONDS = 86_400
AROUND = "array(" + ", ".join(f"array(cube[0] + {i}, cube[1] + {j}, cube[2] + {k})" for i, j, k in product((-1, 0, 1), repeat=3)) + ")"


def usual_positions(obs: DataFrame) -> DataFrame:
    """Per city id, the valid (lon, lat) pair seen most often; ties go to the lowest longitude, then latitude."""
    valid = F.col("id").isNotNull() & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    seen = obs.where(valid).groupBy("id", "lon", "lat").agg(F.count("*").alias("n"))
    best = seen.groupBy("id").agg(F.min(F.struct(-F.col("n"), "lon", "lat")).alias("p"))
    return best.select("id", F.col("p.lon").cast("double").alias("lon"), F.col("p.lat").cast("double").alias("lat"))


def reporting_stretches(obs: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per city id, the first and last poll of each stretch without any of its ``gaps`` (id, gap_start, gap_end)."""
    span = (obs.where(F.col("id").isNotNull() & F.col("datetime").isNotNull())
            .groupBy("id").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last")))
    starts = (gaps.select("id", F.col("gap_end").alias("first"), F.col("gap_start").alias("before"), F.lit(None).cast("timestamp").alias("last"))
              .unionByName(span.withColumn("before", F.lit(None).cast("timestamp"))))
    by_time = Window.partitionBy("id").orderBy("first")
    return starts.select("id", "first", F.coalesce(F.lead("before").over(by_time), F.max("last").over(Window.partitionBy("id"))).alias("last"))


def _cube(edge: float) -> Column:
    """The cube that a row's place lies in."""
    point = ("cos(radians(lat)) * cos(radians(lon))", "cos(radians(lat)) * sin(radians(lon))", "sin(radians(lat))")
    return F.expr("array(" + ", ".join(f"floor(({c} + 1) / {edge}D)" for c in point) + ")")


def chord(a: str, b: str) -> Column:
    """Straight distance between two places, in earth radii; the great circle follows from it."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half = lambda d: F.pow(F.sin(d / 2), 2)
    square = half(lat_a - lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(f"{a}.lon") - F.radians(f"{b}.lon"))
    return 2 * F.sqrt(F.least(square, F.lit(1.0)))


def outage_substitutes(obs: DataFrame, min_gap_seconds: int = 1800) -> DataFrame:
    """Each gap over ``min_gap_seconds`` with the nearest other city id that kept reporting, and its distance.

    A place kept reporting when its own polls, with the gap's start and end,
    are never further apart than the limit.  That is so if one of its stretches,
    made longer by the limit on both sides, holds the whole gap.  Ties in
    distance go to the lowest id.  Both results are null if there is no such
    place or the outage's place has no valid position.
    """
    pairs = consecutive_pairs(obs, "id", "datetime")
    micros = min_gap_seconds * 1_000_000
    gaps = (pairs.where(F.unix_micros("next") - F.unix_micros("prev") > micros)
            .select("id", F.col("prev").alias("gap_start"), F.col("next").alias("gap_end")))
    places = usual_positions(obs)
    stretches = (reporting_stretches(obs, gaps).join(places, "id")
                 .select("id", "lon", "lat", (F.unix_micros("first") - micros).alias("since"), (F.unix_micros("last") + micros).alias("until")))
    day = lambda micro: F.floor(micro / (DAY_SECONDS * 1_000_000))
    active = stretches.withColumn("day", F.explode(F.sequence(day(F.col("since")), day(F.col("until")))))
    found = gaps.join(places, "id", "left").withColumn("best", F.lit(None).cast("struct<chord: double, id: bigint>"))
    for edge in CUBE_EDGES:
        open_cube = F.when(F.col("best").isNull() & F.col("lon").isNotNull(), _cube(edge))
        out = found.withColumn("cube", open_cube).withColumn("cube", F.explode_outer(F.when(F.col("cube").isNotNull(), F.expr(AROUND)))).withColumn("day", day(F.unix_micros("gap_start"))).alias("out")
        near = active.withColumn("cube", _cube(edge)).alias("near")
        bridges = ((F.col("out.day") == F.col("near.day")) & (F.col("out.cube") == F.col("near.cube")) & (F.col("out.id") != F.col("near.id"))
                   & (F.col("near.since") <= F.unix_micros("out.gap_start")) & (F.col("near.until") >= F.unix_micros("out.gap_end")))
        candidate = F.when(F.col("near.id").isNotNull() & (chord("out", "near") <= edge), F.struct(chord("out", "near").alias("chord"), F.col("near.id").alias("id")))
        found = (out.join(near, bridges, "left").select("out.*", candidate.alias("candidate"))
                 .groupBy("id", "gap_start", "gap_end", "lon", "lat").agg(F.coalesce(F.max("best"), F.min("candidate")).alias("best")))
    return found.select("id", "gap_start", "gap_end", F.col("best.id").alias("substitute_id"),
                        (2 * EARTH_RADIUS_KM * F.asin(F.col("best.chord") / 2)).alias("distance_km"))
