"""Hourly temperature maps: estimates on a regular grid from the places around each point."""

from __future__ import annotations

from math import ceil, degrees

from pyspark.sql import DataFrame, functions as F

from weatherlens.operators.outages import EARTH_RADIUS_KM, chord, usual_positions
from weatherlens.operators.series import hourly_temperature_series


def grid_neighbours(places: DataFrame, step: int, reach_km: float) -> DataFrame:
    """(id, lon, lat, distance) for every grid point at most ``reach_km`` from a place (id, lon, lat), across the date line and the poles too.

    Grid points lie at whole multiples of ``step`` degrees, those on the date
    line at -180; the poles are not among them.  Only the rows of the grid
    within reach of a place are tried.
    """
    rows = ceil(degrees(reach_km / EARTH_RADIUS_KM) / step)
    most = ceil(90 / step) - 1
    near = F.round(F.col("place.lat") / step).cast("int")
    lats = F.filter(F.sequence(near - rows, near + rows), lambda row: row.between(-most, most))
    first, last = ceil(-180 / step), ceil(180 / step) - 1
    lon = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    points = (places.select("id", F.struct(lon.alias("lon"), "lat").alias("place"))
              .withColumn("_row", F.explode(lats)).withColumn("_column", F.explode(F.sequence(F.lit(first), F.lit(last))))
              .withColumn("grid", F.struct((F.col("_column") * step).alias("lon"), (F.col("_row") * step).alias("lat"))))
    distance = 2 * EARTH_RADIUS_KM * F.asin(chord("place", "grid") / 2)
    return points.select("id", "grid.lon", "grid.lat", distance.alias("distance")).where(F.col("distance") <= reach_km)


def hourly_temperature_map(obs: DataFrame, step: int = 5, reach_km: float = 1000.0) -> DataFrame:
    """Per UTC hour and grid point, the temperature estimated from the places within ``reach_km``, and their number.

    Temperatures are those of :func:`hourly_temperature_series`, interpolated
    hours included.  Places count by the inverse of their squared distance; if
    some lie exactly on the grid point, only those count, and equally.  Places
    without a valid position take no part, and grid points without places have
    no row.

    Which grid points a place reaches is found once per place, not per hour,
    and each task adds up its own places of a point before the shuffle.
    """
    around = hourly_temperature_series(obs).select("id", "hour", "temperature").join(grid_neighbours(usual_positions(obs), step, reach_km), "id")
    t, distance = F.col("temperature"), F.col("distance")
    weight = F.when(distance > 0, 1 / (distance * distance))
    mean = F.coalesce(F.avg(F.when(distance == 0, t)), F.sum(t * weight) / F.sum(weight))
    # Rounding must not carry a mean beyond the values that it comes from.
    return around.groupBy("hour", "lon", "lat").agg(F.least(F.max(t), F.greatest(F.min(t), mean)).alias("temperature"), F.count("*").alias("places"))
