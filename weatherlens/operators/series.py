"""Time series per city id: weather spells, a regular hourly temperature series and suspect readings.

Neighbouring polls are compared inside slices of one id and hour.  Only what
touches a slice's ends, or one row per hour, is then ordered per id, so an id
with very many polls is never sorted in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from decimal import Decimal
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from weatherlens.functions.timecols import utc_hour

LONGEST_BRIDGE_HOURS = 24
# Three standard deviations of normally distributed values, in median absolute deviations.
SUSPECT_SPREADS = Decimal("4.4478")


def weather_spells(obs: DataFrame) -> DataFrame:
    """Per city id, each run of consecutive polls with the same ``weather_main``: start, end, polls and seconds.

    Where one poll time carries several conditions, the lowest in code-point
    order counts.  Time without polls does not end a spell.  Rows with a null
    id, time or condition are left out.
    """
    known = (obs.where(F.col("id").isNotNull() & F.col("datetime").isNotNull() & F.col("weather_main").isNotNull())
             .select("id", utc_hour(F.col("datetime")).alias("_hour"), "datetime", "weather_main")
             .repartition("id", "_hour"))
    polls = known.groupBy("id", "_hour", "datetime").agg(F.min("weather_main").alias("weather_main"))
    in_hour = Window.partitionBy("id", "_hour").orderBy("datetime")
    changed = ~F.col("weather_main").eqNullSafe(F.lag("weather_main").over(in_hour))
    runs = (polls.withColumn("_new", changed.cast("int")).withColumn("_run", F.sum("_new").over(in_hour))
            .groupBy("id", "_hour", "_run", "weather_main")
            .agg(F.min("datetime").alias("spell_start"), F.max("datetime").alias("spell_end"), F.count("*").alias("polls"))
            .withColumn("_runs", F.max("_run").over(Window.partitionBy("id", "_hour"))))
    at_an_end = (F.col("_run") == 1) | (F.col("_run") == F.col("_runs"))
    # The first and last run of an hour may go on in the hours beside it.
    by_time = Window.partitionBy("id").orderBy("spell_start")
    continues = (F.lag("weather_main").over(by_time) == F.col("weather_main")) & (F.lag("_hour").over(by_time) != F.col("_hour"))
    ends = (runs.where(at_an_end).withColumn("_new", F.coalesce(~continues, F.lit(True)).cast("int"))
            .withColumn("_spell", F.sum("_new").over(by_time))
            .groupBy("id", "_spell", "weather_main")
            .agg(F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"), F.sum("polls").alias("polls")))
    columns = ["id", "spell_start", "spell_end", "weather_main", "polls"]
    spells = ends.select(*columns).unionByName(runs.where(~at_an_end).select(*columns))
    seconds = (F.unix_micros("spell_end") - F.unix_micros("spell_start")) / F.lit(1_000_000.0)
    return spells.withColumn("seconds", seconds)


def hourly_temperature_series(obs: DataFrame, longest_bridge: int = LONGEST_BRIDGE_HOURS) -> DataFrame:
    """Per city id and UTC hour: polls and mean temperature, with missing hours interpolated.

    Hours between two known ones lie on the straight line between them and have
    ``filled`` set, unless more than ``longest_bridge`` hours are missing; then
    they are left out.  Rows with a null id, time or temperature are left out.
    """
    hours = (obs.where(F.col("id").isNotNull() & F.col("datetime").isNotNull() & F.col("temp").isNotNull())
             .groupBy("id", utc_hour(F.col("datetime")).alias("hour"))
             .agg(F.count("*").alias("polls"), (F.sum("temp").cast("double") / F.count("*")).alias("temperature")))
    by_hour = Window.partitionBy("id").orderBy("hour")
    steps = (F.unix_seconds(F.lead("hour").over(by_hour)) - F.unix_seconds("hour")) / 3600
    spaced = (hours.withColumn("_steps", steps.cast("int")).withColumn("_next", F.lead("temperature").over(by_hour)))
    last = F.when(F.col("_steps") <= longest_bridge + 1, F.col("_steps") - 1).otherwise(0)
    rows = spaced.withColumn("_step", F.explode(F.sequence(F.lit(0), F.coalesce(last, F.lit(0)))))
    filled = F.col("_step") > 0
    between = F.col("temperature") + (F.col("_next") - F.col("temperature")) * F.col("_step") / F.col("_steps")
    return rows.select("id", F.timestamp_seconds(F.unix_seconds("hour") + F.col("_step") * 3600).alias("hour"),
                       F.when(filled, 0).otherwise(F.col("polls")).alias("polls"),
                       F.when(filled, between).otherwise(F.col("temperature")).alias("temperature"), filled.alias("filled"))


def _middle_distances(near: list[int], centre: int) -> int:
    """Sum of the middle two distances from half of ``centre`` among sorted values, in quarters of their unit.

    The closest ``count`` values are neighbours in the sorted list, so their
    first place is found by halving.
    """
    def farthest(count: int) -> int:
        first = bisect_left(range(len(near) - count + 1), True, key=lambda i: near[i] + near[i + count - 1] >= centre)
        above = [2 * near[first + count - 1] - centre] if first + count <= len(near) else []
        return min(above + ([centre - 2 * near[first - 1]] if first else []))

    return farthest((len(near) + 1) // 2) + farthest(len(near) // 2 + 1)


def _far_off(readings: list[tuple[int, int]], around: int, least_distance: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The suspect ones of one place's (time, hundredths of a kelvin) in order of time: with centre x 200, spread x 400 and number around."""
    near: list[int] = []  # temperatures around the current reading, sorted
    first = last = 0
    for when, temp in readings:
        while last < len(readings) and readings[last][0] <= when + around:
            insort(near, readings[last][1])
            last += 1
        while readings[first][0] < when - around:
            del near[bisect_left(near, readings[first][1])]
            first += 1
        centre = near[(len(near) - 1) // 2] + near[len(near) // 2]
        distance = abs(2 * temp - centre)
        if distance > 200 * least_distance:
            spread = _middle_distances(near, centre)
            if 2 * distance > SUSPECT_SPREADS * spread:
                yield when, temp, centre, spread, len(near)


def suspect_readings(obs: DataFrame, around_seconds: int = 10_800, least_distance: int = 1) -> DataFrame:
    """Temperature readings far off the same place's other readings in the hours around them.

    A reading is one (id, dt, temp), however many polls returned it.  It is
    suspect if it lies more than ``least_distance`` kelvin and more than three
    robust standard deviations off the median (``centre``) of the readings at
    most ``around_seconds`` away, itself included; ``spread`` is the median
    distance from that centre.  Rows with a null id, dt or temp are left out.

    A place's time is cut into slices, which also get the readings just before
    and after them, so no task orders all readings of a place.  Within a slice
    the readings around enter and leave one sorted list.
    """
    length = 8 * around_seconds

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns], strict=True) for batch in batches)
        for (place, part), own in groupby(rows, key=lambda row: row[:2]):
            found = [(place, *r) for r in _far_off([row[2:] for row in own], around_seconds, least_distance) if r[0] // length == part]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    names = ["id", "dt", "temp", "centre", "spread", "readings"]
    readings = obs.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & F.col("temp").isNotNull()).select("id", "dt", "temp").distinct()
    part = lambda when: F.floor((when - F.pmod(when, F.lit(length))) / length)
    slices = F.array_distinct(F.array(*[part(F.col("dt") + shift) for shift in (-around_seconds, around_seconds)]))
    found = (readings.select("id", F.explode(slices).alias("_slice"), "dt", (F.col("temp") * 100).cast("bigint").alias("temp"))
             .repartition("id", "_slice").sortWithinPartitions("id", "_slice", "dt")
             .mapInArrow(search, ", ".join(f"{name} bigint" for name in names)))
    scaled = lambda name, unit, kind: (F.col(name) * F.lit(Decimal(unit))).cast(kind).alias(name)
    return found.select("id", "dt", scaled("temp", "0.01", "decimal(10,2)"), scaled("centre", "0.005", "decimal(11,3)"),
                        scaled("spread", "0.0025", "decimal(13,4)"), "readings")
