"""Spells, hourly series, outage substitutes, histories and rain forecasts on small hand-worked rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from weatherlens.operators import history, outages, series
from weatherlens.schemas import OBSERVATION_COLUMNS, observation_schema

DAY = dt.datetime(2024, 1, 1)


def at(text, day=0):
    hours, minutes = text.split(":")
    return DAY + dt.timedelta(days=day, hours=int(hours), minutes=int(minutes))


def observed(spark, rows):
    """Observation rows from dicts; columns that are not given are null."""
    full = [tuple(row.get(name) for name, _ in OBSERVATION_COLUMNS) for row in rows]
    return spark.createDataFrame([tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in full],
                                 observation_schema())


def test_spells_cross_hours_but_not_other_weather(spark):
    rows = [("00:10", "Rain"), ("00:20", "Rain"), ("00:50", "Rain"), ("01:10", "Rain"), ("01:20", "Fog"), ("01:30", "Snow"), ("01:40", "Fog"),
            ("01:50", "Rain"), ("05:00", "Rain"), ("06:00", "rain"), ("06:00", "zz"), ("06:00", "rain"), ("06:10", None)]
    obs = observed(spark, [{"id": 1, "datetime": at(t), "weather_main": w} for t, w in rows] + [{"id": None, "datetime": at("01:00"), "weather_main": "Fog"}])
    got = sorted(tuple(r)[1:] for r in series.weather_spells(obs).collect())
    assert got == [
        (at("00:10"), at("01:10"), "Rain", 4, 3600.0), (at("01:20"), at("01:20"), "Fog", 1, 0.0), (at("01:30"), at("01:30"), "Snow", 1, 0.0),
        (at("01:40"), at("01:40"), "Fog", 1, 0.0), (at("01:50"), at("05:00"), "Rain", 2, 11400.0), (at("06:00"), at("06:00"), "rain", 1, 0.0)]
    assert series.weather_spells(obs.limit(0)).count() == 0


def test_short_outages_are_interpolated(spark):
    rows = [(1, at("01:10"), "9"), (1, at("01:50"), "11"), (1, at("04:00"), "16"), (1, at("05:00", 1), "40"), (1, at("07:00", 2), "1"),
            (2, at("23:00"), "5"), (2, at("23:30"), None)]
    got = sorted(tuple(r) for r in series.hourly_temperature_series(
        observed(spark, [{"id": i, "datetime": t, "temp": v and Decimal(v)} for i, t, v in rows])).collect())
    own = [r[1:] for r in got if r[0] == 1]
    assert own[:4] == [(at("01:00"), 2, 10.0, False), (at("02:00"), 0, 12.0, True), (at("03:00"), 0, 14.0, True), (at("04:00"), 1, 16.0, False)]
    # 24 missing hours are bridged, 25 are not
    assert len(own) == 4 + 24 + 1 + 1 and own[4][2] == 16 + 24 / 25 and own[-2:] == [(at("05:00", 1), 1, 40.0, False), (at("07:00", 2), 1, 1.0, False)]
    assert [r[1:] for r in got if r[0] == 2] == [(at("23:00"), 1, 5.0, False)]


def test_substitutes_near_and_far(spark):
    every = lambda minutes, start=0, end=600: [DAY + dt.timedelta(minutes=m) for m in range(start, end + 1, minutes)]
    places = {  # id: (lon, lat, polls)
        1: ("179.95", "10", [DAY, at("03:00"), at("10:00")]),
        2: ("-179.95", "10", every(30, end=200)),  # 11 km away across the date line, but silent later
        3: ("170", "10", every(31)),  # pauses too long
        4: ("-10", "-10", every(30)),  # the only one all day, nearly antipodal
        5: ("0", "95", every(10)),  # no valid position
        6: (None, "5", [DAY, at("02:00")])}
    obs = observed(spark, [{"id": i, "lon": lon and Decimal(lon), "lat": Decimal(lat), "datetime": t} for i, (lon, lat, ts) in places.items() for t in ts])
    got = {(r.id, r.gap_start): (r.substitute_id, r.distance_km and round(r.distance_km)) for r in outages.outage_substitutes(obs).collect() if r.id != 3}
    assert got == {(1, DAY): (2, 11), (1, at("03:00")): (4, 18926), (6, DAY): (None, None)}


def test_substitutes_equal_an_exhaustive_search(spark):
    pick = random.Random(1)
    rows, where, polls = [], {}, {}
    for i in range(60):
        where[i] = (round(pick.uniform(-180, 180), 4), round(pick.choice([pick.uniform(-90, 90), pick.uniform(86, 90)]), 4))
        polls[i] = sorted({pick.randrange(0, 3000) for _ in range(pick.choice([5, 200, 400]))})
        rows += [{"id": i, "lon": Decimal(str(where[i][0])), "lat": Decimal(str(where[i][1])), "datetime": DAY + dt.timedelta(minutes=m)} for m in polls[i]]
    from math import asin, cos, radians, sin, sqrt

    def km(a, b):
        (x, y), (u, v) = [tuple(map(radians, where[k])) for k in (a, b)]
        return 2 * 6371 * asin(sqrt(sin((y - v) / 2) ** 2 + cos(y) * cos(v) * sin((x - u) / 2) ** 2))

    expected = {}
    for i, own in polls.items():
        for s, e in zip(own, own[1:]):
            if e - s > 30:
                def kept_on(o):
                    marks = [s, *[t for t in polls[o] if s <= t <= e], e]
                    return all(b - a <= 30 for a, b in zip(marks, marks[1:]))
                expected[i, DAY + dt.timedelta(minutes=s)] = min(((km(i, o), o) for o in polls if o != i and kept_on(o)), default=(None, None))
    got = {(r.id, r.gap_start): (r.distance_km, r.substitute_id) for r in outages.outage_substitutes(observed(spark, rows)).collect()}
    assert got.keys() == expected.keys() and sum(o is not None for _, o in expected.values()) > 100
    for key, (distance, other) in expected.items():
        assert got[key][1] == other and (other is None or abs(got[key][0] - distance) < 1e-6)


def test_history_takes_the_majority_of_three_feeds(spark):
    reading = {"id": 1, "dt": 100, "datetime": at("00:01"), "name": "Alder", "temp": Decimal("1.50"), "country": None}
    first = observed(spark, [reading, reading | {"datetime": at("00:02"), "name": "alder", "temp": Decimal("2.00")}, reading | {"id": None}, reading | {"dt": None}])
    second = observed(spark, [reading | {"name": "alder", "temp": None}, reading | {"id": 2, "name": None}])
    third = observed(spark, [reading | {"datetime": None}, reading | {"id": 2, "name": None}]).withColumn("extra", F.lit(1))
    merged = history.measurement_history(first, second, third)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r.id: r for r in merged.collect()}
    assert set(got) == {1, 2}
    assert (got[1].feeds, got[1].polls, got[1].first_poll, got[1].last_poll) == (2, 2, at("00:01"), at("00:02"))
    assert (got[1].name, got[1].temp, got[1].country) == ("alder", Decimal("1.50"), None)  # a tie goes to the lowest value
    assert (got[2].feeds, got[2].polls, got[2].name) == (2, 1, None)
