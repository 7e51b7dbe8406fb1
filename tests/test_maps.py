"""Hourly temperature maps on hand-worked places, against every pair of place and grid point."""

import datetime as dt
import random
from decimal import Decimal
from math import acos, cos, radians, sin

import pytest

from tests.test_series import at, observed
from weatherlens.operators import maps


def kilometres(a, b):
    (x, y), (u, v) = [(radians(lon), radians(lat)) for lon, lat in (a, b)]
    return 6371 * acos(max(-1.0, min(1.0, sin(y) * sin(v) + cos(y) * cos(v) * cos(x - u))))


def test_places_on_a_grid_point_and_beside_it(spark):
    places = {1: ("180", "10", "280"), 2: ("-180", "10", "290"), 3: ("-179", "10", "300"), 4: ("0", "95", "1"), 5: ("20", "0", "270")}
    obs = observed(spark, [{"id": i, "lon": Decimal(x), "lat": Decimal(y), "datetime": at("01:30"), "temp": Decimal(t)} for i, (x, y, t) in places.items()])
    got = {(r.lon, r.lat): r for r in maps.hourly_temperature_map(obs).collect()}
    assert {r.hour for r in got.values()} == {at("01:00")}
    assert (got[-180, 10].temperature, got[-180, 10].places) == (285.0, 3)
    assert got[175, 10].places == 3 and 280 < got[175, 10].temperature < 300
    assert (got[20, 0].temperature, got[20, 0].places, got[25, 5].temperature) == (270.0, 1, 270.0)
    assert maps.hourly_temperature_map(obs.limit(0)).count() == 0


def test_map_equals_every_pair(spark):
    draw = random.Random(3)
    places = [(draw.randrange(-1800, 1800) / 10, draw.choice([-89.9, 88.5, draw.randrange(-900, 900) / 10]), 250 + draw.randrange(50)) for _ in range(60)]
    obs = observed(spark, [{"id": i, "lon": Decimal(str(x)), "lat": Decimal(str(y)), "datetime": dt.datetime(2024, 1, 1), "temp": Decimal(t)}
                           for i, (x, y, t) in enumerate(places)])
    expected = {}
    for lon in range(-180, 180, 5):
        for lat in range(-85, 90, 5):
            near = [(t, kilometres((x, y), (lon, lat))) for x, y, t in places]
            near = [(t, d) for t, d in near if d <= 1000]
            if near and all(d > 0.001 for _, d in near):
                expected[lon, lat] = (len(near), sum(t / d**2 for t, d in near) / sum(1 / d**2 for _, d in near))
    got = {(r.lon, r.lat): (r.places, r.temperature) for r in maps.hourly_temperature_map(obs).collect()}
    assert len(expected) > 300 and got.keys() >= expected.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-6) for k, v in expected.items())
