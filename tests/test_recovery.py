"""Suspect readings, place ids of configurations, late landing files and missing landing rows."""

import datetime as dt
import os
import random
import time
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from tests.test_landing import LINE
from tests.test_series import observed
from weatherlens.operators import config, landing as audits, report, series
from weatherlens.sources.landing import parse_landing_lines, read_landing, write_observations
from weatherlens.sources.tables import read_table


def suspects_by_brute_force(readings):
    found = set()
    for place, when, temp in readings:
        near = [t for p, w, t in readings if p == place and abs(w - when) <= 10_800]
        centre = median(near)
        spread = median(abs(t - centre) for t in near)
        if abs(temp - centre) > 1 and abs(temp - centre) > 3 * Decimal("1.4826") * spread:
            found.add((place, when, temp, centre, spread, len(near)))
    return found


def test_suspect_readings_equal_brute_force(spark):
    draw = random.Random(5)
    readings = {(place, draw.randrange(-50_000, 100_000) // 600 * 600, Decimal(draw.choice([2800, 2805, 2811, 2822, 2950, 2600])) / 10)
                for place in (1, 2, 3) for _ in range(150)}
    readings |= {(4, 0, Decimal(280)), (4, 10_800, Decimal(290)), (4, 10_800, Decimal(280)), (4, 21_601, Decimal(200))}
    rows = [{"id": p, "dt": w, "temp": t} for p, w, t in sorted(readings)]
    odd = [{"id": None, "dt": 0, "temp": Decimal(1)}, {"id": 1, "dt": None, "temp": Decimal(1)}, {"id": 1, "dt": 0, "temp": None}]
    got = [tuple(r) for r in series.suspect_readings(observed(spark, rows + rows[:40] + odd)).collect()]
    assert len(got) > 20 and len(set(got)) == len(got) and set(got) == suspects_by_brute_force(readings)


def test_suspect_readings_of_a_place_read_every_few_seconds(spark):
    draw = random.Random(6)
    readings = {(1, 5 * n, Decimal(draw.randrange(27_900, 28_100) + 900 * (n % 250 == 0)) / 100) for n in range(2500)}
    obs = observed(spark, [{"id": p, "dt": w, "temp": t} for p, w, t in sorted(readings)])
    began = time.monotonic()
    got = {tuple(r) for r in series.suspect_readings(obs).collect()}
    assert time.monotonic() - began < 60
    assert len(got) == 10 and got == suspects_by_brute_force(readings)


def test_place_ids_despite_spelling(spark):
    obs = observed(spark, [{"id": i, "name": n} for i, n in [
        (7, "Port Birch"), (3, "Port Birch"), (3, "Port Birch"), (5, "portbirch"), (9, "Łódź Ø"), (8, "́"), (None, "Alder"), (6, None)]])
    configs = spark.createDataFrame([(1, "Port Birch, PORTBÏRCH,Port Bïrch, Lodz o"), (2, "Alder,́̂, "), (3, None)], "config_id bigint, locations string")
    got = {(r.config_id, r.ordinal): (r.match, r.ids) for r in config.config_place_ids(configs, obs).collect()}
    assert got == {(1, 1): ("exact", [3, 7]), (1, 2): ("similar", [3, 5, 7]), (1, 3): ("similar", [3, 5, 7]), (1, 4): ("similar", [9]),
                   (2, 1): ("none", []), (2, 2): ("none", [])}


def test_windows_that_late_files_revise(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    on_time, late = start + dt.timedelta(minutes=11), start + dt.timedelta(minutes=11, seconds=1)
    place = lambda name, line=LINE: line.replace("Alder", name)
    warm = LINE.replace("280.5", "281.5")
    rows = [(place("Ash"), on_time), (place("Ash", warm), late), (place("Birch"), on_time), (place("Birch"), late), (place("Cedar"), late), (place("Elm", warm), on_time),
            (place("Fir"), None), (place("Oak", LINE.replace("280.5", "")), late)]
    lines = spark.createDataFrame([("a.csv", n, line, when) for n, (line, when) in enumerate(rows)], "file_name string, line_no int, line string, file_mtime timestamp")
    got = {r.location: tuple(r)[2:] for r in audits.late_file_revisions(lines).collect()}
    a, b = Decimal("280.5"), Decimal("281")
    assert got == {"Ash": (1, 1, a, b, 0, 1, "rain", "rain"), "Cedar": (0, 1, None, a, None, 0, None, "rain"), "Oak": (0, 1, None, None, None, None, None, "rain")}


def test_late_revisions_equal_two_reports(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "landing_lines")
    got = {(r.location, r.datetime): r for r in audits.late_file_revisions(lines).collect()}
    rows = parse_landing_lines(lines).where("datetime is not null")
    in_time = rows.where(F.col("file_mtime") <= F.date_trunc("minute", "datetime") + F.expr("interval 11 minutes"))
    final, early = ({(r.location, r.datetime): tuple(r)[2:] for r in report.window_report(part).collect()} for part in (rows, in_time))
    assert {k for k in final if final[k] != early.get(k)} == got.keys()
    assert all((r.avg_final, r.diff_final, r.desc_final) == final[k] and (r.avg_early, r.diff_early, r.desc_early) == early.get(k, (None,) * 3) for k, r in got.items())
