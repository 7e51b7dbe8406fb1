"""Observation analyses without exact SQL: brute-force checks, sketch bounds, forecast quality."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from weatherlens.operators import approx, observations as ob, report
from weatherlens.schemas import OBSERVATION_NAMES
from weatherlens.sources.tables import read_table


def obs_of(spark, data_root, scale="sf0.01"):
    return read_table(spark, os.path.join(data_root, scale), "observations")


def test_latest_observation_is_a_latest_row(spark, data_root):
    obs = obs_of(spark, data_root, "odd")
    rows = [r.asDict() for r in obs.collect()]
    latest = defaultdict(list)
    best = {}
    for r in rows:
        if r["id"] is None or r["datetime"] is None:
            continue
        if r["id"] not in best or r["datetime"] > best[r["id"]]:
            best[r["id"]] = r["datetime"]
    for r in rows:
        if r["id"] is not None and r["datetime"] is not None and r["datetime"] == best[r["id"]]:
            latest[r["id"]].append(tuple(r[c] for c in OBSERVATION_NAMES))
    got = ob.latest_observation(obs).collect()
    assert len(got) == len(best)
    for r in got:
        assert tuple(r) in latest[r["id"]]


def test_gaps_match_brute_force(spark, data_root):
    obs = obs_of(spark, data_root, "odd")
    times = defaultdict(set)
    for r in obs.select("id", "datetime").collect():
        if r["id"] is not None and r["datetime"] is not None:
            times[r["id"]].add(r["datetime"])
    expected = set()
    for key, ts in times.items():
        s = sorted(ts)
        for a, b in zip(s, s[1:]):
            if (b - a).total_seconds() > 1800:
                expected.add((key, a, b))
    got = {(r["id"], r["gap_start"], r["gap_end"]) for r in ob.location_gaps(obs).collect()}
    assert got == expected


def test_gaps_across_midnight(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 23, 0)), (1, dt.datetime(2024, 1, 2, 1, 0)),
            (1, dt.datetime(2024, 1, 2, 1, 10)), (1, dt.datetime(2024, 1, 5, 0, 0))]
    df = spark.createDataFrame(rows, "id bigint, datetime timestamp")
    got = sorted((r["gap_start"], r["gap_end"]) for r in ob.location_gaps(df).collect())
    assert got == [(rows[0][1], rows[1][1]), (rows[2][1], rows[3][1])]


def test_report_laws(spark, data_root):
    obs = obs_of(spark, data_root, "odd")
    stats = obs.where(F.col("datetime").isNotNull()).groupBy(
        F.window("datetime", "60 seconds").start.alias("datetime"), F.col("name").alias("location")
    ).agg(F.min("temp").alias("lo"), F.max("temp").alias("hi"))
    rep = report.window_report(obs)
    joined = rep.join(stats, [rep.location.eqNullSafe(stats.location), rep.datetime == stats.datetime])
    assert joined.where((F.col("avg_temperature") < F.col("lo")) | (F.col("avg_temperature") > F.col("hi"))).count() == 0
    assert joined.count() == rep.count()


def test_report_ignores_order_and_partitioning(spark, data_root):
    obs = obs_of(spark, data_root, "odd")
    a = report.window_report(obs)
    b = report.window_report(obs.repartition(13).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quantiles_within_rank_bounds(spark, data_root):
    obs = obs_of(spark, data_root)
    groups = defaultdict(list)
    for r in obs.where(F.col("datetime").isNotNull() & F.col("temp").isNotNull()).select(
            "name", "datetime", "temp").collect():
        groups[(r["name"], r["datetime"].date())].append(r["temp"])
    got = approx.approx_temperature_quantiles(obs).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["location"], r["date"])])
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - exact) <= 0.01 * n + 1 for rank in ranks)


def test_distinct_locations_within_five_percent(spark, data_root):
    obs = obs_of(spark, data_root)
    exact = Counter()
    seen = defaultdict(set)
    for r in obs.where(F.col("datetime").isNotNull() & F.col("name").isNotNull()).select("name", "datetime").collect():
        hour = r["datetime"].replace(minute=0, second=0, microsecond=0)
        exact[hour] += 1
        seen[hour].add(r["name"])
    for r in approx.approx_distinct_locations(obs).collect():
        assert r["rows"] == exact[r["hour"]]
        assert abs(r["locations"] - len(seen[r["hour"]])) <= 0.05 * len(seen[r["hour"]])


def test_top_descriptions_bounds(spark, data_root):
    obs = obs_of(spark, data_root)
    counts = Counter(r[0] for r in obs.select("description").collect() if r[0] is not None)
    total = sum(counts.values())
    got = {r["description"]: r["rows"] for r in approx.top_descriptions(obs).collect()}
    for desc, c in counts.items():
        if c >= 0.02 * total:
            assert desc in got
        if c < 0.01 * total:
            assert desc not in got
    for desc, rows in got.items():
        assert abs(rows - counts[desc]) <= 0.005 * total
