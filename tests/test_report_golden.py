"""Hand-worked window report cases: default and compatible semantics, analytic columns, tokens."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weatherlens.functions.tokens import call_most_frequent_token, most_frequent_token, register_functions
from weatherlens.operators import enrich, report
from weatherlens.schemas import observation_schema

UTC = dt.timezone.utc


def at(minute, second, milli=0):
    return dt.datetime(2024, 1, 1, 0, minute, second, milli * 1000, tzinfo=UTC)


# (datetime, name, temp, description) of two landing files; the second arrives late.
GOLDEN = [
    (at(0, 0), "Alder", "280.50", "rain"),
    (at(0, 15), "Alder", "280.49", "mist"),
    (at(0, 30), "Alder", "282.10", "mist"),
    (at(0, 59, 999), "Alder", "281.00", "rain"),
    (at(0, 10), "Port Birch", "270.00", "snow"),
    (at(1, 0), "Alder", "283.40", "rain, heavy"),
    (at(1, 20), "Port Birch", None, None),
    (at(3, 5), "Alder", "285.00", "clear sky"),
    (None, "Alder", "999.00", "hail"),
    (at(0, 45), "Port Birch", "272.00", "fog"),
]


def observations(spark, rows):
    schema = observation_schema()
    full = []
    for when, name, temp, desc in rows:
        values = {f.name: None for f in schema}
        values.update(datetime=when, name=name, temp=Decimal(temp) if temp else None, description=desc)
        full.append(tuple(values[f.name] for f in schema))
    return spark.createDataFrame(full, schema)


def as_dict(df, key=("location", "datetime")):
    out = {}
    for row in df.collect():
        d = row.asDict()
        out[tuple(d.pop(k) for k in key)] = d
    return out


def utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(UTC).replace(tzinfo=None)


def test_default_report(spark):
    got = as_dict(report.window_report(observations(spark, GOLDEN)))
    got = {(k[0], utc(k[1])): v for k, v in got.items()}
    base = dt.datetime(2024, 1, 1)
    expected = {
        ("Alder", base): (Decimal("281.022500"), Decimal("1.61"), "mist"),
        ("Alder", base.replace(minute=1)): (Decimal("283.400000"), Decimal("0.00"), "rain, heavy"),
        ("Alder", base.replace(minute=3)): (Decimal("285.000000"), Decimal("0.00"), "clear sky"),
        ("Port Birch", base): (Decimal("271.000000"), Decimal("2.00"), "fog"),
        ("Port Birch", base.replace(minute=1)): (None, None, None),
    }
    assert set(got) == set(expected)
    for key, (avg, diff, desc) in expected.items():
        row = got[key]
        assert (row["avg_temperature"], row["temperature_diff"], row["desc"]) == (avg, diff, desc), key


def test_compat_report(spark):
    got = as_dict(report.window_report(observations(spark, GOLDEN), compat=True))
    got = {(k[0], utc(k[1])): v for k, v in got.items()}
    base = dt.datetime(2024, 1, 1)
    expected = {
        ("Alder", base): (Decimal("281.0000"), Decimal("2"), "rain"),
        ("Alder", base.replace(minute=1)): (Decimal("283.0000"), Decimal("0"), "rain"),
        ("Alder", base.replace(minute=3)): (Decimal("285.0000"), Decimal("0"), "clear sky"),
        ("Port Birch", base): (Decimal("271.0000"), Decimal("2"), "snow"),
        ("Port Birch", base.replace(minute=1)): (None, None, ""),
    }
    assert set(got) == set(expected)
    for key, (avg, diff, desc) in expected.items():
        row = got[key]
        assert (row["avg_temperature"], row["temperature_diff"], row["desc"]) == (avg, diff, desc), key


def test_analytic_columns(spark):
    rep = report.window_report(observations(spark, GOLDEN))
    rows = enrich.with_change(enrich.with_global_average(rep), lag=1)
    by_time = as_dict(enrich.with_change_by_time(rep, 60))
    got = as_dict(rows)
    base = dt.datetime(2024, 1, 1)
    expected = {
        ("Alder", base): (Decimal("276.0112500000"), None, None),
        ("Alder", base.replace(minute=1)): (Decimal("283.4000000000"), Decimal("2.377500"), Decimal("2.377500")),
        ("Alder", base.replace(minute=3)): (Decimal("285.0000000000"), Decimal("1.600000"), None),
        ("Port Birch", base): (Decimal("276.0112500000"), None, None),
        ("Port Birch", base.replace(minute=1)): (Decimal("283.4000000000"), None, None),
    }
    got = {(k[0], utc(k[1])): v for k, v in got.items()}
    by_time = {(k[0], utc(k[1])): v for k, v in by_time.items()}
    for key, (glob, change_rows, change_time) in expected.items():
        assert got[key]["avg_global_temperature"] == glob, key
        assert got[key]["temperature_change"] == change_rows, key
        assert by_time[key]["temperature_change"] == change_time, key


def test_window_length_is_a_parameter(spark):
    rep = report.window_report(observations(spark, GOLDEN), period="2 minutes")
    got = {(r["location"], utc(r["datetime"])) for r in rep.collect()}
    base = dt.datetime(2024, 1, 1)
    assert got == {("Alder", base), ("Alder", base.replace(minute=2)), ("Port Birch", base)}


TOKEN_CASES = [
    ("a,b,b", "b"),
    ("b,a,a,b", "b"),
    ("a,A,A", "A"),
    ("a, a, a", " a"),
    ("a,,,", "a"),
    (",,a", ""),
    ("", ""),
    (None, None),
    (",,,", ""),
    ("x", "x"),
    ("rain, heavy,rain", "rain"),
]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_most_frequent_token(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    register_functions(spark)
    row = df.select(most_frequent_token(F.col("s")).alias("a"),
                    call_most_frequent_token(F.col("s")).alias("b")).first()
    assert row["a"] == expected
    assert row["b"] == expected


def test_token_function_from_sql(spark):
    register_functions(spark)
    assert spark.sql("SELECT most_frequent_token('b,a,a,b') AS t").first()["t"] == "b"


def brute_force_token(text):
    if text is None:
        return None
    words = text.split(",")
    while words and words[-1] == "":
        words.pop()
    counts = Counter(words)
    return min(counts, key=lambda word: (-counts[word], words.index(word)), default="")


def test_token_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "b", "A", " a", "", "c d"]
    texts = [",".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(most_frequent_token(F.col("s")).alias("t")).collect()]
    assert got == [brute_force_token(t) for t in texts]


def test_change_by_time_through_with_change(spark):
    rep = report.window_report(observations(spark, GOLDEN))
    a = enrich.with_change(rep, lag=1, by="time", period=60)
    b = enrich.with_change_by_time(rep, 60)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    with pytest.raises(ValueError):
        enrich.with_change(rep, lag=1, by="days")
