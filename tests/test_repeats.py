"""Repeated, replayed and repaired runs keep every row once; odd bodies and settings are told apart."""

import datetime as dt

from pyspark.sql import functions as F

from weatherlens.operators import config
from weatherlens.schemas import RAW_RESPONSE_SCHEMA
from weatherlens.streaming.poll import fetch_ids

# A made-up response body with every field.
BODY = ('{"coord":{"lon":1.0,"lat":2.0},"weather":[{"id":800,"main":"Clear","description":"clear sky","icon":"01d"}],"base":"stations",'
        '"main":{"temp":280.5,"temp_min":280.0,"temp_max":281.0,"pressure":1011,"humidity":80},"visibility":10000,"wind":{"speed":1.5,"deg":200},'
        '"clouds":{"all":0},"dt":1772442000,"sys":{"type":1,"id":7,"country":"DE","sunrise":1772430000,"sunset":1772470000},"id":5,"name":"A","cod":200}')
NOON = dt.datetime(2026, 3, 2, 12)


def attempts(spark, *payloads, first=1):
    return spark.createDataFrame([(first + i, "a", NOON, p, None) for i, p in enumerate(payloads)], RAW_RESPONSE_SCHEMA)


def test_fetch_ids_are_unique_over_many_tasks_and_polls(spark):
    polls = [spark.range(0, 600, 1, 300).select(fetch_ids(poll).alias("id")) for poll in range(3)]
    assert polls[0].union(polls[1]).union(polls[2]).distinct().count() == 1800


def test_a_number_with_a_line_break_is_no_setting(spark):
    rows = spark.createDataFrame([("15",), ("15\n",)], "s string")
    assert [r.v for r in rows.select(config.whole_seconds(F.col("s")).alias("v")).collect()] == [15, None]
