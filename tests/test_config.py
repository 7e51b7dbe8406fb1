"""Poller configuration: location lists to requests, settings validation."""

import datetime as dt
import json
import urllib.parse
from decimal import Decimal
from weatherlens.operators import config
from weatherlens.sources import fetch

CONFIGS = [
    (1, " Port Birch , Alder,,Alder, ", "15", "60"),
    (2, "Stroke;East,Hålosthal,a~b*c.d-e_f", " 300 ", "1 minute"),
    (3, None, None, ""),
    (4, "", "0", "-5"),
    (5, ",,", "15s", "99999999999"),
    (6, "  ", "007", "60"),
]


def frame(spark):
    return spark.createDataFrame(CONFIGS, "config_id bigint, locations string, frequency_sec string, "
                                          "aggregate_period_sec string")


def form_encode(text):
    """Form encoding as the service expects it: letters, digits and .-*_ kept, space to +."""
    return urllib.parse.quote_plus(text, safe="*").replace("~", "%7E")


def test_location_requests(spark):
    got = [tuple(r) for r in config.location_requests(frame(spark)).orderBy("config_id", "ordinal").collect()]
    expected = []
    for cid, locations, _, _ in CONFIGS:
        entries = [e.strip(" ") for e in (locations or "").split(",")]
        for i, e in enumerate([e for e in entries if e], start=1):
            expected.append((cid, i, e, form_encode(e)))
    assert got == expected
    assert ("Port+Birch" in {r[3] for r in got}) and ("Stroke%3BEast" in {r[3] for r in got})


def test_poll_settings(spark):
    got = {r["config_id"]: r for r in config.poll_settings_validation(frame(spark)).collect()}
    assert (got[1]["frequency_sec"], got[1]["period_sec"], got[1]["problems"]) == (15, 60, [])
    assert (got[2]["frequency_sec"], got[2]["period_sec"], got[2]["problems"]) == (300, None, ["period"])
    assert got[3]["problems"] == ["frequency", "period"] and got[3]["location_count"] == 0
    assert got[4]["problems"] == ["frequency", "period"]
    assert got[5]["problems"] == ["frequency", "period"] and got[5]["location_count"] == 0
    assert got[6]["frequency_sec"] == 7 and got[6]["location_count"] == 0
    assert got[1]["location_count"] == 3 and got[2]["location_count"] == 3


def test_form_encoding_matches_on_random_text(spark):
    from hypothesis import given, settings, strategies as st

    entries = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=","),
                      min_size=0, max_size=12)
    collected = []

    @settings(max_examples=200, deadline=None, derandomize=True)
    @given(st.lists(entries, min_size=0, max_size=6))
    def gather(items):
        collected.append(",".join(items))

    gather()
    configs = spark.createDataFrame([(i, text, "15", "60") for i, text in enumerate(collected)],
                                    "config_id bigint, locations string, frequency_sec string, "
                                    "aggregate_period_sec string")
    got = sorted(tuple(r) for r in config.location_requests(configs).collect())
    expected = []
    for i, text in enumerate(collected):
        kept = [e.strip(" ") for e in text.split(",")]
        for n, e in enumerate([e for e in kept if e], start=1):
            expected.append((i, n, e, form_encode(e)))
    assert got == sorted(expected)


def test_one_poll_round_sends_encoded_requests(spark):
    def service(query):  # made up: it echoes the text, and breaks for one place
        if query == "Alder":
            raise TimeoutError("no answer")
        return query, None

    got = {(r.config_id, r.ordinal): r for r in fetch.poll_configurations(frame(spark), service).collect()}
    asked = {(r.config_id, r.ordinal): r for r in config.location_requests(frame(spark)).collect()}
    assert got.keys() == asked.keys()
    for key, row in got.items():
        broken = row.request == "Alder"
        assert row.request == asked[key].request and row.fetched_at is not None
        assert row.payload == (None if broken else asked[key].query) and (row.error == "TimeoutError: no answer") == broken
    assert got[1, 1].payload == "Port+Birch"
