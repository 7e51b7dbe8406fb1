"""Poller configuration: location lists to requests, and settings validation.

Configuration rows hold settings as typed text in property files.  These
operators read them with SQL expressions only, so a table of many
configurations is handled like any other table.  Only the Unicode forms of
place names, which SQL lacks, are computed in Python, in batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from weatherlens.functions.timecols import window_start
from weatherlens.operators.ingest import accepted_observations
from weatherlens.operators.report import default_aggregates


def _entries(locations: Column) -> Column:
    """Comma-split entries with leading and trailing spaces removed, empty ones dropped."""
    trimmed = F.transform(F.split(F.coalesce(locations, F.lit("")), ",", -1), lambda e: F.trim(e))
    return F.filter(trimmed, lambda e: e != "")


def location_requests(configs: DataFrame) -> DataFrame:
    """One request per non-empty list entry, numbered from 1 in list order.

    ``query`` is the form-encoded request (UTF-8 bytes; letters, digits and
    ``.-*_`` kept, space to ``+``, other bytes ``%XX``), the encoding the
    weather service expects in its query string.
    """
    exploded = configs.select("config_id", F.posexplode(_entries(F.col("locations"))).alias("pos", "request"))
    return exploded.select("config_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "request",
                           F.url_encode("request").alias("query"))


def whole_seconds(text: Column) -> Column:
    """A positive base-10 integer written with digits only (spaces around allowed), else null."""
    t = F.trim(text)
    value = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))
    return F.when(value > 0, value)


def poll_settings_validation(configs: DataFrame) -> DataFrame:
    """Poll frequency and report period as whole seconds, with the problems found."""
    freq = whole_seconds(F.col("frequency_sec"))
    period = whole_seconds(F.col("aggregate_period_sec"))
    problems = F.filter(F.array(F.when(freq.isNull(), F.lit("frequency")),
                                F.when(period.isNull(), F.lit("period"))),
                        lambda p: p.isNotNull())
    return configs.select("config_id", freq.alias("frequency_sec"), period.alias("period_sec"),
                          F.size(_entries(F.col("locations"))).cast("int").alias("location_count"),
                          problems.alias("problems"))


def configured_reports(configs: DataFrame, raw: DataFrame) -> DataFrame:
    """The window report of every valid configuration, over its own locations and with its own window length.

    All configurations are reported in one plan: each accepted response meets
    the configurations that list its request text, and the window length comes
    from the row.  Configurations with problems take no part;
    :func:`skipped_configurations` lists them.
    """
    valid = poll_settings_validation(configs).where(F.size("problems") == 0).select("config_id", "period_sec")
    wanted = location_requests(configs).select("config_id", F.col("request").alias("query")).distinct().join(valid, "config_id")
    answered = accepted_observations(raw, keep=["query"]).select("query", "datetime", "name", "temp", "description")
    return (answered.join(wanted, "query")
            .groupBy("config_id", "period_sec", F.col("name").alias("location"),
                     window_start(F.col("datetime"), F.col("period_sec").cast("bigint")).alias("datetime"))
            .agg(*default_aggregates()))


def skipped_configurations(configs: DataFrame) -> DataFrame:
    """Configurations that no report is made for, with their raw settings and problems."""
    found = poll_settings_validation(configs).where(F.size("problems") > 0).select("config_id", "problems")
    return configs.join(found, "config_id").select("config_id", "frequency_sec", "aggregate_period_sec", "problems")


def plain_name(name: str | None) -> str | None:
    """A place name without accents, capitals and spaces: ``Port Bïrch`` and ``PORTBIRCH`` are both ``portbirch``."""
    if name is None:
        return None
    letters = (c.lower() for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(letters).replace("ø", "o").replace("ł", "l").replace(" ", "")


def _plain(name: str) -> Column:
    def simplify(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    return F.pandas_udf(simplify, StringType())(name)


def config_place_ids(configs: DataFrame, obs: DataFrame) -> DataFrame:
    """The city ids that each configured location can mean: config_id, ordinal, request, ``match`` and ``ids``.

    ``match`` is ``exact`` if an observed place has just this name, ``similar``
    if one has it but for capitals, accents and spaces, else ``none``.  All
    places that match in that way are listed, in ascending order, since
    namesakes can't be told apart by name.
    """
    known = obs.where(F.col("name").isNotNull() & F.col("id").isNotNull()).groupBy("name").agg(F.collect_set("id").alias("ids"))
    exact = known.select(F.col("name").alias("request"), F.array_sort("ids").alias("exact"))
    similar = (known.select(_plain("name").alias("_plain"), F.explode("ids").alias("id")).where("_plain != ''")
               .groupBy("_plain").agg(F.array_sort(F.collect_set("id")).alias("similar")))
    requests = location_requests(configs).select("config_id", "ordinal", "request", _plain("request").alias("_plain"))
    match = F.when(F.col("exact").isNotNull(), "exact").when(F.col("similar").isNotNull(), "similar").otherwise("none")
    return (requests.join(exact, "request", "left").join(similar, "_plain", "left")
            .select("config_id", "ordinal", "request", match.alias("match"),
                    F.coalesce("exact", "similar", F.array().cast("array<bigint>")).alias("ids")))
