"""The window report: per location and tumbling window, average temperature,
temperature range and most frequent description.

One ``groupBy(window, key).agg(...)`` — a single shuffle on the group key with
map-side partial aggregation — and the same plan runs on a batch DataFrame
or a streaming one.  All aggregates are built-in (``avg``, ``min``, ``max``,
``mode``), so the plan has no Python evaluation node.

Two semantics are offered:

* default: exact decimal mean rounded half-up to six places, range in the
  stored precision, and the most frequent whole description with ties to the
  lowest value;
* ``compat=True``: compatible semantics, for comparison with reports made by
  the comma-token rule — temperatures are
  rounded to whole numbers before aggregation, descriptions are joined with
  commas (ordered by time, then text) and the most frequent comma token wins,
  ties to the token seen first, ``''`` when there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from weatherlens.functions.timecols import period_seconds, window_start
from weatherlens.functions.tokens import most_frequent_token

DEFAULT_PERIOD = 60

REPORT_COLUMNS = ["location", "datetime", "avg_temperature", "temperature_diff", "desc"]


def exact_avg(col: Column, scale: int = 2) -> Column:
    """Exact decimal mean rounded half-up to ``scale + 4`` places.

    Widening to 12 digits first keeps Catalyst from averaging a narrow decimal
    in floating point; ``avg(decimal(12,s))`` is ``decimal(16, s+4)``.
    """
    return F.avg(col.cast(f"decimal(12,{scale})"))


def joined_descriptions(time_col: str = "datetime", desc_col: str = "description") -> Column:
    """Non-null descriptions of a group joined with ',' in (time, text) order."""
    ordered = F.array_sort(
        F.collect_list(F.when(F.col(desc_col).isNotNull(),
                              F.struct(F.col(time_col).alias("t"), F.col(desc_col).alias("d"))))
    )
    return F.concat_ws(",", F.transform(ordered, lambda x: x["d"]))


def default_aggregates(temp: str = "temp", desc: str = "description") -> list[Column]:
    t = F.col(temp)
    return [
        exact_avg(t).alias("avg_temperature"),
        (F.max(t) - F.min(t)).alias("temperature_diff"),
        F.mode(F.col(desc), True).alias("desc"),
    ]


def compat_aggregates(temp: str = "temp", desc: str = "description",
                      time_col: str = "datetime") -> list[Column]:
    whole = F.col(temp).cast("decimal(10,0)")
    return [
        exact_avg(whole, 0).cast("decimal(14,4)").alias("avg_temperature"),
        (F.max(whole) - F.min(whole)).alias("temperature_diff"),
        joined_descriptions(time_col, desc).alias("joined"),
    ]


def window_report(obs: DataFrame, period: int | str = DEFAULT_PERIOD, compat: bool = False,
                  key: str = "name", time_col: str = "datetime", key_alias: str = "location",
                  window_on: Column | None = None) -> DataFrame:
    """Report per (key, tumbling window) over observations.

    ``window_on`` overrides the column the window is taken on (for example the
    measurement time); rows where it is null are dropped.  ``time_col`` orders
    descriptions in compat mode.
    """
    seconds = period_seconds(period)
    ts = window_on if window_on is not None else F.col(time_col)
    grouped = (obs.where(ts.isNotNull())
               .groupBy(F.col(key).alias(key_alias), window_start(ts, seconds).alias("datetime")))
    if not compat:
        return grouped.agg(*default_aggregates())
    out = grouped.agg(*compat_aggregates(time_col=time_col))
    return out.select(key_alias, "datetime", "avg_temperature", "temperature_diff",
                      most_frequent_token(F.col("joined")).alias("desc"))


def report_mode_differences(obs: DataFrame, period: int | str = DEFAULT_PERIOD) -> DataFrame:
    """Windows where the default and the compatible report disagree.

    Both reports share their groups, so both sets of aggregates are computed
    in one aggregation (one shuffle, no join).  Null equals null; null differs
    from any value, including ''.
    """
    seconds = period_seconds(period)
    d_avg, d_diff, d_desc = default_aggregates()
    c_avg, c_diff, c_joined = compat_aggregates()
    both = (obs.where(F.col("datetime").isNotNull())
            .groupBy(F.col("name").alias("location"), window_start(F.col("datetime"), seconds).alias("datetime"))
            .agg(d_avg.alias("avg_default"), d_diff.alias("diff_default"), d_desc.alias("desc_default"),
                 c_avg.alias("avg_compat"), c_diff.alias("diff_compat"), c_joined.alias("joined")))
    both = both.select("location", "datetime", "avg_default", "avg_compat",
                       "diff_default", "diff_compat", "desc_default",
                       most_frequent_token(F.col("joined")).alias("desc_compat"))
    differs = (~F.col("avg_default").eqNullSafe(F.col("avg_compat"))
               | ~F.col("diff_default").eqNullSafe(F.col("diff_compat"))
               | ~F.col("desc_default").eqNullSafe(F.col("desc_compat")))
    return both.where(differs)


def token_report(obs: DataFrame, period: int | str = DEFAULT_PERIOD, registered: bool = False) -> DataFrame:
    """Each window's joined descriptions and their most frequent token.

    With ``registered=True`` the token comes from the session function
    registered by ``register_functions``, called by name.
    """
    from weatherlens.functions.tokens import call_most_frequent_token

    seconds = period_seconds(period)
    out = (obs.where(F.col("datetime").isNotNull())
           .groupBy(F.col("name").alias("location"), window_start(F.col("datetime"), seconds).alias("datetime"))
           .agg(joined_descriptions().alias("joined")))
    pick = call_most_frequent_token if registered else most_frequent_token
    return out.select("location", "datetime", "joined",
                      pick(F.col("joined")).alias("token"))


def window_all_measures(obs: DataFrame, period: int | str = DEFAULT_PERIOD) -> DataFrame:
    """Per location and window, row count and exact means of the other measures."""
    seconds = period_seconds(period)
    measures = [("pressure", "avg_pressure"), ("humidity", "avg_humidity"),
                ("wind_speed", "avg_wind_speed"), ("clouds_all", "avg_clouds"),
                ("visibility", "avg_visibility")]
    out = (obs.where(F.col("datetime").isNotNull())
           .groupBy(F.col("name").alias("location"), window_start(F.col("datetime"), seconds).alias("datetime"))
           .agg(F.count(F.lit(1)).alias("rows"), *[exact_avg(F.col(c)).alias(a) for c, a in measures]))
    return out
