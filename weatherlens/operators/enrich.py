"""Analytic columns over a window report: the cross-location average of each
window and each location's change against an earlier window.

These need other rows of the report, so on a stream they run over the whole
current report inside ``foreachBatch`` (see ``weatherlens.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_LAG = 120


def global_average(report: DataFrame) -> DataFrame:
    """Per window start: unweighted mean of the location averages and the number of report rows."""
    return report.groupBy("datetime").agg(
        F.avg("avg_temperature").alias("avg_global_temperature"),
        F.count(F.lit(1)).alias("locations"),
    )


def with_global_average(report: DataFrame) -> DataFrame:
    """Add ``avg_global_temperature``: mean over all report rows of the same window."""
    return report.withColumn("avg_global_temperature",
                             F.avg("avg_temperature").over(Window.partitionBy("datetime")))


def with_change(report: DataFrame, lag: int = DEFAULT_LAG, by: str = "rows", period: int | str = 60) -> DataFrame:
    """Add ``temperature_change`` against the location's report row ``lag`` rows earlier.

    With ``by="time"`` the earlier row is instead the same location's window
    exactly ``lag`` periods earlier (null when that window has no data).

    Rows of one location are ordered by window start; windows without data do
    not count.  The null location is its own series.  This runs on the
    aggregated report (one row per location and window), so a partition holds
    one location's windows, not its raw observations.
    """
    if by == "time":
        from weatherlens.functions.timecols import period_seconds

        return with_change_by_time(report, lag * period_seconds(period))
    if by != "rows":
        raise ValueError(f"by must be 'rows' or 'time', got {by!r}")
    w = Window.partitionBy("location").orderBy("datetime")
    return report.withColumn("temperature_change",
                             F.col("avg_temperature") - F.lag("avg_temperature", lag).over(w))


def with_change_by_time(report: DataFrame, seconds_back: int) -> DataFrame:
    """Add ``temperature_change`` against the same location's window exactly ``seconds_back`` earlier.

    Each report row is emitted twice — as itself, and as the "earlier" value
    of the window ``seconds_back`` later — and one aggregation keyed on
    (location, window start) brings each row and its earlier value together.
    The report is computed once, there is no join, and the key includes the
    time, so a busy location does not concentrate in one task.  The null
    location is its own series.
    """
    cols = report.columns
    row = F.struct(*cols)
    row_type = report.select(row).schema[0].dataType
    avg_type = report.schema["avg_temperature"].dataType
    later = F.col("datetime") + F.make_dt_interval(secs=F.lit(seconds_back))
    copies = F.array(
        F.struct(F.col("datetime").alias("_at"), row.alias("_row"), F.lit(None).cast(avg_type).alias("_prev")),
        F.struct(later.alias("_at"), F.lit(None).cast(row_type).alias("_row"),
                 F.col("avg_temperature").alias("_prev")),
    )
    paired = (report.select("location", F.inline(copies))
              .groupBy("location", "_at")
              .agg(F.max("_row").alias("_row"), F.max("_prev").alias("_prev"))
              .where(F.col("_row").isNotNull()))
    return paired.select(*[F.col(f"_row.{c}").alias(c) for c in cols],
                         (F.col("_row.avg_temperature") - F.col("_prev")).alias("temperature_change"))


def enriched_report(report: DataFrame, lag: int = DEFAULT_LAG, by: str = "rows",
                    period: int | str = 60) -> DataFrame:
    """The report with ``avg_global_temperature`` and ``temperature_change`` (row lag by default)."""
    out = with_change(with_global_average(report), lag, by, period)
    return out.select("location", "datetime", "avg_temperature", "temperature_diff", "desc",
                      "avg_global_temperature", "temperature_change")
