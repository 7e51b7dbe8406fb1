"""Report jobs over a folder of the service's tables.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from weatherlens.functions.tokens import register_functions
from weatherlens.operators import enrich, report
from weatherlens.sources.tables import read_table

TWO_HOURS = 120 * 60


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def window_report(spark: SparkSession, data_dir: str, period: int | str = 60) -> DataFrame:
    """Per location name and 60-second window: mean temperature, range and usual description."""
    return report.window_report(_obs(spark, data_dir), period)


def window_report_compat(spark: SparkSession, data_dir: str, period: int | str = 60) -> DataFrame:
    """The window report with compatible rules: whole-number rounding, comma tokens, first-seen ties."""
    return report.window_report(_obs(spark, data_dir), period, compat=True)


def most_frequent_token(spark: SparkSession, data_dir: str, period: int | str = 60) -> DataFrame:
    """Each window's joined descriptions and their most frequent token, via the registered function."""
    register_functions(spark)
    return report.token_report(_obs(spark, data_dir), period, registered=True)


def global_average(spark: SparkSession, data_dir: str, period: int | str = 60) -> DataFrame:
    """Per window: unweighted mean of the location averages and how many locations reported."""
    return enrich.global_average(report.window_report(_obs(spark, data_dir), period))


def temperature_change(spark: SparkSession, data_dir: str, lag: int = 120) -> DataFrame:
    """Each location's change against its report row ``lag`` windows-with-data earlier."""
    rep = report.window_report(_obs(spark, data_dir))
    return enrich.with_change(rep, lag).select("location", "datetime", "avg_temperature", "temperature_change")


def temperature_change_by_time(spark: SparkSession, data_dir: str, seconds_back: int = TWO_HOURS) -> DataFrame:
    """Each location's change against its window exactly two hours earlier (null if absent)."""
    rep = report.window_report(_obs(spark, data_dir))
    return enrich.with_change_by_time(rep, seconds_back).select(
        "location", "datetime", "avg_temperature", "temperature_change")


def enriched_report(spark: SparkSession, data_dir: str, lag: int = 120) -> DataFrame:
    """The report plus the cross-location average and the change over ``lag`` windows."""
    return enrich.enriched_report(report.window_report(_obs(spark, data_dir)), lag)


def report_by_city_id(spark: SparkSession, data_dir: str, period: int | str = 60) -> DataFrame:
    """The window report keyed by city id, so namesake places stay apart."""
    return report.window_report(_obs(spark, data_dir), period, key="id", key_alias="location_id")


def report_by_measurement_time(spark: SparkSession, data_dir: str, period: int | str = 60) -> DataFrame:
    """The window report windowed on the measurement time ``dt`` instead of the poll time; times after the year 9999 count as null."""
    seconds = F.when(F.abs("dt") < 253_402_300_800, F.col("dt"))
    return report.window_report(_obs(spark, data_dir), period, window_on=F.timestamp_seconds(seconds))


def window_all_measures(spark: SparkSession, data_dir: str, period: int | str = 60) -> DataFrame:
    """Per location and window: rows and means of pressure, humidity, wind, clouds and visibility."""
    return report.window_all_measures(_obs(spark, data_dir), period)


def report_mode_differences(spark: SparkSession, data_dir: str, period: int | str = 60) -> DataFrame:
    """Windows where the default and the compatible report disagree, both sides shown."""
    return report.report_mode_differences(_obs(spark, data_dir), period)
