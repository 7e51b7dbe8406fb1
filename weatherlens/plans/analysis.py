"""Observation, configuration and ingest-health jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherlens.operators import approx, config, forecast, history, ingest, landing, maps, observations as ob, outages, series
from weatherlens.sources.landing import parse_landing_lines
from weatherlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Observations

def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current conditions: each city id's most recent observation."""
    return ob.latest_observation(_t(spark, data_dir, "observations"))


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct observation row once."""
    return ob.distinct_observations(_t(spark, data_dir, "observations"))


def hourly_station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city id and UTC hour: polls, readings, stale polls and reading age."""
    return ob.hourly_station_health(_t(spark, data_dir, "observations"))


def location_request_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured requests whose text differs from the name the service returns."""
    names = ingest.request_name_map(_t(spark, data_dir, "raw_responses"))
    return ob.location_request_fixes(_t(spark, data_dir, "locations"), names)


def namesake_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several city ids."""
    return ob.namesake_locations(_t(spark, data_dir, "observations"))


def repeated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city id, polls that returned an already-returned measurement."""
    return ob.repeated_measurements(_t(spark, data_dir, "observations"))


def location_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city id, gaps over 30 minutes between consecutive polls."""
    return ob.location_gaps(_t(spark, data_dir, "observations"))


def poll_interval_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured poll interval against the interval the observations show."""
    return ob.poll_interval_drift(_t(spark, data_dir, "locations"), _t(spark, data_dir, "observations"))


def measurement_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city id, how old the reading is at poll time."""
    return ob.measurement_age_stats(_t(spark, data_dir, "observations"))


def silent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled locations that never reported."""
    return ob.silent_locations(_t(spark, data_dir, "locations"), _t(spark, data_dir, "observations"))


def coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City ids seen at several places or with several country codes."""
    return ob.coordinate_conflicts(_t(spark, data_dir, "observations"))


def description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per location, UTC day and exact description."""
    return ob.description_counts(_t(spark, data_dir, "observations"))


def daily_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and UTC day: polls, temperatures, usual description, first and last poll."""
    return ob.daily_location_summary(_t(spark, data_dir, "observations"))


def hottest_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the ten warmest locations."""
    return ob.hottest_locations_daily(_t(spark, data_dir, "observations"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and UTC day, approximate median and 90th percentile of temperature."""
    return approx.approx_temperature_quantiles(_t(spark, data_dir, "observations"))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, approximate number of distinct reporting locations."""
    return approx.approx_distinct_locations(_t(spark, data_dir, "observations"))


def approx_top_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions making up at least 2% of all observations."""
    return approx.top_descriptions(_t(spark, data_dir, "observations"))


def temperature_forecast(spark: SparkSession, data_dir: str, start: str = "2026-03-04 12:00:00+00:00") -> DataFrame:
    """Hourly temperature forecast for the twelve hours from ``start``, from the hours before it."""
    return forecast.temperature_forecast(_t(spark, data_dir, "observations"), start=start)


# Poller configuration

def location_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trimmed, form-encoded request per configured location entry."""
    return config.location_requests(_t(spark, data_dir, "poll_configs"))


def poll_settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll frequency and report period as whole seconds, with problems flagged."""
    return config.poll_settings_validation(_t(spark, data_dir, "poll_configs"))


# Fetch responses

def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed response bodies flattened into observation rows."""
    return ingest.flatten_payloads(_t(spark, data_dir, "raw_responses"))


def reject_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts ingest rejects, with reason and missing fields."""
    return ingest.rejected_payloads(_t(spark, data_dir, "raw_responses"))


def ingest_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request text: attempts, accepted, and rejected by reason."""
    return ingest.ingest_quality_summary(_t(spark, data_dir, "raw_responses"))


def fetch_failures_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: attempts, failures, failure rate and distinct requests."""
    return ingest.fetch_failures_hourly(_t(spark, data_dir, "raw_responses"))


def payload_extra_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in response bodies the payload schema does not know."""
    return ingest.payload_extra_keys(_t(spark, data_dir, "raw_responses"))


def archived_extra_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feels-like, sea and ground pressure, gust, rain, snow and time zone from the bodies."""
    return ingest.archived_extra_measures(_t(spark, data_dir, "raw_responses"))


def request_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request texts against the city ids and names the service returned."""
    return ingest.request_name_map(_t(spark, data_dir, "raw_responses"))


# Landing files (audits on the lines table)

def landing_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: line counts, malformed lines, time covered, arrival delay."""
    return landing.landing_file_stats(_t(spark, data_dir, "landing_lines"))


def duplicate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files delivered again under another name."""
    return landing.duplicate_landing_files(_t(spark, data_dir, "landing_lines"))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed landing lines with reason and unparseable columns."""
    return landing.landing_rejects(_t(spark, data_dir, "landing_lines"))


# Series and histories

def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city id, when each weather condition set in and how long it lasted."""
    return series.weather_spells(_t(spark, data_dir, "observations"))


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city id, mean temperature for every UTC hour, with short outages interpolated."""
    return series.hourly_temperature_series(_t(spark, data_dir, "observations"))


def outage_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outage with the nearest other place that kept reporting."""
    return outages.outage_substitutes(_t(spark, data_dir, "observations"))


def measurement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station reading once, merged from the observations, the landing lines and the responses."""
    landed = parse_landing_lines(_t(spark, data_dir, "landing_lines")).where("corrupt_record is null")
    accepted = ingest.accepted_observations(_t(spark, data_dir, "raw_responses"))
    return history.measurement_history(_t(spark, data_dir, "observations"), landed, accepted)


def rain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly probability of rain or snow at each place, for the last twelve hours of the data."""
    return forecast.rain_forecast(_t(spark, data_dir, "observations"))


def configured_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window report of every valid poller configuration, over its own locations and window length."""
    return config.configured_reports(_t(spark, data_dir, "poll_configs"), _t(spark, data_dir, "raw_responses"))


def skipped_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poller configurations that get no report, with their problems."""
    return config.skipped_configurations(_t(spark, data_dir, "poll_configs"))


def repair_landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed landing lines whose data are intact, as typed rows."""
    return landing.repair_landing_rejects(_t(spark, data_dir, "landing_lines"))


def remaining_landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed landing lines that can't be repaired, with their reason."""
    return landing.remaining_landing_rejects(_t(spark, data_dir, "landing_lines"))


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings that a station can hardly have measured."""
    return series.suspect_readings(_t(spark, data_dir, "observations"))


def config_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known city ids that each configured location can mean."""
    return config.config_place_ids(_t(spark, data_dir, "poll_configs"), _t(spark, data_dir, "observations"))


def late_file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report windows that a lateness limit of ten minutes would leave wrong."""
    return landing.late_file_revisions(_t(spark, data_dir, "landing_lines"))


def hourly_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly temperature on a grid of five degrees, from the places around each point."""
    return maps.hourly_temperature_map(_t(spark, data_dir, "observations"))
