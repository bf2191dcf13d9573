"""One job per report or load, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed and stored tables as
``<name>.parquet`` (see ``pluvial.schemas``). Each job reads only the
tables it needs with their declared schemas and returns a DataFrame; jobs
that write tables write under the session's shared checkpoint folder and
return what they read back. Report jobs run for ``REPORT_DAY`` unless
given another ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pluvial import schemas
from pluvial.operators import daily as daily_ops
from pluvial.operators import hourly as hourly_ops
from pluvial.operators import campaign, channels, payload_daily, reports, stored
from pluvial.plans import dashboard, loads, runs
from pluvial.session import fresh_path
from pluvial.sources import fetch as fetch_src
from pluvial.sources import payloads as payload_src
from pluvial.sources import selections as selection_src
from pluvial.sources.tables import read_table

REPORT_DAY = dt.date(2026, 5, 30)


class EmptyRunError(RuntimeError):
    """A load or summary that produced no daily row."""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# -- stored daily table ------------------------------------------------------

def scan_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "weather_daily")


def conform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conforming rows; the others are written to a report, which the log names."""
    good, rejected = stored.conform_daily(_t(spark, data_dir, "weather_daily"))
    loads.reported(rejected, fresh_path(spark, "daily-rejects"))
    return good


def trailing_window(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return reports.trailing_window(_t(spark, data_dir, "weather_daily"), as_of)


def dominant_category(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return reports.dominant_category(_t(spark, data_dir, "weather_daily"), as_of)


def weekly_summary(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return reports.weekly_summary(_t(spark, data_dir, "weather_daily"), as_of)


def weekly_summary_latest(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    current = stored.daily_latest_version(_t(spark, data_dir, "weather_daily"))
    return reports.weekly_summary(current, as_of)


def best_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_worst_days(_t(spark, data_dir, "weather_daily"))


def rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rain_impact(_t(spark, data_dir, "weather_daily"))


def rolling_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_score(_t(spark, data_dir, "weather_daily"))


def daily_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.daily_latest_version(_t(spark, data_dir, "weather_daily"))


def duplicate_daily_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.duplicate_daily_keys(_t(spark, data_dir, "weather_daily"))


def table_staleness(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return stored.table_staleness(_t(spark, data_dir, "weather_daily"), as_of)


def weather_freshness(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return stored.weather_freshness(_t(spark, data_dir, "weather_daily"), _t(spark, data_dir, "locations"), as_of)


def nightly_load_history(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return stored.nightly_load_history(_t(spark, data_dir, "weather_daily"), as_of)


def weather_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = loads.hourly_daily_rows(_t(spark, data_dir, "hourly_readings"), _t(spark, data_dir, "locations"), REPORT_DAY)
    return stored.source_agreement(feed, _current_weather(spark, data_dir))


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.score_audit(_t(spark, data_dir, "weather_daily"))


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.revision_drift(_t(spark, data_dir, "weather_daily"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.approx_score_quantiles(stored.daily_latest_version(_t(spark, data_dir, "weather_daily")))


# -- hourly feed ---------------------------------------------------------------

def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ops.daily_rollup(_t(spark, data_dir, "hourly_readings"))


def weather_daily_from_hourly(spark: SparkSession, data_dir: str, run_date: dt.date = REPORT_DAY) -> DataFrame:
    return daily_ops.scored_daily(_t(spark, data_dir, "hourly_readings"), _t(spark, data_dir, "locations"),
                                  run_date)


def broken_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ops.broken_readings(_t(spark, data_dir, "hourly_readings"))


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ops.incomplete_days(_t(spark, data_dir, "hourly_readings"))


def unregistered_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ops.unregistered_cities(_t(spark, data_dir, "hourly_readings"), _t(spark, data_dir, "locations"))


def hourly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ops.hourly_revisions(_t(spark, data_dir, "hourly_readings"))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ops.late_readings(_t(spark, data_dir, "hourly_readings"))


def missing_city_days(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return hourly_ops.missing_city_days(_t(spark, data_dir, "hourly_readings"), _t(spark, data_dir, "locations"),
                                        as_of)


def city_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ops.city_day_coverage(_t(spark, data_dir, "hourly_readings"))


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ops.approx_distinct_hours(_t(spark, data_dir, "hourly_readings"))


# -- payloads and requests -----------------------------------------------------

def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_src.parse_payloads(_t(spark, data_dir, "weather_payloads"))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_src.payload_rejects(_t(spark, data_dir, "weather_payloads"))


def explode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = payload_src.decode_payloads(_t(spark, data_dir, "weather_payloads"))
    return payload_src.explode_hourly(decoded)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_path(spark, "run-summary")
    decoded = loads.staged(payload_src.decode_payloads(_t(spark, data_dir, "weather_payloads")), f"{work}/decoded")
    summary = loads.staged(payload_daily.run_summary(decoded, _t(spark, data_dir, "locations")), f"{work}/summary")
    if summary.where("daily_rows > 0").isEmpty():
        raise EmptyRunError("payload load: no daily row results")
    return summary


def payload_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_daily.payload_status_summary(_t(spark, data_dir, "weather_payloads"))


def latest_payload_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = payload_src.decode_payloads(_t(spark, data_dir, "weather_payloads"))
    return payload_daily.latest_payload_per_city(decoded)


def weather_load_dry_run(spark: SparkSession, data_dir: str, run_date: dt.date = REPORT_DAY) -> DataFrame:
    decoded = payload_src.decode_payloads(_t(spark, data_dir, "weather_payloads"))
    rows = payload_daily.payload_daily_rows(decoded, _t(spark, data_dir, "locations"), run_date)
    preview = payload_daily.dry_run_preview(rows)
    shown = preview.collect()
    if not shown:
        raise EmptyRunError("dry run: no daily row results")
    # The preview is at most three rows; keep them rather than recompute the transform.
    return spark.createDataFrame(shown, preview.schema)


def select_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected cities; selections whose run fails are written to a report, which the log names."""
    selections, locations = _t(spark, data_dir, "location_selections"), _t(spark, data_dir, "locations")
    loads.reported(selection_src.rejected_selections(selections, locations), fresh_path(spark, "failed-selections"))
    return selection_src.select_locations(selections, locations)


def unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection_src.unknown_locations(_t(spark, data_dir, "location_selections"),
                                           _t(spark, data_dir, "locations"))


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection_src.request_plan(_t(spark, data_dir, "location_selections"), _t(spark, data_dir, "locations"))


# -- ad channels and campaigns -------------------------------------------------

REPORT_NOW = dt.datetime(2026, 5, 31, tzinfo=dt.timezone.utc)


def _current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.current_facts(_t(spark, data_dir, "channel_daily"))


def _current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.daily_latest_version(_t(spark, data_dir, "weather_daily"))


def channel_scope(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY, brand: str | None = None,
                  last_days: int = 7, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return channels.channel_scope(_current_facts(spark, data_dir), as_of, brand, last_days, start, end)


def channel_summary(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return channels.channel_summary(channels.channel_scope(_current_facts(spark, data_dir), as_of))


def channel_wow_trend(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return channels.channel_wow_trend(_current_facts(spark, data_dir), as_of)


def channel_baseline(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return channels.channel_baseline(_current_facts(spark, data_dir), as_of)


def channel_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_weekly_trend(_current_facts(spark, data_dir))


def channel_freshness(spark: SparkSession, data_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    return channels.channel_freshness(_t(spark, data_dir, "channel_syncs"), _t(spark, data_dir, "channel_daily"), now)


def focus_signal(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY,
                 now: dt.datetime = REPORT_NOW) -> DataFrame:
    return channels.focus_signal(channel_baseline(spark, data_dir, as_of), channel_freshness(spark, data_dir, now))


def focus_context(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY, now: dt.datetime = REPORT_NOW) -> DataFrame:
    return channels.focus_context(focus_signal(spark, data_dir, as_of, now), _current_facts(spark, data_dir), as_of)


def connector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.connector_outages(_t(spark, data_dir, "channel_syncs"))


def channel_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_duplicate_keys(_t(spark, data_dir, "channel_daily"))


def six_week_high(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return channels.six_week_high(_current_facts(spark, data_dir), as_of)


def paid_cost_ratio(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return channels.paid_cost_ratio(_current_facts(spark, data_dir), as_of)


def channel_home_view(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY,
                      now: dt.datetime = REPORT_NOW) -> DataFrame:
    return channels.channel_home_view(channel_freshness(spark, data_dir, now), channel_summary(spark, data_dir, as_of),
                                      channel_wow_trend(spark, data_dir, as_of))


def weather_campaign_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.weather_campaign_join(_current_facts(spark, data_dir), _current_weather(spark, data_dir))


def rain_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.rain_conversion_lift(_current_facts(spark, data_dir), _current_weather(spark, data_dir))


def weather_explained_change(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return campaign.explained_change(_current_facts(spark, data_dir), _current_weather(spark, data_dir), as_of)


def category_conversion_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.category_conversion_mix(_current_facts(spark, data_dir), _current_weather(spark, data_dir))


def weather_sensitivity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.weather_sensitivity_fit(_current_facts(spark, data_dir), _current_weather(spark, data_dir))


def brand_market_weather(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return campaign.brand_market_weather(_current_facts(spark, data_dir), _current_weather(spark, data_dir), as_of)


# -- loads that write tables ---------------------------------------------------

def weather_load_from_payloads(spark: SparkSession, data_dir: str, run_date: dt.date = REPORT_DAY,
                               target: str | None = None) -> DataFrame:
    """Nightly payload load; appends to ``target`` (a new table under the checkpoint folder by default)."""
    target = target or fresh_path(spark, "weather-daily")
    result = loads.nightly_payload_load(spark, _t(spark, data_dir, "weather_payloads"),
                                        _t(spark, data_dir, "locations"), target, run_date)
    return result.batch.select(schemas.WEATHER_DAILY_COLUMNS)


def hourly_daily_load(spark: SparkSession, data_dir: str, run_date: dt.date = REPORT_DAY,
                      target: str | None = None) -> DataFrame:
    target = target or fresh_path(spark, "weather-daily-hourly")
    return loads.hourly_daily_load(spark, _t(spark, data_dir, "hourly_readings"), _t(spark, data_dir, "locations"),
                                   target, run_date)


def weather_history_rebuild(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return loads.weather_history_rebuild(spark, _t(spark, data_dir, "weather_payloads"), _t(spark, data_dir, "locations"),
                                         target or fresh_path(spark, "weather-history"))


def weather_backfill(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 3, 1), end: dt.date = REPORT_DAY,
                     target: str | None = None) -> DataFrame:
    """Holes of the stored table; the filled rows are appended to ``target`` (a new table by default)."""
    work = fresh_path(spark, "backfill")
    return loads.weather_backfill(spark, _t(spark, data_dir, "weather_daily"), _t(spark, data_dir, "locations"),
                                  _t(spark, data_dir, "weather_payloads"), _t(spark, data_dir, "hourly_readings"),
                                  target or f"{work}/weather-daily", start, end, REPORT_DAY, work)


def channel_daily_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_path(spark, "channel-current")
    return loads.channel_daily_merge(spark, _t(spark, data_dir, "channel_daily"), target)


def _landed_runs(spark: SparkSession, data_dir: str) -> runs.RunReport:
    return runs.run_on_landed(spark, _t(spark, data_dir, "location_selections"), _t(spark, data_dir, "locations"),
                              _t(spark, data_dir, "weather_payloads"), fresh_path(spark, "selection-runs"))


def selection_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landed_runs(spark, data_dir).rows


def selection_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landed_runs(spark, data_dir).outcomes.select("selection_id", "outcome")


def _fetch_recorded(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Fetch without a network: recorded replies answer, through the same retry rules as a live fetch."""
    return fetch_src.fetch_payloads(fetch_src.attach_replies(requests, replies), fetch_src.ReplyTransport(), waits=(0.0,))


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests of every selection and fetch them from the recorded replies.

    Pass a live transport to ``pluvial.sources.fetch.fetch_payloads`` to call the API instead.
    """
    plan = selection_src.request_plan(_t(spark, data_dir, "location_selections"), _t(spark, data_dir, "locations"))
    return _fetch_recorded(_t(spark, data_dir, "weather_replies"), loads.staged(plan, fresh_path(spark, "plan")))


def live_load_run(spark: SparkSession, data_dir: str, landing: str | None = None, target: str | None = None) -> DataFrame:
    """Plan, fetch, land and load every selection; reuse ``landing`` and ``target`` to restart."""
    replies = _t(spark, data_dir, "weather_replies")
    work = fresh_path(spark, "live-run")
    return runs.live_run(spark, _t(spark, data_dir, "location_selections"), _t(spark, data_dir, "locations"),
                         lambda requests: _fetch_recorded(replies, requests), landing or f"{work}/landing",
                         target or f"{work}/weather-daily", work).rows


def channel_dashboard_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DAY,
                              now: dt.datetime = REPORT_NOW, target: str | None = None) -> DataFrame:
    target = target or fresh_path(spark, "channel-dashboard")
    return dashboard.refresh_dashboard(spark, _t(spark, data_dir, "channel_daily"), _t(spark, data_dir, "channel_syncs"),
                                       _current_weather(spark, data_dir), target, as_of, now)


def daily_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows that break the required-column rule, with the columns missing."""
    _good, rejected = stored.conform_daily(_t(spark, data_dir, "weather_daily"))
    return rejected


def unreported_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.unreported_values(_t(spark, data_dir, "weather_daily"))


def weekly_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_city_trend(stored.daily_latest_version(_t(spark, data_dir, "weather_daily")))
