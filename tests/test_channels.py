"""Channel metrics and weather-campaign joins against DuckDB check queries."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from pluvial.operators import campaign, channels
from pluvial.plans import jobs
from pluvial.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same, duck, normalise

AS_OF = jobs.REPORT_DAY
NOW = jobs.REPORT_NOW
FMT = {"as_of": AS_OF.isoformat(), "now": "2026-05-31 00:00:00+00"}

CASES = [
    ("channel_daily_merge", lambda s, d: jobs._current_facts(s, d), channels.CHANNEL_DAILY_MERGE_SQL),
    ("channel_scope", jobs.channel_scope, channels.CHANNEL_SCOPE_SQL),
    ("channel_summary", jobs.channel_summary, channels.CHANNEL_SUMMARY_SQL),
    ("channel_weekly_trend", jobs.channel_weekly_trend, channels.CHANNEL_WEEKLY_TREND_SQL),
    ("channel_wow_trend", jobs.channel_wow_trend, channels.CHANNEL_WOW_TREND_SQL),
    ("channel_baseline", jobs.channel_baseline, channels.CHANNEL_BASELINE_SQL),
    ("channel_freshness", jobs.channel_freshness, channels.CHANNEL_FRESHNESS_SQL),
    ("focus_signal", jobs.focus_signal, channels.FOCUS_SIGNAL_FULL_SQL),
    ("connector_outages", jobs.connector_outages, channels.CONNECTOR_OUTAGES_SQL),
    ("channel_duplicate_keys", jobs.channel_duplicate_keys, channels.CHANNEL_DUPLICATE_KEYS_SQL),
    ("six_week_high", jobs.six_week_high, channels.SIX_WEEK_HIGH_SQL),
    ("paid_cost_ratio", jobs.paid_cost_ratio, channels.PAID_COST_RATIO_SQL),
    ("channel_home_view", jobs.channel_home_view, channels.CHANNEL_HOME_VIEW_FULL_SQL),
    ("weather_campaign_join", jobs.weather_campaign_join, campaign.WEATHER_CAMPAIGN_JOIN_SQL),
    ("rain_conversion_lift", jobs.rain_conversion_lift, campaign.RAIN_CONVERSION_LIFT_SQL),
    ("category_conversion_mix", jobs.category_conversion_mix, campaign.CATEGORY_CONVERSION_MIX_SQL),
    ("brand_market_weather", jobs.brand_market_weather, campaign.BRAND_MARKET_WEATHER_FULL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, name, build, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(build(spark, d), d, sql.format(**FMT))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensitivity_fit_close_to_duckdb(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r[0], r[1]): r for r in (tuple(x) for x in jobs.weather_sensitivity_fit(spark, d).collect())}
    want = {(r[0], r[1]): r for r in duck(d).execute(campaign.WEATHER_SENSITIVITY_FIT_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[2] == w[2]
        for a, b in zip(g[3:], w[3:]):
            assert (a is None) == (b is None)
            if a is not None:
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_cost_per_conversion_examples(spark):
    from decimal import Decimal
    from pyspark.sql import functions as F
    cases = [(4210, 241, 17.47), (3100, 89, 34.83), (None, 310, None), (6800, 104, 65.38), (2900, 88, 32.95),
             (5400, 155, 34.84), (3200, 41, 78.05), (100, 0, None), (100, None, None)]
    df = spark.createDataFrame([(None if s is None else Decimal(s), c) for s, c, _ in cases],
                               "spend decimal(28,2), conversions bigint")
    got = [r.c for r in df.select(channels.cost_per_conversion(F.col("spend"), F.col("conversions")).alias("c")).collect()]
    assert got == [c[2] for c in cases]


def test_summary_marks_cost_as_derived(spark, sf001):
    summary = jobs.channel_summary(spark, sf001)
    assert summary.schema["cost_per_conversion"].metadata.get("derived") is True


def test_merge_is_idempotent(spark, odd):
    facts = read_table(spark, odd, "channel_daily")
    once = channels.current_facts(facts)
    twice = channels.current_facts(once.unionByName(facts))
    assert normalise(tuple(r) for r in once.collect()) == normalise(tuple(r) for r in twice.collect())


def test_freshness_thresholds(spark):
    from pluvial import schemas
    def t(hours):
        return NOW - dt.timedelta(hours=hours)
    # Made-up sync reports, including an invented connector error message.
    syncs = spark.createDataFrame([
        (1, "b", "fresh24", t(24), True, 5, None),
        (2, "b", "stale", t(25), True, 5, None),
        (3, "b", "down", t(1), False, None, "token expired"),
        (4, "b", "down", t(1), True, 3, None),
        (5, "b", "future", NOW + dt.timedelta(hours=2), True, 1, None),
    ], schemas.CHANNEL_SYNCS)
    facts = spark.createDataFrame([("b", "nosync", "c", AS_OF, None, None, None, None, t(1))], schemas.CHANNEL_DAILY)
    got = {r.channel: (r.status, r.last_error) for r in channels.channel_freshness(syncs, facts, NOW).collect()}
    assert got == {"fresh24": ("fresh", None), "stale": ("stale", None), "down": ("disconnected", "token expired"),
                   "future": ("stale", None), "nosync": ("stale", None)}


def test_fit_on_handmade_points(spark):
    from pluvial import schemas
    day = dt.date(2026, 5, 1)
    facts = []
    weather = []
    # Made-up facts: channel "line" has conversions = 2 * score + 1, channel "flat" is constant,
    # channel "few" has two points only.
    for i, score in enumerate([1.0, 2.0, 4.0, 7.5]):
        d = day + dt.timedelta(days=i)
        weather.append(("c", d, 1.0, 2.0, 20.0, 10.0, 15.0, 0.0, 0.0, 50.0, "Mild", False, score, d))
        facts.append(("b", "line", "c", d, None, None, None, int(2 * score + 1), NOW))
        facts.append(("b", "flat", "c", d, None, None, None, 5, NOW))
        if i < 2:
            facts.append(("b", "few", "c", d, None, None, None, 3, NOW))
    fit = {r.channel: r for r in campaign.weather_sensitivity_fit(
        spark.createDataFrame(facts, schemas.CHANNEL_DAILY), spark.createDataFrame(weather, schemas.WEATHER_DAILY)).collect()}
    assert set(fit) == {"line", "flat"}
    assert math.isclose(fit["line"].slope, 2.0) and math.isclose(fit["line"].intercept, 1.0)
    assert math.isclose(fit["line"].r2, 1.0)
    assert fit["flat"].slope == 0.0 and fit["flat"].r2 is None


def test_scope_options(spark):
    from pluvial import schemas
    # Made-up facts for two brands over forty days.
    facts = [(b, "search", "c", AS_OF - dt.timedelta(days=k), None, None, None, 1, NOW)
             for b in ("Acme", "acme") for k in range(40)]
    current = spark.createDataFrame(facts, schemas.CHANNEL_DAILY)

    def days(**kw):
        return sorted({(r.brand, r.date) for r in channels.channel_scope(current, AS_OF, **kw).collect()})

    week = days()
    assert len(week) == 14 and min(d for _, d in week) == AS_OF - dt.timedelta(days=6)
    assert {b for b, _ in days(brand="Acme")} == {"Acme"}
    assert len(days(brand="Acme", last_days=30)) == 30
    custom = days(brand="acme", start=dt.date(2026, 5, 1), end=dt.date(2026, 5, 3))
    assert custom == [("acme", dt.date(2026, 5, d)) for d in (1, 2, 3)]


def test_focus_signal_directions(spark):
    base = spark.createDataFrame([
        ("A", "search", "conversions", 120.0, 100.0, 20.0),
        ("A", "search", "cost_per_conversion", 8.0, 10.0, -20.0),
        ("A", "social", "cost_per_conversion", 15.0, 10.0, 50.0),
        ("B", "email", "conversions", 10.0, 10.0, 0.0),
        ("C", "video", "conversions", 50.0, 100.0, -50.0),
        ("C", "web", "conversions", 300.0, 100.0, 200.0),
        ("D", "display", "conversions", 1.0, None, None),
    ], "brand string, channel string, metric string, current_value double, baseline double, deviation_pct double")
    fresh = spark.createDataFrame([
        ("A", "search", "fresh"), ("A", "social", "fresh"), ("B", "email", "fresh"),
        ("C", "video", "fresh"), ("C", "web", "stale"), ("D", "display", "fresh"),
    ], "brand string, channel string, status string")
    got = {r.brand: (r.channel, r.metric, r.direction) for r in channels.focus_signal(base, fresh).collect()}
    assert got == {"A": ("social", "cost_per_conversion", "under"), "B": ("email", "conversions", "flat"),
                   "C": ("video", "conversions", "under")}


def test_connector_outage_runs(spark):
    from pluvial import schemas

    def at(h):
        return NOW - dt.timedelta(hours=h)

    # Made-up sync reports with invented error messages.
    syncs = spark.createDataFrame([
        (1, "b", "never", at(30), False, None, "auth"),
        (2, "b", "never", at(20), False, None, "auth"),
        (3, "b", "again", at(50), False, None, "old"),
        (4, "b", "again", at(40), True, 10, None),
        (5, "b", "again", at(30), False, None, "quota"),
        (6, "b", "again", at(10), False, None, "timeout"),
        (7, "b", "again", at(10), False, None, "timeout"),
        (8, "b", "again", at(10), False, None, "denied"),
        (9, "b", "fine", at(5), True, 3, None),
    ], schemas.CHANNEL_SYNCS)
    got = {r.channel: (r.outage_start, r.failures, r.last_error) for r in channels.connector_outages(syncs).collect()}
    naive = {k: (v[0].replace(tzinfo=None), v[1], v[2]) for k, v in got.items()}
    assert naive == {"never": (at(30).replace(tzinfo=None), 2, "auth"),
                     "again": (at(30).replace(tzinfo=None), 3, "denied")}


def test_six_week_high_and_paid_ratio(spark):
    from decimal import Decimal
    from pluvial import schemas

    def fact(brand, channel, days_back, spend, conv):
        return (brand, channel, "c", AS_OF - dt.timedelta(days=days_back),
                None if spend is None else Decimal(spend), None, None, conv, NOW)

    # Made-up facts: "tie" equals its earlier best week, "drop" falls below it, "gap" skips weeks.
    facts = [fact("b", "tie", 0, "10", 5), fact("b", "tie", 14, "10", 5),
             fact("b", "drop", 0, "30", 3), fact("b", "drop", 35, "10", 9),
             fact("b", "gap", 40, None, 2), fact("b", "zero", 1, "5", 0), fact("b", "email", 2, None, 50)]
    current = spark.createDataFrame(facts, schemas.CHANNEL_DAILY)
    high = {r.channel: (r.this_week, r.six_week_max, r.is_six_week_high)
            for r in channels.six_week_high(current, AS_OF).collect()}
    assert high == {"tie": (5, 5, True), "drop": (3, 9, False), "gap": (0, 2, False), "zero": (0, 0, True),
                    "email": (50, 50, True)}
    ratio = {r.channel: (r.channel_cpc, r.brand_paid_cpc, r.ratio) for r in channels.paid_cost_ratio(current, AS_OF).collect()}
    assert set(ratio) == {"tie", "drop", "zero"}
    assert ratio["tie"] == (2.0, 45.0 / 8.0, 2.0 / (45.0 / 8.0))
    assert ratio["zero"] == (None, 45.0 / 8.0, None)


def test_brand_market_weather_counts_markets_without_weather(spark):
    from pluvial import schemas
    facts = [("b", "search", city, AS_OF - dt.timedelta(days=1), None, None, None, 1, NOW) for city in ("wet", "dry")]
    facts += [("n", "search", "nowhere", AS_OF, None, None, None, 1, NOW)]
    weather = []
    for k, (score, rainy) in enumerate([(2.13, True), (7.0, False)]):
        day = AS_OF - dt.timedelta(days=k)
        weather.append(("wet", day, 1.0, 2.0, 20.0, 10.0, 15.0, 5.0, 0.0, 50.0, "Mild", rainy, score, day))
    weather.append(("dry", AS_OF - dt.timedelta(days=9), 1.0, 2.0, 20.0, 10.0, 15.0, 0.0, 0.0, 50.0, "Mild", False, 9.0,
                    AS_OF))
    got = {r.brand: (r.markets, r.city_days, r.rainy_city_days, r.avg_score) for r in campaign.brand_market_weather(
        spark.createDataFrame(facts, schemas.CHANNEL_DAILY), spark.createDataFrame(weather, schemas.WEATHER_DAILY),
        AS_OF).collect()}
    assert got == {"b": (2, 2, 1, 4.57), "n": (1, 0, 0, None)}


def test_rain_lift_handmade(spark):
    from pluvial import schemas
    d1, d2, d3 = AS_OF, AS_OF - dt.timedelta(days=1), AS_OF - dt.timedelta(days=2)
    weather = [(c, d, 1.0, 2.0, 20.0, 10.0, 15.0, 5.0, 0.0, 50.0, "Mild", rainy, 5.0, d)
               for c, d, rainy in (("x", d1, True), ("x", d2, False), ("x", d3, False))]
    facts = [("b", "up", "x", d1, None, None, None, 30, NOW), ("b", "up", "x", d2, None, None, None, 10, NOW),
             ("b", "up", "x", d3, None, None, None, 20, NOW), ("b", "up", "y", d1, None, None, None, 99, NOW),
             ("b", "zero", "x", d1, None, None, None, 4, NOW), ("b", "zero", "x", d2, None, None, None, 0, NOW),
             ("b", "none", "x", d1, None, None, None, None, NOW)]
    got = {r.channel: (r.rainy_days, r.dry_days, r.rainy_mean, r.dry_mean, r.lift_pct)
           for r in campaign.rain_conversion_lift(spark.createDataFrame(facts, schemas.CHANNEL_DAILY),
                                                  spark.createDataFrame(weather, schemas.WEATHER_DAILY)).collect()}
    assert got == {"up": (1, 2, 30.0, 15.0, 100.0), "zero": (1, 1, 4.0, 0.0, None)}
