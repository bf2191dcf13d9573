"""Reports that explain a result or check a load, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pluvial import schemas
from pluvial.operators import campaign, channels, stored
from pluvial.plans import jobs
from tests.oracle import assert_same

AS_OF = dt.date(2026, 5, 30)
NOW = dt.datetime(2026, 5, 31)


def day(back):
    return AS_OF - dt.timedelta(days=back)


def weather(spark, rows):
    """(city, date, rainy, temperature, run day) to stored rows."""
    return spark.createDataFrame([(c, d, 1.0, 2.0, t, t, t, 0.0, 0.0, 0.0, "Mild", rainy, 5.0, run) for c, d, rainy, t, run in rows],
                                 schemas.WEATHER_DAILY)


def facts(spark, rows):
    """(brand, channel, city, date, spend, conversions) to current facts."""
    return spark.createDataFrame([(b, ch, c, d, None if s is None else Decimal(s), 1, 1, n, NOW) for b, ch, c, d, s, n in rows],
                                 schemas.CHANNEL_DAILY)


def test_weather_explains_the_part_that_rain_makes_likely(spark):
    # Dry days usually bring 10, rainy ones 4; this week had three rainy days and one dry one.
    history = [(day(7 + i), i < 3, 4 if i < 3 else 10) for i in range(6)]
    week = [(day(0), True, 3), (day(1), True, 3), (day(2), True, 3), (day(6), False, 9)]
    table = [("X", "search", "c", d, None, n) for d, _, n in history + week]
    # Never rainy before: its rainy day is expected to be like all days. The last pair has no history, the next no week.
    table += [("X", "web", "c", day(0), None, 1), ("X", "web", "c", day(12), None, 8), ("X", "video", "c", day(0), None, 1),
              ("X", "email", "c", day(9), None, 1), ("X", "search", "c", day(35), None, 1000), ("X", "search", "no weather", day(0), None, 7),
              ("X", "search", "c", day(3), None, None)]
    skies = [(d, r) for d, r, _ in history + week] + [(day(35), True), (day(3), True)]
    got = campaign.explained_change(facts(spark, table), weather(spark, [("c", d, r, 20.0, AS_OF) for d, r in skies]), AS_OF)
    assert {r.channel: tuple(r)[2:] for r in got.collect()} == {
        "search": (4, 18, 28.0, 22.0), "web": (1, 1, 8.0, 8.0)}


def test_focus_context_compares_the_metric_that_stands_out(spark):
    rows = [("X", "search", "c", day(7 * w), spend, n) for w, (spend, n) in enumerate(
        [("30", 10), ("10", 10), (None, 10), ("99", 0), ("20", 10), ("30", 10)])]
    rows += [("X", "display", "c", day(0), "10", 10), ("Y", "web", "c", day(0), None, 5), ("Y", "web", "c", day(40), None, 6)]
    focus = spark.createDataFrame([("X", "search", "cost_per_conversion", 200.0, "under"), ("Y", "web", "conversions", 1.0, "over")],
                                  "brand string, channel string, metric string, deviation_pct double, direction string")
    got = {r.brand: r for r in channels.focus_context(focus, facts(spark, rows), AS_OF).collect()}
    assert got["X"].is_six_week_high and got["X"].paid_cost_ratio == 1.5
    assert not got["Y"].is_six_week_high and got["Y"].paid_cost_ratio is None


def test_load_history_has_a_row_for_a_night_without_a_load(spark):
    rows = [("a", day(5), False, 1.0, day(4)), ("b", day(5), False, 1.0, day(4)), ("a", day(4), False, 1.0, day(2)),
            ("a", day(4), False, 1.0, day(2)), ("new", day(4), False, 1.0, day(2))]
    got = stored.nightly_load_history(weather(spark, rows), day(1))
    assert [tuple(r) for r in got.orderBy("run_date").collect()] == [
        (day(4), 2, 2, 0, 0), (day(3), 0, 0, 0, 2), (day(2), 3, 2, 1, 1), (day(1), 0, 0, 0, 3)]
    assert stored.nightly_load_history(weather(spark, []), AS_OF).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_history_matches_duckdb(spark, odd, sf0001, folder):
    data_dir = odd if folder == "odd" else sf0001
    assert_same(jobs.nightly_load_history(spark, data_dir), data_dir, stored.NIGHTLY_LOAD_HISTORY_SQL.format(as_of=AS_OF))


def test_sources_agree_where_both_have_the_day(spark):
    feed = weather(spark, [("a", day(1), True, 10.0, AS_OF), ("a", day(2), False, 12.0, AS_OF), ("a", day(3), False, 1.0, AS_OF),
                           ("feed", day(1), False, 1.0, AS_OF)])
    kept = weather(spark, [("a", day(1), False, 10.5, AS_OF), ("a", day(2), False, 11.0, AS_OF), ("a", day(9), False, 1.0, AS_OF),
                           ("stored", day(1), False, 1.0, AS_OF)])
    assert {r.city: tuple(r)[1:] for r in stored.source_agreement(feed, kept).collect()} == {
        "a": (2, 1, 1, 0.75, 0, 1), "feed": (0, 1, 0, None, 0, 0), "stored": (0, 0, 1, None, 0, 0)}
