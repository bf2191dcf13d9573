"""Hourly-feed rollups and checks against DuckDB check queries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pluvial import schemas
from pluvial.operators import daily, hourly
from pluvial.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same

AS_OF = dt.date(2026, 5, 30)


def _frames(spark, folder):
    d = os.path.join(data_root(), folder)
    return d, read_table(spark, d, "hourly_readings"), read_table(spark, d, "locations")


CASES = [
    ("daily_rollup", lambda h, l: daily.daily_rollup(h), hourly.DAILY_ROLLUP_SQL),
    ("incomplete_days", lambda h, l: hourly.incomplete_days(h), hourly.INCOMPLETE_DAYS_SQL),
    ("unregistered_cities", hourly.unregistered_cities, hourly.UNREGISTERED_CITIES_SQL),
    ("hourly_revisions", lambda h, l: hourly.hourly_revisions(h), hourly.HOURLY_REVISIONS_SQL),
    ("late_readings", lambda h, l: hourly.late_readings(h), hourly.LATE_READINGS_SQL),
    ("missing_city_days", lambda h, l: hourly.missing_city_days(h, l, AS_OF), hourly.MISSING_CITY_DAYS_SQL),
    ("city_day_coverage", lambda h, l: hourly.city_day_coverage(h), hourly.CITY_DAY_COVERAGE_SQL),
    ("weather_daily_from_hourly", lambda h, l: daily.scored_daily(h, l, AS_OF), hourly.WEATHER_DAILY_FROM_HOURLY_SQL),
    ("hourly_daily_load", lambda h, l: daily.scored_daily(daily.latest_readings(h), l, AS_OF),
     hourly.HOURLY_DAILY_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, name, build, sql, folder):
    d, h, l = _frames(spark, folder)
    assert_same(build(h, l), d, sql.format(as_of=AS_OF.isoformat()))


def test_approx_distinct_hours_within_5_percent(spark, sf001):
    h = read_table(spark, sf001, "hourly_readings")
    from pyspark.sql import functions as F
    exact = {r.city: r.n for r in h.groupBy("city").agg(F.count_distinct("time").alias("n")).collect()}
    for r in hourly.approx_distinct_hours(h).collect():
        assert abs(r.distinct_hours_approx - exact[r.city]) <= 0.05 * exact[r.city]


def test_round2_matches_python(spark):
    import random
    from pyspark.sql import functions as F
    from pluvial.functions.numeric import round2
    random.seed(7)
    values = [2.675, 2.665, 0.125, 1.005, 9.625, -2.675, 12345.675] + [
        random.uniform(-60, 60) for _ in range(3000)] + [round(random.uniform(-60, 60), 3) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round2(F.col("x")).alias("y")).collect():
        assert r.y == round(r.x, 2)


def test_score_cases(spark):
    from pyspark.sql import functions as F
    from pluvial.functions.weather import feels_like_category, marketing_score
    cases = [(23, 0, 20, 10.0), (18, 0, 0, 7.5), (28, 0, 0, 7.5), (23, 2, 0, 8.0), (23, 50, 0, 5.0),
             (23, 0, 40, 9.0), (3, 0, 0, 0.0), (43, 0, 0, 0.0), (35, 6, 30, 0.0), (23.75, 0, 0, 9.62)]
    df = spark.createDataFrame([(float(t), float(p), float(w)) for t, p, w, _ in cases], "t double, p double, w double")
    got = [r.s for r in df.select(marketing_score(F.col("t"), F.col("p"), F.col("w")).alias("s")).collect()]
    assert got == [c[3] for c in cases]
    temps = spark.createDataFrame([(x,) for x in [14.99, 15.0, 24.99, 25.0, 31.99, 32.0, None]], "t double")
    cats = [r.c for r in temps.select(feels_like_category(F.col("t")).alias("c")).collect()]
    assert cats == ["Cold", "Mild", "Mild", "Warm", "Warm", "Hot", None]
    nulls = spark.createDataFrame([(None, 1.0, 1.0)], "t double, p double, w double")
    assert nulls.select(marketing_score(F.col("t"), F.col("p"), F.col("w"))).first()[0] is None


def test_latest_readings_tie_break(spark):
    ts = dt.datetime(2026, 5, 1, 10)
    rows = [("A", "2026-05-01T00:00", 20.0, 1.0, None, None, ts),
            ("A", "2026-05-01T00:00", 21.0, None, None, None, ts),
            ("A", "2026-05-01T00:00", 30.0, None, None, None, ts - dt.timedelta(hours=1)),
            ("A", "2026-05-01T00:00", None, 5.0, None, None, ts)]
    df = spark.createDataFrame(rows, schemas.HOURLY_READINGS)
    got = daily.latest_readings(df).collect()
    assert len(got) == 1 and got[0].temperature_2m == 21.0


def test_broken_readings_do_not_fail_the_rollup(spark):
    import math
    from pluvial.plans import loads
    ts = dt.datetime(2026, 5, 1, 3)
    # Made-up broken readings: bad time strings, NaN, an absurdly large value.
    rows = [("A", "2026-05-01T00:00", 20.0, 1.0, 5.0, 50.0, ts), ("A", "garbage", 21.0, None, None, None, ts),
            ("A", "", None, 2.0, None, None, ts), ("A", "2026-13-45T00:00", 1.0, 1.0, 1.0, 1.0, ts),
            ("A", "2026-05-01T01:00", float("nan"), float("nan"), 3.0, 40.0, ts),
            ("A", "2026-05-01T02:00", 1e300, -5.0, 1e18, 100.0, ts)]
    h = spark.createDataFrame(rows, schemas.HOURLY_READINGS)
    locs = spark.createDataFrame([("A", 1.0, 2.0)], schemas.LOCATIONS)
    rolled = {r.date: r for r in daily.daily_rollup(h).collect()}
    day = rolled[dt.date(2026, 5, 1)]
    assert day.temp_min_c == 20.0 and day.total_precipitation_mm == -4.0 and not math.isnan(day.mean_humidity_pct)
    assert None in rolled
    scored = daily.scored_daily(h, locs, AS_OF).collect()
    assert [r.date for r in scored] == [dt.date(2026, 5, 1)]
    assert [r.date for r in loads.hourly_daily_rows(h, locs, AS_OF).collect()] == [dt.date(2026, 5, 1)]


def test_late_reading_boundaries(spark):
    # 2026-05-01T10:00 Asia/Kolkata is 04:30 UTC.
    hour = dt.datetime(2026, 5, 1, 4, 30, tzinfo=dt.timezone.utc)
    rows = [("A", "2026-05-01T10:00", 1.0, 0.0, 0.0, 0.0, hour + dt.timedelta(hours=24)),
            ("A", "2026-05-01T10:00", 1.0, 0.0, 0.0, 0.0, hour + dt.timedelta(hours=30)),
            ("A", "2026-05-01T10:00", 1.0, 0.0, 0.0, 0.0, hour - dt.timedelta(hours=48)),
            ("B", "2026-05-01T10:00", 1.0, 0.0, 0.0, 0.0, hour + dt.timedelta(hours=2))]
    got = {r.city: (r.late_readings, r.max_delay_hours)
           for r in hourly.late_readings(spark.createDataFrame(rows, schemas.HOURLY_READINGS)).collect()}
    assert got == {"A": (1, 30.0)}


def test_missing_city_days_gaps(spark):
    ts = dt.datetime(2026, 5, 30, 1)
    rows = [("A", "2026-05-26T05:00", 1.0, 0.0, 0.0, 0.0, ts), ("A", "2026-05-28T05:00", None, None, None, None, ts),
            ("Ghost", "2026-05-20T05:00", 1.0, 0.0, 0.0, 0.0, ts), ("Late", "2026-06-02T00:00", 1.0, 0.0, 0.0, 0.0, ts)]
    locs = spark.createDataFrame([("A", 1.0, 2.0), ("Late", 1.0, 2.0), ("Quiet", 1.0, 2.0)], schemas.LOCATIONS)
    got = sorted((r.city, r.date) for r in hourly.missing_city_days(
        spark.createDataFrame(rows, schemas.HOURLY_READINGS), locs, AS_OF).collect())
    assert got == [("A", dt.date(2026, 5, 27)), ("A", dt.date(2026, 5, 29)), ("A", dt.date(2026, 5, 30))]


def test_readings_with_many_decimals_add_up(spark):
    """Each reading would vanish if it were rounded to six decimals first."""
    from pyspark.sql import functions as F
    from pluvial.functions.numeric import exact_sum
    readings = spark.range(100_000).select(F.lit(4e-7).alias("precipitation"))
    assert readings.agg(exact_sum(F.col("precipitation"))).first()[0] == 0.04
