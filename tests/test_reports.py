"""Reports and views over the stored daily table, against DuckDB check queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvial.operators import stored
from pluvial.sources.tables import read_table
from tests.oracle import assert_same, spark_rows

AS_OF = dt.date(2026, 5, 30)


def test_weather_freshness(spark, sf001):
    daily = read_table(spark, sf001, "weather_daily")
    locs = read_table(spark, sf001, "locations")
    assert_same(stored.weather_freshness(daily, locs, AS_OF), sf001,
                stored.WEATHER_FRESHNESS_SQL.format(as_of=AS_OF))


def _daily(spark, rows):
    cols = ("city string, date date, lat double, lon double, temp_max_c double, temp_min_c double, "
            "temp_mean_c double, total_precipitation_mm double, max_windspeed_kmh double, "
            "mean_humidity_pct double, feels_like_category string, is_rainy_day boolean, "
            "weather_marketing_score double, pipeline_run_date date")
    full = []
    for city, day, score, run in rows:
        full.append((city, day, 1.0, 2.0, 20.0, 10.0, 15.0, 0.0, 0.0, 50.0, "Mild", False, score, run))
    return spark.createDataFrame(full, cols)


def test_latest_version_is_idempotent(spark, odd):
    daily = read_table(spark, odd, "weather_daily")
    once = stored.daily_latest_version(daily)
    assert spark_rows(stored.daily_latest_version(once)) == spark_rows(once)


def test_staleness_of_empty_table(spark):
    empty = _daily(spark, []).limit(0)
    row = stored.table_staleness(empty, AS_OF).collect()
    assert len(row) == 1 and row[0].last_run_date is None and row[0].is_stale is True


def test_quantiles_are_scores_near_the_rank(spark, sf001):
    current = stored.daily_latest_version(read_table(spark, sf001, "weather_daily"))
    got = {r.city: r for r in stored.approx_score_quantiles(current).collect()}
    scores = {}
    for r in current.select("city", "weather_marketing_score").collect():
        scores.setdefault(r.city, []).append(r.weather_marketing_score)
    import math
    for city, values in scores.items():
        values.sort()
        n = len(values)
        assert got[city].n == n
        for p, v in ((0.5, got[city].p50), (0.9, got[city].p90)):
            target = math.ceil(p * n)
            slack = max(1, 0.01 * n)
            assert any(abs(j + 1 - target) <= slack for j, s in enumerate(values) if s == v)


def test_rejects_name_missing_columns(spark):
    d = dt.date(2026, 5, 1)
    df = _daily(spark, [("A", d, 5.0, d), ("B", d, 6.0, d)]).withColumn(
        "weather_marketing_score", F.when(F.col("city") == "B", F.lit(None)).otherwise(F.col("weather_marketing_score")))
    good, bad = stored.conform_daily(df)
    assert [r.city for r in good.collect()] == ["A"]
    assert [(r.city, r.missing) for r in bad.collect()] == [("B", ["weather_marketing_score"])]


def test_revision_drift_exact_half(spark):
    d, e = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    r1, r2 = dt.date(2026, 5, 3), dt.date(2026, 5, 4)
    rows = [("A", d, 5.0, r1), ("A", d, 5.03, r2), ("A", e, 1.0, r1), ("A", e, 1.0, r1), ("A", e, 1.0, r2),
            ("B", d, 3.0, r1)]
    got = [(r.city, r.dates, r.mean_abs_change) for r in stored.revision_drift(_daily(spark, rows)).collect()]
    assert got == [("A", 2, 0.02)]


def test_duplicate_keys_separate_repeats_from_restatements(spark):
    d = dt.date(2026, 5, 1)
    r1, r2 = dt.date(2026, 5, 3), dt.date(2026, 5, 4)
    rows = [("A", d, 5.0, r1), ("A", d, 5.0, r1), ("A", d, 6.0, r2), ("B", d, 1.0, r1)]
    got = [(r.city, r.copies, r.loads, r.identical_repeats, r.score_min, r.score_max)
           for r in stored.duplicate_daily_keys(_daily(spark, rows)).collect()]
    assert got == [("A", 3, 2, 1, 5.0, 6.0)]


def test_weather_freshness_lists_every_registry_city(spark):
    from pluvial import schemas
    rows = [("A", dt.date(2026, 5, 28), 5.0, dt.date(2026, 5, 27)), ("A", dt.date(2026, 5, 29), 5.0, dt.date(2026, 5, 26)),
            ("Ghost", dt.date(2026, 5, 29), 5.0, dt.date(2026, 5, 29))]
    locs = spark.createDataFrame([("A", 1.0, 2.0), ("B", 1.0, 2.0)], schemas.LOCATIONS)
    got = {r.city: (r.last_date, r.last_run_date, r.lag_days)
           for r in stored.weather_freshness(_daily(spark, rows), locs, AS_OF).collect()}
    assert got == {"A": (dt.date(2026, 5, 29), dt.date(2026, 5, 27), 3), "B": (None, None, None)}


def test_score_audit_flags_wrong_rows(spark):
    d = dt.date(2026, 5, 1)
    # _daily rows have mean 15.0, rain 0.0, wind 0.0: Mild, dry, score 6.0.
    df = _daily(spark, [("ok", d, 6.0, d), ("bad", d, 9.0, d)])
    df = df.withColumn("feels_like_category", F.when(F.col("city") == "bad", "Hot").otherwise(F.col("feels_like_category")))
    got = [(r.city, r.feels_like_category, r.weather_marketing_score, r.expected_category, r.expected_rainy,
            r.expected_score) for r in stored.score_audit(df).collect()]
    assert got == [("bad", "Hot", 9.0, "Mild", False, 6.0)]


def test_numbers_that_reports_leave_out_are_listed(spark):
    day = dt.date(2026, 5, 1)
    rows = _daily(spark, [("A", day, 50.0, day), ("B", day, 1e16, day), ("C", day, float("nan"), day), ("D", day, None, day), ("E", day, 9e15, day)])
    got = stored.unreported_values(rows.withColumn("temp_max_c", F.when(F.col("city") == "B", -1e300).otherwise(F.col("temp_max_c"))))
    assert {r.city: r.columns for r in got.select("city", "columns").collect()} == {
        "B": ["temp_max_c", "weather_marketing_score"], "C": ["weather_marketing_score"]}
