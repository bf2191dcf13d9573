"""Plan shape: filters and projections reach the scan, no Python in the transforms."""

from __future__ import annotations

import datetime as dt
import tempfile
from pluvial.plans import jobs
from pluvial.sources import payloads as P
from pluvial.sources.tables import read_table

AS_OF = dt.date(2026, 5, 30)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _partition_filters(spark, df) -> str:
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    # Long filter lists are otherwise cut off.
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    try:
        return _physical(df).split("PartitionFilters:")[1].split("PushedFilters:")[0]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_weekly_summary_pushes_date_filter_and_prunes_columns(spark, sf001):
    plan = _physical(jobs.weekly_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-05-23)]" in plan
    assert "lat" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_in_batch_jobs(spark, sf001):
    for job in (jobs.weekly_summary, jobs.best_worst_days, jobs.rolling_score, jobs.weather_daily_from_hourly,
                jobs.daily_rollup, jobs.parse_payloads, jobs.explode_hourly, jobs.channel_home_view,
                jobs.weather_sensitivity_fit, jobs.focus_signal, jobs.missing_city_days):
        plan = _physical(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_each_payload_is_parsed_once(spark, sf001):
    pay = read_table(spark, sf001, "weather_payloads")
    before = spark.conf.get("spark.sql.debug.maxToStringFields")
    # Plans are otherwise printed without most of their columns.
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        for df in (P.parse_payloads(pay), P.payload_rejects(pay), P.explode_hourly(P.decode_payloads(pay))):
            assert _optimized(df).count("parseJson") == 1
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", before)


def test_best_worst_uses_group_limits(spark, sf001):
    plan = _physical(jobs.best_worst_days(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_status_summary_never_reads_bodies(spark, sf001):
    plan = _physical(jobs.payload_status_summary(spark, sf001))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]
