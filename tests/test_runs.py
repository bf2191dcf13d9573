"""Whole load runs with a made-up weather service."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pluvial import schemas
from pluvial.plans import jobs
from tests.oracle import duck

DAY = dt.date(2026, 5, 30)


def body(*temperatures):
    return json.dumps({"hourly": {"time": [f"{DAY}T{h:02}:00" for h in range(len(temperatures))], "temperature_2m": temperatures}})


@pytest.fixture()
def frames(spark):
    locations = spark.createDataFrame([(c, 1.0, 2.0) for c in ("A", "B", "C", "D")], schemas.LOCATIONS)
    selections = spark.createDataFrame(
        [(1, "A,B,C,Nowhere", 1, DAY), (2, "A", 1, DAY), (3, "B,C", 1, DAY), (4, " , ", 1, DAY), (5, "A", 0, DAY)],
        schemas.LOCATION_SELECTIONS)
    return selections, locations


def test_recorded_run_equals_its_plain_description(spark, odd):
    """Each fetch ends with its first reply that is no timeout or connection error, among three attempts."""
    rows = jobs.live_load_run(spark, odd)
    plan = {(r.selection_id, r.city, r.start_date, r.end_date) for r in jobs.request_plan(spark, odd).collect()}
    answered = {}
    for city, start, end, outcome, status in duck(odd).execute(
            "select city, start_date, end_date, outcome, http_status from weather_replies where attempt <= 3 order by attempt").fetchall():
        if answered.get((city, start, end), ("timeout",))[0] != "response":
            answered[city, start, end] = (outcome, status)
    ok = {(s, city) for s, city, start, end in plan if answered.get((city, start, end)) == ("response", 200)}
    got = {(r.selection_id, r.city) for r in rows.select("selection_id", "city").distinct().collect()}
    assert got and got <= ok
    assert rows.count() == rows.select("selection_id", "city", "date").distinct().count()
    as_of = {r.selection_id: r.as_of for r in spark.read.parquet(f"{odd}/location_selections.parquet").collect()}
    assert all(r.pipeline_run_date == as_of[r.selection_id]
               for r in rows.select("selection_id", "pipeline_run_date").distinct().collect())
    assert rows.where(F.col("temp_mean_c").isNull()).isEmpty()
