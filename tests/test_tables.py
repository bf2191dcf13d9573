"""Laws of the table writes: append, upsert, date replacement and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pluvial import schemas
from pluvial.plans import dashboard, loads
from pluvial.plans import jobs

RUN = dt.date(2026, 5, 30)


def _row(city, day, score, run=RUN):
    return (city, day, 1.0, 2.0, 20.0, 10.0, 15.0, 0.0, 0.0, 50.0, "Mild", False, score, run)


def _batch(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_DAILY)


def test_dashboard_refresh_writes_every_view(spark, sf001):
    target = tempfile.mkdtemp(prefix="pluvial-dash-")
    manifest = {r.view: r.rows for r in jobs.channel_dashboard_refresh(spark, sf001, target=target).collect()}
    assert set(manifest) == set(dashboard.VIEWS)
    assert manifest["channel_summary"] == jobs.channel_summary(spark, sf001).count()
    assert manifest["channel_home_view"] == jobs.channel_freshness(spark, sf001).count()


def _payload(payload_id, temperature, hour):
    import json
    body = {"hourly": {"time": ["2026-05-01T00:00"], "temperature_2m": [temperature]}} if temperature else {}
    return dict(payload_id=payload_id, city="A", start_date=dt.date(2026, 5, 1), end_date=dt.date(2026, 5, 1),
                fetched_at=dt.datetime(2026, 5, 2, hour), status="ok", attempts=1, http_status=200,
                body=json.dumps(body))
