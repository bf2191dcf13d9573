"""Payload decoding, quarantine reasons, explosion and the payload load path."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pluvial import schemas
from pluvial.sources import payloads as P
from pluvial.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same

RUN = dt.date(2026, 5, 30)

FOLDERS = ["sf0.01", "odd"]


def _decoded(spark, folder):
    d = os.path.join(data_root(), folder)
    return d, P.decode_payloads(read_table(spark, d, "weather_payloads"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_and_rejects_match_duckdb(spark, folder):
    d = os.path.join(data_root(), folder)
    pay = read_table(spark, d, "weather_payloads")
    assert_same(P.parse_payloads(pay), d, P.PARSE_PAYLOADS_SQL)
    assert_same(P.payload_rejects(pay), d, P.PAYLOAD_REJECTS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_matches_duckdb(spark, folder):
    d, decoded = _decoded(spark, folder)
    assert_same(P.explode_hourly(decoded), d, P.EXPLODE_HOURLY_SQL)


def _payload_frame(spark, bodies):
    rows = []
    for i, (status, body) in enumerate(bodies):
        rows.append((i, "Town", RUN, RUN, dt.datetime(2026, 5, 30, 1), status, 1, 200, body))
    return spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS)


def test_reasons_for_handmade_bodies(spark):
    # Made-up payload bodies covering each quarantine reason.
    good = {"hourly": {"time": ["2026-05-20T00:00", "2026-05-20T01:00"],
                       "temperature_2m": [24.0, None], "precipitation": [1.0, 2.0, 9.9]}}
    bodies = [
        ("timeout", None),
        ("http_error", '{"error": true}'),
        ("ok", "<html><body>Gateway timeout</body></html>"),
        ("ok", '{"hourly": {"time": ["2026-05-20T00:00"'),
        ("ok", "{}"),
        ("ok", '{"hourly": null}'),
        ("ok", '{"hourly": {"time": []}}'),
        ("ok", '{"hourly": {"time": ["2026-05-20T00:00", 5]}}'),
        ("ok", '{"hourly": {"time": ["2026-05-20T00:00"], "temperature_2m": ["24.0"]}}'),
        ("ok", '{"hourly": {"time": ["2026-05-20T00:00"], "precipitation": true}}'),
        ("ok", '{"hourly": {"time": ["2026-05-20T00:00", "2026-05-20T01:00"], "windspeed_10m": [3.0]}}'),
        ("ok", json.dumps(good)),
        ("ok", '{"hourly": {"time": ["2026-05-20T00:00"], "temperature_2m": null}}'),
    ]
    decoded = P.decode_payloads(_payload_frame(spark, bodies))
    reasons = [r.reason for r in decoded.orderBy("payload_id").collect()]
    assert reasons == ["no_response", "http_error", "bad_json", "bad_json", "no_hourly", "no_hourly",
                       "no_hourly", "no_hourly", "bad_value", "bad_value", "short_array", None, None]
    exploded = P.explode_hourly(decoded).where("payload_id = 11").orderBy("time").collect()
    assert [(r.time, r.temperature_2m, r.precipitation, r.windspeed_10m) for r in exploded] == [
        ("2026-05-20T00:00", 24.0, 1.0, None), ("2026-05-20T01:00", None, 2.0, None)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_selection_load_run_matches_duckdb(spark, folder):
    from pluvial.plans import jobs, loads
    d = os.path.join(data_root(), folder)
    assert_same(jobs.selection_load_run(spark, d), d, loads.SELECTION_LOAD_RUN_SQL.format(as_of=RUN))


def test_json_types_decide(spark):
    # Made-up bodies: quoted arrays and objects, text after the object, escaped quotes.
    good = '{"hourly":{"time":["a","b"],"temperature_2m":[1.5,null]}}'
    cases = [(good, None), (good.replace("[1.5,null]", '"[24.0,1]"'), "bad_value"),
             (good.replace("null", '"2"'), "bad_value"), (good.replace('["a","b"]', '"[\\"a\\"]"'), "no_hourly"),
             ('{"hourly":"{\\"time\\":[\\"a\\"]}"}', "no_hourly"), (good + " tail", "bad_json"),
             (good + "," + good, "bad_json"), ('{"hourly":{"time":["a\\"q"],"temperature_2m":[1]}}', None),
             (good.replace(",null", ""), "short_array"), ("[]", "bad_json"), (None, "bad_json")]
    rows = [dict(payload_id=i, city="A", status="ok", attempts=1, http_status=200, body=body)
            for i, (body, _) in enumerate(cases)]
    landed = spark.createDataFrame(rows, schemas.TABLES["weather_payloads"])
    got = {r.payload_id: r.reason for r in P.decode_payloads(landed.union(landed)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}
